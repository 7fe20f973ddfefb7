"""Structured Streaming jobs over the ticket export and the profile snapshot feed."""
