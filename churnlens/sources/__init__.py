"""Declared schemas, table loading and sinks."""
