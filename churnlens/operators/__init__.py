"""DataFrame -> DataFrame operators of the retention workload."""
