"""DataFrame operators for the four workloads, plus generic ordering helpers."""
