"""Operational reports on load jobs, query workload and platform cost."""
