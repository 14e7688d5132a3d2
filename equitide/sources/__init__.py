"""Data sources and sinks: input tables, uploaded files and the table store."""
