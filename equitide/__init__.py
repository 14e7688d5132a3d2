"""Point-in-time equity research on Spark: ingest, versioning, quality checks and analytics."""
