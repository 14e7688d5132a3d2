"""Multi-stage pipelines that take data from ingestion to the analyst tables."""
