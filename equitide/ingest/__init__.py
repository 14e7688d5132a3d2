"""Ingestion of uploaded files into staging tables: validation, loading and load tracking."""
