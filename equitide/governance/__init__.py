"""Warehouse governance: SQL audit log checks, data catalog, masking and lineage."""
