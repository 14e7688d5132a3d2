"""Structured Streaming jobs that keep stored tables up to date as data arrives.

These jobs accept arbitrarily late data, which rules out watermarks. A state store would grow
without bound, so state is kept in the stored tables, where a batch touches only some partitions.
"""
