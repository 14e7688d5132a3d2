"""Cleaned, deduplicated and adjusted market data for analysis."""

from equitide.market.view import Market

__all__ = ["Market"]
