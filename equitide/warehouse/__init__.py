"""Warehouse layer: versioned vaults, dimensions, adjusted prices, facts and table maintenance."""
