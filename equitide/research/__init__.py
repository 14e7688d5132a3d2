"""Analytics for equity research: returns, ratios, screens, indices, sectors and macro analysis."""
