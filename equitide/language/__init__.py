"""Intent classification and answer generation for natural-language requests in the query log."""
