"""Parse stored API responses for yields, markets, economic series and warehouse queries into typed tables."""
