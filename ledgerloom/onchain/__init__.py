"""Analyses of swaps, transfers, balances and prices, for one address or for every address at once."""
