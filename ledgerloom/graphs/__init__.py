"""Iterative graph algorithms on the address graph formed by flows and the token graph formed by swaps."""
