"""Reusable DataFrame operators for the jobs. Each stays parallel under key skew."""
