"""Readers for the input tables and the JSON payloads stored in them."""
