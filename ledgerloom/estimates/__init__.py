"""Approximate aggregations using mergeable sketches, which shuffle bounded-size summaries instead of addresses."""
