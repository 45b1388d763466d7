"""Incremental ingestion of daily loads, and ad hoc SQL over the chain tables."""
