"""Structured Streaming jobs that maintain tables with exactly-once semantics.

Blockchain feeds deliver duplicates, corrections and rows that are days late, which a watermark would silently drop.
State is therefore stored in partitioned tables alongside the results, and executors hold no state between batches.
Each micro-batch appends a delta, which is merged with existing data on read and during compaction.
"""
