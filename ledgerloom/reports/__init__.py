"""Batch processing of queued report requests, each with its own network, address, start time and frequency."""
