"""Crash-safe output storage with atomic commits.

Spark always writes to a new directory, and a small commit file then makes that directory current. Readers see
either the old state or the new one, and no job overwrites or deletes the output of an earlier run.
"""
