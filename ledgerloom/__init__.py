"""On-chain and crypto-market analytics on Apache Spark.

Each domain package contains DataFrame transformations and a ``jobs`` module that applies them
to a directory of input tables. ``python -m ledgerloom --help`` lists all jobs.
"""

__version__ = "0.1.0"
