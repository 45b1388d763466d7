"""Models trained with Spark ML on the full dataset. Results are reproducible across runs."""
