"""Batch jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame."""
