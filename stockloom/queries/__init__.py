"""Predefined queries that each take a SparkSession and a data directory and return a DataFrame.

No existing warehouse is required. Most derive silver and gold on the fly, so Spark can prune unused
columns. Queries that need a persisted table build it in a temporary warehouse.
"""
