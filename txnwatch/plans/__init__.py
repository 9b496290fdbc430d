"""Predefined queries. Each takes a SparkSession and a source directory and returns a DataFrame.

The `sql` directory has plain SQL equivalents for cross-checking; see `txnwatch.crosscheck`.
"""
