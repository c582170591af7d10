"""Tillhouse: an order-data warehouse on Apache Spark.

It ingests a shop's CSV exports, builds a star schema, runs data quality checks and produces sales reports.
Each domain package has a ``jobs`` module whose functions take a SparkSession and a directory of input tables.
"""

__version__ = "0.1.0"
