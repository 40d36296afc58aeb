"""Annual seafood trade statistics on Spark: ingestion, data models, data quality checks and analytics."""

__version__ = "0.1.0"
