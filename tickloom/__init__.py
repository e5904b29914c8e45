"""Market-data analytics on Spark: ingestion, facts, forecasts, history, data quality and reports."""

__version__ = "0.1.0"
