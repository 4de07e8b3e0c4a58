"""Bank transaction analytics on Spark: ingestion, fraud detection, insight tables and models."""

__version__ = "0.1.0"
