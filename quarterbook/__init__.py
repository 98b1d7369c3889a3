"""Quarterly company filings on Spark: ingestion, quality checks, KPIs, analyses and risk scores."""

__version__ = "0.1.0"
