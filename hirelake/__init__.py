"""A Spark warehouse of job postings: ingestion, star schema, quality audits and market reports."""

__version__ = "0.1.0"
