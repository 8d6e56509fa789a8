"""A Spark warehouse for long-distance race results: ingest, clean, model, report and audit."""

__version__ = "0.2.0"
