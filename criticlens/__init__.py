"""Review-integrity analytics on Spark: ingest raw review dumps and rank anomalous reviews."""

__version__ = "0.1.0"
