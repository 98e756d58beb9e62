"""Data sources and sinks: schemas, CSV, persisted tables and the metrics store."""
