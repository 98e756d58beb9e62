"""Streaming jobs that update warehouse tables as Parquet files arrive in a directory.

A duplicate review may arrive years late and must still be deduplicated. The streams therefore set
no watermark, and store their state in RocksDB, where it can exceed available memory.
"""
