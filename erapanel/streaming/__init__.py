"""Structured Streaming pipelines over directories of incoming Parquet files.

`flows` builds the queries, and `jobs` runs each against a data directory. Late data is never
dropped, so there are no watermarks: deduplication state is kept in RocksDB or in stored tables,
never on the executor heap.
"""
