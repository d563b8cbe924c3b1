"""Structured Streaming jobs that incrementally update tables as files arrive.

Duplicates and late rows can arrive at any time and results must still be exact, so no watermark
could ever evict rows from a state store. The jobs keep their state in Parquet instead, mostly
partitioned by day. A micro-batch scans only the partitions that its rows belong to, shuffles
only the stored rows with matching keys, and writes only the changes.
"""
