"""Structured Streaming jobs that incrementally update tables as files arrive.

Arbitrarily late data is accepted, so no watermark could evict rows from Spark's state store, and a
hot key would skew one of its partitions. These jobs keep their state in sharded Parquet instead.
A batch reads only the pages near its own keys and writes only the rows that it changes.
Results are independent of batch boundaries, arrival order and restarts.

The default sharding suits live batches. Use wider shards for backfills, whose batches span months.
"""
