"""Streaming queries that incrementally update stored tables as raw files arrive.

Duplicates and late data can arrive over a year late, so no watermark could evict state without
changing the results. Deduplication state is therefore kept on disk in Spark's RocksDB state store,
and a micro-batch's cost depends on its own lookups and writes, not on the length of the history.
Each micro-batch writes to its own folders, which are safely overwritten on restart.
"""
