"""joblake: job-board crawl data on Spark.

Landed API responses become validated, typed posting, detail and company
tables; category sweeps are paged, capped and deduplicated; runs are
summarized; daily snapshots are written as date-partitioned Parquet and
analysed, in batch or incrementally with Structured Streaming.
"""
