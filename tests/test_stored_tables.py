"""Stored tables that spare later jobs the history: first sightings and detail records. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import uuid

from joblake.operators import detail_table as DT


def _rows_read(spark, make) -> int:
    """Rows that the scan of the frame returned by ``make`` reads."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = make()
        df.collect()
        return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_lookup_skips_files_without_the_posting(spark):
    path = tempfile.mkdtemp(prefix="details-")
    at = dt.datetime(2026, 4, 1)
    for crawl in range(4):  # every file spans nearly all ids, so that only its Bloom filter can tell
        rows = [(f"{i:05d}", f"q{crawl}", at + dt.timedelta(days=crawl % 3), f"t{crawl}") for i in range(crawl, 4000, 4)] + [("02000", f"q{crawl}", at, f"t{crawl}")]
        DT.append_details(spark.createDataFrame(rows, "uuid string, request_id string, fetched_at timestamp, title string").coalesce(1), path)
    one = DT.find_detail(spark, path, "01001")
    assert [(r["uuid"], r["title"]) for r in one.collect()] == [("01001", "t1")]
    assert _rows_read(spark, lambda: DT.find_detail(spark, path, "01001")) <= 1001
    assert spark.read.parquet(path).count() == 4004
    assert [r["title"] for r in DT.find_detail(spark, path, "02000").collect()] == ["t3"]
    assert DT.find_detail(spark, path, "00000x").count() == DT.find_detail(spark, path, None).count() == 0
