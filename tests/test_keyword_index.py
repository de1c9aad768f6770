"""Searches by index find what a scan finds, from fewer rows. Made-up rows beside the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from joblake.operators import keyword_index as KI
from joblake.operators import search as SE
from joblake.operators import snapshots as SN
from joblake.plans import queries as Q
from joblake.sources import tables as TB


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def indexed(request, spark, data_root):
    snaps = TB.posting_snapshots(spark, os.path.join(data_root, request.param))
    path = os.path.join(tempfile.mkdtemp(prefix="index-"), "new")
    KI.write_index(SN.latest_rows(snaps), path, rows_per_block=50)
    return snaps, path


@pytest.mark.parametrize("keywords, by_date", [
    ("senior data", True), ("ATA", False), ("eng a", True), ("pte ltd", False), ("no such words", True), ("a", True), (None, False)])
def test_index_and_scan_agree(spark, indexed, keywords, by_date):
    snaps, path = indexed
    want = SE.search_jobs(snaps, keywords, sort_by_date=by_date).orderBy("rank").collect()
    got = SE.search_rows(KI.candidates(spark, path, keywords), keywords, sort_by_date=by_date).orderBy("rank").collect()
    assert got == want


def test_query_equals_the_search(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    assert sorted(Q.search_jobs_by_index(spark, data).collect()) == sorted(Q.search_jobs(spark, data).collect())


def test_blocks_without_the_terms_are_not_read(spark):
    title = F.concat_ws(" ", F.element_at(F.array(*[F.lit(w) for w in ("Baker", "Nurse", "Welder", "Tutor")]), (F.col("id") % 4 + 1).cast("int")), F.col("id").cast("string"))
    rows = spark.range(4000).select(F.col("id").cast("string").alias("uuid"), title.alias("title"), *[
        F.lit(None).cast(TB.POSTING_SNAPSHOTS[c].dataType).alias(c) for c in ("score", "postedCompany", "skills", "categories", "metadata")])
    path = os.path.join(tempfile.mkdtemp(prefix="index-"), "new")
    KI.write_index(rows, path, rows_per_block=100)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = KI.candidates(spark, path, "welder")
        assert found.count() == 1000
        found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 1500
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
