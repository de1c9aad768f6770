"""Deep pages are cut from a range that a histogram finds. All rows are made up."""

from __future__ import annotations

import os
import random

import pytest

from joblake.operators import ranking as R
from joblake.operators import search as SE
from joblake.sources import tables as TB

KEYS = [("day", True), ("score", False), ("id", False)]


def _in_order(rows):
    last = float("inf")
    return sorted(rows, key=lambda r: (r[0] is None, [-ord(c) for c in r[0] or ""], last if r[1] is None else r[1], r[2]))


@pytest.mark.parametrize("seed", [1, 2])
def test_deep_pages_equal_slices_of_the_sorted_rows(spark, seed):
    rng = random.Random(seed)
    days = ["2026-02-01", "2026-02-01", "2026-02-01", "2026-02-02", "2026-02-03", None]
    rows = [(rng.choice(days), rng.choice([None, 0.5, -1.0, rng.random()]), f"é{i:05d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "day string, score double, id string")
    want = _in_order(rows)
    for page in (0, 17, 311, 499, 500):
        got = R.page_of(df, KEYS, page, 10, sort_at_most=60).orderBy("rank").collect()
        assert [tuple(r)[:3] for r in got] == want[page * 10:page * 10 + 10]
        assert [r["rank"] for r in got] == list(range(page * 10 + 1, page * 10 + 1 + len(got)))


def test_a_deep_page_sorts_one_range(spark):
    df = spark.range(40_000).selectExpr("id % 7 as day", "cast(id as string) as id")
    found, before = R.range_of(df, [("day", True), ("id", False)], 30_000, 30_010, 500)
    assert found.count() <= 500 and before <= 30_000 < 30_010 <= before + found.count()


def test_equal_rows_and_empty_tables_end(spark):
    same = spark.range(900).selectExpr("1 as id")
    assert R.page_of(same, [("id", False)], 80, 10, sort_at_most=20).count() == 10
    assert R.page_of(same.limit(0), [("id", False)], 80, 10, sort_at_most=20).count() == 0


def test_deep_search_pages_continue_the_ranking(spark, data_root, monkeypatch):
    snaps = TB.posting_snapshots(spark, os.path.join(data_root, "sf0.01"))
    ranked = [r["uuid"] for r in SE.rank_postings(snaps).orderBy("rank").collect()]
    monkeypatch.setattr(R.page_of, "__defaults__", (*R.page_of.__defaults__[:-1], 20))
    got = SE.search_jobs(snaps, None, page=9, limit=7).orderBy("rank").collect()
    assert [r["uuid"] for r in got] == ranked[63:70] and {r["total"] for r in got} == {len(ranked)}
