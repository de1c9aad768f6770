"""Counts over snapshots and attempts against rows worked out by hand. All postings are made up."""

from __future__ import annotations

import datetime as dt

from helpers import categories, landed, row, snapshot

from joblake.operators import snapshots as SN
from joblake.sources import landed as L


def _day(d: int) -> dt.date:
    return dt.date(2026, 3, d)


def _posting(uuid: str, day: int, *names: str) -> dict:
    return {"uuid": uuid, "title": f"{uuid} on {day}", "crawl_date": _day(day),
            "categories": [{"category": n, "id": i} for i, n in enumerate(names)]}


def _snapshots(spark):
    return snapshot(spark, [
        _posting("a", 1, "X"), _posting("b", 1, "X"), _posting("b", 1, "X"), _posting("c", 4, "X", "Y", "X", "unlisted"),
        _posting("a", 4, "Y"), _posting("a", 4, "Y"), _posting("d", 4), _posting("c", 2, "Z"),
    ])


def test_daily_changes(spark):
    got = {tuple(r) for r in SN.snapshot_daily_changes(_snapshots(spark)).collect()}
    # date, live, added, removed, kept
    assert got == {(_day(1), 2, 2, 0, 0), (_day(2), 1, 1, 2, 0), (_day(4), 3, 2, 0, 1)}


def test_categories_of_the_latest_date(spark):
    listed = categories(spark, ["X", "Y", "Z"])
    assert sorted(map(tuple, SN.expand_categories(_snapshots(spark), listed).collect())) == [("a", "Y", 2), ("c", "X", 1), ("c", "Y", 2)]
    assert sorted(map(tuple, SN.category_totals(_snapshots(spark), listed).collect())) == [("X", 1, 1), ("Y", 2, 2), ("Z", 3, 0)]


def test_current_postings(spark):
    rows = {r["uuid"]: (r["first_seen"], r["last_seen"], r["title"]) for r in SN.current_view(SN.merge_current(None, _snapshots(spark))).collect()}
    assert rows == {"a": (_day(1), _day(4), "a on 4"), "b": (_day(1), _day(1), "b on 1"), "c": (_day(2), _day(4), "c on 4"), "d": (_day(4), _day(4), "d on 4")}


def test_attempt_failures(spark):
    rows = [row("r", "1", status=500), row("r", "1", status=500), row("r", "1", attempt=2, status=500), row("r", "1", attempt=4, status=500),
            row("r", "2", status=500), row("r", "2", attempt=2), row("r", "3", status=None), row("r", "4", endpoint="detail", status=404)]
    # run, endpoint, status, attempts, requests, attempts past the third
    assert {tuple(r) for r in L.attempt_failure_stats(landed(spark, rows)).collect()} == {
        ("r", "search", 500, 4, 2, 1), ("r", "search", 200, 1, 1, 0), ("r", "search", None, 1, 1, 0), ("r", "detail", 404, 1, 1, 0)}
