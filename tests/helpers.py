"""Builders of small landed-response tables for tests (all content is made up)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from joblake.sources import tables as TB

T0 = dt.datetime(2026, 4, 1, 0, 0, 0)


def posting(uuid: str, title: str = "t", categories=(), **extra) -> dict:
    rec = {"uuid": uuid, "title": title, "categories": [{"category": c, "id": i} for i, c in enumerate(categories)]}
    rec.update(extra)
    return rec


def search_body(results, total, without=None) -> str:
    return json.dumps({"searchRankingId": "r", "results": results, "total": total,
                       "countWithoutFilters": total if without is None else without})


def row(run_id, request_id, *, endpoint="search", category=None, page=0, page_size=100, is_probe=False,
        attempt=1, status=200, seconds=0, body=None):
    return (run_id, request_id, endpoint, category, page, page_size, is_probe, attempt, status,
            T0 + dt.timedelta(seconds=seconds), body)


def landed(spark, rows):
    return spark.createDataFrame(rows, TB.LANDED_RESPONSES)


def runs(spark, rows):
    return spark.createDataFrame(rows, TB.CRAWL_RUNS)


def categories(spark, names):
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], TB.CATEGORY_LIST)


def metadata(updated_at: str) -> dict:
    return {"jobPostId": "J", "isHideHiringEmployerName": False, "isPostedOnBehalf": False,
            "totalNumberJobApplication": 1, "updatedAt": updated_at, "newPostingDate": updated_at,
            "jobDetailsUrl": "u", "isHideSalary": False}


def snapshot(spark, rows):
    """Snapshot rows from dicts; columns that are not given are null."""
    return spark.createDataFrame(rows, TB.POSTING_SNAPSHOTS)


def tables_folder(**tables) -> str:
    """A fresh folder with one Parquet table per keyword."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
