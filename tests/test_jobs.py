"""Jobs over one small made-up crawl, with every expected row worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from joblake.operators import sweep as S
from joblake.plans import queries as Q
from joblake.session import temporary_work, work_root

from helpers import T0, categories, landed, metadata, posting, row, runs, search_body, snapshot, tables_folder

DAY = dt.date(2026, 4, 1)
DETAIL = {
    "uuid": "a", "title": "detail a", "description": "four", "ssocCode": "111", "numberOfVacancies": 2,
    "skills": [{"uuid": "s", "skill": "frying"}], "metadata": {"jobPostId": "J1", "updatedAt": "2026-03-05"},
    "screeningQuestions": [{"id": 1, "question": "q?", "answerType": "text", "isRequired": True}, {}],
}
CODES = {"data": {"common": {
    "ssocList": [{"ssoc": "111", "ssocTitle": "Cook"}, {"ssoc": 5, "ssocTitle": "number as code"}],
    "countriesList": [{"code": "SG", "description": "Singapore", "codeNumber": "702"}],
}}}


def crawl_rows():
    newest = posting("a", metadata=metadata("2026-03-06"))
    return [
        *[row("s1", f"p{c}", category=c, is_probe=True, page_size=1, body=search_body([], n))
          for c, n in (("A", 150), ("B", 2), ("C", 0), ("D", 150))],
        row("s1", "a0", category="A", body=search_body([newest, posting("b"), {"uuid": "no title"}], 150)),
        *[row("s1", "a1", category="A", page=1, attempt=n, status=500, body="down") for n in (1, 2, 3)],
        row("s1", "b0", category="B", body=search_body([posting("b"), posting("c")], 2)),
        row("s1", "d1", endpoint="detail", seconds=5, body=json.dumps(DETAIL)),
        row("s1", "d2", endpoint="detail", status=404, body="none"),
        row("s1", "d3", endpoint="detail", body='{"uuid": "c'),
        row("s1", "d4", endpoint="detail", body='{"uuid": "z"}'),
        row("s1", "k", endpoint="codes", body=json.dumps(CODES)),
        row("s1", "c0", endpoint="companies", body=json.dumps(
            {"total": 2, "results": [{"uen": "U1", "name": "One", "employeeCount": "12"}, {"name": "no key"}]})),
        row("s1", "c1", endpoint="companies", page=1, seconds=9, body=json.dumps(
            {"total": 2, "results": [{"uen": "U1", "name": "One Pte", "ssicCode": "9"}]})),
    ]


def run_row(run_id, mode="sweep", day=DAY, hours=0, limit=None):
    start = T0 + dt.timedelta(hours=hours)
    return run_id, mode, day, start, start + dt.timedelta(seconds=65), False, limit, 4.0


@pytest.fixture(scope="module")
def crawl(spark):
    employer = {"uen": "U1", "responsiveEmployer": {"isResponsive": True}}
    old = [{"uuid": u, "title": "t", "crawl_date": dt.date(2026, 3, 1), "postedCompany": employer if u == "a" else None}
           for u in ("a", "z")]
    return tables_folder(
        landed_responses=landed(spark, crawl_rows()), crawl_runs=runs(spark, [run_row("s1")]),
        category_list=categories(spark, ["A", "B", "C", "D"]), posting_snapshots=snapshot(spark, old))


def test_first_fault_in_crawl_order(spark):
    """A probe's fault comes before a page's; nothing after a listing's last page counts."""
    good, bad = search_body([posting("a")], 1), '{"results": [], "total": "many", "countWithoutFilters": 1}'
    rows = [
        row("complete", "1", category="A", body=good), row("complete", "2", category="A", page=1, status=500),
        row("probe", "1", category="A", status=None), row("probe", "2", category="B", is_probe=True, body=bad),
        row("page", "1", category="B", status=None), row("page", "2", category="A", body=good),
    ]
    names = ["complete", "probe", "page", "silent"]
    got = S.first_faults(landed(spark, rows), runs(spark, [run_row(n) for n in names]), categories(spark, ["A", "B"]))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        "complete": (True, *[None] * 6), "silent": (True, *[None] * 6),
        "probe": (False, "body", True, "B", 0, "2", None), "page": (False, "request", False, "B", 0, "1", None)}


def test_posting_versions(spark):
    """Changed scores keep a version; a changed title, an absence or a changed salary start one."""
    def day(n, uuid, title="t", score=0.0, salary=None):
        return {"uuid": uuid, "title": title, "score": score, "crawl_date": dt.date(2026, 3, n),
                "salary": salary and {"minimum": salary}}

    days = [day(1, "a"), day(3, "a", score=2.0), day(3, "a", score=2.0), day(4, "a", "new"), day(1, "b"),
            day(4, "b"), day(3, "c"), day(4, "c", salary=5)]
    got = Q.posting_versions(spark, tables_folder(posting_snapshots=snapshot(spark, days))).collect()
    assert sorted((r[0], r[1], r[2].day, r[3].day, *r[4:]) for r in got) == [
        ("a", 1, 1, 3, False, "t", None, None), ("a", 2, 4, 4, True, "new", None, None),
        ("b", 1, 1, 1, False, "t", None, None), ("b", 2, 4, 4, True, "t", None, None),
        ("c", 1, 3, 3, False, "t", None, None), ("c", 2, 4, 4, True, "t", 5, None)]


def test_temporary_work_is_removed(spark, crawl):
    before = set(os.listdir(work_root(spark)))
    with temporary_work(spark):
        assert Q.posting_versions(spark, crawl).count() == 2
        assert set(os.listdir(work_root(spark))) > before
    assert set(os.listdir(work_root(spark))) == before
