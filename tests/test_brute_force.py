"""Validation, sweep and limited scan against brute-force Python on whole small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import brute
from joblake.operators import sweep as S
from joblake.sources import pages as P
from joblake.sources import tables as TB


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    landed = TB.landed_responses(spark, d)
    runs = TB.crawl_runs(spark, d)
    cats = TB.category_list(spark, d)
    rows = [r.asDict() for r in landed.dropDuplicates(["run_id", "request_id", "attempt"]).collect()]
    return landed, runs, cats, rows


def _search_outcomes(rows):
    out = []
    for (run_id, request_id), r in brute.outcomes(rows).items():
        if r["endpoint"] != "search" or not r["succeeded"]:
            continue
        doc = brute.parse_object(r["body"])
        if doc is None:
            continue
        results = doc.get("results") if isinstance(doc.get("results"), list) else None
        out.append((r, doc, results or []))
    return out


def test_validation_matches_python(tables):
    landed, _, _, rows = tables
    want = {}
    for r, doc, results in _search_outcomes(rows):
        if r["is_probe"]:
            continue
        for i, rec in enumerate(results):
            want[(r["run_id"], r["request_id"], i)] = sorted(brute.posting_errors(rec))
    got = {(x["run_id"], x["request_id"], x["pos"]): sorted(x["errors"]) for x in P.validate_postings(landed).collect()}
    assert got == want


def test_sweep_matches_python(tables):
    landed, runs, cats, rows = tables
    sweep_runs = {r["run_id"] for r in runs.filter(F.col("mode") == "sweep").collect()}
    index = {r["category"]: r["category_index"] for r in cats.collect()}
    listings: dict = {}
    for r, doc, results in _search_outcomes(rows):
        if r["is_probe"] or r["run_id"] not in sweep_runs or r["category"] not in index:
            continue
        total = brute.whole_value(doc.get("total"))
        listings.setdefault((r["run_id"], r["category"]), []).append(
            (r["page"], len(results), total, (r, results)))
    hits = []
    for (run_id, cat), pages in listings.items():
        for r, results in brute.counted_pages(pages, bound=10_000):
            for i, rec in enumerate(results):
                if not brute.posting_errors(rec):
                    hits.append((run_id, rec["uuid"], index[cat], r["page"], i, r["request_id"], cat, rec["title"]))
    first: dict = {}
    for h in sorted(hits, key=lambda h: (h[2], h[3], h[4], h[5])):
        first.setdefault((h[0], h[1]), h)
    want = {(h[0], h[1], h[6], h[2], h[3], h[4], h[7]) for h in first.values()}
    got = {tuple(x) for x in S.sweep_categories(landed, runs, cats).collect()}
    assert got == want


def _probe_totals(rows):
    best: dict = {}
    for r, doc, _ in _search_outcomes(rows):
        if not r["is_probe"]:
            continue
        key = (r["run_id"], r["category"])
        cand = (r["fetched_at"], r["request_id"], brute.whole_value(doc.get("total")))
        if key not in best or cand[:2] > best[key][:2]:
            best[key] = cand
    return {k: v[2] for k, v in best.items()}


def test_trim_pages_match_python(tables):
    landed, runs, _, rows = tables
    run_rows = {r["run_id"]: r for r in runs.collect()}
    listings: dict = {}
    for r, doc, results in _search_outcomes(rows):
        if r["is_probe"]:
            continue
        listings.setdefault((r["run_id"], r["category"]), []).append(
            (r["page"], len(results), brute.whole_value(doc.get("total")), r["request_id"]))
    want = {}
    for (run_id, cat), pages in listings.items():
        run = run_rows.get(run_id)
        bound = None
        if run is not None and run["mode"] == "sweep":
            bound = 10_000
        elif run is not None and run["mode"] == "limited" and run["row_limit"]:
            bound = run["row_limit"]
        kept = set(brute.counted_pages(pages, bound=bound))
        for p, _, _, req in pages:
            want[(run_id, req)] = (cat, p, req in kept)
    got = {(x["run_id"], x["request_id"]): (x["category"], x["page"], x["kept"])
           for x in S.trim_pages(landed, runs).collect()}
    assert got == want


def test_conform_postings_matches_python(tables):
    landed, _, _, rows = tables
    want = set()
    for r, doc, results in _search_outcomes(rows):
        if r["is_probe"]:
            continue
        for i, rec in enumerate(results):
            if brute.posting_errors(rec):
                continue
            score = rec.get("score", 0.0)
            score = float(score[1]) if isinstance(score, tuple) else float(score)
            salary = rec.get("salary") or {}
            meta = rec.get("metadata")
            want.add((r["run_id"], r["request_id"], i, rec["uuid"], rec["title"], round(score, 9),
                      len(rec.get("skills", [])), len(rec.get("categories", [])),
                      brute.whole_value(salary.get("minimum")), brute.whole_value(salary.get("maximum")),
                      None if meta is None else brute.whole_value(meta.get("totalNumberJobApplication"))))
    got = {(x[0], x[1], x[2], x[3], x[4], round(x[5], 9), *x[6:]) for x in P.conform_postings(landed).collect()}
    assert got == want
