"""Jobs without reference SQL, checked against brute-force versions on the small tables."""

from __future__ import annotations

import json
import os
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from joblake.operators import search as SE
from joblake.operators import snapshots as SN
from joblake.operators import sweep as S
from joblake.plans import queries as Q
from joblake.sources import tables as TB

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_sort_companies_matches_python_order(spark, folder):
    reg = Q.company_registry_current(spark, folder).toPandas()
    got = Q.sort_companies(spark, folder).toPandas().sort_values("rank")
    reg["_null"] = reg["employee_count"].isna()
    reg["_neg"] = -reg["employee_count"].fillna(0)
    expected = reg.sort_values(["_null", "_neg", "uen"])["uen"].tolist()
    assert got["uen"].tolist() == expected
    assert got["rank"].tolist() == list(range(1, len(expected) + 1))


def test_search_companies_page_and_total(spark, folder):
    reg = Q.company_registry_current(spark, folder).toPandas()
    match = reg[reg["name"].fillna("").str.lower().str.contains("pte", regex=False) & reg["name"].notna()]
    expected = sorted(match["uen"])[:100]
    got = Q.search_companies(spark, folder).toPandas().sort_values("rank")
    assert got["uen"].tolist() == expected
    assert set(got["total"]) <= {len(match)}
    everyone = SE.search_companies(Q.company_registry_current(spark, folder), "", page=0, limit=500)
    assert everyone.count() == min(100, len(reg))


def test_pages_concatenate_to_the_ranking(spark, folder):
    snaps = TB.posting_snapshots(spark, folder)
    ranked = [r["uuid"] for r in SE.rank_postings(snaps).orderBy("rank").collect()]
    pages = []
    for page in range(3):
        rows = SE.search_jobs(snaps, None, page=page, limit=7).orderBy("rank").collect()
        pages.extend(r["uuid"] for r in rows)
        assert [r["rank"] for r in rows] == list(range(page * 7 + 1, page * 7 + 1 + len(rows)))
    assert pages == ranked[:21]


def test_category_overlap_brute_force(spark, folder):
    landed, runs, cats = TB.landed_responses(spark, folder), TB.crawl_runs(spark, folder), TB.category_list(spark, folder)
    hits = S.counted_hits(landed, runs, cats).filter("valid").select("run_id", "uuid", "category", "category_index")
    rows = hits.distinct().collect()
    sets: dict = {}
    for r in rows:
        sets.setdefault((r["run_id"], r["uuid"]), set()).add((r["category_index"], r["category"]))
    expected: dict = {}
    for (run_id, _), cs in sets.items():
        cs = sorted(cs)
        for i in range(len(cs)):
            for j in range(i + 1, len(cs)):
                key = (run_id, cs[i][1], cs[j][1])
                expected[key] = expected.get(key, 0) + 1
    got = {(r[0], r[1], r[2]): r[3] for r in S.category_overlap(S.counted_hits(landed, runs, cats)).collect()}
    assert got == expected


def _nfkc_key(s):
    return " ".join(unicodedata.normalize("NFKC", s).split()).lower()


def test_skill_demand_brute_force(spark, folder):
    snaps = TB.posting_snapshots(spark, folder).select("crawl_date", "uuid", "skills").collect()
    expected: dict = {}
    for r in snaps:
        for s in r["skills"] or []:
            if s["skill"] is None:
                continue
            k = _nfkc_key(s["skill"])
            if k:
                expected.setdefault((r["crawl_date"], k), set()).add(r["uuid"])
    want = {k: len(v) for k, v in expected.items()}
    got = {(r[0], r[1]): r[2] for r in Q.skill_demand_by_day(spark, folder).collect()}
    assert got == want


def test_approx_distinct_within_five_percent(spark, folder):
    snaps = TB.posting_snapshots(spark, folder)
    exact = {r[0]: (r[1], r[2]) for r in snaps.groupBy("crawl_date").agg(
        F.count_distinct("uuid"), F.count_distinct("postedCompany.uen")).collect()}
    for r in Q.approx_distinct_postings_by_day(spark, folder).collect():
        p, c = exact[r["crawl_date"]]
        assert abs(r["postings"] - p) <= 0.05 * p
        assert abs(r["companies"] - c) <= 0.05 * c


def test_salary_quantiles_within_rank_tolerance(spark, folder):
    snaps = TB.posting_snapshots(spark, folder)
    cats = {r[0] for r in TB.category_list(spark, folder).collect()}
    winners = SN.dedup_day(SN.latest_rows(snaps)).filter(F.col("salary.minimum").isNotNull()).collect()
    values: dict = {}
    for r in winners:
        for c in {x["category"] for x in r["categories"]}:
            if c in cats:
                values.setdefault(c, []).append(r["salary"]["minimum"])
    got = {r["category"]: r for r in Q.salary_quantiles_by_category(spark, folder).collect()}
    assert set(got) == set(values)
    for c, vs in values.items():
        vs = sorted(vs)
        n = len(vs)
        assert got[c]["postings"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            lo = vs[max(0, int(np.floor((q - 0.01) * n)) - 1)]
            hi = vs[min(n - 1, int(np.ceil((q + 0.01) * n)))]
            assert lo <= got[c][col] <= hi


def test_score_model_fit_quality(spark, folder):
    snaps = TB.posting_snapshots(spark, folder)
    training = SN.dedup_day(SN.latest_rows(snaps)).toPandas()
    pred = Q.score_model_fit(spark, folder).toPandas().merge(training[["uuid", "score"]], on="uuid")
    comps = ["retriever_score", "recency_score", "title_match_score", "skills_match_score",
             "company_match_score", "job_role_score"]
    X = np.column_stack([np.ones(len(training))] + [training[c].to_numpy() for c in comps])
    y = training["score"].to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    best = np.mean((X @ beta - y) ** 2)
    mse = np.mean((pred["predicted_score"] - pred["score"]) ** 2)
    assert len(pred) == training["uuid"].nunique()
    assert mse <= 1.05 * best + 1e-12 and mse < np.var(y)


def test_collect_postings_from_a_posting_table(spark, folder):
    snaps = SN.latest_rows(TB.posting_snapshots(spark, folder))
    ranked = [r["uuid"] for r in SE.rank_postings(TB.posting_snapshots(spark, folder)).orderBy("rank").collect()]
    top = SE.collect_postings(snaps, None, 15).orderBy("rn").collect()
    assert [r["uuid"] for r in top] == ranked[:15] and [r["rn"] for r in top] == list(range(1, 16))
    cats = ["Data / Operations", "Records / Systems"]
    every = SE.collect_postings(snaps, cats, 0)
    listed = snaps.filter(F.arrays_overlap("categories.category", F.array(*[F.lit(c) for c in cats])))
    assert every.count() == listed.select("uuid").distinct().count()
    with pytest.raises(ValueError):
        SE.collect_postings(snaps, None, -1)


def test_split_good_failed_covers_all_attempts(spark, folder):
    from joblake.sources import landed as L

    landed = TB.landed_responses(spark, folder)
    good, failed = L.split_good_failed(landed)
    assert good.count() + failed.count() == landed.dropDuplicates(["run_id", "request_id", "attempt"]).count()
    assert failed.filter(F.col("error").isNull()).count() == 0
