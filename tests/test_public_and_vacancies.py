"""Published snapshots and vacancies from reposts, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from helpers import metadata, snapshot
from pyspark.sql import functions as F

from joblake.operators import snapshots as SN
from joblake.operators import vacancies as VA
from joblake.operators.components import smallest_reachable


def _employer(uen):
    return {"uen": uen, "name": f"name of {uen}"}


def test_hidden_values_are_null_on_every_date(spark):
    def on(day, uuid, salary=None, employer=None):
        flags = metadata("2026-02-01") | {"isHideSalary": salary, "isHideHiringEmployerName": employer}
        return {"uuid": uuid, "title": "t", "crawl_date": dt.date(2026, 2, day), "metadata": flags,
                "hiringCompany": _employer("H"), "postedCompany": _employer("P"), "salary": {"minimum": 1, "maximum": 2}}

    rows = snapshot(spark, [on(1, "a"), on(2, "a", salary=True), on(2, "a", False, False), on(1, "b", employer=True),
                            on(3, "b", salary=False), on(1, "c"), on(1, "c"), on(2, "d", True, True)])
    public = SN.public_snapshots(rows)
    got = sorted((r["uuid"], r["crawl_date"].day, r["salary"] is None, r["hiringCompany"] is None, r["postedCompany"]["uen"]) for r in public.collect())
    assert got == [("a", 1, True, False, "P"), ("a", 2, True, False, "P"), ("a", 2, True, False, "P"), ("b", 1, False, True, "P"),
                   ("b", 3, False, True, "P"), ("c", 1, False, False, "P"), ("c", 1, False, False, "P"), ("d", 2, True, True, "P")]
    assert public.schema == rows.schema
    assert sorted(SN.public_snapshots(public).collect(), key=repr) == sorted(public.collect(), key=repr)


def test_few_partners_are_joined_as_in_a_left_join(spark):
    rows = spark.range(20_000).selectExpr("CAST(id % 9000 AS string) AS uuid", "id", "repeat(uuid(), 20) AS record").localCheckpoint()
    few = spark.range(0, 9000, 900).selectExpr("CAST(id AS string) AS uuid", "id AS found").localCheckpoint()
    joined = SN.join_few(rows.union(rows.limit(1).selectExpr("NULL", "-1", "record")), few, ["uuid"])
    got = {(r["id"], r["uuid"], r["found"]) for r in joined.collect()}
    assert joined.count() == 20_001
    assert got == {(i, str(i % 9000), i % 9000 if i % 900 == 0 else None) for i in range(20_000)} | {(-1, None, None)}


def test_only_records_of_hiding_postings_move(spark):
    flags = metadata("2026-02-01")
    rows = snapshot(spark, [{"uuid": str(i), "crawl_date": dt.date(2026, 2, 1), "metadata": flags | {"isHideSalary": i % 10 == 0}} for i in range(400)])
    rows = rows.repartition(4).withColumn("title", F.spark_partition_id().cast("string")).localCheckpoint()
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    try:
        for limit in limits:
            spark.conf.set(limit, -1)  # as if the postings were too many for a broadcast
        shown = SN.public_snapshots(rows).filter("NOT metadata.isHideSalary").groupBy(F.spark_partition_id()).agg(F.count_distinct("title")).collect()
    finally:
        for limit in limits:
            spark.conf.unset(limit)
    assert [origins for _, origins in shown] == [1] * 4


def test_vacancies_equal_a_plain_search(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        uuid = f"u{rng.randrange(150):03d}"
        title = rng.choice([None, "", "  ", *[f"Job {n}" for n in range(70)]])
        if title and rng.random() < 0.5:
            title = rng.choice([title.upper(), f"  {title.replace(' ', '   ')} ", title.replace("J", "Ｊ")])
        rows.append({"uuid": uuid, "title": title, "crawl_date": dt.date(2026, 2, rng.randint(1, 28)),
                     "hiringCompany": rng.choice([None, _employer(None), _employer(""), _employer("A")]),
                     "postedCompany": rng.choice([None, _employer(""), _employer("A"), _employer("B")])})
    group = {r["uuid"]: r["uuid"] for r in rows}

    def key(r):
        uens = [(r[c] or {}).get("uen") for c in ("hiringCompany", "postedCompany")]
        title = " ".join((r["title"] or "").replace("Ｊ", "J").split()).lower()
        return next((u for u in uens if u), None), title

    changed = True
    while changed:
        changed = False
        smallest: dict = {}
        for r in rows:
            smallest[key(r)] = min(smallest.get(key(r), "z"), group[r["uuid"]])
        for r in rows:
            if all(key(r)) and smallest[key(r)] < group[r["uuid"]]:
                group[r["uuid"]], changed = smallest[key(r)], True
    want = set()
    for uuid, name in group.items():
        dates = [r["crawl_date"] for r in rows if group[r["uuid"]] == name]
        want.add((uuid, name, sum(g == name for g in group.values()), min(dates), max(dates)))
    got = [tuple(r) for r in VA.vacancies_from_reposts(snapshot(spark, rows + rows[:50])).collect()]
    assert len(got) == len(want) and set(got) == want
    assert max(n for _, _, n, *_ in want) > 5
    assert VA.vacancies_from_reposts(snapshot(spark, rows[:1]).limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (2, 3)]
    found = {r["node"]: r["label"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)} | {2: 2, 3: 2}
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0
