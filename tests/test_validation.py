"""Record validation, typing with defaults, and undeclared keys (all records are made up for the tests)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from joblake.functions import models as M
from joblake.functions import validation as V


def _check(spark, records):
    df = spark.createDataFrame([(json.dumps(r) if not isinstance(r, str) else r,) for r in records], "body string")
    df = df.select(F.parse_json("body").alias("item"))
    return df.select(
        V.errors_of("item", M.POSTING).alias("errors"),
        V.conform_of("item", M.POSTING).alias("rec"),
        V.extras_map("item", M.POSTING).alias("extra"),
    ).collect()


BASE = {"uuid": "a", "title": "t"}


@pytest.mark.parametrize("change, valid", [
    ({}, True),
    ({"title": None}, False),
    ({"title": 5}, False),
    ({"score": None}, False),
    ({"skills": None}, False),
    ({"salary": None}, True),
    ({"salary": {}}, True),
    ({"salary": {"minimum": "12"}}, True),
    ({"salary": {"minimum": 12.0}}, True),
    ({"salary": {"minimum": 12.5}}, False),
    ({"salary": {"minimum": "x"}}, False),
    ({"metadata": {"jobPostId": "p"}}, False),
    ({"skills": [{"skill": "s"}]}, False),
    ({"salary": {"bonus": 1}}, True),
    ({"uuid": 7}, False),
    ({"categories": [{"category": "c", "id": "3"}]}, True),
    ({"categories": [{"category": "c"}]}, False),
    ({"address": {"districts": [{"id": 1, "sectors": None}]}}, False),
    ({"address": {"districts": [{"id": 1}]}}, True),
])
def test_posting_rules(spark, change, valid):
    rec = dict(BASE)
    rec.update(change)
    (row,) = _check(spark, [rec])
    assert (len(row["errors"]) == 0) == valid, row["errors"]


def test_absent_title_is_rejected(spark):
    (row,) = _check(spark, [{"uuid": "a"}])
    assert row["errors"] == ["title"]


def test_error_paths_name_the_failing_field(spark):
    rec = dict(BASE, skills=[{"uuid": "s1", "skill": "x"}, {"skill": "y"}], salary={"minimum": 1.5})
    (row,) = _check(spark, [rec])
    assert sorted(row["errors"]) == ["salary.minimum", "skills[1].uuid"]


def test_not_an_object_is_rejected(spark):
    (row,) = _check(spark, ["[1, 2]"])
    assert row["errors"] == ["$"]


def test_defaults_and_whole_numbers(spark):
    (row,) = _check(spark, [dict(BASE, salary={"minimum": "12", "maximum": 4500.0})])
    rec = row["rec"]
    assert rec["score"] == 0.0 and rec["job_role_score"] == 0.0
    assert rec["skills"] == [] and rec["categories"] == [] and rec["schemes"] == []
    assert rec["metadata"] is None and rec["address"] is None
    assert rec["salary"]["minimum"] == 12 and rec["salary"]["maximum"] == 4500


def test_explicit_values_are_kept(spark):
    (row,) = _check(spark, [dict(BASE, score=0.5, shiftPattern=None)])
    assert row["rec"]["score"] == 0.5 and row["rec"]["shiftPattern"] is None


def test_undeclared_keys_at_any_depth(spark):
    rec = dict(BASE, jobRoleIds=[1, 2], salary={"minimum": 1, "bonus": {"x": 1}},
               skills=[{"uuid": "u", "skill": "s"}, {"uuid": "v", "skill": "t", "level": 3}])
    (row,) = _check(spark, [rec])
    extra = {k: json.loads(v) for k, v in row["extra"].items()}
    assert extra == {"jobRoleIds": [1, 2], "salary.bonus": {"x": 1}, "skills[1].level": 3}


def test_conform_is_idempotent(spark):
    rec = dict(BASE, salary={"minimum": "12"}, score=0.25)
    (first,) = _check(spark, [rec])
    again = first["rec"].asDict(recursive=True)
    (second,) = _check(spark, [again])
    assert second["errors"] == []
    assert second["rec"].asDict(recursive=True) == again


def test_detail_and_company_models(spark):
    df = spark.createDataFrame([
        (json.dumps({"uuid": "a", "title": "t", "metadata": {"jobPostId": "p"}}),),
        (json.dumps({"uuid": "a", "title": "t", "metadata": {}}),),
    ], "body string").select(F.parse_json("body").alias("doc"))
    errs = [r[0] for r in df.select(V.errors_of("doc", M.DETAIL)).collect()]
    assert errs == [[], ["metadata.jobPostId"]]
    c = spark.createDataFrame([(json.dumps({"uen": "001"}),), (json.dumps({"name": "x"}),),
                               (json.dumps({"uen": "002", "employeeCount": "x"}),)], "body string")
    c = c.select(F.parse_json("body").alias("item"))
    errs = [r[0] for r in c.select(V.errors_of("item", M.COMPANY)).collect()]
    assert errs == [[], ["uen"], ["employeeCount"]]


def test_typed_details_and_companies(spark, data_root):
    import os

    from joblake.sources import pages as P
    from joblake.sources import tables as TB

    landed = TB.landed_responses(spark, os.path.join(data_root, "sf0.01"))
    details = P.conform_details(landed)
    assert details.count() == P.validate_job_details(landed).filter("valid").count()
    row = details.first()
    assert isinstance(row["metadata"]["editCount"], int) and isinstance(row["skills"], list)
    companies = P.conform_companies(landed)
    assert companies.count() == P.validate_companies(landed).filter("valid").count()
    # The undeclared "_links" object is kept whole under its own path.
    assert companies.filter(companies["_extra"].getItem("_links").isNull()).count() == 0
