"""Declared schemas and readers of the input tables.

A crawl lands four tables: the raw API responses (``landed_responses``),
the runs that fetched them (``crawl_runs``), the fixed category list
(``category_list``) and the daily posting snapshots earlier crawls wrote
(``posting_snapshots``).  Each reader takes the folder holding the tables
and reads ``<folder>/<name>.parquet`` with the declared schema, so no
schema is inferred and the scan prunes columns to what a query uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from joblake.functions import models as M

LANDED_RESPONSES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("is_probe", T.BooleanType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CRAWL_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("crawl_date", T.DateType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("interrupted", T.BooleanType()),
    T.StructField("row_limit", T.LongType()),
    T.StructField("rate_limit", T.DoubleType()),
])

# Crawls with a category filter, and their responses (as LANDED_RESPONSES).
FILTERED_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("row_limit", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("interrupted", T.BooleanType()),
])

CATEGORY_LIST = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("category_index", T.IntegerType()),
])

# Snapshot rows: the posting record typed as declared, plus the two dates.
_POSTING_TYPE: T.StructType = M.spark_type(M.POSTING)
POSTING_SNAPSHOTS = T.StructType(
    list(_POSTING_TYPE.fields)
    + [T.StructField("crawl_date", T.DateType()), T.StructField("delete_date", T.DateType())]
)

SCHEMAS = {
    "landed_responses": LANDED_RESPONSES,
    "crawl_runs": CRAWL_RUNS,
    "category_list": CATEGORY_LIST,
    "posting_snapshots": POSTING_SNAPSHOTS,
    "filtered_responses": LANDED_RESPONSES,
    "filtered_runs": FILTERED_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_responses")


def crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_runs")


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_list")


def posting_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posting_snapshots")


def filtered_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filtered_responses")


def filtered_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filtered_runs")
