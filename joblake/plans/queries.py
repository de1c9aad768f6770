"""Named jobs over a folder of input tables.

Every function here takes a session and the folder holding the input
tables (``landed_responses``, ``crawl_runs``, ``category_list``,
``posting_snapshots``) and returns a DataFrame; nothing is collected.  Jobs
that must write (snapshots, quarantine, current tables, streams) write
under a fresh folder of the session's checkpoint location and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from joblake.operators import detail_table as DT
from joblake.operators import keyword_index as KI
from joblake.operators import model_fit as MF
from joblake.operators import related as RE
from joblake.operators import search as SE
from joblake.operators import snapshots as SN
from joblake.operators import sweep as S
from joblake.operators import vacancies as VA
from joblake.session import new_work_dir, stage
from joblake.sources import landed as L
from joblake.sources import pages as P
from joblake.sources import tables as TB


def _inputs(spark: SparkSession, data_dir: str):
    return (
        TB.landed_responses(spark, data_dir),
        TB.crawl_runs(spark, data_dir),
        TB.category_list(spark, data_dir),
    )


# --- the sweep and its reports ------------------------------------------------


def strict_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sweep run: whether it completes in strict mode, or the fault at which it ends."""
    return S.first_faults(*_inputs(spark, data_dir))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sweep run and category: reported total, new postings kept, skipped."""
    return S.category_report(*_inputs(spark, data_dir))


def _kept_positions(spark: SparkSession, landed: DataFrame, runs: DataFrame, cats: DataFrame) -> DataFrame:
    """Kept sweep rows with their positions, computed once and staged.

    The progress jobs read the kept rows in several branches (per-category
    numbering, per-run offsets, the category report); a table written to
    the session's shared work folder lets them share one computation and
    cuts the lineage back to the landed bodies.
    """
    kept = S.sweep_kept(landed, runs, cats).select(
        "run_id", "uuid", "category", "category_index", "page", "pos", "title", "request_id", "fetched_at"
    )
    return stage(kept, "kept_positions")


def sweep_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category sweep served from the latest snapshot's posting table."""
    snaps = TB.posting_snapshots(spark, data_dir)
    kept = S.sweep_postings(SN.latest_rows(snaps), TB.category_list(spark, data_dir))
    return kept.select("uuid", "category", "category_index", "page", "pos", "sort_key")


def plan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search pages each sweep category needs, from its probed total."""
    return S.plan_pages(S.category_report(*_inputs(spark, data_dir)))


def trim_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed search pages a crawl uses, by the stop rules."""
    landed, runs, _ = _inputs(spark, data_dir)
    return S.trim_pages(landed, runs)


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned sweep pages without a usable response."""
    landed, runs, cats = _inputs(spark, data_dir)
    return S.missing_pages(landed, S.category_report(landed, runs, cats))


def cap_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sweep run and category: reported postings that paging and the cap left unreached."""
    landed, runs, cats = _inputs(spark, data_dir)
    return S.cap_loss_report(S.category_report(landed, runs, cats), S.counted_hits(landed, runs, cats))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sweep run: postings shared by each pair of categories."""
    return S.category_overlap(S.counted_hits(*_inputs(spark, data_dir)))


# --- landed responses ---------------------------------------------------------

def resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per request: first success within three attempts, else the last failure."""
    return L.resolve_attempts(TB.landed_responses(spark, data_dir))


def attempt_failure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, requests and over-limit attempts per run, endpoint and status."""
    return L.attempt_failure_stats(TB.landed_responses(spark, data_dir))


def scan_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per posting of every successful search page, empty pages kept."""
    return P.scan_search_pages(TB.landed_responses(spark, data_dir))


def scan_job_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded detail record per successful detail response, with validity."""
    return P.scan_job_details(TB.landed_responses(spark, data_dir))


def scan_company_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company of every successful company page."""
    return P.scan_company_pages(TB.landed_responses(spark, data_dir))


def validate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed company record checked against the company model."""
    return P.validate_companies(TB.landed_responses(spark, data_dir))


def conform_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid posting records as typed rows with declared defaults."""
    return P.conform_postings(TB.landed_responses(spark, data_dir))


def preserve_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared keys of valid posting records, at any depth."""
    return P.preserve_extra_fields(TB.landed_responses(spark, data_dir))


# --- nested child tables and details ------------------------------------------


def get_job_detail(spark: SparkSession, data_dir: str, uuid: str | None = None, table: str | None = None) -> DataFrame:
    """Detail record of one posting, by default the one with the greatest uuid (a point lookup).

    ``table`` is the folder of a detail table kept by :mod:`joblake.operators.detail_table`;
    without one it is written first, from the landed responses.
    """
    if table is None:
        table = new_work_dir(spark, "details")
        DT.append_details(P.conform_details(TB.landed_responses(spark, data_dir)), table)
    if uuid is None:
        uuid = spark.read.parquet(table).agg(F.max("uuid")).first()[0]
    return DT.find_detail(spark, table, uuid).select(
        "uuid", "title", F.col("numberOfVacancies").alias("number_of_vacancies"),
        F.size("skills").alias("skill_count"), F.size("screeningQuestions").alias("question_count"),
        F.char_length("description").alias("description_chars"))


# --- companies ----------------------------------------------------------------

def company_registry_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per company from every landed company page."""
    return SE.company_registry_current(TB.landed_responses(spark, data_dir))


def search_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of companies whose name contains ``pte``, by uen."""
    registry = SE.company_registry_current(TB.landed_responses(spark, data_dir))
    return SE.search_companies(registry, "pte", page=0, limit=100, order_by="uen", order_direction="asc")


def sort_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry ranked by employee count, largest first."""
    registry = SE.company_registry_current(TB.landed_responses(spark, data_dir))
    return SE.sort_companies(registry, "employee_count", "desc")


def responsive_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry companies some valid posting marks as a responsive employer."""
    landed = TB.landed_responses(spark, data_dir)
    registry = SE.company_registry_current(landed)
    return SE.responsive_companies(registry, TB.posting_snapshots(spark, data_dir), landed)


def company_postings_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry companies with their postings on the latest snapshot date."""
    registry = SE.company_registry_current(TB.landed_responses(spark, data_dir))
    return SE.company_postings_join(registry, TB.posting_snapshots(spark, data_dir))


# --- snapshots ----------------------------------------------------------------

def search_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of latest postings matching ``senior data`` in two categories, newest first."""
    snaps = TB.posting_snapshots(spark, data_dir)
    return SE.search_jobs(
        snaps, "senior data", page=0, limit=100,
        categories=["Data / Operations", "Records / Systems"], sort_by_date=True,
    )


def search_jobs_by_index(spark: SparkSession, data_dir: str, index: str | None = None) -> DataFrame:
    """The search of :func:`search_jobs`, served from a keyword index.

    ``index`` is a folder written by :func:`joblake.operators.keyword_index.write_index`, best once
    per snapshot date; without one it is written first, from the latest date.
    """
    if index is None:
        index = new_work_dir(spark, "keyword-index")
        KI.write_index(SN.latest_rows(TB.posting_snapshots(spark, data_dir)), index)
    return SE.search_rows(
        KI.candidates(spark, index, "senior data"), "senior data", page=0, limit=100,
        categories=["Data / Operations", "Records / Systems"], sort_by_date=True,
    )


def rank_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest posting ranked newest first."""
    return SE.rank_postings(TB.posting_snapshots(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncapped postings per category on the latest date."""
    return SN.category_totals(TB.posting_snapshots(spark, data_dir), TB.category_list(spark, data_dir))


def expand_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest postings, one row per listed category."""
    return SN.expand_categories(TB.posting_snapshots(spark, data_dir), TB.category_list(spark, data_dir))


def snapshot_dedup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per posting and date, copies resolved."""
    return SN.snapshot_dedup_day(TB.posting_snapshots(spark, data_dir))


def snapshot_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: live, added, removed and kept postings."""
    return SN.snapshot_daily_changes(TB.posting_snapshots(spark, data_dir))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting: first and last sighting, dates seen, gaps."""
    return SN.posting_lifetimes(TB.posting_snapshots(spark, data_dir))


def posting_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a posting's title or salary changed."""
    return SN.posting_change_log(TB.posting_snapshots(spark, data_dir))


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact history: the versions of every posting; full records are in the written table."""
    versions = stage(SN.posting_versions(TB.posting_snapshots(spark, data_dir)), "posting_versions")
    return versions.select(
        "uuid", "version", "valid_from", "valid_to", "is_current", "title",
        F.col("salary.minimum").alias("salary_minimum"), F.col("salary.maximum").alias("salary_maximum"),
    )


def merge_current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-postings table built by merging snapshot dates, then re-merging the latest date."""
    snaps = TB.posting_snapshots(spark, data_dir)
    base = new_work_dir(spark, "current_postings")
    first = os.path.join(base, "v1")
    SN.merge_current(None, snaps).write.mode("overwrite").parquet(first)
    again = SN.merge_current(spark.read.parquet(first), SN.latest_rows(snaps))
    second = os.path.join(base, "v2")
    again.write.mode("overwrite").parquet(second)
    return SN.current_view(spark.read.parquet(second))


def category_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per category on every date."""
    return SN.category_daily_counts(TB.posting_snapshots(spark, data_dir))


def top_companies_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten posting companies with most postings per date."""
    return SN.top_companies_by_day(TB.posting_snapshots(spark, data_dir))


def skill_demand_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per normalized skill per date."""
    return SN.skill_demand_by_day(TB.posting_snapshots(spark, data_dir))


def related_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every latest posting, the five others that ask for the most similar skills."""
    return RE.related_postings(TB.posting_snapshots(spark, data_dir))


def approx_distinct_postings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct postings and companies per date."""
    return SN.approx_distinct_postings_by_day(TB.posting_snapshots(spark, data_dir))


def salary_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 minimum salary per category on the latest date."""
    return SN.salary_quantiles_by_category(TB.posting_snapshots(spark, data_dir), TB.category_list(spark, data_dir))


def score_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted overall score from the six component scores, latest date."""
    snaps = TB.posting_snapshots(spark, data_dir)
    training = SN.dedup_day(SN.latest_rows(snaps))
    return MF.score_model_fit(training)


def vacancies_from_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts posted again under new ids, grouped into the vacancies they stand for."""
    return VA.vacancies_from_reposts(TB.posting_snapshots(spark, data_dir))
