"""Search, sort and page postings and companies, as the board's search does.

Filters are column predicates; a posting (one ``uuid``) matches when any of
its copies on the date matches.  A page is cut with a top-k
(:func:`joblake.operators.ranking.page_of`); totals are scalar subqueries
over the same matches, so no full sort or single-task window is needed for
a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblake.operators import ranking as R
from joblake.operators import snapshots as SN
from joblake.sources import pages as P
from joblake.functions import validation as V

MAX_PAGE_SIZE = 100


def keyword_match(keywords: str | None) -> Column:
    """Every white-space separated term occurs in the title, a skill or the company name.

    Matching ignores case.  ``None`` or blank keywords match everything.
    """
    terms = (keywords or "").lower().split()
    if not terms:
        return F.lit(True)
    title = F.coalesce(F.lower("title"), F.lit(""))
    company = F.coalesce(F.lower("postedCompany.name"), F.lit(""))
    skills = F.coalesce(F.col("skills.skill"), F.array().cast("array<string>"))
    cond = F.lit(True)
    for t in terms:
        term = F.lit(t)
        in_skill = F.exists(skills, lambda s: F.coalesce(F.lower(s).contains(term), F.lit(False)))
        cond = cond & (title.contains(term) | company.contains(term) | in_skill)
    return cond


def category_match(categories: list[str] | None) -> Column:
    """Some listed category equals one of ``categories`` exactly; empty means no filter."""
    if not categories:
        return F.lit(True)
    names = F.array(*[F.lit(c) for c in categories])
    return F.coalesce(F.arrays_overlap(F.col("categories.category"), names), F.lit(False))


def search_matches(rows: DataFrame, keywords: str | None, categories: list[str] | None) -> DataFrame:
    """Per uuid: matched under keywords alone, under both filters, and its sort date."""
    kw = keyword_match(keywords)
    both = kw & category_match(categories)
    date = F.col("metadata.newPostingDate")
    return rows.groupBy("uuid").agg(
        F.bool_or(kw).alias("match_keywords"),
        F.bool_or(both).alias("match_both"),
        F.max(F.when(both, date)).alias("new_posting_date"),
    )


def search_jobs(snapshots: DataFrame, keywords: str | None = None, *, page: int = 0, limit: int = 100,
                categories: list[str] | None = None, sort_by_date: bool = True) -> DataFrame:
    """One page of the latest date's matching postings with both match totals.

    Sorted newest first (``sort_by_date``) or by highest stored score, nulls
    last, then by uuid.
    """
    return search_rows(SN.latest_rows(snapshots), keywords, page=page, limit=limit, categories=categories, sort_by_date=sort_by_date)


def search_rows(rows: DataFrame, keywords: str | None = None, *, page: int = 0, limit: int = 100,
                categories: list[str] | None = None, sort_by_date: bool = True) -> DataFrame:
    """:func:`search_jobs` over the rows of one date, or those of them that an index finds."""
    matches = search_matches(rows, keywords, categories)
    if not sort_by_date:
        best = rows.groupBy("uuid").agg(F.max("score").alias("_score"))
        matches = matches.join(best, "uuid")
        keys = [("_score", True), ("uuid", False)]
    else:
        keys = [("new_posting_date", True), ("uuid", False)]
    hits = matches.filter("match_both")
    total = matches.select(F.count_if("match_both")).scalar()
    without = matches.select(F.count_if("match_keywords")).scalar()
    paged = R.page_of(hits, keys, page, limit, MAX_PAGE_SIZE)
    return paged.select(
        "rank", "uuid", "new_posting_date",
        total.cast("bigint").alias("total"), without.cast("bigint").alias("count_without_filters"),
    )


def collect_postings(postings: DataFrame, categories: list[str] | None = None, limit: int | None = None) -> DataFrame:
    """Postings of a posting table matching ``categories``, newest first, with 1-based ``rn``.

    The posting-table form of a filtered crawl: ``None`` or an empty list
    means no category filter; ``limit`` ``None`` or 0 means all postings,
    otherwise the first ``limit`` (a top-k, no full sort).  A negative
    limit is an error.
    """
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    keyed = postings.filter(category_match(categories)).groupBy("uuid").agg(
        F.max("metadata.newPostingDate").alias("sort_key")
    )
    order = [F.col("sort_key").desc_nulls_last(), F.col("uuid").asc()]
    if limit:
        top = keyed.orderBy(*order).limit(limit)
        return top.withColumn("rn", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return R.global_rank(keyed, order, "rn")


def rank_postings(snapshots: DataFrame) -> DataFrame:
    """Every posting of the latest date ranked newest first (nulls last), then by uuid."""
    rows = SN.latest_rows(snapshots)
    keyed = rows.groupBy("uuid").agg(F.max("metadata.newPostingDate").alias("sort_key"))
    ranked = R.global_rank(keyed, [F.col("sort_key").desc_nulls_last(), F.col("uuid").asc()])
    return ranked.select("uuid", "rank", "sort_key")


# ---------------------------------------------------------------------------
# Companies
# ---------------------------------------------------------------------------

def company_registry_current(landed: DataFrame) -> DataFrame:
    """One current record per ``uen`` from every landed company page.

    The copy from the latest fetch wins, then the greatest request id, then
    the lowest position on the page.
    """
    item = F.col("item")
    c = P.company_records(landed).filter(V.string_value(V.child(item, "uen")).isNotNull())
    rec = c.select(
        "fetched_at", "request_id", "pos",
        V.string_value(V.child(item, "uen")).alias("uen"),
        V.string_value(V.child(item, "name")).alias("name"),
        V.string_value(V.child(item, "ssicCode")).alias("ssic_code"),
        V.string_value(V.child(item, "ssicCode2020")).alias("ssic_code_2020"),
        V.whole_number(V.child(item, "employeeCount")).alias("employee_count"),
        V.string_value(V.child(item, "lastSyncDate")).alias("last_sync_date"),
    )
    w = Window.partitionBy("uen").orderBy(F.col("fetched_at").desc(), F.col("request_id").desc(), F.col("pos").asc())
    return rec.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(
        "uen", "name", "ssic_code", "ssic_code_2020", "employee_count", "last_sync_date"
    )


def name_match(text: str | None) -> Column:
    """Lower-cased name contains the lower-cased text; empty text matches all, null names too."""
    if not text:
        return F.lit(True)
    return F.coalesce(F.lower("name").contains(text.lower()), F.lit(False))


def company_order(order_by: str = "uen", direction: str = "asc") -> list[R.Key]:
    if direction not in ("asc", "desc"):
        raise ValueError("direction must be 'asc' or 'desc'")
    return [(order_by, direction == "desc"), ("uen", False)]


def responsive_uens(snapshots: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Distinct posting-company uens that some posting marks as a responsive employer."""
    flag = F.col("postedCompany.responsiveEmployer.isResponsive")
    snap = snapshots.filter(F.coalesce(flag, F.lit(False))).select(F.col("postedCompany.uen").alias("uen"))
    if landed is not None:
        item = F.col("item")
        pc = V.child(item, "postedCompany")
        rec = P.posting_records(landed).filter(F.col("valid")).select(
            V.string_value(V.child(pc, "uen")).alias("uen"),
            F.try_variant_get(V.child(V.child(pc, "responsiveEmployer"), "isResponsive"), "$", "boolean")
            .alias("resp"),
        ).filter(F.coalesce(F.col("resp"), F.lit(False))).select("uen")
        snap = snap.unionByName(rec)
    return snap.filter(F.col("uen").isNotNull()).distinct()


def responsive_companies(registry: DataFrame, snapshots: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    return registry.join(responsive_uens(snapshots, landed), "uen", "left_semi").select("uen", "name")


def search_companies(registry: DataFrame, name: str = "", *, page: int = 0, limit: int = 100,
                     order_by: str = "uen", order_direction: str = "asc",
                     responsive: DataFrame | None = None) -> DataFrame:
    """One page of registry companies whose name contains ``name``, with the match total.

    ``responsive``: when given (the responsive companies), only those match.
    """
    matches = registry.filter(name_match(name))
    if responsive is not None:
        matches = matches.join(responsive.select("uen"), "uen", "left_semi")
    total = matches.select(F.count("*")).scalar()
    paged = R.page_of(matches, company_order(order_by, order_direction), page, limit, MAX_PAGE_SIZE)
    return paged.select("rank", "uen", "name", total.cast("bigint").alias("total"))


def sort_companies(registry: DataFrame, order_by: str = "employee_count", direction: str = "desc") -> DataFrame:
    """Every registry company with its 1-based rank in the chosen order."""
    ranked = R.global_rank(registry, R.ordered(company_order(order_by, direction)))
    return ranked.select("uen", "rank", order_by) if order_by != "uen" else ranked.select("uen", "rank")


def company_postings_join(registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Registry companies with distinct postings (posted and hiring) on the latest date."""
    rows = SN.latest_rows(snapshots)
    posted = rows.select(F.col("postedCompany.uen").alias("uen"), "uuid").groupBy("uen").agg(
        F.count_distinct("uuid").alias("postings")
    )
    hiring = rows.select(F.col("hiringCompany.uen").alias("uen"), "uuid").groupBy("uen").agg(
        F.count_distinct("uuid").alias("hiring")
    )
    out = registry.join(posted, "uen", "left").join(hiring, "uen", "left")
    return out.select(
        "uen", "name",
        F.coalesce(F.col("postings"), F.lit(0)).cast("bigint").alias("postings"),
        F.coalesce(F.col("hiring"), F.lit(0)).cast("bigint").alias("hiring"),
    )
