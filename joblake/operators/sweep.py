"""The category sweep: trimmed pages, capped and deduplicated postings, reports.

A sweep asks the board for every category in turn, page by page, and keeps
the first copy of each posting.  Rebuilt on landed responses:

1. :func:`listing_outcomes` hash-partitions the landed search rows once by
   ``(run_id, category)``; outcome resolution per request and the ordered
   stop-rule window over the listing's pages both run on that partitioning,
   so page bodies move through one shuffle.
2. :func:`counted_hits` explodes the counted pages into validated hits.
3. :func:`dedup_first_seen` keeps the first hit of every ``(run_id, uuid)``
   in arrival order ``(category_index, page, pos)``.  A posting appears in
   a handful of categories at most, so no group is large even when one
   category holds a large share of all memberships.

The 10,000-row cap per category is the page stop rule
``(page + 1) * page_size >= cap``, applied before dedup exactly as the
crawler applies it: copies already seen still use up a category's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblake.sources import landed as L
from joblake.sources import pages as P

PAGE_SIZE = 100
CAP = 10_000
SWEEP_COLUMNS = ["run_id", "uuid", "category", "category_index", "page", "pos", "title"]


def with_category_grid(runs: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per run and listed category; the list itself is one small array."""
    listed = categories.select(F.collect_list(F.struct("category", "category_index"))).scalar()
    return runs.withColumn("_listed", listed).select(*runs.columns, F.inline("_listed"))


def stop_rule(page: Column, n_results: Column, total: Column, bound: Column, page_size: int = PAGE_SIZE) -> Column:
    """A page ends its listing when it is empty or reaches its total or the bound."""
    reach = (page + 1) * page_size
    return (
        (n_results == 0)
        | F.coalesce(reach >= total, F.lit(False))
        | F.coalesce(reach >= bound, F.lit(False))
    )


def page_flags(pages: DataFrame, bound: Column, page_size: int = PAGE_SIZE) -> DataFrame:
    """Adds ``kept``: the page comes no later than the first stopping page of its listing.

    A listing is one run and category (null category is its own listing).
    Pages are walked in page order; a short page alone does not stop.
    """
    stop = stop_rule(F.col("page"), F.col("n_results"), F.col("page_total"), bound, page_size)
    earlier = (
        Window.partitionBy("run_id", "category")
        .orderBy("page")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return pages.withColumn("_stop", stop).withColumn(
        "kept", ~F.coalesce(F.bool_or("_stop").over(earlier), F.lit(False))
    ).drop("_stop")


def trim_pages(landed: DataFrame, runs: DataFrame, cap: int = CAP, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every successful non-probe search page with ``kept`` by the stop rules.

    The bound is the cap for sweep runs and the row limit for limited runs
    with a non-zero limit; other runs have no bound.
    """
    pages = P.search_pages(landed, ~F.col("is_probe")).select(
        "run_id", "request_id", "category", "page", "n_results", "page_total"
    )
    r = runs.select("run_id", "mode", "row_limit")
    bound = (
        F.when(F.col("mode") == "sweep", F.lit(cap))
        .when((F.col("mode") == "limited") & (F.col("row_limit") != 0), F.col("row_limit"))
    )
    flagged = page_flags(pages.join(r, "run_id", "left"), bound, page_size)
    return flagged.select("run_id", "request_id", "category", "page", "kept")


def listing_outcomes(search: DataFrame, runs: DataFrame, categories: DataFrame) -> DataFrame:
    """One outcome per request for listed categories of sweep runs, hash-partitioned by listing.

    The landed rows move once, by ``(run_id, category)``.  Outcome resolution
    (a window per request within the listing) and windows over the listing's
    pages all run on that partitioning.  A listing holds at most about
    ``cap / page_size`` pages, so no task receives an unbounded group even
    when one category dominates.
    """
    listed = (
        search.join(runs.filter(F.col("mode") == "sweep").select("run_id"), "run_id", "left_semi")
        .join(categories.select("category", "category_index"), "category")
        .repartition("run_id", "category")
    )
    return L.outcomes(listed, clustered_by=("category",))


def _past_stop(usable: Column, cap: int, page_size: int) -> Column:
    """The page comes after a ``usable`` page that ended its listing."""
    stop = F.when(usable, stop_rule(F.col("page"), F.col("n_results"), F.col("page_total"), F.lit(cap), page_size))
    earlier = (
        Window.partitionBy("run_id", "category").orderBy("page")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.bool_or(stop).over(earlier), F.lit(False))


def sweep_pages(landed: DataFrame, runs: DataFrame, categories: DataFrame,
                cap: int = CAP, page_size: int = PAGE_SIZE) -> DataFrame:
    """Successful pages of sweep runs' listed categories that the sweep counts."""
    search = landed.filter((F.col("endpoint") == "search") & ~F.col("is_probe") & F.col("category").isNotNull())
    o = listing_outcomes(search, runs, categories).filter(F.col("succeeded"))
    p = P.with_page_fields(L.parse_body(o))
    flagged = p.withColumn("kept", F.col("is_object") & ~_past_stop(F.col("is_object"), cap, page_size))
    return flagged.filter(F.col("kept"))


class CrawlFault(RuntimeError):
    """A sweep met a failed request, an unreadable page or an invalid record in strict mode."""


def first_faults(landed: DataFrame, runs: DataFrame, categories: DataFrame,
                 cap: int = CAP, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per sweep run: whether it completes without a fault, else the first fault in crawl order.

    A sweep probes every category first, then fetches pages category by
    category.  ``fault`` is ``request`` (no success), ``body`` (unreadable, or
    totals that are no whole numbers) or ``record`` (an invalid hit at ``pos``).
    """
    search = landed.filter((F.col("endpoint") == "search") & F.col("category").isNotNull())
    p = P.with_page_fields(L.parse_body(listing_outcomes(search, runs, categories)))
    readable = F.col("succeeded") & F.col("is_object")
    p = p.withColumn("past_stop", _past_stop(readable & ~F.col("is_probe"), cap, page_size))
    totals = F.col("page_total").isNotNull() & F.col("count_without_filters").isNotNull()
    page_fault = F.when(~F.col("succeeded"), "request").when(~(F.col("is_object") & totals), "body")
    p = p.filter(F.col("is_probe") | ~F.col("past_stop")).withColumn("page_fault", page_fault)
    p = p.withColumn("results", F.when(F.col("page_fault").isNull(), F.col("results")))

    hits = P.explode_hits(p, "category_index", "page_fault", keep_empty=True)
    invalid = F.col("pos").isNotNull() & ~F.col("valid")
    met = hits.withColumn("fault", F.coalesce("page_fault", F.when(invalid, F.lit("record")))).filter("fault is not null")
    place = F.struct((~F.col("is_probe")).alias("step"), "category_index", "page", "request_id", "pos",
                     "fault", "is_probe", "category")
    first = met.groupBy("run_id").agg(F.min(place).alias("at"))
    return runs.filter(F.col("mode") == "sweep").select("run_id").join(first, "run_id", "left").select(
        "run_id", F.col("at").isNull().alias("completed"),
        "at.fault", "at.is_probe", "at.category", "at.page", "at.request_id", "at.pos",
    )


def require_complete(landed: DataFrame, runs: DataFrame, categories: DataFrame) -> None:
    """Strict mode: raise :class:`CrawlFault` naming the first fault of an incomplete sweep."""
    met = first_faults(landed, runs, categories).filter(~F.col("completed")).orderBy("run_id").first()
    if met:
        where = f"{met['category']}, page {met['page']}, request {met['request_id']}"
        record = "" if met["pos"] is None else f", record {met['pos']}"
        raise CrawlFault(f"run {met['run_id']} ends at an invalid {met['fault']}: {where}{record}")


def counted_hits(landed: DataFrame, runs: DataFrame, categories: DataFrame,
                 cap: int = CAP, page_size: int = PAGE_SIZE) -> DataFrame:
    """Validated hits of sweep runs on the pages the sweep counts, before dedup."""
    return P.explode_hits(sweep_pages(landed, runs, categories, cap, page_size), "category_index")


def dedup_first_seen(hits: DataFrame, keys: tuple[str, ...] = ("run_id", "uuid"),
                     order: tuple[str, ...] = ("category_index", "page", "pos", "request_id")) -> DataFrame:
    """The first hit of each key (default ``(run_id, uuid)``) in arrival order; later copies drop.

    Not ``dropDuplicates``, whose surviving row is arbitrary.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return hits.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def kept_counts(landed: DataFrame, runs: DataFrame, categories: DataFrame,
                cap: int = CAP, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per sweep run: the number of postings the sweep keeps, without choosing the copies.

    Kept rows are one per distinct ``uuid`` among the valid counted hits, so
    a distinct count (partially aggregated before its shuffle) gives the
    same number as counting :func:`sweep_categories` rows.
    """
    hits = counted_hits(landed, runs, categories, cap, page_size).filter(F.col("valid"))
    return hits.groupBy("run_id").agg(F.count_distinct("uuid").alias("fetched_count"))


def first_copies(hits: DataFrame) -> DataFrame:
    """The postings a sweep keeps: the first valid copy of each among its counted hits."""
    return dedup_first_seen(hits.filter(F.col("valid")))


def sweep_kept(landed: DataFrame, runs: DataFrame, categories: DataFrame,
               cap: int = CAP, page_size: int = PAGE_SIZE) -> DataFrame:
    """Kept hits of every sweep run with page context (request, fetch time, item)."""
    return first_copies(counted_hits(landed, runs, categories, cap, page_size))


def sweep_categories(landed: DataFrame, runs: DataFrame, categories: DataFrame,
                     cap: int = CAP, page_size: int = PAGE_SIZE) -> DataFrame:
    return sweep_kept(landed, runs, categories, cap, page_size).select(*SWEEP_COLUMNS)


# ---------------------------------------------------------------------------
# Totals and reports
# ---------------------------------------------------------------------------

def probe_totals(landed: DataFrame) -> DataFrame:
    """Per run and category (null for unfiltered scans): the probe's whole-number total.

    When a listing was probed more than once, the latest successful probe counts.
    """
    probes = P.search_pages(landed, F.col("is_probe"))
    return probes.groupBy("run_id", "category").agg(
        F.max_by("page_total", F.struct("fetched_at", "request_id")).alias("probe_total")
    )


def category_report(landed: DataFrame, runs: DataFrame, categories: DataFrame,
                    kept: DataFrame | None = None, cap: int = CAP, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per sweep run and category: reported total, new postings kept, skipped flag."""
    if kept is None:
        kept = sweep_categories(landed, runs, categories, cap, page_size)
    grid = with_category_grid(runs.filter(F.col("mode") == "sweep").select("run_id"), categories)
    totals = probe_totals(landed).filter(F.col("category").isNotNull())
    fetched = kept.groupBy("run_id", "category").agg(F.count("*").alias("fetched_count"))
    out = grid.join(totals, ["run_id", "category"], "left").join(fetched, ["run_id", "category"], "left")
    total = F.coalesce(F.col("probe_total"), F.lit(0)).cast("bigint")
    return out.select(
        "run_id",
        "category",
        "category_index",
        total.alias("total_available"),
        F.coalesce(F.col("fetched_count"), F.lit(0)).cast("bigint").alias("fetched_count"),
        (total == 0).alias("skipped"),
    )


def plan_pages(report: DataFrame, cap: int = CAP, page_size: int = PAGE_SIZE) -> DataFrame:
    """The pages each non-empty category needs: 0 .. ceil(min(total, cap) / size) - 1."""
    n = F.ceil(F.least(F.col("total_available"), F.lit(cap)) / F.lit(page_size)).cast("int")
    return (
        report.filter(F.col("total_available") > 0)
        .select("run_id", "category", F.explode(F.sequence(F.lit(0), n - 1)).alias("page"))
    )


def missing_pages(landed: DataFrame, report: DataFrame, cap: int = CAP, page_size: int = PAGE_SIZE) -> DataFrame:
    """Planned pages without a usable response: ``failed`` if requested, else ``absent``."""
    planned = plan_pages(report, cap, page_size)
    good = P.search_pages(landed, ~F.col("is_probe")).select("run_id", "category", "page").distinct()
    requested = (
        L.outcomes(landed.filter((F.col("endpoint") == "search") & ~F.col("is_probe")))
        .select("run_id", "category", "page")
        .distinct()
        .withColumn("requested", F.lit(True))
    )
    missing = planned.join(good, ["run_id", "category", "page"], "left_anti")
    return missing.join(requested, ["run_id", "category", "page"], "left").select(
        "run_id",
        "category",
        "page",
        F.when(F.col("requested"), F.lit("failed")).otherwise(F.lit("absent")).alias("reason"),
    )


def cap_loss_report(report: DataFrame, hits: DataFrame, cap: int = CAP) -> DataFrame:
    """Per report row: valid hits landed on counted pages, what paging left unreached."""
    landed_hits = hits.filter(F.col("valid")).groupBy("run_id", "category").agg(F.count("*").alias("n"))
    out = report.join(landed_hits, ["run_id", "category"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "run_id",
        "category",
        "total_available",
        n.alias("landed_hits"),
        (F.col("total_available") - n).alias("unreached"),
        (F.col("total_available") > cap).alias("capped"),
    )


def cap_per_category(postings: DataFrame, cap: int = CAP, page_size: int = PAGE_SIZE,
                     salt_buckets: int = 64) -> DataFrame:
    """The top ``cap`` rows of each category, newest first, with ``page`` and ``pos``.

    Input: one row per posting and category with ``uuid``, ``category``,
    ``category_index`` and ``sort_key`` (posting date text).  Order is
    ``sort_key`` descending, nulls last, then ``uuid``.

    A two-stage top-k keeps a dominant category from landing in one task:
    rows are first ranked within ``(category, salt)`` buckets (salt from a
    hash of the uuid) and only each bucket's top ``cap`` survive, so the
    final per-category ranking sees at most ``cap * salt_buckets`` rows.
    """
    order = [F.col("sort_key").desc_nulls_last(), F.col("uuid").asc()]
    salted = postings.withColumn("_salt", F.pmod(F.xxhash64("uuid"), F.lit(salt_buckets)))
    local = Window.partitionBy("category", "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= cap)
    final = Window.partitionBy("category").orderBy(*order)
    ranked = survivors.withColumn("_rn", F.row_number().over(final)).filter(F.col("_rn") <= cap)
    return ranked.select(
        *[c for c in postings.columns],
        ((F.col("_rn") - 1) / page_size).cast("int").alias("page"),
        ((F.col("_rn") - 1) % page_size).cast("int").alias("pos"),
    )


def sweep_postings(postings: DataFrame, categories: DataFrame, cap: int = CAP, page_size: int = PAGE_SIZE) -> DataFrame:
    """The category sweep served from a posting table instead of landed pages.

    Postings (one or more rows per ``uuid``) are expanded to their listed
    categories, each category keeps its newest ``cap`` postings, and every
    posting is kept once under the first category (by ``category_index``)
    that reached it.  Postings in no listed category are never reached.
    """
    keyed = postings.groupBy("uuid").agg(
        F.max("metadata.newPostingDate").alias("sort_key"),
        F.array_distinct(F.flatten(F.collect_list("categories.category"))).alias("names"),
    )
    expanded = keyed.select("uuid", "sort_key", F.explode("names").alias("category")).join(
        categories.select("category", "category_index"), "category"
    )
    capped = cap_per_category(expanded, cap, page_size)
    return dedup_first_seen(capped, keys=("uuid",), order=("category_index", "page", "pos"))


def category_overlap(hits: DataFrame) -> DataFrame:
    """Per run and category pair: distinct postings listed under both.

    Postings are first reduced to their set of categories and counted per
    distinct set, so pairs are expanded once per distinct set, not once per
    posting.
    """
    memberships = hits.filter(F.col("valid")).select("run_id", "uuid", "category", "category_index").distinct()
    sets = memberships.groupBy("run_id", "uuid").agg(
        F.array_sort(F.collect_set(F.struct("category_index", "category"))).alias("cats")
    ).filter(F.size("cats") > 1)
    combos = sets.groupBy("run_id", "cats").agg(F.count("*").alias("n"))
    pairs = F.flatten(F.transform(
        F.col("cats"),
        lambda a, i: F.transform(
            F.slice(F.col("cats"), i + 2, F.greatest(F.size(F.col("cats")) - i - 1, F.lit(0))),
            lambda b: F.struct(a["category"].alias("category_a"), b["category"].alias("category_b")),
        ),
    ))
    return (
        combos.select("run_id", "n", F.inline(pairs))
        .groupBy("run_id", "category_a", "category_b")
        .agg(F.sum("n").cast("bigint").alias("shared"))
    )
