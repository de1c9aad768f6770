"""Analytics over the daily posting snapshots.

A snapshot holds one row per posting per crawl date (``crawl_date``), and
reruns of a date can write a posting twice.  Everything here works from
two small derived relations:

* :func:`dedup_day` - one winning copy per ``(crawl_date, uuid)``; copies of
  a posting on one date meet in one task (a handful of rows at most).
* :func:`snapshot_dates` - the distinct dates with their previous and next
  date and a dense index; one row per calendar day, so it stays tiny.

Distinct counts over a hot key (one category holds ~40% of memberships,
one agency ~10% of rows) use Spark's distinct aggregation, which first
de-duplicates on ``(key, uuid)`` map-side and shuffles on the full tuple,
so the hot key is spread over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from joblake.functions import models as M

TOP_COMPANIES = 10
SLOTS = 2**25


def winner_order() -> list[Column]:
    """Within one date: latest ``metadata.updatedAt``, then most applications (nulls lowest)."""
    return [
        F.col("metadata.updatedAt").desc_nulls_last(),
        F.col("metadata.totalNumberJobApplication").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ]


def dedup_day(snapshots: DataFrame) -> DataFrame:
    """One winning copy (whole row) per ``(crawl_date, uuid)``."""
    w = Window.partitionBy("crawl_date", "uuid").orderBy(*winner_order())
    return snapshots.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def snapshot_dedup_day(snapshots: DataFrame) -> DataFrame:
    d = dedup_day(snapshots)
    return d.select(
        "crawl_date",
        "uuid",
        F.col("metadata.updatedAt").alias("updated_at"),
        F.col("metadata.totalNumberJobApplication").alias("applications"),
        "title",
    )


def latest_date(snapshots: DataFrame) -> Column:
    """The greatest ``crawl_date``, as a scalar subquery."""
    return snapshots.select(F.max("crawl_date")).scalar()


def latest_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of the greatest crawl date (all copies)."""
    return snapshots.filter(F.col("crawl_date") == latest_date(snapshots))


def snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """Distinct dates with ``prev_date``, ``next_date`` and 0-based ``date_idx``."""
    dates = snapshots.select("crawl_date").distinct()
    w = Window.orderBy("crawl_date")
    return dates.select(
        "crawl_date",
        F.lag("crawl_date").over(w).alias("prev_date"),
        F.lead("crawl_date").over(w).alias("next_date"),
        (F.row_number().over(w) - 1).alias("date_idx"),
    )


def presence(snapshots: DataFrame) -> DataFrame:
    """Distinct ``(crawl_date, uuid)`` pairs."""
    return snapshots.select("crawl_date", "uuid").distinct()


def join_few(rows: DataFrame, few: DataFrame, on: list[str]) -> DataFrame:
    """Left join of full records with ``few``, in which keys are distinct; moves only records that may have a partner.

    Every task gets one bit per hash slot of a key, ``SLOTS`` bits at most, and passes on records whose slot is empty.
    """
    slot = F.pmod(F.xxhash64(*on), F.lit(SLOTS))
    bits = few.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, int(_slot % 64)))").alias("_bits"))
    marked = rows.withColumn("_word", F.shiftright(slot, 6)).join(F.broadcast(bits), "_word", "left")
    may = F.coalesce(F.getbit("_bits", (slot % 64).cast("int")) == 1, F.lit(False))
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in few.schema if f.name not in on]
    alone = marked.filter(~may).select(*rows.columns, *added)
    return marked.filter(may).select(rows.columns).join(few, on, "left").unionByName(alone)


def snapshot_delete_dates(snapshots: DataFrame) -> DataFrame:
    """Per ``(crawl_date, uuid)``: the next snapshot date when the posting is gone there."""
    pairs = presence(snapshots)
    dates = snapshot_dates(snapshots).select("crawl_date", "next_date")
    with_next = pairs.join(F.broadcast(dates), "crawl_date")
    seen_next = pairs.select(F.col("crawl_date").alias("next_date"), "uuid", F.lit(True).alias("_there"))
    out = with_next.join(seen_next, ["next_date", "uuid"], "left")
    return out.select(
        "crawl_date",
        "uuid",
        F.when(F.col("next_date").isNotNull() & F.col("_there").isNull(), F.col("next_date"))
        .alias("delete_date"),
    )


def snapshot_daily_changes(snapshots: DataFrame) -> DataFrame:
    """Per date: live postings and how many were added, removed or kept since the previous date."""
    pairs = presence(snapshots)
    dates = snapshot_dates(snapshots).select("crawl_date", "prev_date")
    with_prev = pairs.join(F.broadcast(dates), "crawl_date")
    seen_prev = pairs.select(F.col("crawl_date").alias("prev_date"), "uuid", F.lit(True).alias("_there"))
    flagged = with_prev.join(seen_prev, ["prev_date", "uuid"], "left")
    per_date = flagged.groupBy("crawl_date", "prev_date").agg(
        F.count("*").alias("live"),
        F.count_if(F.col("_there").isNotNull()).alias("kept"),
    )
    prev_live = per_date.select(F.col("crawl_date").alias("prev_date"), F.col("live").alias("_prev_live"))
    out = per_date.join(prev_live, "prev_date", "left")
    return out.select(
        "crawl_date",
        F.col("live").cast("bigint").alias("live"),
        (F.col("live") - F.col("kept")).cast("bigint").alias("added"),
        F.coalesce(F.col("_prev_live") - F.col("kept"), F.lit(0)).cast("bigint").alias("removed"),
        F.col("kept").cast("bigint").alias("kept"),
    )


def posting_lifetimes(snapshots: DataFrame) -> DataFrame:
    """Per posting: first and last date seen, dates seen, and whether it vanished in between."""
    pairs = presence(snapshots)
    dates = snapshot_dates(snapshots).select("crawl_date", "date_idx")
    x = pairs.join(F.broadcast(dates), "crawl_date")
    per = x.groupBy("uuid").agg(
        F.min("crawl_date").alias("first_seen"),
        F.max("crawl_date").alias("last_seen"),
        F.count("*").cast("int").alias("dates_seen"),
        F.min("date_idx").alias("_lo"),
        F.max("date_idx").alias("_hi"),
    )
    return per.select(
        "uuid", "first_seen", "last_seen", "dates_seen",
        ((F.col("_hi") - F.col("_lo") + 1) > F.col("dates_seen")).alias("gapped"),
    )


def posting_change_log(snapshots: DataFrame) -> DataFrame:
    """Appearances whose title or salary differ from the posting's previous appearance."""
    d = dedup_day(snapshots).select(
        "uuid", "crawl_date", "title",
        F.col("salary.minimum").alias("smin"), F.col("salary.maximum").alias("smax"),
    )
    w = Window.partitionBy("uuid").orderBy("crawl_date")
    x = d.select(
        "*",
        F.lag("crawl_date").over(w).alias("prev_crawl_date"),
        F.lag("title").over(w).alias("_pt"),
        F.lag("smin").over(w).alias("_pmin"),
        F.lag("smax").over(w).alias("_pmax"),
    ).filter(F.col("prev_crawl_date").isNotNull())
    title_changed = ~F.col("title").eqNullSafe(F.col("_pt"))
    salary_changed = ~F.col("smin").eqNullSafe(F.col("_pmin")) | ~F.col("smax").eqNullSafe(F.col("_pmax"))
    return x.filter(title_changed | salary_changed).select(
        "uuid", "crawl_date", "prev_crawl_date",
        title_changed.alias("title_changed"), salary_changed.alias("salary_changed"),
    )


def version_fingerprint(columns: list[str]) -> Column:
    """Digest of everything in a snapshot row but its dates, scores and application count."""
    volatile = {"crawl_date", "delete_date", "metadata", *M.SCORE_NAMES}
    kept = [F.col(c) for c in columns if c not in volatile]
    metadata = F.col("metadata").dropFields("totalNumberJobApplication").alias("metadata")
    return F.sha2(F.to_json(F.struct(*kept, metadata), {"ignoreNullFields": "false"}), 256)


def posting_versions(snapshots: DataFrame) -> DataFrame:
    """One full row per posting and stretch of snapshot dates on which its record stayed the same.

    Adds ``version`` (1-based per posting), ``valid_from``, ``valid_to`` and
    ``is_current``.  An absence on a snapshot date ends a stretch.  Rows move
    once, by posting; all windows use that partitioning.
    """
    dates = snapshot_dates(snapshots).select("crawl_date", "date_idx")
    days = dedup_day(snapshots.repartition("uuid")).join(F.broadcast(dates), "crawl_date")
    days = days.withColumn("_print", version_fingerprint(snapshots.columns))
    by_date = Window.partitionBy("uuid").orderBy("crawl_date")
    days = days.withColumns({
        "_same": (F.lag("_print").over(by_date) == F.col("_print"))
        & (F.lag("date_idx").over(by_date) == F.col("date_idx") - 1),
        "_before": F.lag("crawl_date").over(by_date),
        "_last": F.max("crawl_date").over(Window.partitionBy("uuid")),
    })
    starts = days.filter(~F.coalesce("_same", F.lit(False))).withColumns({
        "version": F.row_number().over(by_date),
        "valid_to": F.coalesce(F.lead("_before").over(by_date), F.col("_last")),
    })
    return starts.withColumn("is_current", F.col("valid_to") == latest_date(snapshots)).withColumnRenamed(
        "crawl_date", "valid_from").drop("date_idx", "delete_date", "_print", "_same", "_before", "_last")


def category_daily_counts(snapshots: DataFrame) -> DataFrame:
    """Distinct postings per date and listed category text (any name)."""
    cats = snapshots.select("crawl_date", "uuid", F.explode("categories.category").alias("category"))
    return cats.filter(F.col("category").isNotNull()).groupBy("crawl_date", "category").agg(
        F.count_distinct("uuid").alias("postings")
    )


def top_companies_by_day(snapshots: DataFrame, k: int = TOP_COMPANIES) -> DataFrame:
    """The ``k`` posting companies with the most distinct postings on each date."""
    rows = snapshots.select("crawl_date", "uuid", F.col("postedCompany.uen").alias("uen")).filter(
        F.col("uen").isNotNull()
    )
    counts = rows.groupBy("crawl_date", "uen").agg(F.count_distinct("uuid").alias("postings"))
    w = Window.partitionBy("crawl_date").orderBy(F.col("postings").desc(), F.col("uen").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "crawl_date", F.col("rank").cast("int").alias("rank"), "uen", "postings"
    )


def skill_normalizer():
    """Vectorized UDF: NFKC, trim, collapse inner white space to one blank, lower-case.

    Built per call so its code travels with the task to the Python workers.
    """
    def normalize(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(s):
            if s is None:
                return None
            return " ".join(unicodedata.normalize("NFKC", s).split()).lower()

        return names.map(one)

    return pandas_udf(normalize, T.StringType())


def skill_key(skill: Column) -> Column:
    """Normalized skill name; only names beyond ASCII are worked on in Python.

    Unicode NFKC has no built-in Spark function and changes no ASCII text.
    """
    ascii_only = ~skill.rlike(r"[^\x00-\x7F]")
    blanks = r"[\x09-\x0D\x1C-\x20]+"
    plain = F.lower(F.trim(F.regexp_replace(skill, blanks, " ")))
    other = skill_normalizer()(F.when(~ascii_only, skill))
    return F.when(ascii_only, plain).otherwise(other)


def skill_demand_by_day(snapshots: DataFrame) -> DataFrame:
    """Distinct postings asking for each normalized skill on every date."""
    skills = snapshots.select("crawl_date", "uuid", F.explode("skills.skill").alias("skill"))
    keyed = skills.select("crawl_date", "uuid", skill_key(F.col("skill")).alias("skill_key"))
    return keyed.filter(F.length("skill_key") > 0).groupBy("crawl_date", "skill_key").agg(
        F.count_distinct("uuid").alias("postings")
    )


def approx_distinct_postings_by_day(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct postings and posting companies per date."""
    return snapshots.groupBy("crawl_date").agg(
        F.approx_count_distinct("uuid", rsd).cast("bigint").alias("postings"),
        F.approx_count_distinct("postedCompany.uen", rsd).cast("bigint").alias("companies"),
    )


def listed_categories(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows exploded to their distinct listed categories that are in the dimension."""
    exploded = df.select("*", F.explode(F.array_distinct("categories.category")).alias("category"))
    return exploded.join(categories.select("category", "category_index"), "category")


def salary_quantiles_by_category(snapshots: DataFrame, categories: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 of ``salary.minimum`` per listed category on the latest date."""
    winners = dedup_day(latest_rows(snapshots)).filter(F.col("salary.minimum").isNotNull())
    x = listed_categories(winners.select("uuid", "categories", F.col("salary.minimum").alias("smin")), categories)
    q = F.percentile_approx("smin", [0.5, 0.9], accuracy)
    return x.groupBy("category").agg(F.count("*").alias("postings"), q.alias("_q")).select(
        "category",
        "postings",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
    )


def expand_categories(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct ``(uuid, category)`` of the latest date for listed category names."""
    latest = latest_rows(snapshots).select("uuid", "categories")
    return listed_categories(latest, categories).select("uuid", "category", "category_index").distinct()


def category_totals(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """Uncapped distinct postings per listed category on the latest date, zeros included."""
    pairs = expand_categories(snapshots, categories)
    counts = pairs.groupBy("category").agg(F.count("*").alias("n"))
    return categories.select("category", "category_index").join(counts, "category", "left").select(
        "category", "category_index", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total")
    )


def merge_current(current: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Upsert snapshot rows into the current-postings state keyed by ``uuid``.

    State rows: ``uuid, last_seen, updated_at, applications, title,
    first_seen``.  The merge keeps the copy of the latest date (ties as in
    :func:`dedup_day`) and the earliest first sighting, so it is
    associative and idempotent: merging dates one by one, all at once, or a
    date twice gives the same state.
    """
    batch = snapshots.select(
        "uuid",
        F.col("crawl_date").alias("last_seen"),
        F.col("metadata.updatedAt").alias("updated_at"),
        F.col("metadata.totalNumberJobApplication").alias("applications"),
        "title",
        F.col("crawl_date").alias("first_seen"),
    )
    both = batch if current is None else current.unionByName(batch)
    w = Window.partitionBy("uuid").orderBy(
        F.col("last_seen").desc(),
        F.col("updated_at").desc_nulls_last(),
        F.col("applications").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
    )
    first = F.min("first_seen").over(Window.partitionBy("uuid"))
    return (
        both.withColumn("_rn", F.row_number().over(w)).withColumn("first_seen", first)
        .filter(F.col("_rn") == 1).drop("_rn")
    )


def current_view(state: DataFrame) -> DataFrame:
    """Current postings with ``is_open``: last seen on the latest date of the state."""
    newest = state.select(F.max("last_seen")).scalar()
    return state.select(
        "uuid", "title", "applications", "first_seen", "last_seen",
        (F.col("last_seen") == newest).alias("is_open"),
    )


def public_snapshots(snapshots: DataFrame) -> DataFrame:
    """The snapshots without the salaries and hiring employers that postings ask to hide.

    A posting that hides one on any date, in any copy, has it null in all its rows, so that no other date
    gives it away.  Everything else stays, repeated rows too; preparing the result again changes nothing.
    Only records of postings that hide something are moved.
    """
    hidden = {"salary": "metadata.isHideSalary", "hiringCompany": "metadata.isHideHiringEmployerName"}
    asks = snapshots.filter(" or ".join(hidden.values())).groupBy("uuid").agg(
        *[F.coalesce(F.bool_or(flag), F.lit(False)).alias(f"_{name}") for name, flag in hidden.items()])
    joined = join_few(snapshots, asks, ["uuid"])
    shown = {name: F.when(~F.coalesce(f"_{name}", F.lit(False)), F.col(name)) for name in hidden}
    return joined.withColumns(shown).select(snapshots.columns)
