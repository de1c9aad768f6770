"""Global 1-based ranks without funnelling all rows through one task.

``row_number()`` over an unpartitioned window sends every row to a single
task.  Instead the rows are range-partitioned and sorted by the order
(spread over all tasks), the sorted result is checkpointed to the session's
checkpoint folder so that partition contents are fixed and survive a lost
executor, and each row's rank is the number of rows in earlier partitions
plus its position inside its own partition.  Only one small row per
partition ever reaches a single task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from joblake.session import stage, work_root

#: A column to sort by, and whether its greatest values come first.
Key = tuple[str, bool]

#: Rows that a page may sort; a deeper page is first narrowed to a range of this size.
SORT_AT_MOST = 100_000
BARS = 32
SAMPLED_ROWS = 1_024


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Adds ``rank_col`` (BIGINT): position of each row in ``order``, from 1.

    ``order`` must be total (end with a unique key) for ranks to be unique
    and reproducible.
    """
    work_root(df.sparkSession)  # makes sure a checkpoint folder is set
    # Persist first so the sort runs once: checkpointing an uncached plan
    # would compute it for the action and again for the checkpoint write.
    sorted_rows = df.orderBy(*order).persist(StorageLevel.DISK_ONLY)
    ordered = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    pid = F.spark_partition_id()
    with_pos = ordered.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)).alias("_pos"),
    )
    sizes = with_pos.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        with_pos.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_pid", "_pos", "_offset")
    )


def ordered(keys: list[Key]) -> list[Column]:
    """The sort columns of ``keys``; nulls come last in both directions."""
    return [F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_last() for name, descending in keys]


def _stands_before(keys: list[Key], bound: Row) -> Column:
    """Whether a row comes before ``bound`` in the order of ``keys``."""
    before = F.lit(False)
    for name, descending in reversed(keys):
        column, value = F.col(name), bound[name]
        if value is None:
            ahead = column.isNotNull()
        else:
            ahead = F.coalesce(column > F.lit(value) if descending else column < F.lit(value), F.lit(False))
        before = ahead | (column.eqNullSafe(F.lit(value)) & before)
    return before


def range_of(df: DataFrame, keys: list[Key], start: int, end: int, most: int) -> tuple[DataFrame, int]:
    """A range of ``df`` in the order of ``keys`` that holds positions ``start`` to ``end``, and the rows before it.

    A histogram of the order finds it: sampled rows bound its bars, and one
    aggregation counts the rows before each bound.  The bars that hold the positions are
    split again until at most ``most`` rows remain, or rows with equal keys
    cannot be told apart.  The sample changes the number of passes only.  Nothing is sorted but the sample.
    """
    names = [name for name, _ in keys]
    before, left = 0, None
    while True:
        sample = df.select(*names).orderBy(F.xxhash64(*names)).limit(SAMPLED_ROWS).orderBy(*ordered(keys)).collect()
        bounds = sample[:: max(1, len(sample) // BARS)]
        counts = df.select(F.count("*"), *[F.count_if(_stands_before(keys, b)) for b in bounds]).first()
        rows, positions = counts[0], [before + n for n in counts[1:]]
        if rows <= most or rows == left:
            return df, before
        left = rows
        upper = [b for b, n in zip(bounds, positions) if n >= end]
        lower = [(b, n) for b, n in zip(bounds, positions) if n <= start]
        if upper:
            df = df.filter(_stands_before(keys, upper[0]))
        if lower:
            df, before = df.filter(~_stands_before(keys, lower[-1][0])), lower[-1][1]


def page_of(df: DataFrame, keys: list[Key], page: int, limit: int, max_limit: int = 100,
            rank_col: str = "rank", sort_at_most: int = SORT_AT_MOST) -> DataFrame:
    """One zero-based page of ``df`` in the order of ``keys`` with its 1-based ``rank``.

    The page size is clamped to ``max_limit``.  A page near the top is a top-k
    per task followed by one small merge.  That merge would take every row before
    a deep page, so beyond ``sort_at_most`` rows the page is cut from
    the range that holds it (:func:`range_of`).
    """
    if page < 0 or limit < 0:
        raise ValueError("page and limit must not be negative")
    size = min(limit, max_limit)
    start, before = page * size, 0
    if size and start + size > sort_at_most:
        df, before = range_of(stage(df, "page-rows"), keys, start, start + size, sort_at_most)
    top = df.orderBy(*ordered(keys)).offset(start - before).limit(size)
    # At most ``max_limit`` rows remain; numbering them is a single small task.
    w = Window.orderBy(*ordered(keys))
    return top.withColumn(rank_col, (F.row_number().over(w) + start).cast("int"))
