"""A stored index for keyword search over one date's postings.

A search term may stand anywhere inside a word, so the index lists, for every run
of three characters in a posting's title, company name or skills, the postings that have it.
A search reads the entries of its terms' pieces, and of the postings only the blocks
with a posting that has them all.  The filter on the texts then decides, as in a
search without index.  Postings lie in blocks by title, so that those a
search finds lie together.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECE = 3
ROWS_PER_BLOCK = 20_000


def write_index(rows: DataFrame, path: str, rows_per_block: int = ROWS_PER_BLOCK) -> None:
    """Write the index of snapshot rows of one date to the new folder ``path``.

    Only what a search needs is stored.  ``score`` becomes the greatest of a posting's
    copies, so that a search need not read copies that don't match.
    """
    spark = rows.sparkSession
    blocks = max(1, -(-rows.count() // rows_per_block))
    found = rows.select(
        "uuid", "title", F.max("score").over(Window.partitionBy("uuid")).alias("score"),
        F.struct(F.col("postedCompany.name").alias("name")).alias("postedCompany"),
        F.transform("skills", lambda s: F.struct(s["skill"].alias("skill"))).alias("skills"),
        F.transform("categories", lambda c: F.struct(c["category"].alias("category"))).alias("categories"),
        F.struct(F.col("metadata.newPostingDate").alias("newPostingDate")).alias("metadata"),
    )
    placed = found.repartitionByRange(blocks, F.lower("title"), "uuid").withColumn("block", F.spark_partition_id())
    postings = os.path.join(path, "postings")
    placed.write.partitionBy("block").parquet(postings)

    texts = F.array_compact(F.concat(
        F.array(F.lower("title"), F.lower("postedCompany.name")),
        F.coalesce(F.transform("skills.skill", F.lower), F.array().cast("array<string>")),
    ))
    pieces = F.flatten(F.transform(
        F.filter(texts, lambda t: F.length(t) >= PIECE),
        lambda t: F.transform(F.sequence(F.lit(1), F.length(t) - (PIECE - 1)), lambda i: F.substring(t, i, F.lit(PIECE))),
    ))
    entries = spark.read.parquet(postings).select("block", "uuid", F.explode(F.array_distinct(pieces)).alias("piece"))
    # A piece that most postings have spreads over tasks by uuid.
    entries.repartitionByRange("piece", "uuid").sortWithinPartitions("piece", "uuid").write.parquet(os.path.join(path, "pieces"))


def candidates(spark: SparkSession, path: str, keywords: str | None) -> DataFrame:
    """The indexed rows that may match ``keywords``; every row that does is among them.

    Terms of fewer than three characters narrow nothing.
    """
    rows = spark.read.parquet(os.path.join(path, "postings"))
    wanted = sorted({t[i:i + PIECE] for t in (keywords or "").lower().split() for i in range(len(t) - PIECE + 1)})
    if not wanted:
        return rows
    entries = spark.read.parquet(os.path.join(path, "pieces")).filter(reduce(or_, [F.col("piece") == p for p in wanted]))
    having = entries.groupBy("block", "uuid").agg(F.count_distinct("piece").alias("n")).filter(F.col("n") == len(wanted))
    return rows.join(having, ["block", "uuid"], "left_semi")
