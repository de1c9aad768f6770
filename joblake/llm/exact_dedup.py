"""Exact duplicates, with the largest groups of copies settled without a shuffle.

Texts are equal when they are identical after white space (blank, tab, line
feed, vertical tab, form feed, carriage return) is deleted.  Of equal texts the
row with the most characters in its original text stays, then the smallest id.

A Misra-Gries summary of the text digests names every digest that holds more
than ``SUPPORT`` of all rows, and never more than ``1 / SUPPORT`` digests.  The
exact winners of these few are broadcast, so the rows of huge groups are settled
where they are read.  All other digests are grouped by an ordinary shuffle, in
which no group is larger than that share.

Null texts count as empty, and all empty texts are equal.  A null id loses every
tie against other ids.  Rows that repeat an id within one group of copies are
marked alike by :func:`mark_copies`; :func:`drop_copies` keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblake.llm.common import ASCII_SPACES, text_or_empty
from joblake.session import cut

SUPPORT = 0.001


def digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text without white space."""
    return F.sha2(F.translate(text, ASCII_SPACES, ""), 256)


def _preference(n_chars: str, doc_id: str) -> Column:
    """Sorts the row that stays first."""
    return F.struct(
        (-F.col(n_chars)).alias("fewer_chars"), F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id")
    )


def frequent_winners(rows: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``digest, best, copies`` of the digests that Misra-Gries counts as frequent.

    ``rows`` has ``id, n_chars, digest``.  At most ``1 / support`` digests come
    back.  Counts and winners are exact, also for digests that turn out rare.
    """
    keyed = rows.withColumn("digest_key", F.xxhash64("digest"))
    frequent = keyed.stat.freqItems(["digest_key"], support).select(
        F.explode("digest_key_freqItems").alias("digest_key")
    )
    return (
        keyed.join(F.broadcast(frequent), "digest_key", "left_semi")
        .groupBy("digest")
        .agg(F.min(_preference("n_chars", "id")).alias("best"), F.count(F.lit(1)).alias("copies"))
    )


def _narrow(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    whole = text_or_empty(text)
    return docs.select(F.col(doc_id).alias("id"), F.length(whole).alias("n_chars"), digest(whole).alias("digest"))


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, digest``."""
    rows = cut(_narrow(docs, text, doc_id))
    winners = cut(frequent_winners(rows))
    settled = rows.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest", "id", "n_chars",
        F.min(_preference("n_chars", "id")).over(same).alias("best"), F.count(F.lit(1)).over(same).alias("copies"),
    )
    return settled.unionByName(others).select(
        "id", F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"), "digest",
    )


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of equal texts, with their columns unchanged."""
    winners = cut(frequent_winners(cut(_narrow(docs, text, doc_id))))
    whole = text_or_empty(text)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.length(whole).alias("n_chars"),
        digest(whole).alias("digest"),
    )
    left = rows.join(F.broadcast(winners), "digest", "left").filter(
        F.col("best").isNull() | F.col("id").eqNullSafe(F.col("best.id"))
    )
    order = Window.partitionBy("digest").orderBy(_preference("n_chars", "id"))
    return left.withColumn("place", F.row_number().over(order)).filter("place = 1").select("row.*")
