"""Related postings: those that ask for the most similar skills.

Comparing all postings with each other, or all that share a popular skill, would
grow with the square of the data.  Instead postings with equal skills form one set,
and the sets are listed under keys: first each single skill, then ever larger groups
of skills.

* A key with few sets is settled by comparing them all.
* Under a key with many, only the shortest sets are compared.  They are the best
  partners among those that share nothing but the key's skills.  Partners that share
  more are found under the key's extensions by one further skill.

So no better partner is missed, and a popular skill costs each set a few comparisons.
Keys under which no set can still find a better partner are not extended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblake.operators.snapshots import dedup_day, latest_rows, skill_key
from joblake.session import stage

RELATED = 5
FEW = 16


def skill_sets(snapshots: DataFrame) -> DataFrame:
    """``uuid, skills`` of the latest date: sorted 64-bit hashes of the distinct normalized skill names."""
    winners = dedup_day(latest_rows(snapshots).select("crawl_date", "uuid", "title", "metadata", "skills"))
    named = winners.select("uuid", F.explode("skills.skill").alias("skill")).select("uuid", skill_key(F.col("skill")).alias("key"))
    return named.filter(F.length("key") > 0).groupBy("uuid").agg(F.sort_array(F.collect_set(F.xxhash64("key"))).alias("skills"))


def _extended(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` under their keys of ``size`` skills: the present key with each skill after its last one.

    A set is ``open`` while it can share enough skills to beat ``least``, the
    similarity that as many others as wanted are known to reach.
    """
    longer = rows.select("set", "skills", "least", F.col("key").alias("shorter"), F.explode(
        F.sequence(F.col("next"), F.size("skills") - 1)).alias("at"))
    return longer.select(
        "set", "skills", "least", F.xxhash64("shorter", F.col("skills")[F.col("at")]).alias("key"), (F.col("at") + 1).alias("next"),
        ((size + F.size("skills") - 1 - F.col("at")) / F.size("skills") > F.col("least")).alias("open"))


def _compared(rows: DataFrame, k: int, few: int) -> DataFrame:
    """``rows`` whose key has other sets, with the ``k`` nearest of those compared, and whether the key has ``more``."""
    by_length = Window.partitionBy("key").orderBy(F.size("skills"), "set")
    shortest = rows.withColumn("place", F.row_number().over(by_length)).filter(F.col("place") <= few + 1).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("place", "set", "skills"))).alias("shortest")).filter(F.size("shortest") > 1)
    wanted = shortest.join(rows.filter("open").select("key").distinct(), "key", "left_semi")
    more = F.size("shortest") > few

    def near(other: Column) -> Column:
        both = F.size(F.array_intersect("skills", other["skills"]))
        return F.struct((-both / (F.size("skills") + F.size(other["skills"]) - both)).alias("distance"), other["set"].alias("other"))

    others = F.filter(F.when(more, F.slice("shortest", 1, k + 1)).otherwise(F.col("shortest")), lambda x: x["set"] != F.col("set"))
    found = F.when(F.col("open"), F.slice(F.sort_array(F.transform(others, near)), 1, k))
    return rows.join(wanted, "key").select("set", "skills", "key", "next", "least", more.alias("more"), found.alias("found")).withColumn(
        "least", F.when(F.col("more") & F.col("found").isNotNull(), F.greatest("least", -F.col("found")[k - 1]["distance"])).otherwise(F.col("least")))


def _nearest_sets(sets: DataFrame, k: int, few: int) -> DataFrame:
    """``set, distance, other``: the ``k`` nearest other sets of each set."""
    few = max(few, k + 1)
    rows = sets.select("set", "skills", F.when(F.size("some") > k, 1.0).otherwise(0.0).alias("least"), F.lit(0).alias("next"), F.lit(0).cast("long").alias("key"))
    levels: list[DataFrame] = []
    while not levels or not rows.isEmpty():
        levels.append(stage(_compared(_extended(rows, len(levels) + 1), k, few), "related-sets"))
        rows = levels[-1].filter(F.col("more") & (F.col("next") < F.size("skills")))
    found = reduce(DataFrame.unionByName, (x.select("set", F.explode("found").alias("near")) for x in levels))
    best = found.groupBy("set").agg(F.slice(F.sort_array(F.collect_set("near")), 1, k).alias("near"))
    return best.select("set", F.inline("near"))


def related_postings(snapshots: DataFrame, k: int = RELATED, few: int = FEW) -> DataFrame:
    """``uuid, rank, related_uuid, similarity``: the ``k`` most similar other postings of the latest date for each posting.

    Similarity is the number of skills in both postings divided by those in
    either; postings without a common skill are not related.  Keys with up to
    ``few`` sets are compared in full, which changes the speed only.
    """
    postings = stage(skill_sets(snapshots).withColumn("set", F.xxhash64("skills")), "related-postings")
    first = Window.partitionBy("set").orderBy("uuid")
    sets = stage(
        postings.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
        .groupBy("set").agg(F.first("skills").alias("skills"), F.collect_list("uuid").alias("some")), "related-skills")
    others = _nearest_sets(sets, k, few).join(sets.select(F.col("set").alias("other"), "some"), "other").select(
        "set", F.explode(F.transform("some", lambda u: F.struct("distance", u.alias("related_uuid")))).alias("near"))
    near = others.groupBy("set").agg(F.slice(F.sort_array(F.collect_list("near")), 1, k).alias("near"))
    equal = F.transform(F.filter("some", lambda u: u != F.col("uuid")), lambda u: F.struct(F.lit(-1.0).alias("distance"), u.alias("related_uuid")))
    none = F.array().cast("array<struct<distance: double, related_uuid: string>>")
    found = postings.select("uuid", "set").join(sets.select("set", "some"), "set").join(near, "set", "left").select(
        "uuid", F.slice(F.concat(equal, F.coalesce("near", none)), 1, k).alias("found"))
    return found.select("uuid", F.posexplode("found").alias("place", "best")).select(
        "uuid", (F.col("place") + 1).alias("rank"), "best.related_uuid", (-F.col("best.distance")).alias("similarity"))
