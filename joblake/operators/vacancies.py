"""Adverts that an employer posts again under new ids, grouped into vacancies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblake.operators.components import smallest_reachable
from joblake.operators.snapshots import skill_key
from joblake.session import stage


def vacancies_from_reposts(snapshots: DataFrame) -> DataFrame:
    """Per posting its ``vacancy`` (the smallest uuid of the group), with the group's size and first and last date.

    Postings with an equal employer and title, on any dates, are one vacancy; so are those that a
    retitled posting connects.  The employer is the hiring company, else the posting one.  Titles compare
    without regard to case, width and blanks; rows without employer or title connect nothing.

    Every title of an employer takes its smallest posting as its name.  Only postings that had
    several titles link such names, so the graph that is searched for connected groups
    grows with the retitled postings, not with all of them.
    """
    employer = F.coalesce(*[F.nullif(F.col(f"{c}.uen"), F.lit("")) for c in ("hiringCompany", "postedCompany")])
    seen = snapshots.groupBy("uuid", employer.alias("employer"), "title").agg(
        F.min("crawl_date").alias("first_seen"), F.max("crawl_date").alias("last_seen"))
    named = stage(seen.withColumn("title_key", F.nullif(skill_key(F.col("title")), F.lit(""))), "adverts")

    titles = named.filter("employer is not null and title_key is not null").select("uuid", "employer", "title_key").distinct()
    names = titles.groupBy("employer", "title_key").agg(F.min("uuid").alias("name"))
    of_posting = stage(titles.join(names, ["employer", "title_key"]).select("uuid", "name").distinct(), "advert-names")
    first_name = of_posting.groupBy("uuid").agg(F.min("name").alias("a"))
    labels = smallest_reachable(of_posting.join(first_name, "uuid").select("a", F.col("name").alias("b")))

    postings = named.groupBy("uuid").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    grouped = postings.join(first_name, "uuid", "left").join(labels, F.col("a") == F.col("node"), "left").select(
        "uuid", F.coalesce("label", "a", "uuid").alias("vacancy"), "first_seen", "last_seen")
    totals = grouped.groupBy("vacancy").agg(
        F.count("*").alias("adverts"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return grouped.select("uuid", "vacancy").join(totals, "vacancy").select("uuid", "vacancy", "adverts", "first_seen", "last_seen")
