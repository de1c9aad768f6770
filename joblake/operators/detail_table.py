"""Detail records as a stored table for lookups by posting.

Every crawl appends its records in the order of ``uuid``, with a Bloom filter on it
in each file.  A lookup reads the row groups that may hold the posting and skips the rest,
without decoding any landed response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_FILE = 500_000


def append_details(details: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Add typed detail records, with the ``request_id`` and ``fetched_at`` of their fetch, to the table at ``path``."""
    (
        details.repartitionByRange("uuid").sortWithinPartitions("uuid").write.mode("append")
        .option("maxRecordsPerFile", rows_per_file)
        .option("parquet.bloom.filter.enabled#uuid", "true")
        .option("parquet.bloom.filter.expected.ndv#uuid", str(rows_per_file))
        .parquet(path)
    )


def find_detail(spark: SparkSession, path: str, uuid: str | None) -> DataFrame:
    """The latest fetched record of one posting, by request id where times are equal; none for an unknown ``uuid``."""
    latest = Window.partitionBy("uuid").orderBy(F.desc("fetched_at"), F.desc("request_id"))
    found = spark.read.parquet(path).filter(F.col("uuid") == F.lit(uuid))
    return found.withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1").drop("_rn")
