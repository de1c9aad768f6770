"""Tables of which a job replaces some partitions as a whole."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_files(spark: SparkSession, most: int = 50) -> Iterator[None]:
    """Tasks write to so many partitions at a time, instead of sorting (and spilling) full records by partition first."""
    before = spark.conf.get(WRITERS, None)
    spark.conf.set(WRITERS, most)
    try:
        yield
    finally:
        spark.conf.unset(WRITERS) if before is None else spark.conf.set(WRITERS, before)


def replace_partitions(df: DataFrame, path: str, column: str, parts: Iterable[Any], **options: str) -> None:
    """Replace ``parts`` of the table at ``path``, which is partitioned by ``column``, by the rows of ``df``.

    Other partitions keep their files.  ``df`` is evaluated once: the write reports
    which partitions it filled, and those left without rows get an empty file.
    """
    def write(rows: DataFrame, to: str, *partition: str) -> None:
        rows.write.mode("overwrite").options(partitionOverwriteMode="dynamic", **options).partitionBy(*partition).parquet(to)

    filled = Observation()
    with open_files(df.sparkSession):
        write(df.observe(filled, F.collect_set(F.col(column).cast("string")).alias("parts")), path, column)
    for part in sorted(set(map(str, parts)) - set(filled.get["parts"])):
        write(df.drop(column).limit(0), os.path.join(path, f"{column}={part}"))
