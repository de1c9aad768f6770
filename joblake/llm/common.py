"""What several operators share: reading tables, text helpers."""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_SPACES = " \t\n\x0b\f\r"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, stored as one file or as many."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def return_memory() -> None:
    """Give this process's free memory back to the system: Python workers stay for later tasks, and would keep it.

    Called at the end of tasks that hold much at once.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library only
    if trim:
        trim(0)


def digest_lines(rows: DataFrame, key: str, order: str, line: str, separator: str) -> DataFrame:
    """``key, sha256`` of each key's lines in order, with the separator between them.

    The lines of a key pass through one task but are never held together there.
    """
    between = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([digest.hexdigest()])], ["key", "sha256"])

        last, digest, kind = None, None, None
        for batch in batches:
            kind = batch.column(0).type
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest and k == last:
                    digest.update(between)
                else:
                    if digest:
                        yield done()
                    last, digest = k, hashlib.sha256()
                digest.update(text.encode("utf-8", "surrogatepass"))
        if digest:
            yield done()

    chosen = rows.select(F.col(key).alias("key"), F.col(order).alias("order"), F.col(line).alias("line"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.repartition("key").sortWithinPartitions("key", "order").select("key", "line").mapInArrow(digests, f"key {kind}, sha256 string")
