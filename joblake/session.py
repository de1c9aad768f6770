"""Session helpers: a local session for tests and tools, and the job's work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "joblake") -> SparkSession:
    """A local session with the settings this library is tested under."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: the session's ``spark.checkpoint.dir``.

    On a cluster this names shared storage every executor can reach.  Only
    when the session has none (a local test run) is a private folder made
    and registered as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="joblake-")
        spark.conf.set(CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def file_at(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), at


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under :func:`work_root`."""
    path = os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    made = _temporary.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Remove at the end of the block the work folders that jobs made inside it.

    Results are read lazily from staged tables, so write or collect them inside the block.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            files, folder = file_at(spark, path)
            files.delete(folder, True)


def stage(df, name: str):
    """Write ``df`` as a Parquet table under a fresh work folder and read it back.

    Cuts the lineage: later branches read the written table instead of
    recomputing it, and a lost executor only repeats the stage it was
    running.  The folder is made by this call and lives under the session's
    shared checkpoint location.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cut(df):
    """``df`` computed once into the shared checkpoint folder; its lineage ends there."""
    work_root(df.sparkSession)
    return df.checkpoint()
