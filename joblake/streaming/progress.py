"""Row counts of streaming queries reported to the caller, per micro-batch.

The crawler reported progress through a callback once per posting.  For a
stream the natural grain is the micro-batch: this listener forwards each
batch's input row count (and the query's name and batch id) to a callback,
with no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener


class BatchCountListener(StreamingQueryListener):
    """Calls ``on_batch(name, batch_id, input_rows)`` after every micro-batch."""

    def __init__(self, on_batch: Callable[[str | None, int, int], None]):
        self.on_batch = on_batch

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        self.on_batch(p.name, p.batchId, p.numInputRows)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def watch_batches(spark: SparkSession, on_batch: Callable[[str | None, int, int], None]) -> BatchCountListener:
    """Register a :class:`BatchCountListener`; remove it with ``spark.streams.removeListener``."""
    listener = BatchCountListener(on_batch)
    spark.streams.addListener(listener)
    return listener
