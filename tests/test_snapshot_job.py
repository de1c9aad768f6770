"""The snapshot job: layout, codec, fixed schema, reruns and the jobs that read it back."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from joblake.operators import snapshots as SN
from joblake.sources import tables as TB


def test_merge_current_is_order_free_and_idempotent(spark, data_root):
    snap = TB.posting_snapshots(spark, os.path.join(data_root, "sf0.01"))
    dates = sorted(r[0] for r in snap.select("crawl_date").distinct().collect())
    state = None
    for d in dates:
        state = SN.merge_current(state, snap.filter(F.col("crawl_date") == d))
    once = SN.current_view(SN.merge_current(None, snap)).collect()
    stepwise = SN.current_view(state).collect()
    twice = SN.current_view(SN.merge_current(SN.merge_current(None, snap), snap)).collect()
    assert sorted(once) == sorted(stepwise) == sorted(twice)
