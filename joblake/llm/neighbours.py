"""Exact nearest neighbours by a block matrix join with 8-bit products.

Vectors are packed into blocks, and every block of queries meets every block of
vectors in one tile.  A tile first multiplies 8-bit roundings of the vectors.
The lengths of what the rounding cut off bound the error of each product, so all
pairs that cannot reach a query's best ``k`` are left out for certain.  The others
are computed in double precision on the original vectors, and heaps merge the
tiles' best lists.  The result is therefore exact.

Nearness is the inner product.  Vectors that are null, empty or zero, or that
hold a null, NaN or infinite component take no part, and vectors of different
lengths are never compared.  Ties go to the smaller id.  A query is never its own
neighbour, nor is another row with its id.  Queries without candidates give no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblake.session import cut

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024
PAIRS_AT_ONCE = 50_000


def usable(vector: str) -> Column:
    """True for vectors that can be compared."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _pack(rows: pa.Table) -> pa.Table:
    """One block as a row: ids, original values, 8-bit values, their scale, and the lengths that bound errors."""
    ids = rows.column("id").to_numpy()
    values = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    scale = np.abs(values).max(axis=1) / 127
    scale = np.where(scale > 0, scale, 1.0)  # the smallest numbers divided by 127 can be 0
    small = np.rint(values / scale[:, None])
    rounded = small * scale[:, None]
    bounds = np.stack([scale, *(np.linalg.norm(x, axis=1) for x in (values, rounded, values - rounded))])
    return pa.table({
        "dim": rows.column("dim")[:1], "block": rows.column("block")[:1], "ids": [ids.tobytes()],
        "vectors": [values.tobytes()], "small": [small.astype(np.int8).tobytes()], "bounds": [bounds.tobytes()],
    })


def pack_blocks(rows: DataFrame, per_block: int) -> DataFrame:
    """Blocks of about ``per_block`` vectors of equal length, numbered from 0 for each length."""
    sizes = rows.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / per_block).cast("int").alias("blocks"))
    placed = rows.join(F.broadcast(sizes), "dim").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    return placed.select("dim", "block", "id", "vector").groupBy("dim", "block").applyInArrow(
        _pack, "dim int, block int, ids binary, vectors binary, small binary, bounds binary")


def best_in_tile(q: dict, v: dict, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its id, and ids and scores of its ``k`` best in this tile, best first."""
    dim = q["vectors"].shape[1]
    exact = np.float32 if dim * 127 * 127 < 2**24 else np.float64  # products of 8-bit values stay whole numbers
    columns = v["small"].astype(exact).T
    v_scale, v_length, v_rounded, v_cut = v["bounds"]
    for first in range(0, len(q["ids"]), 128):
        some = slice(first, first + 128)
        ids = q["ids"][some]
        scale, _, rounded, cut_off = (b[some, None] for b in q["bounds"])
        near = (q["small"][some].astype(exact) @ columns) * (scale * v_scale)
        error = rounded * v_cut + cut_off * v_length + 1e-9 * rounded * v_rounded
        own = ids[:, None] == v["ids"]
        least = np.where(own, -np.inf, near - error)
        reach = np.partition(least, -k, axis=1)[:, -k, None] if least.shape[1] > k else -np.inf
        rows, cols = np.nonzero((near + error >= reach) & ~own)
        score = np.empty(len(rows))
        for i in range(0, len(rows), PAIRS_AT_ONCE):
            part = slice(i, i + PAIRS_AT_ONCE)
            score[part] = (q["vectors"][first + rows[part]] * v["vectors"][cols[part]]).sum(axis=1)
        order = np.lexsort((v["ids"][cols], -score, rows))
        starts = np.searchsorted(rows, np.arange(len(ids) + 1))
        for i, query in enumerate(ids):
            best = order[starts[i] : starts[i + 1]][:k]
            yield query, v["ids"][cols[best]], score[best]


def _search(k: int):
    def unpack(row, prefix: str) -> dict:
        ids = np.frombuffer(getattr(row, prefix + "ids"), np.int64)
        return {
            "ids": ids, "vectors": np.frombuffer(getattr(row, prefix + "vectors")).reshape(len(ids), -1),
            "small": np.frombuffer(getattr(row, prefix + "small"), np.int8).reshape(len(ids), -1),
            "bounds": np.frombuffer(getattr(row, prefix + "bounds")).reshape(4, -1),
        }

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tiles in batches:
            for row in tiles.itertuples():
                found = list(best_in_tile(unpack(row, "q_"), unpack(row, ""), k))
                yield pd.DataFrame(found, columns=["query_id", "ids", "scores"])

    return search


def _merge(k: int):
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: dict[int, list] = {}
        for lists in batches:
            for query, ids, scores in zip(lists["query_id"], lists["ids"], lists["scores"]):
                heap = heaps.setdefault(query, [])
                for item in zip(scores.tolist(), (-ids).tolist()):
                    if len(heap) < k:
                        heapq.heappush(heap, item)
                    elif item > heap[0]:
                        heapq.heapreplace(heap, item)
        out = [(q, r, -i, s) for q, heap in heaps.items() for r, (s, i) in enumerate(sorted(heap, reverse=True), 1)]
        yield pd.DataFrame(out, columns=["query_id", "rank", "id", "score"])

    return merge


def nearest(vectors: DataFrame, is_query: Column, k: int, vector: str = "embedding", vector_id: str = "vec_id") -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` nearest rows of every row that ``is_query`` selects."""
    rows = vectors.filter(usable(vector) & F.col(vector_id).isNotNull()).select(
        F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("dim"), is_query.alias("is_query"))
    blocks = cut(pack_blocks(rows, VECTORS_PER_BLOCK))
    queries = pack_blocks(rows.filter("is_query"), QUERIES_PER_BLOCK)
    queries = queries.select("dim", *(F.col(c).alias("q_" + c) for c in ("ids", "vectors", "small", "bounds")))
    numbers = blocks.select("dim", "block")
    tiles = queries.join(numbers, "dim").join(blocks, ["dim", "block"])
    lists = tiles.mapInPandas(_search(k), "query_id long, ids array<long>, scores array<double>")
    return lists.repartition("query_id").mapInPandas(_merge(k), "query_id long, rank int, id long, score double")
