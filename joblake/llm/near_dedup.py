"""Near duplicates by circulant MinHash, confirmed on full shingle sets.

A text's set holds its distinct shingles of five words; a text with fewer words
has its whole word sequence as one shingle; one without words has an empty set
and links with nothing.  Two texts are linked when their sets' Jaccard
similarity reaches the threshold, and linked texts form groups.

Signatures need two permutations only.  The first scatters shingles over a ring
of slots, the second ranks the slots; shifting the second by 0, 1, 2, ... slots
gives all coordinates.  In the table of the second permutation the coordinates
of one shingle are therefore one contiguous slice, and a signature is the
minimum of such slices.

1. Texts with equal sets become one class, named by its smallest id.
2. Signatures are cut into bands; each bucket's classes are paired with the
   bucket's smallest class only, and the pairs are confirmed on the full sets.
3. Buckets whose classes are still in different groups are compared in tiles of
   bounded size, by signatures alone.  Only texts of classes in different groups with
   close signatures are fetched, once per tile; they are confirmed on the full sets,
   and a tile returns only links that join two groups.

So a group of thousands of near copies costs one pair per copy, and no pair is
left out for the size of its bucket.  The bands follow the threshold: two texts
that just reach it share no bucket with a probability below 1e-4, closer ones with less.
Of pairs that only a tile compares, about 2 in 10,000 at a similarity of 0.8 have
signatures too far apart to be looked at.

Null texts count as empty.  Rows with a null id are never linked.  Repeated rows
have equal sets and fall into one class; different texts under one id are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from joblake.llm.common import return_memory
from joblake.operators.components import smallest_reachable
from joblake.session import cut

WORDS = 5
PERCENT = 85
COORDINATES = 256
LONGEST_BAND = 8
MISSED = 1e-4
SLOTS = 1 << 20
TILE = 1024
MARGIN = 0.09
LARGE = 0.001
PAIRS_AT_ONCE = 10_000
_ODD = np.random.default_rng(5).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        h = self[word] = xxh3_64_intdigest(word)
        return h


_HASHES = WordHashes()


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles.

    Bytes are split at ASCII white space and lower-cased in A-Z only.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    if len(parts) < words:
        return np.array([xxh3_64_intdigest(b" ".join(parts), 1)], np.uint64)
    one = np.fromiter(map(_HASHES.__getitem__, parts), np.uint64, len(parts))
    n = len(parts) - words + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(words):
        mixed += one[i : i + n] * _ODD[i]
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


def rank_table(coordinates: int = COORDINATES, slots: int = SLOTS) -> np.ndarray:
    """All slices of the second permutation, as rows of a view; the ring is closed at its end."""
    ring = np.random.default_rng(7).permutation(slots).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[: coordinates - 1]]), coordinates)


def signature(shingles: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty set."""
    slot = ((shingles * _ODD[60]) >> np.uint64(32)).astype(np.int64) % len(table)
    least = table[slot[:2048]].min(axis=0)
    for i in range(2048, len(slot), 2048):
        np.minimum(least, table[slot[i : i + 2048]].min(axis=0), out=least)
    return least


def banding(percent: int) -> tuple[int, int]:
    """Number and length of the bands: the longest with which few enough pairs at the threshold share none."""
    for length in range(LONGEST_BAND, 1, -1):
        if (1 - (percent / 100) ** length) ** (COORDINATES // length) <= MISSED:
            return COORDINATES // length, length
    return COORDINATES, 1


def band_keys(sig: np.ndarray, bands: int, length: int) -> np.ndarray:
    """One 64-bit key per band, different for equal values in different bands."""
    rows = sig[: bands * length].reshape(bands, length).astype(np.uint64) + np.uint64(1)
    keys = np.arange(1, bands + 1, dtype=np.uint64) * _ODD[61]
    for i in range(length):
        keys = (keys ^ rows[:, i]) * _ODD[10 + i]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _sketch(percent: int):
    """Sizes, digests, band keys and signatures of the texts' sets."""
    bands_of = banding(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rank_table()
        for docs in batches:
            sizes, sets, bands, sketches = [], [], [], []
            for text in docs.column(1):
                s = shingle_set(text.as_py())
                sig = signature(s, table) if len(s) else None
                sizes.append(len(s))
                sets.append(xxh3_128_digest(s.tobytes()) if len(s) else None)
                bands.append(band_keys(sig, *bands_of) if len(s) else None)
                sketches.append(sig.astype(np.uint8).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays([
                docs.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
            ], ["id", "n_shingles", "set", "bands", "sketch"])
        return_memory()

    return sketch


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two non-empty sets reaches the threshold."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _confirmed(percent: int):
    """Keeps pairs of texts whose full sets are similar enough."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            known: dict[int, np.ndarray] = {}
            good = []
            for a, b, text_a, text_b in zip(pairs["a"], pairs["b"], pairs["text_a"], pairs["text_b"]):
                if b not in known:
                    known = {b: shingle_set(text_b)}
                good.append(linked(shingle_set(text_a), known[b], percent))
            yield pairs.loc[np.array(good, bool), ["a", "b"]]
        return_memory()

    return keep


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose texts (``id, text``) are linked.

    A text ``b`` that very many others are paired with is given to several tasks.
    """
    sizes = pairs.groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.xxhash64("a"), F.ceil(F.col("n") / PAIRS_AT_ONCE)).cast("int")
    parted = cut(join_groups(pairs, sizes, "b").select("a", "b", part.alias("part")))
    with_a = texts.join(parted, F.col("id") == F.col("a")).select("a", "b", "part", F.col("text").alias("text_a"))
    of_b = texts.join(parted.select("b", "part").distinct(), F.col("id") == F.col("b")).select("b", "part", F.col("text").alias("text_b"))
    return with_a.join(of_b, ["b", "part"]).select("a", "b", "text_a", "text_b").mapInPandas(_confirmed(percent), "a long, b long")


def _by_tile(work):
    """Gives ``work`` the rows of one tile at a time; rows are sorted by ``key`` and ``tile``."""

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for rows in batches:
            rows = rows if carried is None else pd.concat([carried, rows], ignore_index=True)
            if not len(rows):
                continue
            key = rows[["key", "tile"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
            for s, e in zip(starts, starts[1:]):
                yield work(rows.iloc[s:e])
            carried = rows.iloc[starts[-1] :]
        if carried is not None:
            yield work(carried)
        return_memory()

    return tiles


def _close(tile: pd.DataFrame, percent: int):
    """For each row of a tile, the later ones with a close signature among those that ``groups`` tells apart."""
    sig = np.frombuffer(b"".join(tile["sketch"]), np.uint8).reshape(len(tile), -1)
    n = tile["n_shingles"].to_numpy()

    def after(i: int, groups: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(groups[i + 1 :] != groups[i]) + i + 1
        at = at[100 * np.minimum(n[at], n[i]) >= percent * np.maximum(n[at], n[i])]
        return at[(sig[at] == sig[i]).mean(axis=1) >= percent / 100 - MARGIN]

    return after


def _with_close_ones(percent: int):
    """The rows of a tile that have a close signature in another group."""

    def rows(tile: pd.DataFrame) -> pd.DataFrame:
        after, group, kept = _close(tile, percent), tile["label"].to_numpy(), np.zeros(len(tile), bool)
        for i in range(len(tile) - 1):
            at = after(i, group)
            kept[at] = True
            kept[i] |= len(at) > 0
        return tile[kept]

    return _by_tile(rows)


def _joining_links(percent: int):
    """Links within a tile that join two groups; its rows have their texts."""

    def links(tile: pd.DataFrame) -> pd.DataFrame:
        after, ids, texts = _close(tile, percent), tile["id"].to_numpy(), tile["text"].to_numpy()
        group = pd.factorize(tile["label"])[0]  # joined groups take one number
        sets: dict[int, np.ndarray] = {}
        found = []
        for i in range(len(tile) - 1):
            if (group == group[0]).all():
                break
            for j in after(i, group):
                if group[i] != group[j]:
                    for k in (i, j):
                        if k not in sets:
                            sets[k] = shingle_set(texts[k])
                    if linked(sets[i], sets[j], percent):
                        found.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return _by_tile(links)


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row per key and the number ``n`` of its rows.

    Groups with more than a ``LARGE`` share of all rows, of which there are fewer
    than ``1 / LARGE``, are joined by broadcast, so that none lands in one task.
    """
    limit = LARGE * (groups.agg(F.sum("n")).first()[0] or 0)
    large = F.broadcast(groups.filter(F.col("n") > limit))
    others = rows.join(large, key, "left_anti").join(groups.filter(F.col("n") <= limit), key)
    return rows.join(large, key).unionByName(others)


def find_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """One row per document: ``id, n_shingles, component_id`` (the smallest id it is linked with, through others too).

    Ids are integers.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = cut(texts.mapInArrow(_sketch(percent), "id long, n_shingles long, set binary, bands array<long>, sketch binary"))
    full = rows.filter("set is not null and id is not null")
    classes = cut(full.groupBy("set").agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("n")))
    members = cut(join_groups(full.select("id", "set"), classes, "set").select("id", "class"))
    named = members.filter("id = class").select("id").distinct()
    heads = cut(full.join(named, "id").dropDuplicates(["id", "set"]).select("id", "n_shingles", "bands", "sketch"))

    buckets = heads.select("id", F.explode("bands").alias("key"))
    first = cut(buckets.groupBy("key").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    shared = cut(join_groups(buckets, first, "key").select("key", "id", "b", "n"))
    star = cut(shared.filter("id <> b").select(F.col("id").alias("a"), "b").distinct())
    repeated = members.groupBy("id").agg(F.min("class").alias("b"), F.max("class").alias("top")).filter("b <> top")
    same_id = members.join(repeated.select("id", "b"), "id").filter("class <> b").select(F.col("class").alias("a"), "b")
    links = cut(confirm(star, texts, percent).unionByName(same_id))
    labels = smallest_reachable(links)

    labelled = shared.join(labels, F.col("id") == F.col("node"), "left").select(
        "key", "id", "n", F.coalesce("label", "id").alias("label"))
    mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low <> high")
    parts = F.ceil(F.col("n") / TILE).cast("int")
    slot = F.pmod(F.xxhash64("id"), parts).cast("int")
    tiles = (
        labelled.join(mixed.select("key"), "key")
        .withColumn("slot", slot)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("key", (F.least("slot", "other") * parts + F.greatest("slot", "other")).cast("long").alias("tile"), "id", "label")
        .join(heads.select("id", "n_shingles", "sketch"), "id")
        .repartition("key", "tile").sortWithinPartitions("key", "tile")
    )
    close = cut(tiles.mapInPandas(_with_close_ones(percent), tiles.schema)).join(texts, "id")
    more = cut(
        close.repartition("key", "tile").sortWithinPartitions("key", "tile").mapInPandas(_joining_links(percent), "a long, b long"))
    if not more.isEmpty():
        labels = smallest_reachable(links.unionByName(more))

    of_class = members.join(labels, F.col("class") == F.col("node"), "left").select(
        "id", F.coalesce("label", "class").alias("component_id")).distinct()
    return rows.select("id", "n_shingles").join(of_class, "id", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` whose id names their group, and rows with a null id; columns unchanged."""
    gone = find_groups(docs, text, doc_id, percent).filter("id <> component_id").select("id").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("id"))
    return rows.join(gone, "id", "left_anti").select("row.*")
