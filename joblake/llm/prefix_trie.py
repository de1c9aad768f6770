"""The trie of conversation prefixes, with what its sharing saves.

Conversations that begin with the same turns share a path of the trie.  They are
sorted by their turns' digests and cut into shards of bounded size.  A shard
writes its part of the trie as balanced parentheses and answers everything from
them: a node's subtree ends at its closing parenthesis, found through the least
excess of ever larger blocks; its leaves are the pairs ``()`` inside; members and
savings are differences of running sums.

Only the paths to a shard's first and last conversation can go on in other
shards.  These spines are merged by their prefix digests: their members and
children are summed, then the savings and leaves of the spine nodes are added up
along each shard's paths.  They are few, so a prefix that most conversations
share costs a row per shard, and its members are never gathered.

A turn is its role and text; null ones count as empty.  Turns are ordered by
position, null first, and turns of equal position by their digests, so the result
never depends on the order of rows; repeated rows are repeated turns.  Rows without
a conversation id are left out.  A conversation's digests (16 bytes a turn) must fit
in a task, its texts need not.  Without conversations there is no trie, not even a
root.  Other columns are never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joblake.llm.common import digest_lines, text_or_empty
from joblake.session import stage

DIGEST = 16
SHARD_TURNS = 500_000
BLOCK = 64
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PART = {
    "shard": "long", "branch": "int", "slot": "int", "depth": "int", "key": "binary", "parent_key": "binary",
    "conv_id": "long", "parent_conv_id": "long", "length": "long", **dict.fromkeys(COUNTS, "long"), "first_end": "long", "ends": "string",
}


class Parentheses:
    """A sequence of opening (True) and closing parentheses."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        size = 1 << max(0, (-(-len(opens) // BLOCK) - 1).bit_length())
        padded = np.full(size * BLOCK, np.iinfo(np.int64).max)
        padded[: len(opens)] = self.excess
        self.least = [padded.reshape(size, BLOCK).min(axis=1)]  # of blocks, of pairs of blocks, of pairs of pairs ...
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(axis=1))
        self.padded = padded
        leaves = np.zeros(len(opens), np.int64)
        leaves[:-1] = opens[:-1] & ~opens[1:]
        self.leaves = np.r_[0, np.cumsum(leaves)]

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """For opening parentheses, the places of the closing ones: the next of lower excess than the opening one."""
        goal, out = self.excess[at] - 1, np.full(len(at), -1)
        left = np.arange(len(at))
        for step in range(1, BLOCK):  # inside the block
            here = at[left] + step
            inside = here // BLOCK == at[left] // BLOCK
            found = inside & (self.padded[np.minimum(here, len(self.padded) - 1)] <= goal[left])
            out[left[found]] = here[found]
            left = left[~found & inside]
            if not len(left):
                break
        left = np.flatnonzero(out < 0)
        node, level = at[left] // BLOCK, np.zeros(len(left), np.int64)
        going = np.arange(len(left))
        while len(going):  # up, until the neighbour to the right holds the goal
            n, lv = node[going], level[going]
            beside = self._least(np.minimum(n + 1, (len(self.least[0]) >> lv) - 1), lv)
            found = (n % 2 == 0) & (beside <= goal[left[going]])
            node[going] = np.where(found, n + 1, n // 2)
            level[going] += ~found
            going = going[~found]
        for lv in range(len(self.least) - 1, 0, -1):  # down, to the first block that holds it
            down = np.flatnonzero(level == lv)
            first = 2 * node[down]
            node[down] = first + (self.least[lv - 1][first] > goal[left[down]])
            level[down] -= 1
        out[left] = node * BLOCK + (self.padded.reshape(-1, BLOCK)[node] <= goal[left, None]).argmax(axis=1)
        return out

    def _least(self, node: np.ndarray, level: np.ndarray) -> np.ndarray:
        out = np.empty(len(node), np.int64)
        for lv in np.unique(level):
            out[level == lv] = self.least[lv][node[level == lv]]
        return out


def _common_depth(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common."""
    most = min(len(a), len(b)) // DIGEST
    if a[: most * DIGEST] == b[: most * DIGEST]:
        return most
    x, y = (np.frombuffer(p, np.uint8, most * DIGEST).reshape(most, DIGEST) for p in (a, b))
    return int((x != y).any(axis=1).argmax())


def _prefix_keys(path: bytes) -> list[bytes]:
    """The digests of a path's prefixes, from the empty one on."""
    so_far, keys = hashlib.sha256(), [hashlib.sha256().digest()[:DIGEST]]
    for i in range(0, len(path), DIGEST):
        so_far.update(path[i : i + DIGEST])
        keys.append(so_far.copy().digest()[:DIGEST])
    return keys


def _encode_shard(ids: list[int], paths: list[bytes], lengths: list[list[int]]) -> pa.RecordBatch:
    """All nodes of one shard's conversations, sorted by path and id; those on its two spines come with their keys."""
    n = np.array([len(p) // DIGEST for p in paths])
    shared = np.array([-1, *map(_common_depth, paths, paths[1:])])  # the first one opens the root too
    opened, before = n - shared, np.r_[-1, n[:-1]]
    closed = before - shared
    runs = np.c_[closed, opened].ravel()
    opens = np.r_[np.repeat(np.tile([False, True], len(n)), runs), np.zeros(n[-1] + 1, bool)]
    tree = Parentheses(opens)

    at = np.flatnonzero(opens)
    depth = tree.excess[at] - 1
    ends = tree.find_close(at)
    owner = np.repeat(np.arange(len(n)), opened)
    length = np.fromiter((lengths[c][d - 1] if d else 0 for c, d in zip(owner.tolist(), depth.tolist())), np.int64, len(at))
    conv_at = np.cumsum(runs)[1::2] - 1  # the parenthesis after which each conversation ends
    first, last = np.searchsorted(conv_at, at), np.searchsorted(conv_at, ends)
    members = last - first
    ids_array = np.array(ids, np.int64)
    smallest = np.minimum.reduceat(np.r_[ids_array, ids_array[-1]], np.c_[first, last].ravel())[::2]

    up, parent = [-1] * (int(n.max()) + 2), np.empty(len(at), np.int64)
    for i, d in enumerate(depth.tolist()):
        parent[i] = up[d]
        up[d + 1] = i
    children = np.bincount(parent[1:], minlength=len(at))

    # The spines: the path to the first conversation, and what the path to the last one adds.
    left, fork = n[0] + 1, _common_depth(paths[0], paths[-1])
    slot, branch = np.full(len(at), -1), np.full(len(at), -1)
    slot[:left] = np.arange(left)
    branch[:left] = np.where(np.arange(left) <= fork, 0, 1)
    right, i = [], len(at) - 1
    while slot[i] < 0:
        right.append(i)
        i = parent[i]
    right = np.array(right[::-1], np.int64)
    slot[right] = left + np.arange(len(right))
    branch[right] = 2
    spine = slot >= 0
    children -= np.bincount(parent[spine & (parent >= 0)], minlength=len(at))

    # Sums over subtrees, in which the spines' own share is still missing.
    saved = np.where(spine, 0, (members - 1) * length)
    upto, leaf = np.r_[0, np.cumsum(saved)], np.r_[0, np.cumsum(spine & (ends == at + 1))]
    stop = np.searchsorted(at, ends)
    own = np.arange(len(at))
    saved = upto[stop] - upto[own]
    leaves = tree.leaves[ends] - tree.leaves[at] - (leaf[stop] - leaf[own])

    keys = [None] * len(at)
    for path, nodes in ((paths[0], np.arange(left)), (paths[-1], right)):
        of_path = _prefix_keys(path)
        for i in nodes.tolist():
            keys[i] = of_path[depth[i]]
    starts = np.searchsorted(conv_at, at, "left")
    stops = np.searchsorted(conv_at, at, "right")
    listed = [",".join(map(str, ids[a:b])) for a, b in zip(starts.tolist(), stops.tolist())]
    ended = [x if s else hashlib.sha256(x.encode()).hexdigest() for x, s in zip(listed, spine.tolist())]
    parent_slot = np.where(parent >= 0, slot[parent], -1)
    known = ~spine & (parent_slot < 0)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(at), ids[0])), pa.array(branch.astype(np.int32)),
        pa.array(np.where(spine, slot, parent_slot).astype(np.int32)), pa.array(depth.astype(np.int32)),
        pa.array(keys, pa.binary()), pa.array([keys[p] if s and p >= 0 else None for p, s in zip(parent.tolist(), spine.tolist())], pa.binary()),
        pa.array(smallest), pa.array(smallest[parent], mask=~known), pa.array(length),
        pa.array(members), pa.array(children), pa.array(leaves), pa.array(saved),
        pa.array(ids_array[np.minimum(starts, len(ids) - 1)], mask=~spine | (starts == stops)), pa.array(ended, pa.string()),
    ], list(PART))


def _encode(shard_turns: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, paths, lengths, turns = [], [], [], 0
        for batch in batches:
            for conv, path, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(conv)
                paths.append(path)
                lengths.append(sizes)
                turns += len(sizes) + 1
                if turns >= shard_turns:
                    yield _encode_shard(ids, paths, lengths)
                    ids, paths, lengths, turns = [], [], [], 0
        if ids:
            yield _encode_shard(ids, paths, lengths)

    return encode


def paths_of(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, lengths``: the digests of a conversation's turns in order, and their texts' code points."""
    role, text = text_or_empty("role"), text_or_empty("text")
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("length")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.length").alias("lengths"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct prefix of the conversations ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` lists further ``conv_id``, which end at the root unless they have turns.  A node is
    named by its ``depth`` and its smallest member ``conv_id``; it has its parent's
    smallest member, the number of its members, children and leaves below, the code
    points saved below by storing shared turns once, and the digest of the members that end there.
    """
    paths = stage(paths_of(turns, conversations), "paths")
    nodes = stage(
        paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .select("conv_id", "path", "lengths").mapInArrow(_encode(shard_turns), ", ".join(map(" ".join, PART.items()))), "trie-shards")
    spines = nodes.filter("key is not null")

    whole = spines.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.first("length").alias("length"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("inner_children"),
        F.min("shard").alias("counted_in"))
    merged = stage(
        whole.join(whole.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more")), "key", "left")
        .withColumn("n_children", F.col("inner_children") + F.coalesce("more", F.lit(0)))
        .join(whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key", "left"), "trie-spines")

    # Each merged node counts in one of its shards, for itself and all above it.
    here = F.col("shard") == F.col("counted_in")
    down = Window.partitionBy("shard", "branch").orderBy(F.desc("depth"))
    limbs = Window.partitionBy("shard")
    own = {"n_leaves": (F.col("m.n_children") == 0).cast("long"), "saved_tokens": (F.col("m.n_convs") - 1) * F.col("m.length")}
    shares = spines.alias("s").join(merged.alias("m"), "key").select(
        "key", "shard", "branch", "s.depth", *(F.col(f"s.{c}").alias(f"inner_{c}") for c in own),
        *(F.when(here, v).otherwise(0).alias(c) for c, v in own.items()))
    sums = shares.repartition("shard").select("key", *(
        (F.col(f"inner_{c}") + F.sum(c).over(down)
         + F.when(F.col("branch") == 0, F.sum(F.when(F.col("branch") > 0, F.col(c)).otherwise(0)).over(limbs)).otherwise(0)).alias(c)
        for c in own)).groupBy("key").agg(*(F.sum(c).alias(c) for c in own))
    ends = digest_lines(spines.filter("first_end is not null"), "key", "first_end", "ends", ",").withColumnRenamed("sha256", "ends_sha256")
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *COUNTS, "ends_sha256"]
    shared = merged.join(sums, "key").join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

    above = spines.select("shard", "slot", "key").join(merged.select("key", F.col("conv_id").alias("above")), "key").drop("key")
    inner = nodes.filter("key is null").join(above, ["shard", "slot"], "left").withColumns(
        {"parent_conv_id": F.coalesce("parent_conv_id", "above"), "ends_sha256": F.col("ends")})
    return shared.select(*columns).unionByName(inner.select(*columns))
