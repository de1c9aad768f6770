"""Repairs the structure of conversations with the cheapest edits, and keeps an audit of them.

A sound conversation is empty, or it alternates between user and assistant, from a
user's turn to an assistant's, after one system turn at most.  Going through the turns
in order, the cheapest edits are kept for each role that the repaired part can
end with.  These edits are chains of linked nodes, so chains that begin alike
share their beginning.  Where two chains cost the same, the one whose letters sort
first stays: each node knows its ancestors at distances of powers of two and a
rolling hash of the letters up to it, which finds the first difference in a few
steps.  Equal hashes are checked letter by letter, down to the node that both share.

Edits are K (keep), R (give the turn the role that fits), D (delete) and I (insert a
turn without text).  Blank and repeated turns must go; truncated turns may stay at a price.

Turns are ordered by position, null first, and those of equal position by a digest of role and
text.  Null roles and texts count as empty; a role is known by its first letter.
Rows without a conversation id are left out, repeated rows are repeated turns, other columns are
never read.  An empty table has no result.  A task holds the edits of one
conversation (not its texts) at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblake.llm.common import ASCII_SPACES, text_or_empty
from joblake.session import stage

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: By a role's first letter, the letters of the roles it may follow; "" is the start.
AFTER = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
ROLES = {"u": "user", "a": "assistant"}
BASE, MODULUS = 1_000_003, 2**61 - 1
FAULTS = ("blank", "duplicate", "truncated")


class Edits:
    """A chain of edits: its last letter, and links to the shorter chains it continues."""

    __slots__ = ("size", "hash", "last", "up")

    def __init__(self, before: Edits | None = None, last: str = ""):
        self.last = last
        self.size, self.hash, self.up = 0, 0, []
        if before is not None:
            self.size = before.size + 1
            self.hash = (before.hash * BASE + ord(last)) % MODULUS
            self.up.append(before)
            while len(self.up[-1].up) >= len(self.up):
                self.up.append(self.up[-1].up[len(self.up) - 1])

    def first(self, size: int) -> Edits:
        """The chain's first ``size`` edits."""
        node = self
        while node.size > size:
            node = node.up[(node.size - size).bit_length() - 1]
        return node

    def letters(self) -> str:
        out, node = [], self
        while node.up:
            out.append(node.last)
            node = node.up[0]
        return "".join(reversed(out))

    def equals(self, other: Edits) -> bool:
        """Whether two chains of the same size have the same letters, without trust in their hashes."""
        a, b = self, other
        while a is not b:
            if a.last != b.last:
                return False
            a, b = a.up[0], b.up[0]
        return True

    def __lt__(self, other: Edits) -> bool:
        size = min(self.size, other.size)
        a, b = self.first(size), other.first(size)
        if a.hash == b.hash:
            return self.size < other.size if a.equals(b) else self.letters() < other.letters()
        for i in reversed(range(len(a.up))):
            if i < len(a.up) and a.up[i].hash != b.up[i].hash:
                a, b = a.up[i], b.up[i]
        return a.last < b.last if a.up[0].equals(b.up[0]) else self.letters() < other.letters()


def cheapest_edits(turns: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best edits for turns given as the first letter of their role and their fault, if any."""

    def offer(ends: dict, role: str, cost: int, before: Edits, letter: str) -> None:
        known = ends.get(role)
        if known is None or cost < known[0]:
            ends[role] = cost, Edits(before, letter)
        elif cost == known[0] and (edits := Edits(before, letter)) < known[1]:
            ends[role] = cost, edits

    def insert(ends: dict) -> dict:
        for role in ROLES:
            for before in AFTER[role]:
                if before in ends:
                    offer(ends, role, ends[before][0] + INSERT, ends[before][1], "I")
        return ends

    ends = insert({"": (0, Edits())})
    for initial, fault in turns:
        new: dict = {}
        for role, (cost, edits) in ends.items():
            offer(new, role, cost + DELETE, edits, "D")
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault == "truncated" else 0
            for role, allowed in AFTER.items():
                if role == initial or role in ROLES:
                    letter, price = ("K", more) if role == initial else ("R", REROLE + more)
                    for before in allowed:
                        if before in ends:
                            offer(new, role, ends[before][0] + price, ends[before][1], letter)
        ends = insert(new)
    cost, edits = min(ends[role] for role in ("", "a") if role in ends)
    return cost, edits.letters()


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted turns."""

    def finish() -> tuple:
        initials = [i for i, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        known = [p for p in places if p is not None]
        gaps = known[-1] - known[0] + 1 - len(set(known)) if known else 0
        faults = [f for _, f in turns]
        return conv, gaps, *(faults.count(f) for f in FAULTS), illegal, *cheapest_edits(turns)

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], list(AUDIT))

    conv, turns, places, seen, done = None, [], [], set(), []
    for batch in batches:
        for c, place, digest, initial, fault in zip(*(x.to_pylist() for x in batch.columns)):
            if c != conv:
                if turns:
                    done.append(finish())
                conv, turns, places, seen = c, [], [], set()
                if len(done) >= 10_000:
                    yield rows(done)
                    done = []
            if fault != "blank" and digest in seen:
                fault = "duplicate"
            seen.add(digest)
            turns.append((initial, fault))
            places.append(place)
    if turns:
        done.append(finish())
    if done:
        yield rows(done)


AUDIT = dict.fromkeys(("conv_id", "gaps", *FAULTS, "illegal", "cost"), "long") | {"audit": "string"}


def _ordered(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, digest, role, text``, without nulls in the last three."""
    role, text = text_or_empty("role"), text_or_empty("text")
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    return turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), digest.alias("digest"), role.alias("role"), text.alias("text"))


def _own_fault(text: Column) -> Column:
    """``blank`` or ``truncated``, as far as the text itself shows it; else empty."""
    end = F.right(F.rtrim(text, F.lit(ASCII_SPACES)), F.lit(1))
    return F.when(end == "", "blank").when(end.isin(".", "!", "?"), "").otherwise("truncated")


def audit(turns: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its positions, turns by their first fault, illegal neighbours, and the edits.

    ``audit`` has a letter per edit, in order, and ``cost`` is their price.
    """
    rows = _ordered(turns).select(
        "conv_id", "turn", "digest", F.substring("role", 1, 1).alias("initial"), _own_fault(F.col("text")).alias("fault"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest").mapInArrow(
        _audit, ", ".join(map(" ".join, AUDIT.items())))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns from each conversation's audit, which comes first, and its sorted turns."""
    conv, letters, next_letter, at, last = None, "", 0, 0, ""
    for batch in batches:
        out = []

        def put(role: str | None, text: str) -> None:
            nonlocal at, last
            role = role or ROLES["a" if last == "u" else "u"]
            out.append((conv, at, role, text))
            at, last = at + 1, role[:1]

        for c, audit, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                conv, letters, next_letter, at, last = c, audit, 0, 0, ""
            else:
                letter = letters[next_letter]
                next_letter += 1
                if letter != "D":
                    put(role if letter == "K" else None, text)
            while letters[next_letter : next_letter + 1] == "I":
                put(None, "")
                next_letter += 1
        kinds = {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string()}
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds.values())], list(kinds))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audit of every conversation, and the repaired turns ``conv_id, turn, role, text``, numbered from 0."""
    audits = stage(audit(turns), "audits")
    rows = _ordered(turns).unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    repaired = (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("audit"), F.asc_nulls_first("turn"), "digest")
        .select("conv_id", "audit", "role", "text").mapInArrow(_apply, "conv_id long, turn long, role string, text string"))
    return audits, repaired
