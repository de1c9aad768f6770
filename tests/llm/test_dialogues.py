"""Prefix trie and repair of conversations against plain Python versions. All turns are made up."""

from __future__ import annotations

import functools
import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from joblake.llm import dialogue_repair, prefix_trie
from joblake.llm.dialogue_repair import Edits, cheapest_edits

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth string"


def _nodes_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set:
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    @functools.cache
    def below(path) -> tuple[int, int]:
        saved = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        parts = [below(c) for c in children[path]]
        return sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts)

    return {
        (m[0], len(path), members[path[:-1]][0] if path else None, len(m), len(children[path]), *below(path),
         hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(path)).encode()).hexdigest())
        for path, m in members.items()}


@pytest.mark.parametrize("shard_turns", [1, 7, 40, 100_000])
def test_trie_matches_prefixes_by_hand(spark, shard_turns):
    rng = random.Random(shard_turns)
    words = [("user", "hi"), ("user", ""), ("assistant", "hi"), ("", "ü"), ("user", "a long answer")]
    conversations = {i: [words[min(rng.randrange(9), 4)] for _ in range(rng.randrange(8))] for i in range(150)}
    conversations |= {i: words[:3] for i in range(200, 260)} | {300: [words[0]] * 200, 301: [words[0]] * 199 + [words[1]], 302: []}
    rows = [(c, t, r or None, x or None, "clash", "clash") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows.append((None, 0, "user", "of no conversation", None, None))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids, shard_turns).collect()
    want = _nodes_by_hand(conversations)
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_trie_of_nothing(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    root = prefix_trie.build_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(5, 0, None, 1, 0, 1, 0)]


def test_closing_parentheses():
    rng = random.Random(1)
    for n in (1, 40, 3000):
        opens, depth = [], 0
        for left in range(2 * n, 0, -1):
            opens.append(depth == 0 or depth < left and rng.random() < 0.6)
            depth += 1 if opens[-1] else -1
        stack, want = [], {}
        for i, o in enumerate(opens):
            if o:
                stack.append(i)
            else:
                want[stack.pop()] = i
        at = np.flatnonzero(opens)
        assert dict(zip(at.tolist(), prefix_trie.Parentheses(np.array(opens)).find_close(at).tolist())) == want


def _cheapest_by_hand(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost, then the first letters, over all edits of a conversation from its end."""

    @functools.cache
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        fits = "a" if last == "u" else "u"
        out = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 3:
            out.append(_plus(5, "I", rest(i, fits, inserted + 1)))
        if i < len(turns):
            initial, fault = turns[i]
            out.append(_plus(2, "D", rest(i + 1, last, 0)))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                out.append(_plus(1 + more, "R", rest(i + 1, fits, 0)))
                if initial == fits or (initial, last) == ("s", ""):
                    out.append(_plus(more, "K", rest(i + 1, initial, 0)))
        return min(out, default=(10**9, ""))

    def _plus(cost: int, letter: str, after: tuple[int, str]) -> tuple[int, str]:
        return cost + after[0], letter + after[1]

    return rest(0, "", 0)


def test_cheapest_edits_match_all_edits_by_hand():
    rng = random.Random(2)
    for _ in range(1500):
        turns = [(rng.choice("suuaa x"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(12))]
        assert cheapest_edits(turns) == _cheapest_by_hand(turns)


def test_chains_sort_like_their_letters_also_when_hashes_collide(monkeypatch):
    rng = random.Random(3)
    for modulus in (dialogue_repair.MODULUS, 3):
        monkeypatch.setattr(dialogue_repair, "MODULUS", modulus)
        chains = [Edits()]
        for _ in range(300):
            chains.append(Edits(rng.choice(chains[-40:]), rng.choice("DK")))
        for _ in range(3000):
            a, b = rng.choices(chains, k=2)
            assert (a < b) == (a.letters() < b.letters())


def test_repair_of_odd_conversations(spark):
    """Texts with planted faults: blank, repeated and cut-off turns, nulls, a long run."""
    rows = {
        1: [(0, "user", "Hello."), (1, "assistant", "Hi!")],
        2: [(None, "user", "Who?"), (0, "user", "Who?"), (4, "assistant", None), (6, None, "You.")],
        3: [(0, "user", "cut")],
        4: [(0, "system", "Rules."), *((i, "user" if i % 2 else "assistant", f"{i}.") for i in range(1, 4001))],
    }
    flat = [(c, t, r, x, "clash", "clash") for c, turns in rows.items() for t, r, x in turns] + [(None, 1, "user", "x", None, None)]
    audits, repaired = dialogue_repair.repair(spark.createDataFrame(flat, SCHEMA).repartition(3))
    got = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[2] == (4, 1, 1, 0, 2, 5, "KDDR")
    assert got[3] == (0, 0, 0, 1, 0, 2, "D")
    assert got[4] == (0, 0, 0, 0, 0, 0, "K" * 4001)
    turns = defaultdict(list)
    for r in repaired.orderBy("conv_id", "turn").collect():
        turns[r["conv_id"]].append((r["role"], r["text"]))
    assert turns[1] == [("user", "Hello."), ("assistant", "Hi!")]
    assert turns[2] == [("user", "Who?"), ("assistant", "You.")]
    assert Counter(map(len, turns.values())) == {2: 2, 4001: 1}
    none = dialogue_repair.repair(spark.createDataFrame([], SCHEMA))
    assert [df.count() for df in none] == [0, 0]
