"""Related postings against all pairs."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from helpers import metadata, snapshot
from joblake.operators import related
from joblake.sources import tables as TB


def _check(snapshots, k: int = 5) -> float:
    """Checks each listed pair; returns the share of the best possible similarity that was found."""
    skills = {r["uuid"]: set(r["skills"]) for r in related.skill_sets(snapshots).collect()}

    def similarity(a, b):
        return len(skills[a] & skills[b]) / len(skills[a] | skills[b])

    found = defaultdict(list)
    for r in related.related_postings(snapshots, k).orderBy("uuid", "rank").collect():
        found[r["uuid"]].append(r)
    for uuid, rows in found.items():
        others = [r["related_uuid"] for r in rows]
        assert uuid not in others and len(set(others)) == len(others) <= k
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert [r["similarity"] for r in rows] == [similarity(uuid, o) for o in others]
        assert [r["similarity"] for r in rows] == sorted((r["similarity"] for r in rows), reverse=True)
        assert rows[-1]["similarity"] > 0
    best = sum(sum(sorted((similarity(a, b) for b in skills if a != b), reverse=True)[:k]) for a in skills)
    return sum(r["similarity"] for rows in found.values() for r in rows) / best


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_all_similarity_is_found(spark, data_root, name):
    assert _check(TB.posting_snapshots(spark, os.path.join(data_root, name))) == pytest.approx(1)


def _posting(uuid, *skills, date="2026-04-02", updated="2026-04-01T00:00:00.000Z"):
    return {"uuid": uuid, "crawl_date": dt.date.fromisoformat(date), "title": "t", "metadata": metadata(updated),
            "skills": [{"uuid": "s", "skill": s} for s in skills]}


def test_long_lists_find_their_best_partners_among_many_short_ones(spark):
    """Made-up postings: lists of 1 to 8 skills out of few, so that every skill and most groups of skills are popular."""
    draw = random.Random(4)
    rows = [_posting(f"p{i}", *draw.sample([f"skill {j}" for j in range(12)], draw.randint(1, 8))) for i in range(900)]
    assert _check(snapshot(spark, rows)) == pytest.approx(1)


def test_long_lists_popular_skills_and_spelling(spark):
    """Made-up postings: groups of long similar lists that all share one skill."""
    rows = [_posting(f"g{g}-{i}", "SQL", *(f"skill {g} {j}" for j in range(20) if j % 10 != i)) for g in range(8) for i in range(9)]
    assert _check(snapshot(spark, rows)) == pytest.approx(1)

    rows = [_posting("a", " Data  Entry", "data entry", "ＳＱＬ"), _posting("b", "sql", "DATA ENTRY"), _posting("c"),
            _posting("d", "", None), _posting("e", "sql", date="2026-04-01"), _posting("f", "cooking")]
    found = {tuple(r) for r in related.related_postings(snapshot(spark, rows)).collect()}
    assert found == {("a", 1, "b", 1.0), ("b", 1, "a", 1.0)}
    assert related.related_postings(snapshot(spark, [])).count() == 0
