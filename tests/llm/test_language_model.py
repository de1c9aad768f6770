"""The n-gram language model against counts by hand and held-out texts. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from joblake.llm import lm_scoring
from joblake.llm.queries import language_model_scores

SCHEMA = "doc_id string, text string, row string, word string, n string"


def _sentences(seed: int, n: int) -> list[str]:
    """Texts in which each word mostly decides the next one."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        word, words = rng.randrange(50), []
        for _ in range(rng.randint(5, 60)):
            words.append(f"w{word}")
            word = (7 * word + 3) % 50 if rng.random() < 0.8 else rng.randrange(50)
        out.append(" ".join(words))
    return out


TEXTS = [None, "", " \n\t ", "One  two\x0btwo", "ONE é É", "unseen", *_sentences(1, 200)]


def _tokens(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^ \t-\r]+", text or "")] + [""]


@pytest.mark.parametrize("share", [lm_scoring.SHARE, 0.01])
def test_single_word_scores_match_counts_by_hand(spark, share):
    rows = [(str(i) if i else None, t, "clash", "clash", "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[7:8], SCHEMA).repartition(3)
    model = lm_scoring.fit(docs.filter("doc_id <> '5'"), share=share)
    counts = Counter(w for i, t in enumerate([*TEXTS, TEXTS[7]]) if i not in (0, 5) for w in _tokens(t))
    total = sum(counts.values()) + len(counts) + 1
    assert (model.n_tokens, model.n_words) == (sum(counts.values()), len(counts))
    got = lm_scoring.score(docs, model).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        words = _tokens(TEXTS[int(r["id"] or 0)])
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words))
        assert r["score"] < 0


def test_model_knows_which_words_follow(spark):
    learn = spark.createDataFrame([(str(i), t) for i, t in enumerate(_sentences(2, 400))], "doc_id string, text string")
    new = spark.createDataFrame([(str(i), t) for i, t in enumerate(_sentences(3, 50))], "doc_id string, text string")
    scores = lm_scoring.score(new, lm_scoring.fit(learn)).agg({"score": "sum", "base_score": "sum"}).first()
    assert scores["sum(score)"] > 0.65 * scores["sum(base_score)"]


def test_probabilities_after_a_context_add_up_to_one(spark):
    learn = spark.createDataFrame([(t,) for t in _sentences(4, 300)], "text string")
    model = lm_scoring.fit(learn)
    total = model.n_tokens + model.n_words + 1
    for context in ([b"w3"], [b"w3", b"w24"], [b"w24", b"w3"]):
        before = [model.frequent[w] for w in context]
        codes = np.array([x for w in model.frequent.values() for x in (-1, *before, w)])
        p = lm_scoring.token_probabilities(codes, model.frequent_counts, model.filter, model.order, total)
        assert sum(p[len(before) + 1 :: len(before) + 2]) == pytest.approx(1, abs=0.15)


def test_rare_sequences_count_in_a_large_corpus(spark):
    """A text learned once among 1,200,000 other tokens is far more probable than its words in another order."""
    rng = random.Random(6)
    words = [f"w{rng.randrange(1000)}" for _ in range(40)]
    shuffled = rng.sample(words, len(words))
    fill = spark.range(30_000).selectExpr("concat_ws(' ', transform(sequence(1, 39), i -> concat('w', abs(hash(id, i)) % 1000))) AS text")
    model = lm_scoring.fit(fill.union(spark.createDataFrame([(" ".join(words),)], "text string")))
    assert lm_scoring.SHARE * model.n_tokens > 1
    asked = spark.createDataFrame([("learned", " ".join(words)), ("other", " ".join(shuffled))], "doc_id string, text string")
    scores = {r["id"]: r for r in lm_scoring.score(asked, model).collect()}
    assert scores["learned"]["base_score"] == pytest.approx(scores["other"]["base_score"])
    assert scores["learned"]["score"] > 0.7 * scores["other"]["score"]


def test_texts_that_were_learned_are_read_once_to_score_them(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def reading(text):
        read.add(1)
        return text

    texts = [*TEXTS, *TEXTS[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3).withColumn("text", reading("text"))
    learned = F.when(F.col("doc_id") != 9, F.col("doc_id") % 7 != 2)  # null counts as not learned
    model = lm_scoring.fit(docs.filter(learned))
    before = read.value
    got = lm_scoring.score(docs, model, learned=learned).collect()
    assert read.value - before == len(texts)
    assert sorted(got) == sorted(lm_scoring.score(docs, model).collect())


def test_query_sends_every_document_once(spark, tmp_path, capsys):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    language_model_scores(spark, str(tmp_path)).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_filter_returns_counts_down_to_their_level():
    keys = np.arange(1, 20_001, dtype=np.uint64) * np.uint64(77)
    counts = np.random.default_rng(5).zipf(1.5, 20_000).clip(1, 10**6) * 3
    found = lm_scoring.CountFilter(keys, counts, 3).counts(keys)
    assert (found >= counts / lm_scoring.LEVEL_STEP).all()
    assert (found > counts).mean() < 0.02
    others = lm_scoring.CountFilter(keys, counts, 3).counts(keys + np.uint64(1))
    assert (others > 0).mean() < 0.02


def test_nothing_to_learn_or_to_score(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([("1", "a b", None, None, None)], SCHEMA)
    model = lm_scoring.fit(none)
    assert lm_scoring.score(none, model).count() == 0
    assert lm_scoring.score(some, model).collect() == [("1", 3, 0, 0.0, 0.0)]


def test_query_covers_every_document(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    got = language_model_scores(spark, f"{data_root}/odd").collect()
    assert len(got) == docs.count()
    trained = sum(len(_tokens(r["text"])) for r in docs.collect() if r["doc_id"] not in {g["doc_id"] for g in got if g["held_out"]})
    assert {g["train_tokens"] for g in got} == {trained}
