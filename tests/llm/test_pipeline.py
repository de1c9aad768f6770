"""The corpus pipeline end to end on a small made-up folder."""

from __future__ import annotations

import os

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once_or_twice(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    done = corpus_pipeline.run(spark, folder)
    copies = {r["doc_id"]: r["count"] for r in done.groupBy("doc_id").count().collect()}
    assert set(copies) <= {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert set(copies.values()) <= {1, 2}
    assert done.filter("size(tokens) = 0 or decoded = ''").count() == 0


def test_stages_return_the_columns_of_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, docs, folder).columns == docs.columns
        assert step(spark, docs.limit(0), folder).count() == 0


def test_near_copies_are_linked_from_a_similarity_of_four_fifths(spark):
    """Made-up texts: two changed words of 100 leave 86 of 106 shingles in common, three leave 81 of 111."""
    pairs = []
    for i in range(40):
        words = [f"w{i}x{j}" for j in range(100)]
        for k, changed in enumerate(((), (30, 60))):
            pairs.append((2 * i + k, " ".join("other" if j in changed else w for j, w in enumerate(words))))
    words = [f"far{j}" for j in range(100)]
    pairs += [(100, " ".join(words)), (101, " ".join("other" if j in (20, 50, 80) else w for j, w in enumerate(words)))]
    docs = spark.createDataFrame(pairs, "doc_id long, text string")
    kept = {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert kept == {*range(0, 80, 2), 100, 101}
