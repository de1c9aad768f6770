"""From raw documents to token ids: a corpus pipeline in five stages.

Documents in no recognisable language go, then exact copies, then near copies;
the rest is mixed to target weights per source and encoded.  Every stage takes
``(spark, docs, folder)`` and returns a DataFrame, which :func:`run` writes and
rereads, so a lost executor repeats one stage's work only.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.llm import bpe, exact_dedup, language, mixing, near_dedup
from joblake.llm.common import table
from joblake.llm.queries import WORD_BPE, mix_sources, tokenizer_path
from joblake.session import stage

NEAR_PERCENT = 80


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters and ambiguous texts go."""
    found = language.identify(F.col("text"), language.fit_dictionaries(docs))
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.filter(~F.col("found.rejected")).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, which texts join from a similarity of 0.8."""
    return near_dedup.drop_near_copies(docs, percent=NEAR_PERCENT)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    return mixing.repeat_documents(mix_sources(docs)[0])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, tokens, decoded`` of every document."""
    return bpe.encode_and_decode(docs, tokenizer_path(WORD_BPE)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), f"corpus-{name}")
    return docs
