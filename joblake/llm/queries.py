"""The operators of this package applied to the ``documents`` and ``embeddings`` tables of a folder.

Every function takes ``(spark, folder)``, reads its whole table and returns one
row per document (or per query and neighbour), with digests in place of long
results so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joblake.llm import bpe, exact_dedup, language, licences, lm_scoring, mixing, near_dedup, neighbours, personal_data, secrets
from joblake.llm.common import table

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A public tokenizer's file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    done = bpe.encode_and_decode(table(spark, folder, "documents"), tokenizer_path(WORD_BPE))
    return done.select(
        F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.mark_copies(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near copies it belongs to."""
    return near_dedup.find_groups(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    learned = language.fit_dictionaries(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), learned).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), "found.rejected")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to a language model learned from six sevenths of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = lm_scoring.fit(docs.filter(~held_out))
    rows = docs.select(F.struct("doc_id", held_out.alias("held_out")).alias("row"), "text")
    scored = lm_scoring.score(rows, model, doc_id="row", learned=~F.col("row.held_out"))
    return scored.select(
        "id.doc_id", "id.held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


MIX_WEIGHTS = (5.0, 2.0, 1.0)
MIX_BUDGET = 1.5


def mix_sources(docs: DataFrame) -> tuple[DataFrame, dict]:
    """All documents with the words a mix by source takes of them; words and target of every source."""
    goals: dict = {}

    def quotas(sets: dict) -> dict:
        sizes = {names[0]: words for names, words in sets.values()}
        targets = mixing.share_targets(sizes, MIX_WEIGHTS, MIX_BUDGET, mixing.MAX_COPIES)
        goals.update({s: (sizes[s], t) for s, t in targets.items()})
        return {s: round(t) for s, t in targets.items()}

    return mixing.mix(docs, F.array("source"), mixing.count_words("text"), quotas), goals


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words a mix with target weights per source takes."""
    mixed, goals = mix_sources(table(spark, folder, "documents"))
    per_source = spark.createDataFrame(
        [(s, size, target) for s, (size, target) in goals.items()], "name string, source_size long, target double")
    return mixed.join(per_source, F.col("row.source").eqNullSafe(F.col("name"))).select(
        "row.doc_id", "size", "source_size", "target", "taken")


NEIGHBOURS = 20


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth vector, by inner product over the whole table."""
    found = neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, NEIGHBOURS)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans in their order, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_columns(spans: str, base_kinds: tuple[str, ...]) -> list[Column]:
    """Counts of the well-defined kinds, a digest of their spans, and all spans."""
    base = F.filter(spans, lambda s: s["kind"].isin(*base_kinds))
    counts = [F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds]
    return [*counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans")]


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and their positions."""
    found = table(spark, folder, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("found"))
    return found.select("doc_id", *_span_columns("found", secrets.KINDS[:3]))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and their positions."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), *_span_columns("spans", tuple(personal_data.BASE)))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = licences.find_licences(table(spark, folder, "documents"))
    named = F.filter("passages", lambda p: p["by_name"])
    places = F.transform(named, lambda p: p["first"].cast("long"))

    def labels(passages: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(passages, lambda p: p["label"]))), ",")

    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("passages")).alias("labels"),
        F.coalesce(F.array_max(F.transform("passages", lambda p: p["coverage"])), F.lit(0.0)).alias("score"),
    )
