"""Language identification by compression.

A text is compressed once per language, each time with a raw-content zstandard
dictionary of sample text in that language.  The language that leaves the fewest
bytes wins.  When the runner-up comes closer than ``min_margin`` (as a share of
its bytes), the text is ambiguous and marked as rejected.

The dictionaries come from a bounded sample: at most ``docs_per_language``
labelled documents of each language, those with the smallest hashes of their
ids, with ``piece_chars`` characters of each.  Prediction reads every text whole,
in blocks, so the dictionary counts as much at a long text's end as at its start.

Null texts and texts without a letter are ``und`` with score 0 and are rejected.
Equal sizes go to the language that sorts first.  Without any labelled text all
documents are ``und``.  Repeated rows are predicted alike; columns other than the
named ones are never read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblake.llm.common import return_memory

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 100
PIECE_CHARS = 400
DICTIONARY_BYTES = 32_000
LEAD_BYTES = 300
BLOCK_CHARS = 4096
#: Clean held-out documents have larger margins, down to a few words; random letters and languages never learned mostly smaller ones.
MIN_MARGIN = 0.025


def letters_only(text: str) -> str:
    """The text's words in lower case, with one blank for everything between letters."""
    return _NO_LETTERS.sub(" ", text.lower())


_NO_LETTERS = regex.compile(r"\P{L}+")


def fit_dictionaries(
    docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
    docs_per_language: int = DOCS_PER_LANGUAGE, piece_chars: int = PIECE_CHARS,
) -> dict[str, bytes]:
    """Dictionary content per language, from a bounded sample of labelled documents."""
    rows = docs.filter(F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.col(doc_id).cast("string")).alias("order")
    )
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return {}
    # Only about twice the wanted number of rows leaves the scan; the exact choice is among those.
    top = [(k, min(2**64 - 1, (2 * docs_per_language + 20) * 2**64 // n) - 2**63) for k, n in counts.items()]
    spark = docs.sparkSession
    limits = spark.createDataFrame(top, "lang string, most long")
    first = Window.partitionBy("lang").orderBy("order", "piece")
    start = F.greatest(F.lit(1), (F.length("text") / 3).cast("int"))
    sample = (
        rows.join(F.broadcast(limits), "lang")
        .filter("order <= most and text is not null")
        .select("lang", "order", F.substring(F.col("text"), start, F.lit(piece_chars)).alias("piece"))
        .withColumn("place", F.row_number().over(first))
        .filter(F.col("place") <= docs_per_language)
        .collect()
    )
    pieces: dict[str, list[str]] = {}
    for r in sorted(sample, key=lambda r: (r["lang"], r["place"])):
        pieces.setdefault(r["lang"], []).append(letters_only(r["piece"]))
    return {k: " ".join(v).encode()[:DICTIONARY_BYTES] for k, v in sorted(pieces.items()) if "".join(v).strip()}


def build_compressors(dictionaries: dict[str, bytes]) -> dict:
    """Per language a compressor primed with its dictionary, and the dictionary's end as a lead.

    zstandard stores very short input as it is, which would make all languages
    equal.  With the lead in front, which costs every language the same few
    bytes, short texts are compressed too.
    """
    import zstandard

    out = {}
    for k, content in dictionaries.items():
        how = zstandard.ZstdCompressionParameters(
            window_log=18, chain_log=17, hash_log=17, search_log=3, min_match=4, target_length=32,
            strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_dict_id=False,
        )
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(compression_params=how)
        out[k] = zstandard.ZstdCompressor(dict_data=shared, compression_params=how), content[-LEAD_BYTES:] + b" "
    return out


def sizes_by_language(text: str, compressors: dict, block_chars: int = BLOCK_CHARS) -> dict[str, int]:
    """Compressed bytes of the whole text with each language's dictionary."""
    words = letters_only(text)
    blocks = [words[i : i + block_chars].encode("utf-8", "replace") for i in range(0, len(words), block_chars)]
    return {k: sum(len(c.compress(lead + b)) for b in blocks) for k, (c, lead) in compressors.items()}


def decide(sizes: dict[str, int]) -> tuple[str, float, float]:
    """The language with the fewest bytes, its score and its margin over the runner-up.

    The score reads bytes as code length: a softmax over the sizes, tempered to
    one nat per byte.
    """
    ranked = sorted(sizes, key=lambda k: (sizes[k], k))
    best = sizes[ranked[0]]
    score = 1 / sum(math.exp(best - sizes[k]) for k in ranked)
    margin = 1 - best / sizes[ranked[1]] if len(ranked) > 1 else 1.0
    return ranked[0], score, margin


def classifier(dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN):
    """A column function from text to ``struct<lang, score, rejected>``."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = build_compressors(dictionaries)
        for texts in batches:
            out = []
            for t in texts:
                if not compressors or not isinstance(t, str) or not any(map(str.isalpha, t)):
                    out.append((UNKNOWN, 0.0, True))
                else:
                    lang, score, margin = decide(sizes_by_language(t, compressors))
                    out.append((lang, score, margin < min_margin))
            yield pd.DataFrame(out, columns=["lang", "score", "rejected"])
        return_memory()

    return F.pandas_udf(predict, "lang string, score double, rejected boolean")


def identify(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    return classifier(dictionaries, min_margin)(text)
