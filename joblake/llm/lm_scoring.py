"""Scores texts with an n-gram language model whose counts lie in log-frequency Bloom filters.

Training counts every n-gram of the corpus, however rare.  N-grams are known by
64-bit hashes and dealt out by them to parts, and each part has a filter of its own.
A filter holds counts as levels: an n-gram of level ``j`` is entered for all levels up
to ``j``, and its count is read by probing level after level until one is missing.

Texts are scored in blocks.  A block asks each part for the counts of its distinct
n-grams and gets them back in the order in which it asked, so that no task needs more than
the n-grams of one part or the texts of one block.  The number of parts grows with the root of the
corpus, as the number of messages is that of parts times that of blocks.  Where texts that are
scored were learned too, one message tells how often an n-gram was learned and asks for its count.

A word's probability mixes its n-gram's share of the context with the next lower
order.  The lowest order is the count of the word with one added; words are counted exactly.

:attr:`LanguageModel.filter` is one small filter for a single process, with the n-grams that
make up at least a given share of all tokens; :func:`token_probabilities` reads it.

Words are runs of characters other than ASCII white space, with A-Z in lower
case; every text ends with one more token.  Null texts are empty and have that
token only.  Repeated rows are scored apart and alike, ids may be null and of any
type, and other columns are never read.  Without training texts every word has
the probability 1 / (0 + 0 + 1).
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, groupby, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblake.session import stage

SHARE = 1e-6
ORDER = 3
#: Tokens that every context is taken to have seen by the lower order, besides its own.
PRIOR = 10.0
LEVEL_STEP = 2**0.5
BITS_PER_ENTRY = 12
PROBES = 8
CODE_BITS = 20  # codes and n-grams of one order number at most 1 / SHARE
END = b""
BLOCK_TOKENS = 2_000_000
PROBED_KEYS = 1 << 15  # at a time, so that what is computed of them stays in a processor's cache
COUNT, FOLLOWED = 1, 2
LEAST_PARTS = 64
TRAINING = -1  # stands for a block in rows that tell counts


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, then its end."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # on bytes, both know ASCII only
    words.append(END)
    return words


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _extend(context: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Keys of n-grams from the keys of their contexts and the codes of their last words."""
    return _mix(context * np.uint64(0x9E3779B97F4A7C15) + code.astype(np.uint64) + np.uint64(1))


class CountFilter:
    """A Bloom filter of counts from ``least`` on, in steps of the factor ``LEVEL_STEP``."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, least: int):
        self.least = least
        levels = self.level_of(counts)
        size = max(64, int((levels + 1).sum()) * BITS_PER_ENTRY)
        self.mask = np.uint64((1 << (size - 1).bit_length()) - 1)
        bits = np.zeros(int(self.mask) + 1, bool)
        for level in range(int(levels.max(initial=-1)) + 1):
            keys, levels = keys[levels >= level], levels[levels >= level]
            for a in range(0, len(keys), PROBED_KEYS):
                at, step = self._start(keys[a : a + PROBED_KEYS], level)
                for _ in range(PROBES):
                    bits[(at & self.mask).view(np.int64)] = True
                    at += step
        self.bits = np.packbits(bits, bitorder="little")

    def level_of(self, counts: np.ndarray) -> np.ndarray:
        return np.floor(np.log(counts / self.least) / np.log(LEVEL_STEP) + 1e-9).astype(np.int64)

    @staticmethod
    def _start(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the probes of a level begin, and how far apart they are."""
        first = _mix(keys + np.uint64((level + 1) * 0xD1B54A32D192ED03 % 2**64))
        return first, _mix(first) | np.uint64(1)

    def _entered(self, keys: np.ndarray, level: int) -> np.ndarray:
        """Which keys are in the filter at a level."""
        left = np.arange(len(keys))
        at, step = self._start(keys, level)
        for probes in (2, PROBES - 2):  # most keys that are missing are out after two
            hit = np.ones(len(left), bool)
            for _ in range(probes):
                bit = at & self.mask
                hit &= (self.bits[(bit >> np.uint64(3)).view(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at += step
            left, at, step = left[hit], at[hit], step[hit]
        return left

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The number of levels at which each key is in the filter; 0 for keys that are not in it."""
        found, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
        while len(left):
            parts = (left[a : a + PROBED_KEYS] for a in range(0, len(left), PROBED_KEYS))
            left = np.concatenate([part[self._entered(keys[part], level)] for part in parts])
            level += 1
            found[left] = level
        return found

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, rounded down to its level; 0 for keys that are not in the filter."""
        return _counts_of(self.levels(keys), self.least)


def _counts_of(levels: np.ndarray, least: int) -> np.ndarray:
    """The least counts that are entered at so many levels."""
    steps = np.ceil(least * LEVEL_STEP ** np.arange(levels.max(initial=0)) - 1e-9)
    return np.r_[0, steps].astype(np.int64)[levels]


@dataclass
class LanguageModel:
    """A fitted model: its training texts, the table ``word, n`` of all words, and their numbers."""

    texts: DataFrame
    words: DataFrame
    n_tokens: int
    n_words: int
    order: int
    share: float

    @property
    def part_bits(self) -> int:
        return max(LEAST_PARTS - 1, int(self.n_tokens**0.5) // 64).bit_length()

    @cached_property
    def _summary(self) -> tuple[dict[bytes, int], np.ndarray, CountFilter]:
        return _summarise(self)

    @property
    def frequent(self) -> dict[bytes, int]:
        """Codes of the words that make up at least ``share`` of all tokens."""
        return self._summary[0]

    @property
    def frequent_counts(self) -> np.ndarray:
        return self._summary[1]

    @property
    def filter(self) -> CountFilter:
        """The counts of the n-grams that make up at least ``share`` of all tokens, in one filter of bounded size."""
        return self._summary[2]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            found.update(tokens(text.as_py()))
            if len(found) > BLOCK_TOKENS // 4:
                yield rows()
                found.clear()
    if found:
        yield rows()


def _codes(words: list[bytes], frequent: dict[bytes, int]) -> np.ndarray:
    """Codes of a text's tokens, -1 for words that are not frequent.

    They follow -1 and the code of an end, so that the first words have the start
    of a text as their context, and no context reaches into another text.
    """
    return np.fromiter(chain((-1, frequent.get(END, -1)), map(frequent.get, words, repeat(-1))), np.int32, len(words) + 2)


def _encode(frequent: dict[bytes, int]):
    """The codes of every text, as bytes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([_codes(tokens(t.as_py()), frequent).tobytes() for t in batch.column(0)], pa.binary())], ["codes"])

    return encode


def _blocks(rows: Iterable[bytes]) -> Iterator[np.ndarray]:
    """The codes of running texts, many texts at a time."""
    parts, size = [], 0
    for row in rows:
        parts.append(row)
        size += len(row) // 4
        if size >= BLOCK_TOKENS:
            yield np.frombuffer(b"".join(parts), np.int32)
            parts, size = [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.int32)


def _count_ngrams(lower: list[np.ndarray]):
    """Counts n-grams that extend one of the last order in ``lower``.

    An n-gram is numbered by the place of its first words among the n-grams of the
    order before, followed by the code of its last word.
    """

    def numbered(context: np.ndarray, codes: np.ndarray) -> np.ndarray:
        out = np.full(len(codes), -1, np.int64)
        ok = np.flatnonzero((context[:-1] >= 0) & (codes[1:] >= 0))
        out[ok + 1] = (context[ok] << CODE_BITS) | codes[ok + 1]
        return out

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _blocks(c.as_py() for b in batches for c in b.column(0)):
            places = codes.astype(np.int64)
            for known in lower:
                ids = numbered(places, codes)
                found = np.searchsorted(known, ids)
                found[found == len(known)] = 0
                places = np.where((ids >= 0) & (known[found] == ids), found, -1) if len(known) else np.full(len(ids), -1)
            ids = numbered(places, codes)
            ids, n = np.unique(ids[ids >= 0], return_counts=True)
            for a in range(0, len(ids), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(ids[a : a + 100_000]), pa.array(n[a : a + 100_000])], ["ngram", "n"])

    return count


def fit(docs: DataFrame, text: str = "text", order: int = ORDER, share: float = SHARE) -> LanguageModel:
    """Learns a model of n-grams up to ``order`` from all texts of ``docs``.

    ``share`` bounds the model's summary for a single process only; :func:`score` knows all n-grams.
    """
    if order < 2 or share * 2**CODE_BITS < 1:
        raise ValueError(f"the order is 2 at least, the share {2.0**-CODE_BITS:g} at least")
    texts = docs.select(F.col(text).alias("text"))
    words = texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    n_words, n_tokens = words.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    return LanguageModel(texts, words, n_tokens, n_words, order, share)


def _summarise(model: LanguageModel) -> tuple[dict[bytes, int], np.ndarray, CountFilter]:
    """The frequent words with their codes and counts, and a filter of the frequent n-grams.

    At most ``1 / share`` n-grams of an order are frequent, whatever the corpus, and a frequent n-gram
    starts with a frequent one, so each order extends the n-grams of the one before.
    """
    texts, order = model.texts, model.order
    least = max(1, int(np.ceil(model.share * model.n_tokens)))
    top = model.words.filter(F.col("n") >= least).orderBy("word").toArrow()
    frequent = {w: i for i, w in enumerate(top.column("word").to_pylist())}
    counts = top.column("n").to_numpy()

    coded = stage(texts.mapInArrow(_encode(frequent), "codes binary"), "word-codes")
    lower: list[np.ndarray] = []
    context_keys, context_counts = _extend(np.zeros(len(counts), np.uint64), np.arange(len(counts))), counts
    keys, values = [], []
    for _ in range(2, order + 1):
        found = (
            coded.mapInArrow(_count_ngrams(lower), "ngram long, n long")
            .groupBy("ngram").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).toArrow()
        )
        by_id = np.argsort(found.column("ngram").to_numpy())
        ids, n = found.column("ngram").to_numpy()[by_id], found.column("n").to_numpy()[by_id]
        place, last = ids >> CODE_BITS, ids & ((1 << CODE_BITS) - 1)
        followed = np.bincount(place, n, len(context_keys)).astype(np.int64)
        own = _extend(context_keys[place], last)
        keys += [own ^ np.uint64(COUNT), context_keys[followed > 0] ^ np.uint64(FOLLOWED)]
        values += [n, followed[followed > 0]]
        lower.append(ids)
        context_keys, context_counts = own, n
    return frequent, counts, CountFilter(np.concatenate(keys), np.concatenate(values), least)


def token_probabilities(codes: np.ndarray, counts: np.ndarray, filled: CountFilter, order: int, total: int) -> np.ndarray:
    """The probability of each token after those before it, by one filter of the frequent n-grams.

    Of a token of code -1, it is the part left to its own count.
    """
    known = codes >= 0
    p = np.where(known, (counts[codes] + 1) / total if len(counts) else 1.0, 1.0)
    # Each distinct n-gram is probed once: ``place`` tells which of them ends at a token, -1 for none that is counted.
    place, keys, seen = codes.astype(np.int64), _extend(np.zeros(len(counts), np.uint64), np.arange(len(counts))), counts
    for _ in range(2, order + 1):
        at = np.flatnonzero(place[:-1] >= 0) + 1
        context, last = place[at - 1], codes[at]
        used = np.flatnonzero(np.bincount(context, minlength=len(keys)))
        followed = np.zeros(len(keys))
        followed[used] = filled.counts(keys[used] ^ np.uint64(FOLLOWED))

        inner = last >= 0
        back, ngrams = pd.factorize((context[inner] << CODE_BITS) | last[inner])
        begin = ngrams >> CODE_BITS
        ngram_keys = _extend(keys[begin], ngrams & ((1 << CODE_BITS) - 1))
        ngram_counts = np.minimum(filled.counts(ngram_keys ^ np.uint64(COUNT)), seen[begin])
        own = np.zeros(len(at))
        own[inner] = ngram_counts[back]
        of = seen[context]
        rest = np.maximum(np.minimum(followed[context], of), own)
        p[at] = own / (of + PRIOR) + (1 - rest / (of + PRIOR)) * p[at]
        place = np.full(len(codes), -1)
        place[at[inner]] = np.where(own[inner] > 0, back, -1)
        keys, seen = ngram_keys, ngram_counts
    return p


def _pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte of their places, so that those that hardly differ take no room."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _unpack_sorted(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(_unpack(data, kind), dtype=kind)


@dataclass
class _Block:
    """Many texts: their ids, which of them were learned, their numbers of tokens, and the tokens' places among the words' sorted hashes.

    The end of a text comes before the first one too: it is the context of first words.
    """

    ids: list
    learned: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    def start() -> tuple[list, list, list, defaultdict, array]:
        numbers: defaultdict = defaultdict(count().__next__)
        return [], [], [], numbers, array("i", [numbers[END]])

    def block() -> _Block:
        hashes = pd.util.hash_array(np.fromiter(numbers, object, len(numbers)), categorize=False)
        by_hash = np.argsort(hashes)
        places = np.empty(len(hashes), np.int32)
        places[by_hash] = np.arange(len(hashes))
        return _Block(ids, np.array(learned, bool), np.array(sizes, np.int32), places[np.frombuffer(codes, np.int32)], hashes[by_hash])

    ids, learned, sizes, numbers, codes = start()
    for batch in batches:
        for text, one_id, was_learned in zip(*batch.columns):
            found = tokens(text.as_py())
            codes.extend(map(numbers.__getitem__, found))
            sizes.append(len(found))
            ids.append(one_id.as_py())
            learned.append(was_learned.as_py())
            if len(codes) > BLOCK_TOKENS:
                yield block()
                ids, learned, sizes, numbers, codes = start()
    if sizes:
        yield block()


def _ngrams(codes: np.ndarray, hashes: np.ndarray, order: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order from 2 on, the places of tokens with such a context in their text, and their n-grams' keys.

    A key's first ``bits`` bits tell its part, the 32 after them its n-gram.
    """
    words = hashes[codes]
    keys, inside = words, np.ones(len(codes), bool)
    for n in range(2, order + 1):
        keys = _extend(keys[:-1], words[n - 1 :])
        if n > 2:  # an end is a context only where it comes first
            inside = inside[:-1] & (codes[n - 2 : -1] != codes[0])
        else:
            inside = inside[1:]
        yield np.flatnonzero(inside) + n - 1, keys[inside] >> np.uint64(32 - bits)


def _dealt(keys: np.ndarray, bits: int, below: int) -> np.ndarray:
    """Where each part's keys begin among sorted ones, and where the last part's end; ``below`` bits follow those of the part."""
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(below)
    return np.r_[np.searchsorted(keys, firsts), len(keys)]


MESSAGE = "part int, block long, words binary, word_counts binary, ngrams binary, ngram_counts binary, sizes binary, codes binary"


def _messages(order: int, bits: int, asks: bool, schema: pa.Schema):
    """What a block of texts tells and asks each part; one that asks also sends its texts' codes on to where the answers go."""

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for texts in _text_blocks(batches):
            learned = np.r_[False, np.repeat(texts.learned, texts.sizes)]
            times = np.bincount(texts.codes[learned], minlength=len(texts.hashes))
            # The last bit tells whether an n-gram was learned at its place.
            found = np.concatenate([keys << np.uint64(1) | learned[at] for at, keys in _ngrams(texts.codes, texts.hashes, order, bits)])
            found.sort()
            first = np.flatnonzero(np.r_[True, found[1:] ^ found[:-1] > 1][: len(found)])
            counts = np.add.reduceat((found & np.uint64(1)).astype(np.int32), first) if len(first) else np.empty(0, np.int32)
            ngrams = found[first] >> np.uint64(1)
            of_words, of_ngrams = _dealt(texts.hashes, bits, 64 - bits), _dealt(ngrams, bits, 32)
            ngrams, counts = ngrams.astype(np.uint32), counts.astype(np.int32)
            rows = []
            for part, (a, b, c, d) in enumerate(zip(of_words, of_words[1:], of_ngrams, of_ngrams[1:])):
                if a < b or c < d:
                    rows.append({"part": part, "block": block if asks else TRAINING,
                                 "words": _pack_sorted(texts.hashes[a:b]), "word_counts": _pack(times[a:b]),
                                 "ngrams": _pack_sorted(ngrams[c:d]), "ngram_counts": _pack(counts[c:d])})
            if asks:
                rows.append({"part": (block + (block >> 32)) % (1 << bits), "block": block,
                             "sizes": _pack(texts.sizes), "codes": _pack(texts.codes), "ids": texts.ids})
            yield pa.RecordBatch.from_pylist(rows, schema)
            block += 1

    return messages


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sums of their counts, and the place of every key among them."""
    by_key = np.argsort(keys)
    keys = keys[by_key]
    new = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    first = np.flatnonzero(new)
    places = np.empty(len(keys), np.int64)
    places[by_key] = np.cumsum(new) - 1
    return keys[first], np.add.reduceat(counts[by_key], first, dtype=np.int64) if len(first) else counts, places


def _answers(schema: pa.Schema):
    """Counts for those who ask, from rows in the order of parts."""

    def answer(rows: Iterator[dict]) -> Iterator[dict]:
        for _, of_part in groupby(rows, lambda r: r["part"]):
            told = []
            for r in of_part:
                if r["codes"] is None:
                    told.append(r)
                else:
                    yield r
            if not told:
                continue
            words, ngrams = [_unpack_sorted(r["words"], np.uint64) for r in told], [_unpack_sorted(r["ngrams"], np.uint32) for r in told]
            word_ends, ngram_ends = np.cumsum([len(x) for x in words]), np.cumsum([len(x) for x in ngrams])
            _, times, places = _sums(np.concatenate(words), np.concatenate([_unpack(r["word_counts"], np.int64) for r in told]))
            times = times[places]
            distinct, counts, places = _sums(np.concatenate(ngrams), np.concatenate([_unpack(r["ngram_counts"], np.int32) for r in told]))
            distinct = distinct.astype(np.uint64)
            levels = CountFilter(distinct[counts > 0], counts[counts > 0], 1).levels(distinct)[places]
            for r, x, b, y, d in zip(told, words, word_ends, ngrams, ngram_ends):
                if r["block"] != TRAINING:
                    yield r | {"word_counts": _pack(times[b - len(x) : b]), "ngrams": None, "ngram_counts": _pack(levels[d - len(y) : d])}

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in answer(r for batch in batches for r in _rows(batch)):
            yield pa.RecordBatch.from_pylist([r], schema)

    return answers


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _scores(order: int, bits: int, total: int, schema: pa.Schema):
    """Scores of texts, from rows in the order of blocks and parts."""

    def score_block(rows: Iterator[dict]) -> pa.RecordBatch:
        hashes, word_counts, levels = [], [], []
        for r in rows:
            if r["codes"] is None:
                hashes.append(_unpack_sorted(r["words"], np.uint64))
                word_counts.append(_unpack(r["word_counts"], np.int64))
                levels.append(_unpack(r["ngram_counts"], np.uint8))
            else:
                texts = r
        codes, sizes = _unpack(texts["codes"], np.int32), _unpack(texts["sizes"], np.int32)
        seen = np.concatenate(word_counts)[codes]
        single = (seen + 1) / total
        p, of = single.copy(), seen
        found = list(_ngrams(codes, np.concatenate(hashes), order, bits))
        _, back = np.unique(np.concatenate([keys for _, keys in found]), return_inverse=True)
        answered, first = _counts_of(np.concatenate(levels), 1)[back], 0
        for places, keys in found:
            context = of[places - 1]
            own = np.minimum(answered[first : first + len(keys)], context)
            p[places] = (own + PRIOR * p[places]) / (context + PRIOR)
            of = np.zeros(len(codes), np.int64)
            of[places] = own
            first += len(keys)
        starts = 1 + np.cumsum(sizes, dtype=np.int64) - sizes
        known, base, score = (np.add.reduceat(x, starts) for x in ((seen > 0).astype(np.int64), np.log10(single), np.log10(p)))
        return pa.RecordBatch.from_arrays(
            [pa.array(texts["ids"], schema.field("id").type), pa.array(sizes.astype(np.int64)), *map(pa.array, (known, base, score))], schema=schema)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby((r for batch in batches for r in _rows(batch)), lambda r: r["block"]):
            yield score_block(rows)

    return scores


def score(docs: DataFrame, model: LanguageModel, text: str = "text", doc_id: str = "doc_id", learned: Column | None = None) -> DataFrame:
    """One row per document: ``id, n_tokens, n_known, base_score, score``.

    ``n_known`` counts tokens seen in training.  ``base_score`` is the log10
    probability by single words with one added to every count, ``score`` that of the
    whole model.

    Where ``docs`` holds all the texts that the model was fitted to, ``learned`` may tell
    which rows they are.  The scores are the same, but those texts are read and sent once, not twice.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    rows = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("id"),
                       F.coalesce(F.lit(False) if learned is None else learned, F.lit(False)).alias("learned"))
    id_type = rows.schema["id"].dataType
    message = StructType.fromDDL(f"{MESSAGE}, ids array<{id_type.simpleString()}>")
    result = StructType.fromDDL(f"id {id_type.simpleString()}, n_tokens long, n_known long, base_score double, score double")
    sent, scored = to_arrow_schema(message), to_arrow_schema(result)
    bits = model.part_bits
    messages = rows.mapInArrow(_messages(model.order, bits, True, sent), message)
    if learned is None:
        told = model.texts.select("text", F.lit(None).alias("id"), F.lit(True).alias("learned"))
        messages = messages.union(told.mapInArrow(_messages(model.order, bits, False, sent), message))
    answered = messages.repartition("part").sortWithinPartitions("part").mapInArrow(_answers(sent), message)
    by_block = answered.repartition("block").sortWithinPartitions("block", "part")
    return by_block.mapInArrow(_scores(model.order, bits, model.n_tokens + model.n_words + 1, scored), result)
