"""BPE encoding and decoding through a table of distinct words.

Texts are cut into words that the tokenizer treats apart from each other.  Each
block of documents lists its distinct words once and keeps its texts as positions
in that list.  The lists of all blocks are shuffled by word, so that every
distinct word is encoded once; its ids return to the blocks that hold it, where
the positions put each document together again.  What is shuffled besides the
positions are distinct words per block, never the words of the running text, so
a frequent word costs one row per block.  Decoding joins ids with the
vocabulary's pieces inside the tasks; that table is as large as the vocabulary.

The results equal those of the ``tokenizers`` library for a vocabulary without
post-processor and decoder whose pre-tokenizer drops white space and keeps the
contractions, runs of letters, single numbers and runs of other characters in
lower-cased text.  Special tokens that a text spells out
are recognised as the library does by default.

Documents are read twice, once for the word lists and once for the positions, so
they must come from a table, not from a plan whose rows change their order.  The
word lists' checksums are compared, and a difference ends the job.

Null and empty texts have no ids and decode to an empty text.  Repeated rows are
encoded alike, each with its own result.  Ids may be null and of any type.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from joblake.llm.common import return_memory

BLOCK_CHARS = 16_000_000
#: Letters and numbers of the characters whose class, lower case and composed form all Unicode versions agree on.
LETTERS, NUMBERS = "a-zªµºß-öø-ÿœ", "0-9²³¹¼½¾"
PIECES = rf"[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{NUMBERS}]|[^{LETTERS}{NUMBERS}\x09-\x0D\x20\x85\xA0]+"
UNUSUAL = r"[^\x00-\xFFŒœ‐-‧€]"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text; workers build the tokenizer from it."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def build_tokenizer(json_text: str):
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(json_text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_splitter():
    """A function that cuts a text into words whose encodings follow each other in the text's encoding."""
    pieces, unusual, parts = re.compile(PIECES), re.compile(UNUSUAL), re.compile(r"[^\x20\x09-\x0D]+")

    def split(text: str) -> list[str]:
        if "<|" not in text and not unusual.search(text):
            return pieces.findall(text.lower())
        return parts.findall(text)  # the tokenizer sees these as they are

    return split


class Positions(dict):
    """The position of each word in the order of first sight."""

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        return n


def _word_hashes(words) -> np.ndarray:
    return np.fromiter((xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))


def _checksum(hashes: np.ndarray, codes: np.ndarray) -> int:
    """Says whether words stand at the same positions; the sums of parts add up to that of the whole."""
    return int((hashes * (codes.astype(np.uint64) + np.uint64(1))).sum(dtype=np.uint64).view(np.int64))


def _to_blocks(block_chars: int, word_lists: bool):
    """Blocks of documents, as their word lists or as ids and positions."""

    def lists(block, ids, counts, codes, words):
        names = list(words)
        for first in range(0, len(names), 20_000):
            part = names[first : first + 20_000]
            yield pa.RecordBatch.from_arrays([
                pa.array(part, pa.string()), pa.array(np.full(len(part), block)),
                pa.array(np.arange(first, first + len(part), dtype=np.int32)),
            ], ["word", "block", "code"])

    def positions(block, ids, counts, codes, words):
        yield pa.RecordBatch.from_arrays([
            pa.array([block], pa.int64()), pa.array([_checksum(_word_hashes(words), np.arange(len(words)))], pa.int64()), pa.array([len(words)], pa.int32()),
            pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), pa.concat_arrays(ids)),
            pa.array([np.array(counts, np.int32).tobytes()], pa.binary()),
            pa.array([_pack_codes(np.concatenate(codes))], pa.binary()),
        ], ["block", "checksum", "words", "ids", "counts", "codes"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        split, rows = word_splitter(), lists if word_lists else positions
        block = TaskContext.get().partitionId() << 32
        ids, counts, codes, words, chars = [], [], [], Positions(), 0
        for batch in batches:
            done = 0
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                found = split(text)
                codes.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
                counts.append(len(found))
                chars += len(text)
                if chars >= block_chars:
                    yield from rows(block, [*ids, batch.column(0)[done : i + 1]], counts, codes, words)
                    block += 1
                    ids, counts, codes, words, chars, done = [], [], [], Positions(), 0, i + 1
            ids.append(batch.column(0)[done:])
        if counts:
            yield from rows(block, ids, counts, codes, words)
        del ids, counts, codes, words
        return_memory()

    return blocks


def _pack_codes(codes: np.ndarray) -> bytes:
    """Positions, compressed byte by byte: the high bytes are nearly always small."""
    import zstandard

    planes = np.ascontiguousarray(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack_codes(packed: bytes) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _encode_words(json_text: str, rows_at_once: int = 500_000):
    """Encodes rows that are sorted by word, each word once, and packs the ids by block."""

    def packed(parts: list[tuple]) -> pa.RecordBatch:
        block, code, count, tokens, hashes = map(np.concatenate, zip(*parts))
        starts = np.r_[0, np.cumsum(count)]
        order = np.argsort(block, kind="stable")
        edges = np.flatnonzero(np.r_[True, np.diff(block[order]) != 0, True])
        out = []
        for a, b in zip(edges, edges[1:]):
            rows = order[a:b]
            out.append((int(block[rows[0]]), _checksum(hashes[rows], code[rows]), code[rows].tobytes(), count[rows].tobytes(),
                        tokens[_ranges(starts[rows], count[rows])].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["of_block", "of_checksum", "code", "count", "tokens"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build_tokenizer(json_text)
        kind = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        last, last_ids, parts, rows = None, [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            words = batch.column(0).dictionary_encode()
            distinct = words.dictionary.to_pylist()
            known = distinct[0] == last
            ids = [e.ids for e in tokenizer.encode_batch_fast(distinct[known:], add_special_tokens=False)]
            ids = [last_ids, *ids] if known else ids
            last, last_ids = distinct[-1], ids[-1]
            lengths = np.fromiter(map(len, ids), np.int32, len(ids))
            flat = np.fromiter((t for x in ids for t in x), kind, lengths.sum())
            which = words.indices.to_numpy()
            count = lengths[which]
            parts.append((batch.column(1).to_numpy(), batch.column(2).to_numpy(), count,
                          flat[_ranges((np.cumsum(lengths) - lengths)[which], count)], _word_hashes(distinct)[which]))
            rows += batch.num_rows
            if rows >= rows_at_once:
                yield packed(parts)
                parts, rows = [], 0
        if parts:
            yield packed(parts)
        del parts
        return_memory()

    return encode


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges ``start, start + 1, ...`` of the given lengths, one after the other."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def piece_table(json_text: str) -> pa.Array:
    """The piece of every id of a vocabulary, special tokens included."""
    tokenizer = build_tokenizer(json_text)
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size(with_added_tokens=True))], pa.string())


def decode(tokens: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The text of each list of ids: its pieces in order, joined by blanks."""
    found = pa.ListArray.from_arrays(tokens.offsets, pieces.take(tokens.values))
    return pc.binary_join(found, " ")


def _assemble(json_text: str):
    """Ids and decoded texts of one block's documents."""

    def assemble(key: tuple, blocks: pa.Table, words: pa.Table) -> pa.Table:
        pieces = piece_table(json_text)
        kind = np.uint16 if len(pieces) <= 1 << 16 else np.uint32
        joined = {c: np.frombuffer(b"".join(words.column(c).to_pylist()), t)
                  for c, t in (("code", np.int32), ("count", np.int32), ("tokens", kind))}
        whole, parts = (np.array(t.column(c).to_numpy(), np.int64).sum() for t, c in ((blocks, "checksum"), (words, "of_checksum")))
        if whole != parts or blocks.num_rows != 1:
            raise ValueError("the documents changed between two reads; write them to a table first")
        n_words = blocks.column("words")[0].as_py()
        lengths, starts = np.zeros(n_words, np.int32), np.zeros(n_words, np.int64)
        lengths[joined["code"]] = joined["count"]
        starts[joined["code"]] = np.cumsum(joined["count"], dtype=np.int64) - joined["count"]
        ids = blocks.column("ids").combine_chunks().flatten()
        counts = np.frombuffer(blocks.column("counts")[0].as_py(), np.int32)
        codes = _unpack_codes(blocks.column("codes")[0].as_py())
        out, at = [], 0
        for first in range(0, len(counts), 1000):
            ends = np.cumsum(counts[first : first + 1000], dtype=np.int64)
            c = codes[at : at + ends[-1]]
            at += len(c)
            token_ends = np.r_[0, np.cumsum(lengths[c], dtype=np.int64)]
            tokens = pa.ListArray.from_arrays(
                pa.array(token_ends[np.r_[0, ends]], pa.int32()),
                pa.array(joined["tokens"][_ranges(starts[c], lengths[c])].astype(np.int32)))
            out.append(pa.RecordBatch.from_arrays(
                [ids[first : first + 1000], tokens, decode(tokens, pieces)], ["id", "tokens", "decoded"]))
        del joined, codes, lengths, starts
        return_memory()
        return pa.Table.from_batches(out)

    return assemble


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, text: str = "text", doc_id: str = "doc_id", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row per document: ``id, tokens`` (its ids) and ``decoded`` (the text these ids stand for)."""
    json_text = read_tokenizer(tokenizer_file)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    texts = rows.mapInArrow(
        _to_blocks(block_chars, False),
        f"block long, checksum long, words int, ids array<{kind}>, counts binary, codes binary")
    words = rows.mapInArrow(_to_blocks(block_chars, True), "word string, block long, code int")
    tokens = words.repartition("word").sortWithinPartitions("word").mapInArrow(
        _encode_words(json_text), "of_block long, of_checksum long, code binary, count binary, tokens binary")
    return texts.groupBy("block").cogroup(tokens.groupBy("of_block")).applyInArrow(
        _assemble(json_text), f"id {kind}, tokens array<int>, decoded string")
