"""Secrets in texts: known forms, and strings that compression finds novel.

Known forms are assignments to password-like names, access keys and long
hexadecimal strings.  Beyond them, strings near a sensitive word are measured by
their novelty: the bytes they add when they are compressed after the text before
them, with a zstandard dictionary of common identifiers.  Names, words and
repeated values add little; keys add about as many bytes as they have characters.
Novel strings are reported as kind ``novel`` where no known form covers them, and
every span carries its novelty.

Null texts count as empty and have no spans.  Positions count code points, ends
are exclusive.  Repeated rows are scanned alike.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")  # a shorter run holds no longer one
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE = re.compile(
    r"(?ai:password|passwd|passphrase|secret|token|api[\x20_-]?key|access[\x20_-]?key|private[\x20_-]?key|credential|bearer|authorization)")
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
LINE_END = re.compile(r"(?:\s|\\[nr])*")
LAST_LINE = re.compile(r"(?:\s|\\[nr])+([A-Za-z0-9+/]{1,59}=*)(?:\s|\\[nr])+(?:=[A-Za-z0-9+/]{4}(?:\s|\\[nr])+)?-----END")
REACH = 60
FULL_LINE = 60
BEFORE = 1000
MIN_NOVELTY = 0.8

#: Names and fillers that stand where a secret could, without being one.
IDENTIFIERS = (
    "access_key api_key application authorization bearer certificate client_id client_secret config connection "
    "credential database default_value description development document_id environment example expires_in "
    "function identifier initialize localhost null password password_hash placeholder private_key production "
    "public_key refresh_token request_id response return secret_key session_id settings string timestamp token "
    "token_type undefined username user_name validate_token variable version your_api_key_here xxxxxxxxxxxxxxxx "
    "changeme 0000000000000000 1234567890123456 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the known forms, by start and kind."""
    low, found = text.lower(), []
    if any(word in low for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    return sorted(found)


def novelty(text: str, start: int, end: int, compressor) -> float:
    """Compressed bytes that a string adds after the text before it, per character."""
    before = text[max(0, start - BEFORE) : start].encode("utf-8", "replace")
    string = text[start:end].encode("utf-8", "replace")
    return (len(compressor.compress(before + string)) - len(compressor.compress(before))) / max(1, len(string))


def sensitive_strings(text: str) -> list[tuple[int, int, tuple[int, int]]]:
    """``(start, end, head)`` of strings of letters and digits shortly after a sensitive word, and of lines that go on from them.

    The head is the string itself or, for the further lines of a key block, the
    block's first line: later lines compress better, since it has shown their alphabet.
    """
    found, low = {}, text.lower()
    if not any(word in low for word in ("passw", "passphrase", "secret", "token", "key", "credential", "bearer", "authoriz")):
        return []
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    ends = [end for _, end in runs]
    reached: dict[int, int] = {}  # how far an earlier word went on from a string, by the string's end
    for word in SENSITIVE.finditer(text):
        reach, line, head = word.end() + REACH, -1, None
        for i in range(bisect_right(ends, word.end()), len(runs)):
            start, end = max(runs[i][0], word.end()), ends[i]
            if start > reach:
                break
            if end - start < SHORTEST:  # the rest of a string that the word is part of
                continue
            full = end - start >= FULL_LINE
            if not (full and start <= line):
                head = start, end
                string = text[start:end]
                if not (re.search("[0-9]", string) and re.search("[A-Za-z]", string)):
                    continue
            found.setdefault(start, (end, head))
            after = LINE_END.match(text, end).end()
            reach, line = max(reach, after), after if full else -1
            if full and (last := LAST_LINE.match(text, end)):
                found.setdefault(last.start(1), (last.end(1), head))
            if start == runs[i][0]:
                if reached.get(end, -1) >= reach:
                    break
                reached[end] = reach
    return [(start, end, head) for start, (end, head) in sorted(found.items())]


def build_compressor():
    import zstandard

    shared = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=shared, write_content_size=False)


def scan_text(text: str, compressor) -> list[tuple[str, int, int, float]]:
    """All spans of a text as ``(kind, start, end, novelty)``, by start and kind."""
    spans = known_spans(text)
    starts, furthest = [start for start, _, _ in spans], [0, *accumulate((end for _, _, end in spans), max)]
    free = 0  # where the last novel string ended
    for start, end, head in sensitive_strings(text):
        covered = start < free or furthest[bisect_left(starts, end)] > start
        if not covered and novelty(text, *head, compressor) >= MIN_NOVELTY:
            spans.append((start, 3, end))
            free = end
    return [(KINDS[k], s, e, novelty(text, s, e, compressor)) for s, k, e in sorted(spans)]


def find_secrets(text: Column) -> Column:
    """``array<struct<kind, start, end, novelty>>`` of a text column."""

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressor = build_compressor()
        names = ("kind", "start", "end", "novelty")
        for texts in batches:
            yield pd.Series([[dict(zip(names, s)) for s in scan_text(t or "", compressor)] for t in texts], dtype=object)

    return F.pandas_udf(scan, "array<struct<kind: string, start: int, end: int, novelty: double>>")(text)
