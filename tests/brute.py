"""Brute-force Python versions of the crawl rules, used only to cross-check the Spark jobs.

Everything here runs on the driver over small test tables; it is a second,
independent reading of the same rules, not part of the library.
"""

from __future__ import annotations

import json
import re

from joblake.functions import models as M

WHOLE_TEXT = re.compile(r"^\s*[+-]?[0-9]+(\.0*)?\s*$")


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def parse_object(body):
    """The JSON object in ``body``, or None when it is null, malformed, repeats a key or is not an object."""
    if body is None:
        return None
    try:
        doc = json.loads(body, object_pairs_hook=_no_dups, parse_float=lambda s: ("float", s))
    except (ValueError, _Dup):
        return None
    return doc if isinstance(doc, dict) else None


def _is_number(v):
    return (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, tuple) and v[0] == "float")


def _is_whole(v):
    if isinstance(v, int) and not isinstance(v, bool):
        return True
    if isinstance(v, tuple):
        return float(v[1]) == int(float(v[1]))
    if isinstance(v, str):
        return bool(WHOLE_TEXT.match(v))
    return False


_ABSENT = object()


def errors(v, f: M.Field, path: str) -> list[str]:
    if v is _ABSENT:
        return [path] if f.required else []
    if v is None:
        return [] if f.nullable else [path]
    if f.kind == M.STRING:
        return [] if isinstance(v, str) else [path]
    if f.kind == M.LONG:
        return [] if _is_whole(v) else [path]
    if f.kind == M.DOUBLE:
        return [] if _is_number(v) else [path]
    if f.kind == M.BOOL:
        return [] if isinstance(v, bool) else [path]
    if f.kind == M.MAP:
        return [] if isinstance(v, dict) else [path]
    if f.kind == M.STRUCT:
        if not isinstance(v, dict):
            return [path]
        out = []
        for c in f.fields:
            out += errors(v.get(c.name, _ABSENT), c, c.name if path == "$" else f"{path}.{c.name}")
        return out
    if f.kind == M.ARRAY:
        if not isinstance(v, list):
            return [path]
        out = []
        for i, e in enumerate(v):
            out += errors(e, f.element, f"{path}[{i}]")
        return out
    raise ValueError(f.kind)


def posting_errors(rec) -> list[str]:
    return errors(rec, M.POSTING, "$")


def outcomes(rows):
    """rows: dicts of landed attempts -> {(run_id, request_id): winning row dict with 'succeeded'}."""
    by_req: dict = {}
    for r in rows:
        by_req.setdefault((r["run_id"], r["request_id"]), {})[r["attempt"]] = r
    out = {}
    for key, attempts in by_req.items():
        considered = {a: r for a, r in attempts.items() if 1 <= a <= 3}
        ok = sorted(a for a, r in considered.items() if r["status_code"] is not None and 200 <= r["status_code"] <= 399)
        if ok:
            out[key] = dict(considered[ok[0]], succeeded=True)
        elif considered:
            out[key] = dict(considered[max(considered)], succeeded=False)
    return out


def counted_pages(pages, bound=None, page_size=100):
    """pages: list of (page, n_results, total, payload) of one listing -> payloads of counted pages."""
    stops = sorted(p for p, n, total, _ in pages
                   if n == 0 or (total is not None and (p + 1) * page_size >= total)
                   or (bound is not None and (p + 1) * page_size >= bound))
    last = stops[0] if stops else None
    return [x for p, _, _, x in pages if last is None or p <= last]


def whole_value(v):
    if v is None or not _is_whole(v):
        return None
    if isinstance(v, tuple):
        return int(float(v[1]))
    return int(float(v)) if isinstance(v, str) else v
