"""Mixing overlapping sources to target weights with a min-cost flow.

Documents are summed by the set of sources they belong to.  Each set may give
its words up to ``max_copies`` times, and every further copy costs more than the
one before, so the flow repeats text only where fresh text runs out.  The flow
from sets to source quotas says how many words each set gives.

A set's words are then taken in a seeded order of its documents: whole passes
over all of them, and one last pass that stops at the document where the number
is reached, of which only the missing words are taken.  That document is found
through a histogram over hash ranges, so no source is ever sorted in one task.
One row per set of sources reaches the driver, never documents.

Null texts have size 0 and take nothing.  A null source is a source of its own.
Rows that repeat the id of the last document each take that document's part.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joblake.llm.common import ASCII_SPACES, text_or_empty
from joblake.session import cut

MAX_COPIES = 2


def count_words(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null.

    Every run of other characters becomes one mark, and the marks are counted.
    """
    return F.length(
        F.translate(F.regexp_replace(text_or_empty(text), r"[^\x20\x09-\x0D]+", "w"), ASCII_SPACES, "")
    ).cast("long")


def share_targets(sizes: dict[str | None, int], weights: tuple[float, ...], budget: float, most: float) -> dict:
    """Target words per source.

    Sources in code point order, null last, get the weights in turn and share
    ``budget`` times all words.  No target passes ``most`` times its source's
    words; what is cut off goes to the other sources by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target: dict[str | None, float] = {}
    open_, left = list(order), budget * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not full:
            target |= {s: unit * weight[s] for s in open_}
            break
        for s in full:
            target[s] = most * float(sizes[s])
            left -= target[s]
        open_ = [s for s in open_ if s not in target]
    return target


def route(capacity: dict[str, int], members: dict[str, list], quotas: dict, max_copies: int = MAX_COPIES) -> dict:
    """Min-cost flow from document sets to sources: words taken per set.

    All cost lies on the arcs for a set's first, second, ... copy, and rises with
    the copy.  So the flow is cheapest when the arcs are opened copy by copy and
    the flow is made maximal, by augmenting paths, before the next copy opens.
    """
    left = dict(quotas)
    flow: dict[tuple, int] = {}
    givers: dict = {}
    taken = dict.fromkeys(capacity, 0)
    for s in capacity:
        for q in members[s]:
            givers.setdefault(q, []).append(s)
    for _ in range(max_copies):
        for start in sorted(capacity):
            more = capacity[start]
            while more > 0:
                came: dict = {("set", start): None}
                queue, end = deque([("set", start)]), None
                while queue and end is None:
                    kind, name = node = queue.popleft()
                    if kind == "set":
                        for q in members[name]:
                            if ("source", q) not in came:
                                came["source", q] = node
                                queue.append(("source", q))
                    elif left.get(name, 0) > 0:
                        end = node
                    else:
                        for s in givers[name]:
                            if flow.get((s, name), 0) > 0 and ("set", s) not in came:
                                came["set", s] = node
                                queue.append(("set", s))
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                back = [flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "source"]
                step = min([more, left[end[1]], *back])
                for a, b in zip(path, path[1:]):
                    key, sign = ((a[1], b[1]), 1) if a[0] == "set" else ((b[1], a[1]), -1)
                    flow[key] = flow.get(key, 0) + sign * step
                left[end[1]] -= step
                taken[start] += step
                more -= step
    return taken


def _order(doc_id: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"))


def mix(
    docs: DataFrame, sources: Column, size: Column, quotas, doc_id: str = "doc_id",
    seed: int = 17, max_copies: int = MAX_COPIES,
) -> DataFrame:
    """``docs`` as ``row`` with ``size``, ``sources_key`` and ``taken`` words.

    ``sources`` is an array of the sources of a document; ``quotas`` maps the
    collected words per set of sources, ``{key: (sources, words)}``, to words
    wanted per source.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(doc_id).cast("string").alias("id"), size.alias("size"),
        F.array_sort(F.array_distinct(sources)).alias("sources"), _order(doc_id, seed).alias("place"),
    ).withColumn("sources_key", F.to_json("sources"))
    narrow = cut(rows.select("sources_key", "sources", "id", "size", "place")).withColumn(
        "range", F.shiftright("place", 52)  # 4096 ranges of the hash, in its order
    )
    parts = narrow.groupBy("sources_key", "range").agg(F.sum("size").alias("words"), F.first("sources").alias("sources"))
    sets = {
        r["sources_key"]: (r["sources"], r["words"])
        for r in parts.groupBy("sources_key").agg(F.sum("words").alias("words"), F.first("sources").alias("sources")).collect()
    }
    capacity = {k: words for k, (_, words) in sets.items()}
    taken = route(capacity, {k: names for k, (names, _) in sets.items()}, quotas(sets), max_copies)
    spark = docs.sparkSession
    passes = {k: divmod(taken[k], n) if n else (0, 0) for k, n in capacity.items()}
    rests = spark.createDataFrame([(k, rest) for k, (_, rest) in passes.items()], "sources_key string, rest long")
    up_to = Window.partitionBy("sources_key").orderBy("range")
    edge = (
        parts.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
        .join(F.broadcast(rests), "sources_key")
        .filter("before < rest and rest <= before + words")
        .select("sources_key", "range", "before", "rest")
    )
    in_range = Window.partitionBy("sources_key").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    last = {r["sources_key"]: r for r in (
        narrow.join(edge, ["sources_key", "range"])
        .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(in_range), F.lit(0)))
        .filter("before < rest and rest <= before + size")
        .select("sources_key", "place", "id", (F.col("rest") - F.col("before")).alias("words")).collect()
    )}
    plan = spark.createDataFrame(
        [(k, n, *((last[k]["place"], last[k]["id"], last[k]["words"]) if k in last else (None,) * 3)) for k, (n, _) in passes.items()],
        "sources_key string, passes long, last_place long, last_id string, last_words long",
    )
    here, end = F.struct("place", "id"), F.struct(F.col("last_place").alias("place"), F.col("last_id").alias("id"))
    part = F.when(F.col("last_place").isNull(), 0).when(here < end, F.col("size")).when(here == end, F.col("last_words"))
    return (
        rows.join(F.broadcast(plan), "sources_key")  # one row per set of sources, made on the driver
        .select("row", "size", "sources_key", (F.col("passes") * F.col("size") + F.coalesce(part, F.lit(0))).alias("taken"))
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix as whole rows, each as often as its words were taken, rounded."""
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")
