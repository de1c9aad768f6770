"""From landed attempts to one outcome per request, and parsed bodies.

The crawler retries a request up to three times.  Every attempt lands as a
row of ``landed_responses`` (with exact copies, retries of 429/5xx and
transport failures with a null status).  These functions turn that log into
the data the crawler actually used:

* :func:`outcomes` keeps one row per ``(run_id, request_id)``: the lowest
  successful attempt among attempts 1-3, else the highest failed one.  It
  is one window over the request key, so the attempts of a request meet in
  one task after a single shuffle, and copies of an attempt collapse there.
* :func:`parsed_outcomes` parses a successful body to VARIANT and flags
  whether it is a JSON object (the only shape any endpoint returns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_ATTEMPTS = 3
REQUEST_KEY = ["run_id", "request_id"]
ATTEMPT_KEY = ["run_id", "request_id", "attempt"]


def is_success(status: Column) -> Column:
    """HTTP 200-399 is a success; null (transport failure) or >= 400 fails."""
    return status.between(200, 399) & status.isNotNull()


def distinct_attempts(landed: DataFrame) -> DataFrame:
    """One row per ``(run_id, request_id, attempt)``; copies of a row collapse."""
    return landed.dropDuplicates(ATTEMPT_KEY)


def outcomes(landed: DataFrame, max_attempts: int = MAX_ATTEMPTS, clustered_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per request: the attempt whose result the crawler kept.

    Adds ``succeeded`` (a success within ``max_attempts``), ``considered``
    (the row is one of attempts 1..max_attempts) and ``attempts_used``
    (distinct considered attempts).  A request with no considered attempt
    keeps one row with ``considered`` false.

    ``clustered_by`` names columns that are constant within a request (such
    as ``category``); adding them to the window key lets an input already
    hash-partitioned by ``(run_id, <those columns>)`` be used without a
    second shuffle.
    """
    considered = F.col("attempt").between(1, max_attempts)
    ok = considered & is_success(F.col("status_code"))
    ranked = landed.withColumns({"considered": considered, "succeeded": ok})
    key = ["run_id", *clustered_by, "request_id"]
    order = Window.partitionBy(*key).orderBy(
        F.col("considered").desc(),
        F.col("succeeded").desc(),
        F.when(F.col("succeeded"), F.col("attempt")).otherwise(-F.col("attempt")).asc(),
    )
    whole = Window.partitionBy(*key)
    return (
        ranked.withColumns({
            "_rn": F.row_number().over(order),
            "attempts_used": F.size(
                F.collect_set(F.when(F.col("considered"), F.col("attempt"))).over(whole)
            ),
        })
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def resolve_attempts(landed: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per request: winning attempt, its status, success flag, attempts used."""
    o = outcomes(landed.select(*ATTEMPT_KEY, "status_code"), max_attempts)
    return o.select(
        "run_id",
        "request_id",
        F.when(F.col("considered"), F.col("attempt")).alias("outcome_attempt"),
        F.when(F.col("considered"), F.col("status_code")).alias("status_code"),
        F.col("succeeded"),
        F.col("attempts_used").cast("int").alias("attempts_used"),
    )


JSON_OBJECT_TEXT = r"^\s*\{"


def parse_body(df: DataFrame) -> DataFrame:
    """Adds ``doc`` (VARIANT, null when unreadable) and ``is_object``.

    A body is usable when it parses as JSON and is an object; a repeated key
    makes the parser reject the text, so such bodies count as malformed.
    """
    doc = F.try_parse_json(F.col("body"))
    return df.withColumn("doc", doc).withColumn(
        "is_object", F.col("doc").isNotNull() & F.col("body").rlike(JSON_OBJECT_TEXT)
    )


def parsed_outcomes(landed: DataFrame, endpoint: str | list[str] | None = None,
                    objects_only: bool = True) -> DataFrame:
    """Successful outcomes (optionally of one endpoint) with ``doc`` and ``is_object``.

    The body is parsed *before* outcome resolution, so ``doc`` reaches the
    filters above the window as a column.  Parsing after the window would
    let the optimizer copy the parse into every pushed-down predicate and
    parse each body several times.
    """
    if isinstance(endpoint, str):
        landed = landed.filter(F.col("endpoint") == endpoint)
    elif endpoint is not None:
        landed = landed.filter(F.col("endpoint").isin(*endpoint))
    o = outcomes(parse_body(landed)).filter(F.col("succeeded"))
    return o.filter(F.col("is_object")) if objects_only else o


def split_failed_responses(landed: DataFrame) -> DataFrame:
    """Every distinct attempt, flagged ``failed`` with the client's error text.

    A failure with a status reads ``API Error {status}: {body}`` (empty text
    for a null body); a transport failure (null status) reads
    ``Transport error``.
    """
    status = F.col("status_code")
    failed = status.isNull() | (status >= 400)
    error = (
        F.when(status.isNull(), F.lit("Transport error"))
        .when(status >= 400, F.format_string("API Error %d: %s", status, F.coalesce(F.col("body"), F.lit(""))))
    )
    # Copies go after the bodies of good attempts are out of the rows.
    return distinct_attempts(landed.select(*ATTEMPT_KEY, failed.alias("failed"), error.alias("error")))


def split_good_failed(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, failed) distinct attempts; together they are all distinct attempts."""
    flagged = split_failed_responses(landed)
    return flagged.filter(~F.col("failed")), flagged.filter(F.col("failed"))


def failed_attempts(landed: DataFrame) -> DataFrame:
    """Failed attempts with their error text and raw row, for quarantine."""
    status = F.col("status_code")
    failed = status.isNull() | (status >= 400)
    error = F.when(status.isNull(), F.lit("Transport error")).otherwise(
        F.format_string("API Error %d: %s", status, F.coalesce(F.col("body"), F.lit("")))
    )
    return distinct_attempts(landed.filter(failed)).withColumn("error", error)


def malformed_bodies(landed: DataFrame) -> DataFrame:
    """Successful attempts whose body is null, not JSON, or not a JSON object, with that ``body``."""
    unreadable = parse_body(landed.filter(is_success(F.col("status_code")))).filter(~F.col("is_object"))
    return distinct_attempts(unreadable.drop("doc")).select(
        *ATTEMPT_KEY, "endpoint", F.char_length("body").cast("int").alias("body_chars"), "body"
    )


def attempt_failure_stats(landed: DataFrame) -> DataFrame:
    """Per run, endpoint and status: distinct attempts, requests, and attempts past the limit."""
    d = distinct_attempts(landed.select(*ATTEMPT_KEY, "endpoint", "status_code"))
    return d.groupBy("run_id", "endpoint", "status_code").agg(
        F.count("*").alias("attempts"),
        F.count_distinct("request_id").alias("requests"),
        F.count_if(F.col("attempt") > MAX_ATTEMPTS).alias("beyond_limit"),
    )
