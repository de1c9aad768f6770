"""Decode landed response bodies into pages, hits, details, companies and codes.

All decoding works on the VARIANT form of a body (see
:mod:`joblake.sources.landed`); a page becomes rows with ``posexplode`` so
the position of every element on its page is kept as data.  Record checks
use the declared models in :mod:`joblake.functions.models`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblake.functions import models as M
from joblake.functions import validation as V
from joblake.sources import landed as L

PAGE_COLUMNS = [
    "run_id", "request_id", "endpoint", "category", "page", "is_probe", "attempt", "fetched_at",
]


def with_page_fields(parsed: DataFrame) -> DataFrame:
    """Adds ``results``, ``n_results``, ``page_total`` and ``count_without_filters`` from ``doc``."""
    doc = F.col("doc")
    results = V.as_array(V.child(doc, "results"))
    return parsed.withColumns({
        "results": results,
        "n_results": V.array_size(results),
        "page_total": V.whole_number(V.child(doc, "total")),
        "count_without_filters": V.whole_number(V.child(doc, "countWithoutFilters")),
    })


def search_pages(landed: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per successful search outcome with a JSON-object body.

    ``where`` filters request-level columns (``is_probe``, ``category``,
    ``run_id``) *before* outcome resolution, so rows that cannot qualify are
    never shuffled.  Adds ``results`` (array of VARIANT, null when
    absent/null/not a list), ``n_results`` (0 for an empty or missing list),
    ``page_total`` and ``count_without_filters`` (whole numbers, else null).
    """
    if where is not None:
        landed = landed.filter(where)
    p = L.parsed_outcomes(landed, "search")
    return with_page_fields(p).select(
        *PAGE_COLUMNS, "doc", "results", "n_results", "page_total", "count_without_filters"
    )


def scan_search_pages(landed: DataFrame) -> DataFrame:
    """One row per element of every successful search page; empty pages keep one row."""
    pages = search_pages(landed)
    exploded = pages.select(
        "run_id", "request_id", "category", "page", "is_probe", "page_total", "count_without_filters",
        F.posexplode_outer("results").alias("pos", "item"),
    )
    return exploded.select(
        "run_id",
        "request_id",
        "category",
        "page",
        "is_probe",
        F.col("pos").cast("int").alias("pos"),
        V.string_value(V.child(F.col("item"), "uuid")).alias("uuid"),
        F.col("page_total").alias("total"),
        "count_without_filters",
    )


def explode_hits(pages: DataFrame, *keep: str, keep_empty: bool = False) -> DataFrame:
    """One row per posting element of ``pages`` with its validation result.

    Adds ``pos``, ``item`` (VARIANT), ``uuid`` and ``title`` (text when they
    are strings), ``errors`` (failing field paths) and ``valid``.  With
    ``keep_empty`` a page without elements keeps one row, whose ``pos`` is null.
    """
    cols = list(dict.fromkeys([*PAGE_COLUMNS, "page_total", *keep]))
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = pages.select(*cols, explode("results").alias("pos", "item"))
    item = F.col("item")
    errors = V.errors_of("item", M.POSTING)
    return exploded.select(
        *cols,
        F.col("pos").cast("int").alias("pos"),
        "item",
        V.string_value(V.child(item, "uuid")).alias("uuid"),
        V.string_value(V.child(item, "title")).alias("title"),
        errors.alias("errors"),
    ).withColumn("valid", F.size("errors") == 0)


def posting_records(landed: DataFrame) -> DataFrame:
    """Every posting element of successful non-probe search pages, validated."""
    pages = search_pages(landed, ~F.col("is_probe"))
    return explode_hits(pages)


def validate_postings(landed: DataFrame) -> DataFrame:
    return posting_records(landed).select("run_id", "request_id", "pos", "valid", "errors")


def rejected_postings(landed: DataFrame) -> DataFrame:
    """Invalid posting records with their reasons and raw JSON, for quarantine."""
    return posting_records(landed).filter(~F.col("valid")).select(
        "run_id", "request_id", "category", "page", "pos", "errors", F.to_json("item").alias("raw")
    )


def conform_postings(landed: DataFrame) -> DataFrame:
    """Valid posting records as typed rows with the declared defaults (summary columns).

    Only the fields the summary needs are typed, so the rest of each record
    is never converted.
    """
    valid = posting_records(landed).filter(F.col("valid"))
    fields = {f.name: f for f in M.POSTING.fields}
    typed = valid.select(
        "run_id", "request_id", "pos",
        *[V.conform_field("item", fields[n]) for n in ("uuid", "title", "score", "skills", "categories",
                                                        "salary", "metadata")],
    )
    return typed.select(
        "run_id",
        "request_id",
        "pos",
        "uuid",
        "title",
        "score",
        F.size("skills").cast("int").alias("skill_count"),
        F.size("categories").cast("int").alias("category_count"),
        F.col("salary.minimum").alias("salary_minimum"),
        F.col("salary.maximum").alias("salary_maximum"),
        F.col("metadata.totalNumberJobApplication").alias("applications"),
    )


def preserve_extra_fields(landed: DataFrame) -> DataFrame:
    """Every undeclared key of valid posting records as ``(path, value_json)``."""
    valid = posting_records(landed).filter(F.col("valid"))
    extras = V.extras_of("item", M.POSTING)
    return valid.select("run_id", "request_id", "pos", F.inline(extras))


# ---------------------------------------------------------------------------
# Details
# ---------------------------------------------------------------------------

def detail_outcomes(landed: DataFrame) -> DataFrame:
    """Successful detail outcomes (any body), with ``doc`` and ``is_object``."""
    return L.parsed_outcomes(landed, "detail", objects_only=False)


def checked_details(landed: DataFrame) -> DataFrame:
    """Every successful detail outcome: valid flag, failing paths (``body`` when unreadable), raw text of rejects."""
    d = detail_outcomes(landed)
    errors = F.when(F.col("is_object"), V.errors_of("doc", M.DETAIL)).otherwise(F.array(F.lit("body")))
    checked = d.select("run_id", "request_id", errors.alias("errors"), "body")
    valid = F.size("errors") == 0
    return checked.select("run_id", "request_id", valid.alias("valid"), "errors", F.when(~valid, F.col("body")).alias("raw"))


def validate_job_details(landed: DataFrame) -> DataFrame:
    return checked_details(landed).drop("raw")


def conform_details(landed: DataFrame) -> DataFrame:
    """Valid detail records as typed rows (declared types, defaults, ``_extra`` for undeclared keys)."""
    d = detail_outcomes(landed).filter(F.col("is_object"))
    d = d.withColumn("errors", V.errors_of("doc", M.DETAIL)).filter(F.size("errors") == 0)
    fields = [V.conform_field("doc", f) for f in M.DETAIL.fields]
    return d.select("run_id", "request_id", "fetched_at", *fields, V.extras_map("doc", M.DETAIL).alias("_extra"))


def scan_job_details(landed: DataFrame) -> DataFrame:
    """One decoded record per successful detail outcome with an object body."""
    d = detail_outcomes(landed).filter(F.col("is_object"))
    doc = F.col("doc")
    return d.select(
        "run_id",
        "request_id",
        V.string_value(V.child(doc, "uuid")).alias("uuid"),
        V.string_value(V.child(doc, "title")).alias("title"),
        V.string_value(V.child(doc, "ssocCode")).alias("ssoc_code"),
        V.string_value(V.child(V.child(doc, "metadata"), "jobPostId")).alias("job_post_id"),
        V.whole_number(V.child(doc, "numberOfVacancies")).alias("number_of_vacancies"),
        V.array_size(V.as_array(V.child(doc, "skills"))).alias("skill_count"),
        (F.size(V.errors_of("doc", M.DETAIL)) == 0).alias("valid"),
    )


def valid_details(landed: DataFrame) -> DataFrame:
    """Valid detail records with the fields the detail queries use."""
    d = detail_outcomes(landed).filter(F.col("is_object"))
    doc = F.col("doc")
    d = d.withColumn("errors", V.errors_of("doc", M.DETAIL)).filter(F.size("errors") == 0)
    description = V.string_value(V.child(doc, "description"))
    return d.select(
        "run_id",
        "request_id",
        "fetched_at",
        "doc",
        V.string_value(V.child(doc, "uuid")).alias("uuid"),
        V.string_value(V.child(doc, "title")).alias("title"),
        V.string_value(V.child(doc, "ssocCode")).alias("ssoc_code"),
        V.whole_number(V.child(doc, "numberOfVacancies")).alias("number_of_vacancies"),
        V.array_size(V.as_array(V.child(doc, "skills"))).alias("skill_count"),
        V.array_size(V.as_array(V.child(doc, "screeningQuestions"))).alias("question_count"),
        F.char_length(description).cast("int").alias("description_chars"),
        V.string_value(V.child(V.child(doc, "metadata"), "updatedAt")).alias("updated_at"),
    )


# ---------------------------------------------------------------------------
# Companies
# ---------------------------------------------------------------------------

def company_records(landed: DataFrame) -> DataFrame:
    """Every company element of successful company pages with its validation."""
    p = L.parsed_outcomes(landed, "companies")
    results = V.as_array(V.child(F.col("doc"), "results"))
    exploded = p.select(
        "run_id", "request_id", "page", "fetched_at",
        V.whole_number(V.child(F.col("doc"), "total")).alias("page_total"),
        F.posexplode(results).alias("pos", "item"),
    )
    item = F.col("item")
    return exploded.select(
        "run_id", "request_id", "page", "fetched_at", "page_total",
        F.col("pos").cast("int").alias("pos"),
        "item",
        V.errors_of("item", M.COMPANY).alias("errors"),
    ).withColumn("valid", F.size("errors") == 0)


def scan_company_pages(landed: DataFrame) -> DataFrame:
    """One row per company element; ``valid`` when its key ``uen`` is a string."""
    c = company_records(landed)
    item = F.col("item")
    return c.withColumn("valid", V.string_value(V.child(item, "uen")).isNotNull()).select(
        "run_id",
        "request_id",
        "page",
        "pos",
        V.string_value(V.child(item, "uen")).alias("uen"),
        V.string_value(V.child(item, "name")).alias("name"),
        V.string_value(V.child(item, "ssicCode")).alias("ssic_code"),
        V.string_value(V.child(item, "lastSyncDate")).alias("last_sync_date"),
        V.whole_number(V.child(item, "employeeCount")).alias("employee_count"),
        "page_total",
        "valid",
    )


def conform_companies(landed: DataFrame) -> DataFrame:
    """Valid company records as typed rows with their page position."""
    c = company_records(landed).filter(F.col("valid"))
    fields = [V.conform_field("item", f) for f in M.COMPANY.fields]
    return c.select("run_id", "request_id", "page", "pos", "fetched_at", *fields,
                    V.extras_map("item", M.COMPANY).alias("_extra"))


def validate_companies(landed: DataFrame) -> DataFrame:
    return company_records(landed).select("run_id", "request_id", "pos", "valid", "errors")


# ---------------------------------------------------------------------------
# Code lists
# ---------------------------------------------------------------------------

_CODE_ITEM = "struct<list_name:string,code:string,label:string,code_number:string,valid:boolean,raw:string>"


def _code_item(name: str, code: str, label: str, number: str | None):
    def item(e):
        c = V.string_value(V.child(e, code))
        lab = V.string_value(V.child(e, label))
        num = V.string_value(V.child(e, number)) if number else F.lit(None).cast("string")
        ok = c.isNotNull() & lab.isNotNull() & (num.isNotNull() if number else F.lit(True))
        return F.struct(
            F.lit(name).alias("list_name"), c.alias("code"), lab.alias("label"),
            num.alias("code_number"), ok.alias("valid"), F.to_json(e).alias("raw"),
        )
    return item


def code_list_items(landed: DataFrame) -> DataFrame:
    """Every item of the seven code lists, with ``valid`` (all fields are strings)."""
    p = L.parsed_outcomes(landed, "codes")
    common = V.child(V.child(F.col("doc"), "data"), "common")
    lists = []
    for name, code, label, number in M.CODE_LISTS:
        arr = F.transform(V.as_array(V.child(common, name)), _code_item(name, code, label, number))
        lists.append(F.coalesce(arr, F.array().cast(f"array<{_CODE_ITEM}>")))
    return p.select("run_id", "request_id", F.inline(F.concat(*lists)))


def valid_codes(items: DataFrame) -> DataFrame:
    """Valid code-list items as ``(list_name, code, label, code_number)``, once each."""
    return items.filter(F.col("valid")).select("list_name", "code", "label", "code_number").distinct()


def scan_code_lists(landed: DataFrame) -> DataFrame:
    return valid_codes(code_list_items(landed))
