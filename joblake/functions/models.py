"""Declared record models of the job board's API, as data.

Each model is a tree of :class:`Field` objects.  One tree drives three
things: validation (``validation.errors_of``), typing with defaults
(``validation.conform_of``) and the list of undeclared keys
(``validation.extras_of``).  The field names, their types, which of them
are required and which defaults apply are the board's published record
shapes; they must stay exactly as written here for results to match.

Pydantic-style semantics are encoded with two flags:

* ``required``: the key must be present (a field without a default).
* ``nullable``: an explicit JSON ``null`` is accepted.  Fields with a
  non-null default (scores, lists, counters, flags) are optional but not
  nullable: absent means "use the default", an explicit null is invalid.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import types as T

STRING = "string"
LONG = "long"
DOUBLE = "double"
BOOL = "bool"
STRUCT = "struct"
ARRAY = "array"
MAP = "map"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    required: bool = False
    nullable: bool = True
    default: Any = None
    fields: tuple["Field", ...] = field(default=())
    element: "Field | None" = None

    def child(self, name: str) -> "Field":
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


def req(name: str, kind: str) -> Field:
    """A field without a default: present and not null."""
    return Field(name, kind, required=True, nullable=False)


def opt(name: str, kind: str) -> Field:
    """``X | None = None``: may be absent or null."""
    return Field(name, kind)


def dflt(name: str, kind: str, default: Any) -> Field:
    """``X = default``: may be absent (default applies) but not null."""
    return Field(name, kind, nullable=False, default=default)


def struct(name: str, fields: list[Field], *, required=False, nullable=True) -> Field:
    return Field(name, STRUCT, required=required, nullable=nullable, fields=tuple(fields))


def array_of(name: str, element: Field) -> Field:
    """``list[X] = []``: absent means empty, explicit null is invalid."""
    return Field(name, ARRAY, nullable=False, default=[], element=element)


def element_struct(fields: list[Field]) -> Field:
    return Field("", STRUCT, required=True, nullable=False, fields=tuple(fields))


def element_scalar(kind: str) -> Field:
    return Field("", kind, required=True, nullable=False)


# ---------------------------------------------------------------------------
# Posting (one search hit)
# ---------------------------------------------------------------------------

SKILL = element_struct([req("uuid", STRING), req("skill", STRING)])

RESPONSIVE_EMPLOYER = [req("isResponsive", BOOL)]

EMPLOYER_FIELDS = [
    opt("uen", STRING),
    opt("logoFileName", STRING),
    opt("name", STRING),
    opt("logoUploadPath", STRING),
    struct("responsiveEmployer", RESPONSIVE_EMPLOYER),
]

CATEGORY = element_struct([req("category", STRING), req("id", LONG)])
ARRANGEMENT = element_struct([opt("arrangement", STRING), req("id", LONG)])
EMPLOYMENT_TYPE = element_struct([req("employmentType", STRING), req("id", LONG)])
POSITION_LEVEL = element_struct([req("id", LONG), req("position", STRING)])

METADATA_FIELDS = [
    req("jobPostId", STRING),
    req("isHideHiringEmployerName", BOOL),
    req("isPostedOnBehalf", BOOL),
    req("totalNumberJobApplication", LONG),
    req("updatedAt", STRING),
    req("newPostingDate", STRING),
    req("jobDetailsUrl", STRING),
    req("isHideSalary", BOOL),
]

SCHEME = element_struct([
    opt("name", STRING),
    opt("expiryDate", STRING),
    struct("subScheme", [opt("name", STRING), req("id", LONG)]),
])

DISTRICT = element_struct([
    opt("location", STRING),
    opt("regionId", STRING),
    opt("region", STRING),
    array_of("sectors", element_scalar(STRING)),
    req("id", LONG),
])

ADDRESS_FIELDS = [
    opt("street", STRING),
    opt("isOverseas", BOOL),
    opt("postalCode", STRING),
    opt("lat", DOUBLE),
    opt("block", STRING),
    opt("lng", DOUBLE),
    opt("building", STRING),
    opt("floor", STRING),
    opt("unit", STRING),
    opt("overseasCountry", STRING),
    opt("foreignAddress1", STRING),
    opt("foreignAddress2", STRING),
    array_of("districts", DISTRICT),
]

SALARY_FIELDS = [
    opt("minimum", LONG),
    opt("maximum", LONG),
    struct("type", [req("salaryType", STRING)]),
]

STATUS_FIELDS = [req("jobStatus", STRING), req("id", LONG)]

# The seven relevance scores the service attaches to a search hit.
SCORE_NAMES = [
    "score",
    "retriever_score",
    "recency_score",
    "title_match_score",
    "skills_match_score",
    "company_match_score",
    "job_role_score",
]

POSTING = struct("", [
    req("uuid", STRING),
    req("title", STRING),
    *[dflt(name, DOUBLE, 0.0) for name in SCORE_NAMES],
    opt("shiftPattern", STRING),
    array_of("skills", SKILL),
    struct("hiringCompany", EMPLOYER_FIELDS),
    struct("postedCompany", EMPLOYER_FIELDS),
    array_of("categories", CATEGORY),
    array_of("flexibleWorkArrangements", ARRANGEMENT),
    struct("metadata", METADATA_FIELDS),
    array_of("employmentTypes", EMPLOYMENT_TYPE),
    array_of("schemes", SCHEME),
    struct("address", ADDRESS_FIELDS),
    struct("salary", SALARY_FIELDS),
    array_of("positionLevels", POSITION_LEVEL),
    struct("status", STATUS_FIELDS),
], required=True, nullable=False)

# ---------------------------------------------------------------------------
# Posting detail (the detail endpoint's record; no envelope)
# ---------------------------------------------------------------------------

DETAIL_SKILL = element_struct([
    req("uuid", STRING),
    req("skill", STRING),
    dflt("isKeySkill", BOOL, False),
    opt("confidence", DOUBLE),
])

DETAIL_EMPLOYER_FIELDS = [
    opt("uen", STRING),
    opt("name", STRING),
    opt("description", STRING),
    opt("ssicCode", STRING),
    opt("ssicCode2020", STRING),
    opt("employeeCount", LONG),
    opt("companyUrl", STRING),
    opt("lastSyncDate", STRING),
    array_of("badges", element_scalar(STRING)),
    opt("logoFileName", STRING),
    opt("logoUploadPath", STRING),
    opt("responsiveEmployer", MAP),
]

DETAIL_METADATA_FIELDS = [
    req("jobPostId", STRING),
    opt("deletedAt", STRING),
    opt("createdBy", STRING),
    opt("createdAt", STRING),
    opt("updatedAt", STRING),
    opt("emailRecipient", STRING),
    dflt("editCount", LONG, 0),
    dflt("repostCount", LONG, 0),
    dflt("totalNumberOfView", LONG, 0),
    opt("newPostingDate", STRING),
    opt("originalPostingDate", STRING),
    opt("expiryDate", STRING),
    dflt("totalNumberJobApplication", LONG, 0),
    dflt("isPostedOnBehalf", BOOL, False),
    dflt("isHideSalary", BOOL, False),
    dflt("isHideCompanyAddress", BOOL, False),
    dflt("isHideHiringEmployerName", BOOL, False),
    dflt("isHideEmployerName", BOOL, False),
    opt("jobDetailsUrl", STRING),
]

QUESTION = element_struct([
    opt("id", LONG),
    opt("question", STRING),
    opt("answerType", STRING),
    dflt("isRequired", BOOL, False),
])

DETAIL = struct("", [
    req("uuid", STRING),
    req("title", STRING),
    opt("sourceCode", STRING),
    opt("description", STRING),
    opt("minimumYearsExperience", LONG),
    opt("shiftPattern", STRING),
    opt("otherRequirements", STRING),
    opt("ssocCode", STRING),
    opt("occupationId", STRING),
    opt("ssocVersion", STRING),
    opt("workingHours", STRING),
    opt("numberOfVacancies", LONG),
    opt("psdUrl", STRING),
    opt("ssecEqa", STRING),
    opt("ssecFos", STRING),
    array_of("skills", DETAIL_SKILL),
    array_of("schemes", SCHEME),
    array_of("flexibleWorkArrangements", ARRANGEMENT),
    array_of("categories", CATEGORY),
    array_of("employmentTypes", EMPLOYMENT_TYPE),
    array_of("positionLevels", POSITION_LEVEL),
    struct("status", [req("id", LONG), req("jobStatus", STRING)]),
    struct("postedCompany", DETAIL_EMPLOYER_FIELDS),
    struct("hiringCompany", DETAIL_EMPLOYER_FIELDS),
    array_of("screeningQuestions", QUESTION),
    struct("address", ADDRESS_FIELDS),
    struct("metadata", DETAIL_METADATA_FIELDS),
    struct("salary", [
        opt("minimum", LONG),
        opt("maximum", LONG),
        struct("type", [req("id", LONG), req("salaryType", STRING)]),
    ]),
], required=True, nullable=False)

# ---------------------------------------------------------------------------
# Company (registry entry)
# ---------------------------------------------------------------------------

COMPANY = struct("", [
    req("uen", STRING),
    opt("name", STRING),
    opt("description", STRING),
    opt("ssicCode", STRING),
    opt("ssicCode2020", STRING),
    opt("employeeCount", LONG),
    opt("companyUrl", STRING),
    opt("lastSyncDate", STRING),
    opt("logoFileName", STRING),
    opt("logoUploadPath", STRING),
], required=True, nullable=False)

# ---------------------------------------------------------------------------
# Code lists under data.common: list key -> (code field, label field,
# code-number field or None).  Every item field is required.
# ---------------------------------------------------------------------------

CODE_LISTS = [
    ("employmentTypes", "id", "name", None),
    ("ssocList", "ssoc", "ssocTitle", None),
    ("ssicList", "code", "description", None),
    ("countriesList", "code", "description", "codeNumber"),
    ("employmentStatusList", "id", "description", None),
    ("ssecEqaList", "code", "description", None),
    ("ssecFosList", "code", "description", None),
]


def spark_type(f: Field) -> T.DataType:
    """The Spark type a conformed value of ``f`` has."""
    if f.kind == STRING:
        return T.StringType()
    if f.kind == LONG:
        return T.LongType()
    if f.kind == DOUBLE:
        return T.DoubleType()
    if f.kind == BOOL:
        return T.BooleanType()
    if f.kind == MAP:
        return T.MapType(T.StringType(), T.StringType())
    if f.kind == ARRAY:
        return T.ArrayType(spark_type(f.element))
    return T.StructType([T.StructField(c.name, spark_type(c)) for c in f.fields])
