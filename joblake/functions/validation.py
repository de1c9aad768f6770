"""Column expressions that validate, type and inspect VARIANT records.

``from_json`` cannot tell an absent key from an explicit null, and it
silently turns ``"12"`` into null for a long.  Records are therefore parsed
to VARIANT and checked against a :mod:`joblake.functions.models` tree.

The model tree is compiled to one Spark SQL expression (text) per use and
handed to the JVM in a single ``expr`` call, so building a check for a
60-field nested model costs one round trip, and the resulting expression
runs entirely inside the executors (higher-order ``transform`` and
``map_filter`` walk nested lists), with no Python worker.

Semantics of the checks (lax record validation):

* a string must be a JSON string; a number is not a string;
* a whole number may be a JSON integer, a decimal with a zero fraction
  (``12.0``) or text holding one (``"12"``, ``"12.0"``); ``12.5`` and
  ``"x"`` are not whole numbers;
* a float is any JSON number;
* a boolean must be a JSON boolean;
* an object field must hold a JSON object, a list field a JSON array;
* absent keys take the declared default; an explicit null is accepted
  only where the model allows null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joblake.functions import models as M

EXTRA_TYPE = "array<struct<path:string,value_json:string>>"

_INT_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"
_FRACTION_TYPES = "('DOUBLE', 'FLOAT')"
_WHOLE_TEXT = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"
_EMPTY_ERRORS = "cast(array() as array<string>)"
_SCALARS = (M.STRING, M.LONG, M.DOUBLE, M.BOOL)


# ---------------------------------------------------------------------------
# SQL text helpers (pure string building; no JVM calls)
# ---------------------------------------------------------------------------

def _q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(t: T.DataType) -> str:
    """DDL text of a Spark type with quoted field names."""
    if isinstance(t, T.StructType):
        return "struct<" + ",".join(f"`{f.name}`:{_ddl(f.dataType)}" for f in t.fields) + ">"
    if isinstance(t, T.ArrayType):
        return f"array<{_ddl(t.elementType)}>"
    if isinstance(t, T.MapType):
        return f"map<{_ddl(t.keyType)},{_ddl(t.valueType)}>"
    return t.simpleString()


def _let(value: str, depth: int, body) -> str:
    """Evaluate ``value`` once and bind it to a lambda variable for ``body``.

    A check refers to its value several times (absent? null? which type?);
    without binding, every reference would copy the whole access path, and
    the expression would grow exponentially with nesting depth.
    """
    if "(" not in value:
        return body(value)
    var = f"v{depth}"
    return f"element_at(transform(array({value}), {var} -> {body(var)}), 1)"


def _child(x: str, name: str) -> str:
    return f"try_variant_get({x}, {_q('$.' + name)}, 'variant')"


def _object(x: str) -> str:
    return f"try_variant_get({x}, '$', 'map<string,variant>')"


def _array(x: str) -> str:
    return f"try_variant_get({x}, '$', 'array<variant>')"


def _type(x: str) -> str:
    return f"schema_of_variant({x})"


def _is_string(x: str) -> str:
    return f"({_type(x)} = 'STRING')"


def _is_bool(x: str) -> str:
    return f"({_type(x)} = 'BOOLEAN')"


def _is_number(x: str) -> str:
    t = _type(x)
    return f"({t} IN {_INT_TYPES} OR {t} IN {_FRACTION_TYPES} OR startswith({t}, 'DECIMAL'))"


def _is_whole(x: str) -> str:
    t = _type(x)
    d = f"try_variant_get({x}, '$', 'double')"
    s = f"try_variant_get({x}, '$', 'string')"
    return (
        f"({t} IN {_INT_TYPES}"
        f" OR (({t} IN {_FRACTION_TYPES} OR startswith({t}, 'DECIMAL')) AND {d} % 1.0 = 0.0)"
        f" OR ({t} = 'STRING' AND {s} RLIKE {_q(_WHOLE_TEXT)}))"
    )


def _whole_value(x: str) -> str:
    return f"CAST(try_variant_get({x}, '$', 'decimal(38,10)') AS BIGINT)"


def _join(path: str | None, name: str) -> str:
    return _q(name) if path is None else f"concat({path}, {_q('.' + name)})"


def _index(path: str, i: str) -> str:
    return f"concat({path}, '[', CAST({i} AS STRING), ']')"


# ---------------------------------------------------------------------------
# Scalar helpers as Columns
# ---------------------------------------------------------------------------

def child(x: Column, name: str) -> Column:
    """The value under key ``name`` of VARIANT object ``x``.

    SQL NULL when the key is absent (or ``x`` is not an object); a VARIANT
    null when the key holds an explicit JSON null.
    """
    return F.try_variant_get(x, f"$.{name}", "variant")


def as_object(x: Column) -> Column:
    return F.try_variant_get(x, "$", "map<string,variant>")


def as_array(x: Column) -> Column:
    return F.try_variant_get(x, "$", "array<variant>")


def is_string(x: Column) -> Column:
    return F.schema_of_variant(x) == F.lit("STRING")


def array_size(arr: Column) -> Column:
    """Number of elements, 0 for a missing list (whatever the session's null-size setting)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def string_value(x: Column) -> Column:
    """The text of a JSON string, null for any other type."""
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def whole_number(x: Column) -> Column:
    """The BIGINT value of a whole number (integer, ``12.0`` or ``"12"``), else null."""
    t = F.schema_of_variant(x)
    d = F.try_variant_get(x, "$", "double")
    s = F.try_variant_get(x, "$", "string")
    whole = (
        t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        | ((t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL")) & ((d % F.lit(1.0)) == F.lit(0.0)))
        | ((t == F.lit("STRING")) & s.rlike(r"^\s*[+-]?[0-9]+(\.0*)?\s*$"))
    )
    return F.when(whole, F.try_variant_get(x, "$", "decimal(38,10)").cast("bigint"))


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------

def _type_errors(x: str, f: M.Field, path: str, depth: int) -> str:
    err = f"array({path})"
    ok = _EMPTY_ERRORS

    def check(cond: str) -> str:
        return f"CASE WHEN {cond} THEN {ok} ELSE {err} END"

    if f.kind == M.STRING:
        return check(_is_string(x))
    if f.kind == M.LONG:
        return check(_is_whole(x))
    if f.kind == M.DOUBLE:
        return check(_is_number(x))
    if f.kind == M.BOOL:
        return check(_is_bool(x))
    if f.kind == M.MAP:
        return check(f"{_object(x)} IS NOT NULL")
    if f.kind == M.STRUCT:
        parts = [_errors_sql(_child(x, c.name), c, _join(path, c.name), depth + 1) for c in f.fields]
        return f"CASE WHEN {_object(x)} IS NOT NULL THEN concat({', '.join(parts)}) ELSE {err} END"
    if f.kind == M.ARRAY:
        e, i = f"e{depth}", f"i{depth}"
        inner = _errors_sql(e, f.element, _index(path, i), depth + 1)
        return (
            f"CASE WHEN {_array(x)} IS NULL THEN {err} "
            f"ELSE flatten(transform({_array(x)}, ({e}, {i}) -> {inner})) END"
        )
    raise ValueError(f.kind)


def _errors_sql(x: str, f: M.Field, path: str | None, depth: int) -> str:
    def body(v: str) -> str:
        here = path if path is not None else "'$'"
        err = f"array({here})"
        absent = err if f.required else _EMPTY_ERRORS
        null = _EMPTY_ERRORS if f.nullable else err
        if f.kind == M.STRUCT and path is None:
            # Root record: children carry bare names ("title", not "$.title").
            parts = [_errors_sql(_child(v, c.name), c, _q(c.name), depth + 1) for c in f.fields]
            present = f"CASE WHEN {_object(v)} IS NOT NULL THEN concat({', '.join(parts)}) ELSE {err} END"
        else:
            present = _type_errors(v, f, here, depth)
        return f"CASE WHEN {v} IS NULL THEN {absent} WHEN is_variant_null({v}) THEN {null} ELSE {present} END"

    if f.kind in _SCALARS:
        # A scalar is read a few times straight from its (already bound)
        # parent: shallow lookups cost less than binding it.
        return body(x)
    return _let(x, depth, body)


def errors_of(column: str, f: M.Field) -> Column:
    """Failing field paths of the VARIANT column ``column`` under model ``f``.

    Empty when valid.  Paths look like ``title``, ``salary.minimum`` or
    ``skills[0].uuid``; a record that is not an object reports ``$``.
    """
    return F.expr(_errors_sql(f"`{column}`", f, None, 0))


# ---------------------------------------------------------------------------
# Typing with defaults
# ---------------------------------------------------------------------------

def _conform_sql(x: str, f: M.Field, depth: int) -> str:
    stype = _ddl(M.spark_type(f))

    def body(v: str) -> str:
        if f.kind == M.STRING:
            value = f"try_variant_get({v}, '$', 'string')"
        elif f.kind == M.LONG:
            value = _whole_value(v)
        elif f.kind == M.DOUBLE:
            value = f"try_variant_get({v}, '$', 'double')"
        elif f.kind == M.BOOL:
            value = f"try_variant_get({v}, '$', 'boolean')"
        elif f.kind == M.MAP:
            value = f"transform_values({_object(v)}, (k{depth}, w{depth}) -> to_json(w{depth}))"
        elif f.kind == M.STRUCT:
            fields = ", ".join(
                f"{_q(c.name)}, {_conform_sql(_child(v, c.name), c, depth + 1)}" for c in f.fields
            )
            value = f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN CAST(NULL AS {stype}) ELSE named_struct({fields}) END"
        elif f.kind == M.ARRAY:
            e = f"e{depth}"
            value = f"transform({_array(v)}, {e} -> {_conform_sql(e, f.element, depth + 1)})"
        else:
            raise ValueError(f.kind)
        if f.default is not None:
            if f.kind == M.ARRAY:
                default = f"CAST(array() AS {stype})"
            elif f.kind == M.BOOL:
                default = "true" if f.default else "false"
            else:
                default = f"CAST({f.default!r} AS {stype})"
            value = f"CASE WHEN {v} IS NULL THEN {default} ELSE {value} END"
        return f"CAST({value} AS {stype})"

    if f.kind in _SCALARS:
        return body(x)
    return _let(x, depth, body)


def conform_of(column: str, f: M.Field) -> Column:
    """Typed value of a *valid* VARIANT record in ``column``, defaults applied."""
    return F.expr(_conform_sql(f"`{column}`", f, 0))


def conform_field(column: str, f: M.Field) -> Column:
    """Typed value of field ``f`` of the valid VARIANT record in ``column``."""
    return F.expr(_conform_sql(_child(f"`{column}`", f.name), f, 0)).alias(f.name)


# ---------------------------------------------------------------------------
# Undeclared keys
# ---------------------------------------------------------------------------

def _has_objects(f: M.Field) -> bool:
    return f.kind == M.STRUCT or (f.kind == M.ARRAY and f.element.kind == M.STRUCT)


def _extras_sql(x: str, f: M.Field, path: str | None, depth: int) -> str:
    empty = f"CAST(array() AS {EXTRA_TYPE})"
    if not _has_objects(f):
        return empty

    def body(v: str) -> str:
        if f.kind == M.STRUCT:
            declared = ", ".join(_q(n) for n in f.names)
            k, w, en = f"k{depth}", f"w{depth}", f"n{depth}"
            key_path = f"{en}.key" if path is None else f"concat({path}, '.', {en}.key)"
            unknown = f"map_filter({_object(v)}, ({k}, {w}) -> NOT array_contains(array({declared}), {k}))"
            own = (
                f"transform(map_entries({unknown}), {en} -> "
                f"named_struct('path', {key_path}, 'value_json', to_json({en}.value)))"
            )
            parts = [f"coalesce({own}, {empty})"]
            for c in f.fields:
                if _has_objects(c):
                    parts.append(_extras_sql(_child(v, c.name), c, _join(path, c.name), depth + 1))
            return f"concat({', '.join(parts)})"
        e, i = f"e{depth}", f"i{depth}"
        inner = _extras_sql(e, f.element, _index(path, i), depth + 1)
        return f"coalesce(flatten(transform({_array(v)}, ({e}, {i}) -> {inner})), {empty})"

    return _let(x, depth, body)


def extras_of(column: str, f: M.Field) -> Column:
    """``array<struct<path, value_json>>`` of every undeclared key in ``column``.

    Only declared objects and lists of objects are searched; the value of an
    undeclared key is reported whole, as JSON text.
    """
    return F.expr(_extras_sql(f"`{column}`", f, None, 0))


def extras_map(column: str, f: M.Field) -> Column:
    """Undeclared keys as one ``map<path, json text>`` (empty when none).

    A key that itself holds a dot can spell the path of a nested one; of equal
    paths the first stays, which is the one nearer the root.
    """
    entries = extras_of(column, f)
    first = F.filter(entries, lambda e, i: F.array_position(F.transform(entries, lambda x: x["path"]), e["path"]) == i + 1)
    return F.map_from_entries(first)
