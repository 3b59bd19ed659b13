"""Reading model replies with Spark's VARIANT type.

A reply is first brought into a form that VARIANT keeps exactly (``exact``), then parsed (``parse``; null when it is not one
JSON value). Values are tested by their variant type, so one stray string in a list of objects never voids the list,
and lists are filtered and mapped with higher-order functions on the JVM.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Stands before the digits of a number that is kept as text. It is no character of any text.
NUMBER = "\uffff"

SLICE_ROWS = 500


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _exact_text(raw: str | None) -> str | None:
    number = NUMBER.__add__
    try:
        return None if raw is None else json.dumps(json.loads(raw, parse_int=number, parse_float=number, parse_constant=_refuse))
    except (ValueError, RecursionError):
        return None


def _exact_texts(raw: pa.Array) -> pa.Array:
    """The exact texts of a batch. Only one slice of it at a time is held as Python objects."""
    slices = [pa.array([_exact_text(x) for x in raw.slice(start, SLICE_ROWS).to_pylist()], pa.string())
              for start in range(0, len(raw), SLICE_ROWS)]
    return pa.concat_arrays(slices) if slices else pa.array([], pa.string())


#: Spark copies a deterministic function into each filter on its result, and would read every reply again there.
_exact = F.arrow_udf(_exact_texts, StringType()).asNondeterministic()


def exact(raw: Column | str) -> Column:
    """The JSON text of a reply with each key once and numbers as marked text; null for a text that isn't JSON from start to end.

    VARIANT rejects objects that repeat a key, and turns ``5.0`` into 5. Of a repeated key, the last value counts.
    """
    return _exact(raw)


def parse(exact_text: Column) -> Column:
    """The value of a text made by ``exact``."""
    return F.try_parse_json(exact_text)


def kind(v: Column) -> Column:
    """The variant's type name, e.g. OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The member ``name`` of an object as a variant; null when missing."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def elements(v: Column, name: str) -> Column:
    """The array member ``name`` as array<variant>; empty when missing or not an array."""
    arr = F.try_variant_get(v, f"$.{name}", "array<variant>")
    return F.coalesce(arr, F.array().cast("array<variant>"))


def _is_number(e: Column) -> Column:
    return F.variant_get(e, "$", "string").startswith(NUMBER)


def text(e: Column) -> Column:
    """A value as text: strings as they are, other values as their JSON text with numbers as they were written, null for a
    missing value or JSON null."""
    return (F.when(e.isNull() | F.is_variant_null(e), F.lit(None).cast("string"))
            .when(kind(e) == "STRING", F.ltrim(F.variant_get(e, "$", "string"), F.lit(NUMBER)))
            .otherwise(F.regexp_replace(F.to_json(e), f'"{NUMBER}([^"]*)"', "$1")))


def truthy(e: Column) -> Column:
    """Python-style truth of a JSON value: empty text, false, zero, an empty list or object,
    null and a missing value are false; everything else is true."""
    k = kind(e)
    return F.coalesce(
        F.when(e.isNull() | F.is_variant_null(e), F.lit(False))
        .when((k == "STRING") & _is_number(e), F.variant_get(e, "$", "string").rlike("^[^eE]*[1-9]"))
        .when(k == "STRING", F.variant_get(e, "$", "string") != "")
        .when(k == "BOOLEAN", F.variant_get(e, "$", "boolean"))
        .when(k.startswith("ARRAY"), F.size(F.variant_get(e, "$", "array<variant>")) > 0)
        .when(k.startswith("OBJECT"), k != "OBJECT<>")
        .otherwise(F.lit(False)),
        F.lit(False))
