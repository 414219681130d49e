"""Records turned into maps and JSON documents for key-value and search stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.functions.render import double_text


def first_value(values: Column) -> Column:
    """First element of an array, null when the array is null or empty."""
    return F.get(values, 0)


def reading_hash_fields(ts: Column, num: Column, value_list: Column) -> Column:
    """MAP<STRING, STRING> of ``timestamp``, ``num`` and ``value_list`` (first element only).

    Entries whose value would be null are left out, since a hash cannot hold nulls.
    """
    entries = F.create_map(
        F.lit("timestamp"),
        ts.cast("string"),
        F.lit("num"),
        num.cast("string"),
        F.lit("value_list"),
        double_text(first_value(value_list)),
    )
    return F.map_filter(entries, lambda k, v: v.isNotNull())


def _json_scalar(value: Column) -> Column:
    """JSON text of a string scalar: to_json of a one-element array, brackets removed."""
    return F.regexp_replace(F.to_json(F.array(value)), r"^\[|\]$", "")


def single_field_document(field: Column, value: Column) -> Column:
    """JSON object with one member named by ``field`` holding ``value`` (JSON null when null)."""
    json_value = F.when(value.isNull(), F.lit("null")).otherwise(_json_scalar(value))
    return F.concat(F.lit("{"), _json_scalar(field), F.lit(":"), json_value, F.lit("}"))
