"""Typed access to untyped JSON values held as Spark ``VARIANT``.

Bronze keeps what the API sent: wrong types, nulls and extra keys.  Parsing
a record into a typed struct would coerce values (``123`` becomes ``"123"``)
and lose the difference between a missing key and a JSON null, so records
are carried as ``map<string, variant>``: a missing key is a SQL NULL map
lookup, a JSON null is a variant whose type is ``VOID``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"


def json_type(value: Column) -> Column:
    """Type name of a variant value (STRING, BIGINT, DECIMAL(p,s), VOID, OBJECT<...>, ...)."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    return F.is_variant_null(value)


def is_json_string(value: Column) -> Column:
    return json_type(value) == F.lit("STRING")


def is_json_number(value: Column) -> Column:
    return json_type(value).rlike(_NUMBER_TYPES)


def string_value(value: Column) -> Column:
    """The text of a JSON string, NULL for any other value."""
    return F.when(is_json_string(value), F.try_variant_get(value, "$", "string"))


def lenient_text(value: Column) -> Column:
    """Text of a JSON string, or the JSON text of a number; NULL otherwise."""
    return (F.when(is_json_string(value), F.try_variant_get(value, "$", "string"))
            .when(is_json_number(value), F.to_json(value)))


def raw_text(value: Column) -> Column:
    """Text of a JSON string, JSON text of any other non-null value, NULL for null or missing."""
    return (F.when(value.isNull() | is_json_null(value), F.lit(None).cast("string"))
            .when(is_json_string(value), F.try_variant_get(value, "$", "string"))
            .otherwise(F.to_json(value)))


def number_as_double(value: Column) -> Column:
    """A JSON number as a double; text, booleans and nulls give NULL."""
    return F.when(is_json_number(value), F.try_variant_get(value, "$", "double"))


def whole_number_as_long(value: Column) -> Column:
    """A JSON number with no fractional part as a bigint (``41.0`` passes, ``41.5`` gives NULL)."""
    as_double = F.try_variant_get(value, "$", "double")
    return F.when(is_json_number(value) & (as_double == F.floor(as_double)),
                  F.try_variant_get(value, "$", "bigint"))


def object_fields(value: Column, names: Sequence[str]) -> Column:
    """The given keys of a JSON object as a struct of variants, NULL for missing ones; NULL when it is no object.

    A struct finds a field by its place, where a map compares keys one by one.
    """
    return F.try_variant_get(value, "$", f"struct<{', '.join(f'`{name}`: variant' for name in names)}>")


def as_object(value: Column) -> Column:
    """The value as ``map<string, variant>`` when it is a JSON object, else NULL."""
    return F.try_variant_get(value, "$", "map<string,variant>")
