"""Expressions over JSON records held as Spark VARIANT values.

A variant keeps what ``from_json`` loses: whether a key is absent or holds JSON null, and
whether a number was written as an integer, a fraction or with an exponent. The helpers below
read those facts with ``try_variant_get`` and ``schema_of_variant``, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant types that hold a JSON integer within 64 bits. Integers beyond 64 bits parse as
# DECIMAL(p,0), and 12.0 as a decimal too, so neither counts.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def field(record: Column, key: str) -> Column:
    """The value under ``key`` as a variant: SQL null when absent, a variant null for JSON null."""
    return F.try_variant_get(record, f"$['{key}']", "variant")


def has_key(record: Column, key: str) -> Column:
    return field(record, key).isNotNull()


def json_type(value: Column) -> Column:
    """STRING, BIGINT, DECIMAL(3,1), DOUBLE, BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def is_text(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def is_integer(value: Column) -> Column:
    return F.coalesce(json_type(value).isin(*INTEGER_TYPES), F.lit(False))


def as_text(value: Column) -> Column:
    """The string of a JSON string value, else null (numbers are not turned into text)."""
    return F.when(is_text(value), F.variant_get(value, "$", "string"))


def as_long(value: Column) -> Column:
    """The integer of a JSON integer value, else null (text such as "7" is not read as 7)."""
    return F.when(is_integer(value), F.variant_get(value, "$", "bigint"))


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def reduce_to_keys(record: Column, keys: list[str]) -> Column:
    """A new JSON object holding only ``keys`` that ``record`` has, values unchanged.

    Absent keys stay absent, JSON nulls stay null, and a record that is not an object gives {}.
    """
    parts = [
        F.when(has_key(record, k), F.concat(F.lit(f'"{k}":'), F.to_json(field(record, k))))
        for k in keys
    ]
    return F.parse_json(F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}")))


def with_fields(df: DataFrame, keys: list[str], record: str = "record") -> DataFrame:
    """Add ``_v_<key>`` (the value as a variant) and ``_t_<key>`` (its JSON type) per key.

    Each lookup and each type test runs once per row, however often later expressions use
    them (see :mod:`hirelake.functions.evaluation`).
    """
    from hirelake.functions.evaluation import extend_once
    looked = extend_once(df, *[field(F.col(record), k).alias(f"_v_{k}") for k in keys])
    return extend_once(looked, *[json_type(F.col(f"_v_{k}")).alias(f"_t_{k}") for k in keys])


class Field:
    """Tests on a key extracted by :func:`with_fields`."""

    def __init__(self, key: str):
        self.value = F.col(f"_v_{key}")
        self.kind = F.col(f"_t_{key}")

    @property
    def present(self) -> Column:
        return self.value.isNotNull()

    @property
    def is_null(self) -> Column:
        return F.coalesce(self.kind == "VOID", F.lit(False))

    @property
    def is_text(self) -> Column:
        return F.coalesce(self.kind == "STRING", F.lit(False))

    @property
    def is_integer(self) -> Column:
        return F.coalesce(self.kind.isin(*INTEGER_TYPES), F.lit(False))

    @property
    def text(self) -> Column:
        return F.when(self.is_text, F.variant_get(self.value, "$", "string"))

    @property
    def long(self) -> Column:
        return F.when(self.is_integer, F.variant_get(self.value, "$", "bigint"))

