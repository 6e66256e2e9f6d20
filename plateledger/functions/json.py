"""JSON field access on payload text, built on Spark's VARIANT type.

Payloads are parsed once with ``try_parse_json``; unreadable text becomes NULL
instead of failing the job. Typed accessors below keep the source's rules:
an amount must be a JSON number, a count a whole number, and a value of the
wrong JSON type reads as NULL rather than being coerced. Money never passes
through binary floating point.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How the names of JSON number types begin.
NUMBER_KINDS = ("BIGI", "INT", "SMAL", "TINY", "DOUB", "FLOA", "DECI")
WIDE_DECIMAL = "decimal(38,18)"


def parse(text: Column | str) -> Column:
    """Parse JSON text to a VARIANT; invalid text gives NULL."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def kind(value: Column) -> Column:
    """JSON type of a VARIANT value: 'OBJECT<...>', 'STRING', 'BIGINT', 'VOID'...

    NULL when the value is absent.
    """
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(kind(value).startswith("OBJECT"), F.lit(False))


def field(value: Column, path: str) -> Column:
    """The VARIANT at ``path`` (NULL when absent or the parent is no object)."""
    return F.try_variant_get(value, path, "variant")


def objects(value: Column, names: Iterable[str], path: str = "$", many: bool = False) -> Column:
    """The JSON object at ``path`` as a struct of the named fields; NULL when there is no object.

    All fields are taken in one pass, each as a VARIANT that is NULL when absent. With
    ``many``, the array of objects at ``path``, where an element of another type is NULL.
    """
    struct = f"struct<{', '.join(f'{name}: variant' for name in names)}>"
    return F.try_variant_get(value, path, f"array<{struct}>" if many else struct)


def is_number(value: Column) -> Column:
    return F.substring(kind(value), 1, 4).isin(*NUMBER_KINDS)


def is_present(value: Column) -> Column:
    """Present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def string_of(value: Column) -> Column:
    """Text of a JSON string; other JSON types give NULL."""
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def long_of(value: Column) -> Column:
    """A whole JSON number as bigint; anything else gives NULL."""
    dec = F.try_variant_get(value, "$", WIDE_DECIMAL)
    return F.when(is_number(value) & (dec == F.floor(dec)), dec.try_cast("bigint"))


def number_of(value: Column) -> Column:
    """A JSON number as a wide decimal; other JSON types give NULL."""
    return F.when(is_number(value), F.try_variant_get(value, "$", WIDE_DECIMAL))


def whole(number: Column) -> Column:
    """A number without decimals, such as 5 or 5.0, as an int; any other gives NULL."""
    return F.when(number == F.floor(number), number.try_cast("int"))


def money(number: Column, scale: int = 2, precision: int = 14) -> Column:
    """A number with at most ``scale`` decimals as an exact decimal; any other gives NULL."""
    return F.when(number == F.round(number, scale), number.try_cast(f"decimal({precision},{scale})"))


def whole_text(value: Column) -> Column:
    """A JSON string of digits, such as "5", as an int."""
    text = string_of(value)
    return F.when(text.rlike(r"^-?[0-9]{1,9}$"), text.try_cast("int"))


def array_of(value: Column, path: str) -> Column:
    """The array at ``path`` as array<variant>; NULL when absent or not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def with_columns_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Add ``columns`` to ``df`` so each is computed exactly once per row.

    A filter on a derived column is normally pushed below the projection by
    substituting the column's expression, which would re-parse the JSON text
    for every reference. Emitting the new columns through a one-row generator
    keeps them materialised: filters stop above it.
    """
    return df.select(*[F.col(c) for c in df.columns], F.inline(F.array(F.struct(*columns))))
