"""Document serialisation and the staging envelope.

Order-system documents arrive as typed rows; staging stores them as JSON text.
``normalize`` renders every timestamp, at any depth, as whole-second text, and
``document_json`` serialises the result with sorted keys and nulls kept. Both
are generated from the schema, so they stay JVM-side expressions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateledger.functions.time import format_seconds


def normalize(col: Column, dtype: T.DataType, sort_fields: bool = True) -> Column:
    """Timestamps become 'yyyy-MM-dd HH:mm:ss' text at any depth; NULLs stay NULL."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return format_seconds(col)
    if isinstance(dtype, T.StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name) if sort_fields else dtype.fields
        built = F.struct(*[normalize(col[f.name], f.dataType, sort_fields).alias(f.name) for f in fields])
        return F.when(col.isNotNull(), built)
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: normalize(x, dtype.elementType, sort_fields))
    return col


def document_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The row (or the listed columns) as one JSON object text.

    Keys are sorted, nulls kept, non-ASCII text written literally and every
    timestamp rendered as whole seconds.
    """
    names = sorted(columns or df.columns)
    schema = {f.name: f.dataType for f in df.schema.fields}
    doc = F.struct(*[normalize(F.col(n), schema[n]).alias(n) for n in names])
    return F.to_json(doc, {"ignoreNullFields": "false"})


def envelope(df: DataFrame, key: Column, ts: Column, value: Column) -> DataFrame:
    """Wrap documents as (object_id, object_value, update_ts)."""
    return df.select(key.cast("string").alias("object_id"), value.alias("object_value"),
                     ts.cast("timestamp_ntz").alias("update_ts"))


class _Number(str):
    """A JSON number kept exactly as written."""


def _emit(value) -> str:
    if isinstance(value, dict):
        items = sorted(value.items())
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _emit(v) for k, v in items) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_emit(v) for v in value) + "]"
    if isinstance(value, _Number):
        return str(value)
    return json.dumps(value, ensure_ascii=False)


def canonical_text(text: str | None) -> str | None:
    """Canonical form of one JSON text, or None when it cannot be read.

    Keys sorted by code point at every depth, no white space outside strings,
    nulls kept, numbers exactly as written, and only quote, backslash and
    control characters escaped.
    """
    if text is None:
        return None
    try:
        value = json.loads(text, parse_float=_Number, parse_int=_Number,
                           parse_constant=lambda name: (_ for _ in ()).throw(ValueError(name)))
    except (ValueError, RecursionError):
        return None
    return _emit(value)


@F.pandas_udf(T.StringType())
def canonical_json(texts: pd.Series) -> pd.Series:
    """Arrow-batched canonical JSON of a text column (see ``canonical_text``)."""
    return texts.map(canonical_text)
