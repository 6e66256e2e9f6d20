"""What the conversation operators share: places of turns and digests of long lists.

Both split a conversation or list of any length between tasks, or stream it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateledger.operators.merge import assign_surrogate_keys

# Values that one row gathers before the rows of a list are streamed together.
BLOCK = 4096


def text_key(role: Column, text: Column) -> Column:
    """128-bit digest of a turn's role and text, as hex."""
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))


def placed(turns: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of the turns (default: all) with their ``place``, from 1, in their conversation.

    The order is that of ``turn``, nulls first, then role and text (its first characters,
    then a hash); equal rows keep a place each. The numbering runs over ranges of the
    sorted rows, so a conversation with very many turns is shared by several tasks.
    """
    order = {"_conv": F.col("conv_id"), "_turn": F.col("turn"), "_role": F.left("role", F.lit(32)),
             "_head": F.left("text", F.lit(32)), "_text": F.xxhash64("role", "text")}
    rows = assign_surrogate_keys(turns.select(*columns or "*", *[c.alias(n) for n, c in order.items()]), [*order], id_col="_at")
    first = rows.groupBy("_conv").agg(F.min("_at").alias("_first"))
    return rows.join(first, "_conv").withColumn("place", F.col("_at") - F.col("_first") + 1).drop(*order, "_at", "_first")


def joined(rows: DataFrame, keys: list[str], order: str, value: Column, separator: str) -> DataFrame:
    """Blocks of ``rows`` with the values of up to ``BLOCK`` neighbours in ``order`` (distinct whole numbers) as one text."""
    block = F.floor(F.col(order) / BLOCK).alias("block")
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), value.alias("value"))))
    return rows.groupBy(*keys, block).agg(F.array_join(F.transform(pairs, lambda x: x["value"]), separator).alias("piece"))


def sha256_of_lists(pieces: DataFrame, keys: list[str], order: str, separator: str, name: str) -> DataFrame:
    """SHA-256 (lowercase hex) of each key's pieces, joined in ``order`` by ``separator``.

    ``pieces`` has ``piece`` (string). The pieces stream through the digest one Arrow
    batch at a time; a list is never held whole.
    """
    schema = StructType([pieces.schema[k] for k in keys] + [*StructType.fromDDL(f"{name} string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, done = None, None, []
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in keys]
            for *key, piece in zip(*columns, batch.column("piece").to_pylist()):
                if key == last:
                    digest.update(separator.encode())
                else:
                    if last is not None:
                        done.append((*last, digest.hexdigest()))
                    last, digest = key, hashlib.sha256()
                digest.update(piece.encode())
            yield rows(done)
            done = []
        if last is not None:
            yield rows([(*last, digest.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * len(types)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=schema.fieldNames())

    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(f.dataType) for f in schema]
    sorted_ = pieces.select(*keys, order, "piece").repartition(*keys).sortWithinPartitions(*keys, order)
    return sorted_.mapInArrow(run, schema)
