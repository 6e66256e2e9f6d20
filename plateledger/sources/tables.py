"""Raw inputs and the warehouse's own tables, as folders of Parquet files.

A load writes its rows into the partition ``load_seq=n`` of its tables and then
saves n together with its position. Readers see saved loads only. A load that
stops before that leaves nothing to repair: it is repeated from its sources under
the same number and overwrites what it had written.
"""

from __future__ import annotations

import datetime as dt
import zlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from plateledger import schemas


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input table ``{folder}/{name}.parquet`` with its declared schema."""
    schema = schemas.SOURCES[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Sources:
    """The raw inputs of one warehouse, read from a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        overrides = self.__dict__.get("overrides", {})
        if name in overrides:
            return overrides[name]
        if name in schemas.SOURCES:
            return read_source(self.spark, self.folder, name)
        raise AttributeError(name)

    def replacing(self, **tables: DataFrame) -> "Sources":
        """The same sources with some tables replaced (a micro-batch, a cut)."""
        out = Sources(self.spark, self.folder)
        out.overrides = {**self.__dict__.get("overrides", {}), **tables}
        return out


class Table(NamedTuple):
    """How a table is kept: the load that writes it, its columns, and what a read returns."""

    step: str
    schema: T.StructType
    latest: bool = False  # only the newest load counts, as in a snapshot
    months: tuple[str, ...] = ()  # partition columns
    in_place: bool = False  # months are overwritten and no load number is kept
    bucket_by: str | None = None  # key that stored rows are never shuffled by again


LOADS = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("step", T.StringType()), T.StructField("load_seq", T.LongType()),
    T.StructField("last_loaded_id", T.LongType()), T.StructField("last_loaded_ts", T.TimestampNTZType()),
    T.StructField("last_loaded_key", T.StringType())])


class Tables:
    """The tables of ``layout`` under one root folder, and the position of each load.

    ``buckets`` applies to bucketed tables and must stay the same for a folder;
    choose it so that one bucket of all stored keys fits a task.
    """

    def __init__(self, spark: SparkSession, root: str, layout: dict[str, Table], buckets: int = 32):
        self.spark, self.root, self.layout, self.buckets = spark, root.rstrip("/"), layout, buckets
        self._version, self._loads = 0, {}
        try:
            rows = spark.read.schema(LOADS).parquet(f"{self.root}/loads").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        # Two copies take turns, so one is whole at any time.
        self._version = max((r.version for r in rows), default=0)
        self._loads = {r.step: r for r in sorted(rows, key=lambda r: r.load_seq) if r.version == self._version}

    # ---- positions -------------------------------------------------------
    def load(self, step: str) -> int:
        """Number of the step's last saved load, 0 before the first."""
        return self._loads[step].load_seq if step in self._loads else 0

    def position(self, step: str, kind: str, default=None):
        """Where the step's last load ended: ``kind`` is id, ts or key."""
        value = self._loads[step][f"last_loaded_{kind}"] if step in self._loads else None
        return default if value is None else value

    def save(self, step: str, id: int | None = None, ts: dt.datetime | None = None, key: str | None = None,
             wrote: bool = True, earlier: list[dt.datetime] | None = None) -> None:
        """Make what the step has written visible and keep its position; the last thing a load does.

        ``earlier`` holds the times at which the loads written together before this one ended.
        """
        record, start = T.Row(*LOADS.fieldNames()), self.load(step) + wrote
        before = [record(0, step, start + i, None, at, None) for i, at in enumerate(earlier or [])]
        row = record(0, step, start + len(before), id, ts, key)
        loads = {**self._loads, step: row}
        version = self._version + 1
        rows = pa.Table.from_pylist([{**r.asDict(), "version": version} for r in (*before, *loads.values())], to_arrow_schema(LOADS))
        self.spark.createDataFrame(rows).write.mode("overwrite").parquet(f"{self.root}/loads/copy={version % 2}")
        self._version, self._loads = version, loads

    # ---- rows ------------------------------------------------------------
    def read(self, name: str, saved: bool = True, after: int = 0) -> DataFrame:
        """The table with its ``load_seq``, from the load behind ``after`` on.

        With ``saved`` false also what the load in progress has written.
        """
        table = self.layout[name]
        last = self.load(table.step) + (not saved)
        schema = table.schema if table.in_place else T.StructType([*table.schema, T.StructField("load_seq", T.LongType())])
        if not last:
            return self.spark.createDataFrame([], schema)
        if table.in_place:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        if table.bucket_by:
            return self.spark.table(self._bucketed(name)).where(
                F.col("first_seq").between(after + 1, last) & (F.col("load_seq") > after)).drop("first_seq")
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        return rows.where(F.col("load_seq") == last if table.latest else F.col("load_seq").between(after + 1, last))

    def write(self, name: str, rows: DataFrame) -> None:
        """Rows of the load in progress; for a table kept in place, the new content of the months that have rows."""
        table = self.layout[name]
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in table.schema])
        number = self.load(table.step) + 1
        if table.bucket_by:
            self.write_batches(name, rows, F.lit(number))
            return
        writer = rows.write.mode("overwrite")
        if table.months:
            writer = writer.partitionBy(*table.months)
        if table.in_place:
            writer.option("partitionOverwriteMode", "dynamic").parquet(f"{self.root}/{name}")
        else:
            writer.parquet(f"{self.root}/{name}/load_seq={number}")

    def write_batches(self, name: str, rows: DataFrame, number: Column) -> None:
        """Rows of one or several loads of a bucketed table at once; ``number`` tells the load of each.

        They share one partition, named by the first of these loads, so that many small loads do not make many small files.
        """
        table = self.layout[name]
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in table.schema], number.cast("long").alias("load_seq"))
        rows = rows.repartition(self.buckets, table.bucket_by)
        rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {self._bucketed(name)} PARTITION (first_seq = {self.load(table.step) + 1}) "
                              "SELECT * FROM {rows}", rows=rows)

    def write_month(self, name: str, month: dict[str, int | str], rows: DataFrame) -> None:
        """The given month of a table kept in place becomes exactly ``rows``, which may be none."""
        columns = [F.col(f.name).cast(f.dataType) for f in self.layout[name].schema if f.name not in month]
        folder = "/".join(f"{k}={v}" for k, v in month.items())
        rows.select(*columns).write.mode("overwrite").parquet(f"{self.root}/{name}/{folder}")

    def _bucketed(self, name: str) -> str:
        """The session's name for a bucketed table; a new session finds its partitions in the folder."""
        table = self.layout[name]
        known = f"{name.replace('/', '_')}_{zlib.crc32(self.root.encode()):08x}"
        if not self.spark.catalog.tableExists(known):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema)
            self.spark.sql(f"CREATE TABLE {known} ({columns}, load_seq BIGINT, first_seq BIGINT) USING parquet PARTITIONED BY (first_seq) "
                           f"CLUSTERED BY ({table.bucket_by}) INTO {self.buckets} BUCKETS LOCATION '{self.root}/{name}'")
            if self.load(table.step):
                self.spark.catalog.recoverPartitions(known)
        return known
