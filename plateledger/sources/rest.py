"""Paginated delivery API as a Spark data source.

The API serves ``/{entity}?sort_field&sort_direction&limit&offset[&from&to]``
and signals the end with an empty page; it gives no total count. The reader
splits the page sequence across partitions: partition ``i`` of ``n`` fetches
pages ``i, i + n, i + 2n, ...`` on an executor until one comes back empty, so
requests run in parallel and no page is fetched twice. Time bounds are fixed
once per read. A failed request fails the read instead of being mistaken for
the end of the data.

The page fetcher is pluggable (``fetcher`` option, ``module:Class``): the
default speaks HTTP with the API's three authentication headers.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import urllib.parse
import urllib.request

from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


class HttpPageFetcher:
    """Fetches one page of JSON documents over HTTP; any non-200 status raises."""

    def __init__(self, options: dict[str, str]):
        self.base = options["url"].rstrip("/")
        self.entity = options["entity"]
        self.params = {k: options[k] for k in ("sort_field", "sort_direction", "from", "to") if k in options}
        self.headers = {h: options[k] for k, h in (("nickname", "X-Nickname"), ("cohort", "X-Cohort"),
                                                    ("api_key", "X-API-KEY")) if k in options}
        self.timeout = float(options.get("timeout", "60"))

    def fetch(self, offset: int, limit: int) -> list[str]:
        query = urllib.parse.urlencode({**self.params, "limit": limit, "offset": offset})
        request = urllib.request.Request(f"{self.base}/{self.entity}?{query}", headers=self.headers)
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            if response.status != 200:
                raise IOError(f"page at offset {offset} failed with HTTP {response.status}")
            docs = json.loads(response.read().decode("utf-8"))
        return [json.dumps(d, ensure_ascii=False) for d in docs]


def load_fetcher(options: dict[str, str]):
    spec = options.get("fetcher")
    if not spec:
        return HttpPageFetcher(options)
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)(options)


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        self.limit = int(self.options.get("limit", "50"))
        self.parallelism = int(self.options.get("parallelism", "4"))

    def partitions(self):
        return [InputPartition(i) for i in range(self.parallelism)]

    def read(self, partition):
        fetcher = load_fetcher(self.options)
        page = partition.value
        while True:
            docs = fetcher.fetch(page * self.limit, self.limit)
            if not docs:
                return
            for row, doc in enumerate(docs):
                yield (page, row, doc)
            page += self.parallelism


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")``: one row per document (page_no, row_in_page, doc)."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return "page_no int, row_in_page int, doc string"

    def reader(self, schema):
        return PagedApiReader(self.options)


def read_pages(spark, options: dict[str, str]):
    """All documents of one API read; page size and parallelism come from ``options``."""
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format("paged_api")
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def api_fetch(spark, options: dict[str, str], fetched_at: dt.datetime):
    """One fetch as the staging loads take it: ``Sources.replacing(delivery_api=api_fetch(...))``.

    The time is fixed by the caller, so all pages belong to the same fetch.
    """
    return read_pages(spark, options).select(F.lit(fetched_at).cast("timestamp_ntz").alias("fetched_at"), "doc")
