"""Pages of the delivery API reach the staging tables, each document once."""

from __future__ import annotations

import datetime as dt

import pytest

from plateledger.plans.warehouse import Warehouse
from plateledger.session import scratch_dir
from plateledger.sources.rest import api_fetch
from plateledger.sources.tables import Sources


class MadeUpPages:
    """Serves couriers that are made up for the test; a page past ``fails_at`` is an error response."""

    def __init__(self, options: dict[str, str]):
        self.rows, self.fails_at = int(options["rows"]), int(options.get("fails_at", "1000"))

    def fetch(self, offset: int, limit: int) -> list[str]:
        if offset >= self.fails_at:
            raise IOError("HTTP 500")
        return [f'{{"_id": "c{i:03}", "name": "n"}}' for i in range(offset, min(offset + limit, self.rows))]


@pytest.mark.parametrize("limit", [20, 50])
def test_staging_reads_every_page_of_a_fetch(spark, limit):
    options = {"fetcher": f"{__name__}:MadeUpPages", "rows": 120, "limit": limit}
    wh = Warehouse(spark, scratch_dir(spark, "pages"))
    couriers = api_fetch(spark, options, dt.datetime(2024, 1, 1, 3))
    wh.run(Sources(spark, "").replacing(courier_api=couriers), targets=["dm_couriers"])
    assert wh.dim("dm_couriers").count() == wh.table("stg/deliverysystem_couriers").count() == 120


def test_an_error_response_fails_the_read(spark):
    options = {"fetcher": f"{__name__}:MadeUpPages", "rows": 120, "limit": 50, "fails_at": 100}
    with pytest.raises(Exception, match="HTTP 500"):
        api_fetch(spark, options, dt.datetime(2024, 1, 1)).collect()
