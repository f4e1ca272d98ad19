"""Paginated REST sources as Spark data sources.

Two pagination styles are supported:

* offset paging (``start``/``limit`` style): the first page tells the
  total, so every offset is known up front and each becomes one input
  partition, fetched in parallel by the executors;
* page-number paging with an unknown total: pages are fetched in waves
  of consecutive numbers, each wave spread over the executors, until a
  page comes back empty; pages after the first empty one are not kept.

Both produce rows shaped like a store of raw responses (request
parameters, fetch time, response body), so the parsing jobs treat live
fetches and stored responses alike. The HTTP call is a plain function of
a URL and may be replaced, for example to read saved pages from files.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from meterline.session import shared_root

Fetch = Callable[[str], str]


def http_get(url: str, timeout: float = 60.0) -> str:
    """Fetch a URL and return the body as text."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return resp.read().decode("utf-8")


def with_params(endpoint: str, params: dict) -> str:
    sep = "&" if "?" in endpoint else "?"
    return endpoint + sep + urllib.parse.urlencode(params)


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


OFFSET_PAGE_SCHEMA = "query string, page_offset bigint, fetched_at timestamp_ntz, body string"
NUMBERED_PAGE_SCHEMA = "page bigint, fetched_at timestamp_ntz, body string"


class _OffsetPartition(InputPartition):
    def __init__(self, offset: int):
        super().__init__(offset)
        self.offset = offset


class _OffsetReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch):
        self.endpoint = options["endpoint"]
        self.query = options.get("q", "")
        self.limit = int(options.get("limit", 100))
        self.total_field = options.get("total_field", "numFound")
        self.fetch = fetch

    def _url(self, offset: int) -> str:
        return with_params(self.endpoint, {"q": self.query, "offset": offset, "limit": self.limit})

    def partitions(self):
        first = json.loads(self.fetch(self._url(0)))
        total = int(first.get(self.total_field, 0))
        return [_OffsetPartition(o) for o in range(0, max(total, 1), self.limit)]

    def read(self, partition):
        body = self.fetch(self._url(partition.offset))
        yield (self.query, partition.offset, _now(), body)


class OffsetPagedSource(DataSource):
    """``spark.read.format("offset_pages")``: one partition per offset range.

    Options: ``endpoint``, ``q``, ``limit`` (page size, default 100),
    ``total_field`` (default ``numFound``).
    """

    fetch: Fetch = staticmethod(http_get)

    @classmethod
    def name(cls) -> str:
        return "offset_pages"

    def schema(self) -> str:
        return OFFSET_PAGE_SCHEMA

    def reader(self, schema):
        return _OffsetReader(self.options, type(self).fetch)


def fetch_numbered_pages(spark: SparkSession, endpoint: str, page_param: str = "page",
                         first_page: int = 1, wave: int | None = None,
                         fetch: Fetch = http_get) -> DataFrame:
    """Fetch pages ``first_page, first_page + 1, ...`` until one is empty.

    Each wave of ``wave`` consecutive page numbers (default: the session's
    default parallelism) is fetched by a distributed job; the loop stops
    after the wave holding the first empty page, and pages after it are
    dropped. A body that is no JSON array fails the load. Returns rows ``(page, fetched_at, body)``; bodies stay on the
    executors except for the one flag per wave saying whether it ended.
    """
    from pyspark.sql import functions as F

    wave = wave or spark.sparkContext.defaultParallelism
    pages: DataFrame | None = None
    start = first_page
    while True:
        def fetch_wave(batches, _fetch=fetch, _endpoint=endpoint, _param=page_param):
            import pandas as pd

            for batch in batches:
                rows = []
                for n in batch["id"]:
                    body = _fetch(with_params(_endpoint, {_param: int(n)}))
                    rows.append((int(n), _now(), body))
                yield pd.DataFrame(rows, columns=["page", "fetched_at", "body"])

        got = (spark.range(start, start + wave, numPartitions=wave)
               .mapInPandas(fetch_wave, NUMBERED_PAGE_SCHEMA)
               .withColumn("__empty", F.coalesce(
                   F.json_array_length("body"),
                   F.raise_error(F.concat(F.lit("no JSON array on page "), F.col("page"))).cast("int")) == 0))
        # Each wave is fetched once: the checkpoint keeps its bodies for the
        # steps below instead of fetching again.
        shared_root(spark)
        got = got.checkpoint(eager=True)
        first_empty = got.filter("__empty").agg(F.min("page")).first()[0]
        kept = got.filter(F.col("page") < first_empty) if first_empty is not None else got
        pages = kept if pages is None else pages.unionByName(kept)
        if first_empty is not None:
            return pages.drop("__empty")
        start += wave


def register(spark: SparkSession) -> None:
    """Register the REST data sources with the session."""
    spark.dataSource.register(OffsetPagedSource)
