"""The taxi source tables of one data folder.

A data folder holds one Parquet table per source: the raw monthly trip
rows of each service (each row names the monthly file it came in), the
zone and payment lookups, a message topic dump and stored API responses.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterline.session import prepare
from meterline.sources.files import read_table, table_path

# Source table names and the trip service each trip table holds.
TRIP_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}
SOURCE_TABLES = ["yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "payment_types",
                 "trip_messages", "book_pages", "ride_pages", "product_feeds"]


@dataclass
class TaxiTables:
    """Lazy readers over the source tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        prepare(self.spark)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)

    def trips(self, service: str, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read(TRIP_TABLES[service], columns)

    @property
    def yellow(self) -> DataFrame:
        return self.read("yellow_trips")

    @property
    def green(self) -> DataFrame:
        return self.read("green_trips")

    @property
    def fhv(self) -> DataFrame:
        return self.read("fhv_trips")

    @property
    def zones(self) -> DataFrame:
        return self.read("taxi_zones")

    @property
    def payments(self) -> DataFrame:
        return self.read("payment_types")

    @property
    def messages(self) -> DataFrame:
        return self.read("trip_messages")

    @property
    def book_pages(self) -> DataFrame:
        return self.read("book_pages")

    @property
    def ride_pages(self) -> DataFrame:
        return self.read("ride_pages")

    @property
    def product_feeds(self) -> DataFrame:
        return self.read("product_feeds")
