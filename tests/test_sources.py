"""Readers over saved files: drifting Parquet, CSV and JSON, and paged APIs without a server."""

from __future__ import annotations

import gzip
import json

from pyspark.sql import functions as F
from meterline.sources import rest
from meterline.sources.files import (
    file_schemas,
    scan_csv_inferred,
    scan_csv_strings,
    scan_json,
    scan_parquet_by_name,
)


def test_drifting_files_keep_every_row_and_value(spark, tmp_path):
    frames = [spark.createDataFrame([(1, "a", 3)], "ID int, Name string, n int"),
              spark.createDataFrame([(2.5, 2**40)], "N double, id long"),
              spark.createDataFrame([(4, "b", True)], "ID int, Name string, fresh boolean")]
    for i, frame in enumerate(frames):
        frame.coalesce(1).write.parquet(f"{tmp_path}/{i}")
    paths = [str(next((tmp_path / str(i)).glob("*.parquet"))) for i in range(3)]
    assert len(file_schemas(spark, [*paths, paths[0]])) == 3
    for order in (paths, paths[::-1]):
        rows = scan_parquet_by_name(spark, [f"file:{p}" for p in order], ["ID", "Name", "n"])
        assert rows.schema.simpleString() == "struct<ID:bigint,Name:string,n:double,fresh:boolean>"
        assert sorted(map(tuple, rows.collect())) == [(1, "a", 3.0, None), (4, "b", None, True), (2**40, None, 2.5, None)]


def test_csv_types_are_inferred_or_left_as_text(spark, tmp_path):
    path = str(tmp_path / "trips.csv.gz")
    with gzip.open(path, "wt") as file:
        file.write("id,at,fare,zone\n1,2020-01-01 08:00:00,2.5,007\n2,,3,x\n")
    inferred = scan_csv_inferred(spark, path)
    assert [t for _, t in inferred.dtypes] == ["int", "timestamp", "double", "string"]
    text = scan_csv_strings(spark, path)
    assert {t for _, t in text.dtypes} == {"string"}
    assert [tuple(r) for r in text.collect()] == [("1", "2020-01-01 08:00:00", "2.5", "007"), ("2", None, "3", "x")]
    assert scan_csv_strings(spark, path, ["a", "b"]).columns == ["a", "b"]


def test_indented_json_array_is_read_as_rows(spark, tmp_path):
    (tmp_path / "products.json").write_text(json.dumps([{"id": 1, "brand": "x"}, {"id": 2}], indent=2))
    assert sorted(map(tuple, scan_json(spark, str(tmp_path), "id int, brand string").collect())) == [(1, "x"), (2, None)]
    assert scan_json(spark, str(tmp_path)).count() == 2


def test_offset_pages_are_fetched_up_to_the_total(spark, tmp_path):
    # Saved responses of a made-up search with 5 books, 2 a page.
    for offset in (0, 2, 4):
        docs = [{"key": str(k)} for k in range(offset, min(offset + 2, 5))]
        (tmp_path / str(offset)).write_text(json.dumps({"numFound": 5, "docs": docs}))
    folder = str(tmp_path)

    class SavedPages(rest.OffsetPagedSource):
        @classmethod
        def name(cls):
            return "saved_pages"

        @staticmethod
        def fetch(url):
            offset = url.split("offset=")[1].split("&")[0]
            with open(f"{folder}/{offset}") as file:
                return file.read()

    spark.dataSource.register(SavedPages)
    pages = spark.read.format("saved_pages").options(endpoint="http://books.test", q="a b", limit="2").load()
    assert pages.rdd.getNumPartitions() == 3
    keys = pages.select("query", "page_offset", F.explode(F.from_json("body", "docs array<struct<key:string>>").docs.key))
    assert sorted(map(tuple, keys.collect())) == [("a b", 0, "0"), ("a b", 0, "1"), ("a b", 2, "2"), ("a b", 2, "3"), ("a b", 4, "4")]
