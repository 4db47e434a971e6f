"""Jobs that rewrite or log: upkeep of stored tables, failed runs, odd input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions import text
from shelfwatch.functions.pages import keys_once
from shelfwatch.operators import audit, extract, ingest
from shelfwatch.plans import maintenance
from shelfwatch.sources import landed
from shelfwatch.sources.store import VersionedTables
from shelfwatch.sources.tables import SCHEMAS, Tables


def altered(data_dir: str, folder: str, **tables) -> str:
    """A data folder with some tables replaced by frames and the rest linked."""
    os.makedirs(folder)
    for name in SCHEMAS:
        target = os.path.join(folder, f"{name}.parquet")
        if name in tables:
            tables[name].write.parquet(target)
        else:
            os.symlink(os.path.join(data_dir, f"{name}.parquet"), target)
    return folder


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_url_with_a_space_does_not_stop_extraction(spark, sf0001, scratch):
    pages = Tables(spark, sf0001).landed_pages
    spaced = altered(sf0001, os.path.join(scratch, "spaced"), landed_pages=pages.withColumn("url", F.concat("url", F.lit(" x"))))
    before = {r.fetch_id: r.url for r in extract.extract_product_html(spark, sf0001).collect()}
    after = {r.fetch_id: r.url for r in extract.extract_product_html(spark, spaced).collect()}
    assert after == {k: None if v is None else v + " x" for k, v in before.items()}


def test_text_rules_on_odd_values(spark):
    # Made-up values: line ends after digits, and a price far above the market price.
    row = spark.createDataFrame([("s-123\n", "s-123", 1, 10**12)], "a string, b string, market long, price long").select(
        text.numeric_id("a"), text.numeric_id("b"), text.discount_rounded("market", "price"),
        text.product_handle(F.lit("/products/x/products/y")), text.url_path(F.lit("https://s.example/a b?q=1#f"))).first()
    assert tuple(row) == (None, 123, None, "x/products/y", "/a b")


def test_a_repeated_key_keeps_its_last_value():
    assert keys_once('{"price": 1, "x": {"a": 1}}') is None
    assert keys_once('{"price": 1, "x": {"a": 1, "a": 2}, "price": 3}') == '{"price": 3, "x": {"a": 2}}'


def test_small_distinct_counts_are_exact(spark, sf0001):
    pages = landed.pages_of(Tables(spark, sf0001).landed_pages, None, "product", ["fetch_id", "session_id", "url", "source_name", "product_id", "fetched_at"])
    exact = {(r.source_name, r.day): r.n for r in pages.groupBy("source_name", F.to_date("fetched_at").alias("day")).agg(
        F.count_distinct("product_id").alias("n")).collect()}
    found = {(r.source_name, r.day): r.approx_products for r in landed.distinct_products_approx(spark, sf0001).collect()}
    assert found.keys() == exact.keys()
    assert all(found[k] == n for k, n in exact.items() if n < 20)


def test_upkeep_removes_duplicates_and_a_second_run_finds_none(spark, sf0001, scratch):
    tables = VersionedTables(spark, sf0001, os.path.join(scratch, "store"))
    before = {name: getattr(tables, name).count() for name in audit.ID_COLUMNS}
    removed = maintenance.maintain_tables(tables)
    counts = {r.table_name: r["count"] for r in removed.groupBy("table_name").count().collect()}
    assert removed.count() == removed.select("table_name", "row_id").distinct().count() > 0
    assert {r.stage for r in removed.collect()} == {"request", "duplicate"}
    assert {name: getattr(tables, name).count() for name in before} == {name: n - counts.get(name, 0) for name, n in before.items()}
    assert tables.listings.where("product_url is not null").count() > 0
    assert maintenance.maintain_tables(tables).count() == 0


def test_an_upkeep_run_that_stops_half_way_changes_nothing(spark, sf0001, scratch, monkeypatch):
    tables = VersionedTables(spark, sf0001, os.path.join(scratch, "store"))
    monkeypatch.setattr(maintenance, "backfilled_listings", lambda df: df.withColumn("product_url", F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception, match="stop"):
        maintenance.maintain_tables(tables)
    assert tables.version() == 0
    assert tables.listings.columns == Tables(spark, sf0001).listings.columns


def test_appended_rows_are_those_that_were_missing(spark, sf0001):
    new = ingest.insert_home_payloads(spark, sf0001)
    assert new.columns == ["home_id", "session_id", "source_name", "data", "created_at"]
    assert new.join(Tables(spark, sf0001).home_payloads, "home_id", "left_semi").count() == 0
