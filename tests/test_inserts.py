"""What the insert jobs store, and the rules by which they compare."""

# All payloads and rows here are made up for the tests.

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.jsonv import canonical_text
from shelfwatch.operators import frontier, ingest
from shelfwatch.operators.catalog import backfilled_listings, containing_pairs
from shelfwatch.sources.landed import pages_with_bodies, usable_pages
from shelfwatch.sources.store import RunStore
from shelfwatch.sources.tables import SCHEMAS, Tables
from tests.builders import page, table


@pytest.mark.parametrize("one, other, same", [
    ('{"a":1e2}', '{"a": 100}', True), ('{"a":100.0}', '{"a":1.0E+2}', True), ("[0.0, -0]", "[0,0e7]", True),
    ("12345678901234567890123456789012345678901", "12345678901234567890123456789012345678902", False),
    ("0.1", "0.10000000000000001", False), ("-5", "5", False), ('"1"', "1", False), ('{"b":[1,2],"a":null}', '{"a":null,"b":[1,2]}', True),
    ("[1,2]", "[2,1]", False), ('"\\u0061"', '"a"', True), ("true", "1", False), ("1e400", "1e401", False),
])
def test_json_values_compare_by_value(one, other, same):
    assert canonical_text(one) is not None and (canonical_text(one) == canonical_text(other)) == same


@pytest.mark.parametrize("text", [None, "", "{", '{"a":1,"a":1}', "NaN", "01", "[" * 100_000])
def test_no_json(text):
    assert canonical_text(text) is None


def test_review_pages_of_a_huge_total(spark):
    ranges = spark.createDataFrame([("a", 3, 3), ("b", 4, 30_007), ("c", 1, 200_000_000)], "product string, first int, last int")
    pages = frontier.numbered_pages(ranges, "first", "last")
    assert [tuple(row) for row in pages.groupBy("product").agg(F.count("*"), F.min("page"), F.max("page"), F.sum("page")).orderBy("product").collect()] == [
        ("a", 1, 3, 3, 3), ("b", 30_004, 4, 30_007, (30_007 * 30_008) // 2 - 6), ("c", 200_000_000, 1, 200_000_000, 100_000_000 * 200_000_001)]


def test_listings_without_a_url_key_keep_their_url(spark):
    rows = [(1, '{"url": "/products/new"}', "/old"), (2, '{"id": 2}', "/old"), (3, None, "/old"), (4, '{"url": ""}', "/old"), (5, "{", None)]
    found = backfilled_listings(spark.createDataFrame(rows, "listing_id long, data string, product_url string"))
    assert {row.listing_id: row.product_url for row in found.collect()} == {1: "/products/new", 2: "/old", 3: "/old", 4: None, 5: None}
    assert "product_url" in backfilled_listings(found.drop("product_url")).columns


def test_scanning_pages_aggregates_no_body(spark, odd):
    log = Tables(spark, odd).landed_pages
    found = pages_with_bodies(log)
    expected = usable_pages(log)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and not [line for line in plan.splitlines() if "Aggregate" in line and "body" in line]


@pytest.mark.parametrize("insert, table", [
    (ingest.insert_new_listings, "listings"), (ingest.insert_review_pages, "review_pages"), (ingest.insert_home_payloads, "home_payloads"),
    ])
def test_inserted_rows_are_stored(spark, sf0001, monkeypatch, insert, table):
    stores = []
    monkeypatch.setattr(RunStore, "commit", lambda self, run, commit=RunStore.commit: (stores.append(self), commit(self, run)))
    rows = insert(spark, sf0001)
    old = spark.read.schema(SCHEMAS[table]).parquet(os.path.join(sf0001, f"{table}.parquet"))
    assert stores[-1].table(table).count() == old.count() + rows.count() > old.count()
    if table == "product_snapshots":
        events = stores[-1].read_run("session_events", "run-1")
        assert events.agg(F.sum("inserted")).first()[0] == rows.count()
    else:
        assert table == "listings" or "reason" in stores[-1].read_run("rejects", "run-1").columns


def test_names_inside_each_other(spark):
    pick = random.Random(2)
    names = {"".join(pick.choices("abĐ ", k=pick.randrange(0, 7))) for _ in range(300)}
    parts = sorted(names)[::2]
    found = containing_pairs(spark.createDataFrame([(n,) for n in parts], "a string"), spark.createDataFrame([(n,) for n in names], "b string"))
    rows = [tuple(row) for row in found.collect()]
    assert set(rows) == {(part, whole) for part in parts for whole in names if part in whole} and len(rows) == len(set(rows)) > 500
