"""Brand spellings, changed cards, recrawl rates, payload repair and the whole
crawl as one job. All rows are made up for the tests, but for the last one's."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

from shelfwatch.operators.frontier import card_changes, price_change_rates
from shelfwatch.operators.matching import merge_spellings
from shelfwatch.plans.maintenance import repair_payloads
from shelfwatch.sources.store import VersionedTables
from tests.builders import at, table


def test_spellings_of_a_brand_are_merged(spark):
    decomposed = "Cafe\u0301"
    seen = spark.createDataFrame(
        [("mocha_beauty", "Café"), ("sencha_skin", decomposed), ("sencha_skin", " CAFÉ\t"), ("sencha_skin", "Cafe"), ("mocha_beauty", " \t")],
        "source_name string, spelling string")
    listed = spark.createDataFrame(
        [("sencha_skin", "1", " CAFÉ\t"), ("sencha_skin", "1", " CAFÉ\t"), ("sencha_skin", "1", "Café"), ("mocha_beauty", "1", " CAFÉ\t")],
        "source_name string, product_id string, spelling string")
    got = {r.brand_key: r for r in merge_spellings(seen, listed).collect()}
    assert set(got) == {"café", "cafe"}
    assert got["café"].spellings == sorted(["Café", decomposed, " CAFÉ\t"])
    assert got["café"].brand_name == " CAFÉ\t" and got["café"].products == 2
    assert got["café"].in_mocha and got["café"].in_sencha
    assert (got["cafe"].products, got["cafe"].in_mocha, got["cafe"].brand_name) == (0, False, "Cafe")


def test_card_changes_look_past_runs_without_the_product(spark):
    cards = spark.createDataFrame(
        [("r1", "a", at(1), 1, 0, "/a", 100, False), ("r1", "a", at(1), 1, 1, "/later", 999, True), ("r1", "b", at(1), 1, 2, "/b", 0, False),
         ("r2", "b", at(2), 2, 0, "/b", 0, False), ("r3", "a", at(3), 3, 0, "/a", 90, True), ("r3", "b", at(3), 3, 1, "/b", 0, True)],
        "session_id string, product_id string, fetched_at timestamp, fetch_id long, position int, url string, price long, sold_out boolean")
    runs = spark.createDataFrame([("r1", at(1)), ("r2", at(2)), ("r3", at(3))], "session_id string, started timestamp")
    got = {(r.session_id, r.product_id): (r.change, r.previous_price, r.price) for r in card_changes(cards, runs).collect()}
    assert got == {("r1", "a"): ("new", None, 100), ("r1", "b"): ("new", None, 0), ("r3", "a"): ("both", 100, 90), ("r3", "b"): ("sold_out", 0, 0)}


def test_price_change_rates(spark):
    day = 24 * 60
    observed = spark.createDataFrame(
        [("x", "p", at(0), 1, Decimal(100)), ("x", "p", at(day), 2, Decimal(90)), ("x", "p", at(2 * day), 3, None),
         ("x", "p", at(3 * day), 4, Decimal(0)), ("x", "p", at(4 * day), 5, Decimal(100)), ("x", "q", at(0), 6, Decimal(5))],
        "source_name string, product_id string, fetched_at timestamp, fetch_id long, price decimal(18,2)")
    until = spark.createDataFrame([(at(10 * day),)], "now timestamp")
    got = {r.product_id: r for r in price_change_rates(observed, until).collect()}
    p, q = got["p"], got["q"]
    assert (p.observations, p.changes, p.price, p.observed_days, p.changes_per_day, p.missed_changes) == (3, 2, 100, 4.0, 0.5, 3.0)
    assert (q.observations, q.changes, q.observed_days, q.changes_per_day, q.missed_changes) == (1, 0, 0.0, None, None)


def test_repair_changes_only_what_is_wrong_and_only_once(spark, scratch):
    label = {"price": 125000, "final_price": "12.500.000 ₫", "market_price": "26.500.000 ₫", "other": [1.5, None, "12.500.000 ₫"],
             "variant": {"variants": [{"final_price": "14.500.000 ₫", "market_price": "Liên hệ"}]}}
    right = {"price": 125000, "final_price": "125.000 ₫", "url": "x"}
    cut = {"price": 1000, "final_price": "1.000₫", "url": "erum-1"}
    snapshots = [
        {"id": 1, "source_name": "mocha_beauty", "product_id": "a", "data": json.dumps(label)},
        {"id": 2, "source_name": "mocha_beauty", "product_id": "a", "data": json.dumps(right)},
        {"id": 3, "source_name": "sencha_skin", "product_id": "b", "data": json.dumps(cut)},
        {"id": 4, "source_name": "sencha_skin", "product_id": "unlisted", "data": json.dumps(cut)},
    ]
    listings = [{"listing_id": n, "source_name": "sencha_skin", "product_id": "b", "data": json.dumps({"url": url})}
                for n, url in ((1, ""), (2, "/products/serum-1"), (3, "/products/other"))]
    shops = [{"source_name": "mocha_beauty", "label_suffix": " ₫"}, {"source_name": "sencha_skin", "label_suffix": "₫"}]
    for name, rows in (("product_snapshots", snapshots), ("snapshot_archive", []), ("listings", listings), ("shop_sources", shops)):
        table(spark, name, rows).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    tables = VersionedTables(spark, scratch, os.path.join(scratch, "new"))
    changed = {r.id: r for r in repair_payloads(tables).collect()}
    assert set(changed) == {1, 3}
    assert (changed[1].final_price, changed[1].market_price, changed[1].url) == ("125.000 ₫", "265.000 ₫", None)
    assert changed[3].url == "serum-1"
    stored = {r.id: json.loads(r.data) for r in tables.product_snapshots.collect()}
    assert stored[1] == label | {"final_price": "125.000 ₫", "market_price": "265.000 ₫",
                                 "variant": {"variants": [{"final_price": "145.000 ₫", "market_price": "Liên hệ"}]}}
    assert (stored[2], stored[3], stored[4]) == (right, cut | {"url": "serum-1"}, cut)
    assert repair_payloads(tables).isEmpty()
