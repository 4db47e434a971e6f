"""Rules worked out from the shops' page shapes and the stored-table semantics."""

# All pages, payloads and rows here are made up for the tests.

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import audit, catalog, extract as X, frontier, ingest
from shelfwatch.operators.history import snapshot_changes
from shelfwatch.sources.store import scratch_tables
from shelfwatch.sources.tables import FIRST_SHOP, SECOND_SHOP, SCHEMAS
from tests.builders import at, page, table

SOAP = """<script>window.F1GENZ_vars = {product: {data: {"id": 101, "title": "Soap", "handle": "soap",
  "vendor": "Acme", "type": "Bath", "available": true, "price_min": 15000000,
  "compare_at_price_min": 20000000, "variants": [{"sku": "S1", "inventory_quantity": 4}]}}}</script>
<div class="bottomloopend21">Đã bán 42</div>"""

TONER = """<h1 class="page-product-info-title">Toner</h1><a class="fill-vendor"><span>Acme</span></a>
<div class="page-product-info-newprice"><span>150.000₫</span></div>
<div class="page-product-info-oldprice"><span>200.000₫</span></div>
<div class="sold-qtt"><strong>42</strong></div>
<select id="product-select">
  <option value="1" data-title="50ml" data-sku="T1" data-price="15000000" data-max="9" data-max-order="2">
  <option value="2" data-title="90ml" data-sku="T2" data-price="" data-max="" data-max-order="">
</select>"""


@pytest.fixture(scope="module")
def shops(spark, sf001):
    return spark.read.schema(SCHEMAS["shop_sources"]).parquet(os.path.join(sf001, "shop_sources.parquet"))


def test_first_shop_product_page(spark, shops):
    landed = table(spark, "landed_pages", [page(1, "product", FIRST_SHOP, SOAP, product_id="101")])
    norm = X.normalized_products_a(X.embedded_products(landed), shops)
    r = norm.collect()[0]
    assert (r.price, r.market, r.discount_market_percent, r.bought) == (150000, 200000, -25, 42)
    assert (r.final_price, r.market_price) == ("150.000 ₫", "200.000 ₫")
    v = X.variants_a(norm).collect()
    assert len(v) == 1 and v[0].lifted and v[0].sku == "S1" and v[0].qty == 4


def test_second_shop_product_page(spark, shops):
    landed = table(spark, "landed_pages", [page(
        2, "product", SECOND_SHOP, TONER, product_id="shop-202", url="https://s.example/products/toner")])
    prod = X.markup_products(landed, shops)
    r = prod.collect()[0]
    assert (r.price, r.market, r.discount_market_percent, r.bought, r.id, r.handle) == (
        150000, 200000, -25, 42, 202, "toner")
    v = sorted(X.variants_b(prod).collect(), key=lambda x: x.position)
    assert (v[0].price, v[0].qty, v[0].max_order, v[0].available) == (150000, 9, 2, True)
    assert (v[1].price, v[1].qty, v[1].max_order, v[1].available) == (150000, 999, 0, True)
    assert v[1].options == ["Tiêu đề"] and not v[1].lifted


def test_price_text_without_digits_is_rejected(spark, shops):
    body = TONER.replace("150.000₫", "Liên hệ")
    landed = table(spark, "landed_pages", [page(3, "product", SECOND_SHOP, body, product_id="9")])
    r = X.markup_products(landed, shops).collect()[0]
    assert r.reason == "no_price_digits" and r.price is None and r.name is None


def _obs(spark, rows):
    return spark.createDataFrame(
        [(i, "p", "s1", FIRST_SHOP, at(i), None if p is None else Decimal(p), b) for i, p, b in rows],
        "fetch_id long, product_id string, session_id string, source_name string, fetched_at timestamp, "
        "price decimal(18,2), bought int")


def test_change_capture_compares_with_whole_history(spark):
    obs = _obs(spark, [(1, 100, 1), (2, 100, 1), (3, 90, 1), (4, 100, 1), (5, 100, 2)])
    empty = table(spark, "product_snapshots", [])
    fresh = ingest.snapshot_rows(ingest.new_snapshots(obs, empty))
    assert sorted(r.id for r in fresh.collect()) == [1, 3, 5]
    changes = snapshot_changes(fresh.select("id", "product_id", "price", "bought", "created_at"))
    got = [r.price_change for r in changes.orderBy("snapshot_id").collect()]
    assert got == [None, Decimal("-10.00"), Decimal("10.00")]


def test_null_keys_never_match(spark):
    obs = _obs(spark, [(1, None, 1), (2, None, 1)])
    fresh = ingest.new_snapshots(obs, table(spark, "product_snapshots", []))
    assert fresh.count() == 2
    # replaying the same pages against the stored result adds nothing
    stored = table(spark, "product_snapshots", [
        {"id": 1, "product_id": "p", "session_id": "s1", "source_name": FIRST_SHOP,
         "data": json.dumps({"bought": 1}), "created_at": at(1)},
        {"id": 2, "product_id": "p", "session_id": "s1", "source_name": FIRST_SHOP,
         "data": json.dumps({"bought": 1}), "created_at": at(2)},
    ])
    assert ingest.new_snapshots(obs, stored).count() == 0


def test_home_payload_content_equality(spark):
    bodies = ['{"a":1,"b":[1,2]}', '{"b":[1,2],"a":1.0}', '{"a":1,"b":[2,1]}', '{"a":1,"a":2}']
    landed = table(spark, "landed_pages", [page(i + 1, "home", FIRST_SHOP, b) for i, b in enumerate(bodies)])
    pages = ingest.home_pages(landed)
    fresh = ingest.new_home_payloads(pages, table(spark, "home_payloads", []))
    assert sorted(r.home_id for r in fresh.collect()) == [1, 3]
    assert [r.fetch_id for r in pages.where(F.col("reason") == "bad_json").collect()] == [4]


def _cards_page(n_cards):
    cards = "".join(
        f'<div class="product-inner" data-proid="{i}"><h3 class="titleproduct"><a href="/p/{i}">P{i}</a>'
        "</h3></div>" for i in range(n_cards))
    return f"<div>{cards}</div>"


def test_listing_pages_stop_at_first_gap(spark):
    rows = [page(10 + p, "listing", FIRST_SHOP, _cards_page(0 if p == 3 else 2), brand="Acme", page_no=p)
            for p in (1, 2, 3, 4)]
    cards = X.cards_a(X.listing_pages(table(spark, "landed_pages", rows), FIRST_SHOP))
    kept = ingest.cut_listing_cards(cards).select("page").distinct().collect()
    assert sorted(r.page for r in kept) == [1, 2]


def test_review_frontier(spark, shops):
    attached = spark.createDataFrame([("a", 1, 10), ("b", 2, 20), ("c", 3, 30)],
                                     "product_id string, numeric_id long, snapshot_id long")
    latest = spark.createDataFrame([("a", 0), ("b", 2), ("c", 0)], "product_id string, latest_page int")
    decoded = spark.createDataFrame(
        [(1, "a", 1, 25, None), (2, "b", 3, 45, None), (3, "c", 1, 10, None)],
        "fetch_id long, product_id string, page int, total int, reason string")
    got = frontier.review_urls(attached, latest, decoded, shops).collect()
    pages = {}
    for r in got:
        pages.setdefault(r.product_id, []).append(r.page)
    assert {k: sorted(v) for k, v in pages.items()} == {"a": [1, 2, 3], "b": [3, 4, 5], "c": [1]}
    assert all("product_id=1&page=" in r.url for r in got if r.product_id == "a")


def test_sequential_review_paging(spark):
    def review(p, status=200):
        body = json.dumps({"total": 45, "list_ratings": [{"id": p, "rating": 5}]})
        return page(100 + p, "review", SECOND_SHOP, body, product_id="x", page_no=p, status=status,
                    url=f"https://r.example/x?page={p}")
    landed = table(spark, "landed_pages", [review(1), review(2), review(3, 500), review(4), review(5)])
    latest = spark.createDataFrame([("x", 0)], "product_id string, latest_page int")
    got = sorted(r.page for r in frontier.review_walk(landed, latest).collect())
    assert got == [1, 2]


def test_loose_brand_match(spark):
    targets = catalog.brand_targets(table(spark, "brand_target_lines", [
        {"line_id": 1, "list_name": "l", "line_no": 1, "line": "Secret"}]))
    listings = table(spark, "listings", [
        {"listing_id": i, "session_id": "s", "source_name": FIRST_SHOP, "product_id": str(i),
         "created_at": at(i), "data": json.dumps({"brand": {"name": b}, "url": f"/p/{i}"})}
        for i, b in enumerate(["SECRET", "Secret Key", "", "Senka"])])
    got = sorted(r.listing_id for r in catalog.matched_listings(listings, targets).collect())
    assert got == [0, 1, 2]


def test_target_lines(spark):
    lines = table(spark, "brand_target_lines", [
        {"line_id": i, "list_name": "l", "line_no": i, "line": s}
        for i, s in enumerate(["# x", "", "\tAcme  ", "acme", "Acme"])])
    got = [(r.brand, r.position) for r in catalog.brand_targets(lines).orderBy("position").collect()]
    assert got == [("Acme", 1), ("acme", 2)]


def test_catalog_report_order(spark):
    brands = spark.createDataFrame([(FIRST_SHOP, b) for b in ["mac", "Bbia", "Bông", "BCL", "Byphasse"]],
                                   "source_name string, brand string")
    got = [r.line for r in catalog.catalog_lines(brands).orderBy("rank").collect()]
    assert got == ["  1. BCL", "  2. Bbia", "  3. Byphasse", "  4. Bông", "  5. mac"]


def _snap(i, pid, price, minutes):
    return {"id": i, "product_id": pid, "session_id": "s", "source_name": FIRST_SHOP,
            "data": json.dumps({"price": price, "bought": 1}), "created_at": at(minutes)}


def test_cleanup_cascades_review_pages(spark):
    snaps = table(spark, "product_snapshots", [_snap(1, "p", 100, 1), _snap(2, "p", 100, 2)])
    reviews = table(spark, "review_pages", [
        {"id": 9, "data": "{}", "product_id": "p", "product_snapshot_id": 2, "session_id": "s", "pages": 1,
         "created_at": at(3)}])
    gone = audit.cleanup_removals(table(spark, "home_payloads", []), snaps, reviews).collect()
    assert sorted((r.table_name, r.row_id, r.cause) for r in gone) == [
        ("product_snapshots", 2, "duplicate"), ("review_pages", 9, "cascade")]


def test_review_on_another_products_snapshot(spark):
    snaps = table(spark, "product_snapshots", [_snap(1, "p", 100, 1)])
    reviews = table(spark, "review_pages", [
        {"id": 9, "data": "{}", "product_id": "q", "product_snapshot_id": 1, "session_id": "s", "pages": 1,
         "created_at": at(3)}])
    checks = ingest.review_snapshot_checks(reviews, snaps).collect()
    assert checks[0].reason == "other_product" and not checks[0].accepted
    assert audit.orphan_reviews(reviews, snaps).count() == 0


def test_absurd_numbers_do_not_fail_the_query(spark, shops):
    body = SOAP.replace("15000000", "1e30").replace("Đã bán 42", "Đã bán " + "9" * 30)
    landed = table(spark, "landed_pages", [page(7, "product", FIRST_SHOP, body, product_id="101")])
    obs = ingest.observations(landed, shops).collect()
    assert len(obs) == 1
    assert (obs[0].price, obs[0].bought) == (0, 0)
    from shelfwatch.functions import text

    got = [r[0] for r in spark.createDataFrame([("9" * 30 + "k",)], "t string").select(
        text.sold_abbreviated("t")).collect()]
    assert got == [None]


def test_listing_churn_between_consecutive_runs(spark):
    cands = spark.createDataFrame(
        [(FIRST_SHOP, "Acme", "r1", "p1"), (FIRST_SHOP, "Acme", "r1", "p2"), (FIRST_SHOP, "Acme", "r2", "p2"),
         (FIRST_SHOP, "Acme", "r2", "p3"), (FIRST_SHOP, "Acme", "r3", "p3"), (SECOND_SHOP, "Acme", "r9", "p1")],
        "source_name string, brand string, session_id string, product_id string")
    runs = spark.createDataFrame(
        [(FIRST_SHOP, "Acme", "r1", at(1)), (FIRST_SHOP, "Acme", "r2", at(100)), (FIRST_SHOP, "Acme", "r3", at(200)),
         (FIRST_SHOP, "Acme", "r4", at(300)), (SECOND_SHOP, "Acme", "r9", at(5))],
        "source_name string, brand string, session_id string, started timestamp")
    got = sorted(tuple(r) for r in ingest.churn_between_runs(cands, runs).collect())
    # r4 found no cards at all, so it misses what r3 saw.
    assert got == [(FIRST_SHOP, "Acme", "r1", "r2", "p1"), (FIRST_SHOP, "Acme", "r2", "r3", "p2"),
                   (FIRST_SHOP, "Acme", "r3", "r4", "p3")]


def test_runs_with_a_page_that_never_landed_are_incomplete(spark):
    rows = [
        page(1, "listing", FIRST_SHOP, "<p>", session="retried", url="u1", brand="Acme", status=500),
        page(2, "listing", FIRST_SHOP, "<p>", session="retried", url="u1", brand="Acme"),
        page(3, "listing", FIRST_SHOP, "<p>", session="cut", url="u1", brand="Acme"),
        page(4, "listing", FIRST_SHOP, None, session="cut", url="u2", brand="Acme", status=None),
        page(5, "listing", FIRST_SHOP, "", session="empty body", url="u1", brand="Acme"),
    ]
    runs = ingest.complete_listing_runs(table(spark, "landed_pages", rows)).collect()
    assert [(r.session_id, r.started) for r in runs] == [("retried", at(1))]


def test_brands_are_numbered_in_code_point_order_across_first_letters(spark):
    names = ["b", "B", "Ab", "A", "Abc", "Ac", "Ôn", "Zo", "Abb", "1x", "a"]
    brands = spark.createDataFrame([(FIRST_SHOP, n) for n in names] + [(SECOND_SHOP, "Zo")],
                                   "source_name string, brand string")
    got = {(r.source_name, r["rank"], r.brand, r.brand_count) for r in catalog.catalog_lines(brands).collect()}
    expected = {(FIRST_SHOP, n, name, len(names)) for n, name in enumerate(sorted(names), 1)}
    assert got == expected | {(SECOND_SHOP, 1, "Zo", 1)}


def test_scratch_tables_are_gone_after_their_block(spark):
    with scratch_tables(spark) as keep:
        kept = keep(spark.range(3))
        assert kept.count() == 3
        files = [f.removeprefix("file://") for f in kept.inputFiles()]
    assert files and not any(os.path.exists(f) for f in files)
