"""Queries over the stored tables against plain Python over the same rows."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from shelfwatch.operators import audit, catalog, frontier, history
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request) -> str:
    return os.path.join(data_root(), request.param)


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def payload(text: str | None) -> dict:
    try:
        value = json.loads(text or "", parse_float=Decimal)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def typed(snapshot: dict) -> tuple | None:
    """(price, bought) of a snapshot; None if a value doesn't convert."""
    price, bought = (payload(snapshot["data"]).get(key) for key in ("price", "bought"))
    if any(isinstance(value, (str, bool, list, dict)) for value in (price, bought)) or bought is not None and bought != int(bought):
        return None
    try:
        return None if price is None else Decimal(price).quantize(Decimal("0.01")), None if bought is None else int(bought)
    except InvalidOperation:
        return None


def test_duplicate_snapshots(spark, folder):
    groups = defaultdict(list)
    for row in rows(folder, "product_snapshots"):
        if (key := typed(row)) is not None:
            groups[(row["product_id"], *key)].append((row["created_at"], row["id"]))
    expected = {(*key, len(ids), tuple(i for _, i in sorted(ids))) for key, ids in groups.items() if len(ids) > 1}
    found = [(*row[:4], tuple(row[4])) for row in audit.duplicate_product_snapshots(spark, folder).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0
    assert [row[3] for row in found] == sorted((row[3] for row in found), reverse=True)


def test_duplicate_home_payloads(spark, folder):
    groups = defaultdict(list)
    for row in rows(folder, "home_payloads"):
        if row["data"] is not None:
            groups[json.dumps(json.loads(row["data"], parse_int=float), sort_keys=True)].append((row["created_at"], row["home_id"]))
    expected = {(min(ids)[1], len(ids), tuple(i for _, i in sorted(ids))) for ids in groups.values() if len(ids) > 1}
    assert {(row[0], row[1], tuple(row[2])) for row in audit.duplicate_home_payloads(spark, folder).collect()} == expected


def test_constraints(spark, folder):
    tables = {"listings": "listing_id", "product_snapshots": "id", "review_pages": "id", "home_payloads": "home_id"}
    sessions = {row["session_id"] for row in rows(folder, "session_events")}
    expected = set()
    for name, id_col in tables.items():
        seen = defaultdict(int)
        for row in rows(folder, name):
            seen[row[id_col]] += 1
            for column, value in row.items():
                if value is None and not (name == "listings" and column in ("brand_id", "data")):
                    expected.add((name, row[id_col], "not_null", column))
                if column in ("source_name", "product_id", "brand_id") and len(value or "") > 100:
                    expected.add((name, row[id_col], "too_long", column))
            if row["session_id"] is not None and row["session_id"] not in sessions:
                expected.add((name, row[id_col], "unknown_session", "session_id"))
        expected |= {(name, value, "duplicate_id", id_col) for value, count in seen.items() if count > 1 and value is not None}
    found = [tuple(row) for row in audit.check_constraints(spark, folder).collect()]
    assert set(found) == expected and len(found) == len(expected)


def brand_lines(folder: str) -> set[tuple[str, str]]:
    stripped = [(row["list_name"], (row["line"] or "").strip()) for row in rows(folder, "brand_target_lines")]
    return {(name, line) for name, line in stripped if line and not line.startswith("#")}


def test_target_matches(spark, folder):
    expected = {(name, target, shop): (set(), set()) for name, target in brand_lines(folder) for shop in ("mocha_beauty", "sencha_skin")}
    for row in rows(folder, "listings"):
        named = payload(row["data"]).get("brand")
        brand = ((named.get("name") if isinstance(named, dict) else None) or "").lower()
        for (_, target, shop), (listings, products) in expected.items():
            if shop == row["source_name"] and (brand in target.lower() or target.lower() in brand):
                listings.add(row["listing_id"])
                products.add(row["product_id"])
    found = {tuple(row[:3]): tuple(row[3:]) for row in catalog.target_match_counts(spark, folder).collect()}
    assert found == {key: (len(listings), len(products - {None})) for key, (listings, products) in expected.items()}
    assert any(matched for matched, _ in found.values())


def test_listing_urls(spark, folder):
    slugs = {row.brand: row.slug for row in catalog.brand_slugs(spark, folder).collect()}
    expected = set()
    for name, brand in brand_lines(folder):
        for shop in rows(folder, "shop_sources"):
            url, pages = shop["listing_url_template"].replace("{brand}", slugs[brand]), shop["max_listing_pages"]
            expected |= {(name, brand, shop["source_name"], page, url.replace("{page}", str(page))) for page in (range(1, pages + 1) if pages > 1 else [None])}
    found = [tuple(row) for row in frontier.listing_frontier(spark, folder).collect()]
    assert set(found) == expected and len(found) == len(expected) > 100


def test_price_drops_and_discounts(spark, folder):
    latest, groups = {}, defaultdict(list)
    changes = {row.snapshot_id: row for row in history.price_history(spark, folder).collect()}
    for row in rows(folder, "product_snapshots"):
        latest[row["product_id"]] = max(latest.get(row["product_id"], row), row, key=lambda r: (r["created_at"], r["id"]))
    expected = {}
    for product, row in latest.items():
        change = changes[row["id"]]
        if change.price_change is not None and change.price_change < 0:
            before = change.price - change.price_change
            expected[product] = (row["id"], before, change.price, before and pytest.approx(float(-change.price_change / before * 100)))
        data, values = payload(row["data"]), typed(row)
        discount, brand = data.get("discount_market_percent"), data.get("brand")
        if isinstance(discount, int) and discount < 0:
            groups[row["source_name"], brand.get("name") if isinstance(brand, dict) else None].append((discount, product, values and values[0]))
    drops = {row.product_id: (row.snapshot_id, row.previous_price, row.price, row.drop_percent) for row in history.price_drop_alerts(spark, folder).collect()}
    assert drops == expected and drops
    ranked = {(*group, rank, product, discount, price) for group, found in groups.items()
              for rank, (discount, product, price) in enumerate(sorted(found, key=lambda x: x[:2])[:10], 1)}
    found = {(row.source_name, row.brand_name, row.rank, row.product_id, row.discount_market_percent, row.price)
             for row in history.discount_leaderboard(spark, folder).collect()}
    assert found == ranked and found
