"""Product URL resolution follows the standard relative-reference rules."""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql import functions as F

from shelfwatch.operators import frontier

BASES = ["https://shop.example", "https://shop.example/a/b", "http://s.example/x/"]
# Made-up references covering each form of relative reference.
REFS = ["/products/x", "products/y", "//cdn.example/p", "https://other.example/q?a=1",
        "../../../../../../../../../deep/../x", "a/./b/..", "https://other.example/a/../b", "?page=2", "#top", "../up/z", "./here", "/p/a b", "c/d?x=1#f"]


def test_resolve_url_matches_urljoin(spark):
    rows = [(b, r) for b in BASES for r in REFS]
    df = spark.createDataFrame(rows, "base string, ref string")
    got = df.select("base", "ref", frontier.resolve_url(F.col("ref"), F.col("base")).alias("u")).collect()
    for r in got:
        assert r.u == urljoin(r.base, r.ref), (r.base, r.ref, r.u)


def test_product_frontier_matches_urljoin(spark, sf001):
    from shelfwatch.operators.catalog import match_listings_to_brands
    from shelfwatch.sources.tables import Tables

    shops = {r.source_name: (r.base_url, r.extractor) for r in Tables(spark, sf001).shop_sources.collect()}
    expected: dict[tuple, str] = {}
    for m in match_listings_to_brands(spark, sf001).collect():
        if not m.url:
            continue
        key = (m.source_name, urljoin(shops[m.source_name][0], m.url))
        expected[key] = min(expected.get(key, m.product_id), m.product_id)
    got = {(r.source_name, r.url): (r.product_id, r.extractor)
           for r in frontier.product_frontier(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, pid in expected.items():
        assert got[k] == (pid, shops[k[0]][1])
