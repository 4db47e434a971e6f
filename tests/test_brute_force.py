"""Extraction checked against brute-force readings of the raw page text.

DuckDB regular expressions read the same landed bodies without any HTML
tree: they count card start tags, cut the id attributes in order and read
the price text. These pages have flat, well-formed cards, so the two readings
must agree.
"""

from __future__ import annotations

import re

import pytest

from shelfwatch.operators import extract
from tests.compare import duckdb_rows


def _folder(name: str) -> str:
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    return folder


def _bodies(data_dir: str, source: str, kind: str) -> dict[int, str]:
    rows = duckdb_rows(data_dir, f"""
        SELECT fetch_id, any_value(body) FROM landed_pages
        WHERE source_name = '{source}' AND kind = '{kind}' AND status BETWEEN 200 AND 399
          AND body IS NOT NULL AND body <> ''
        GROUP BY fetch_id""")
    return dict(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_shop_cards(spark, folder):
    import os

    d = _folder(folder)
    bodies = _bodies(d, "mocha_beauty", "listing")
    cards = extract.extract_listings_a(spark, d).collect()
    by_page: dict[int, list] = {}
    for c in cards:
        by_page.setdefault(c.fetch_id, []).append(c)
    assert by_page
    for fetch_id, rows in by_page.items():
        tags = re.findall(r'<div class="product-inner"[^>]*>', bodies[fetch_id])
        ids = [m.group(1) if (m := re.search(r'data-proid="([^"]*)"', t)) else None for t in tags]
        got = [r.product_id for r in sorted(rows, key=lambda r: r.position)]
        assert got == ids, fetch_id


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_second_shop_cards(spark, folder):
    import os

    d = _folder(folder)
    bodies = _bodies(d, "sencha_skin", "listing")
    cards = extract.extract_listings_b(spark, d).collect()
    counts: dict[int, int] = {}
    for c in cards:
        counts[c.fetch_id] = counts.get(c.fetch_id, 0) + 1
    assert counts
    for fetch_id, n in counts.items():
        assert n == len(re.findall(r'<div class="proLoop"[^>]*>', bodies[fetch_id])), fetch_id


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_second_shop_prices(spark, folder):
    import os

    d = _folder(folder)
    bodies = _bodies(d, "sencha_skin", "product")
    rows = extract.extract_product_html(spark, d).collect()
    checked = 0
    for r in rows:
        m = re.search(r'class="page-product-info-newprice"><span>([^<]*)</span>', bodies[r.fetch_id])
        if not m:
            continue
        text = m.group(1).strip()
        digits = re.sub(r"[^0-9]", "", text)
        if text and not digits:
            assert r.reason == "no_price_digits"
        else:
            assert r.reason is None and r.price == (int(digits) if digits else 0)
            checked += 1
    assert checked > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_page_cutoff_walks_pages_in_order(spark, folder):
    import os

    from shelfwatch.operators import ingest

    d = _folder(folder)
    pages = duckdb_rows(d, """
        WITH u AS (SELECT * FROM landed_pages
                   WHERE source_name = 'mocha_beauty' AND kind = 'listing' AND status BETWEEN 200 AND 399
                     AND body IS NOT NULL AND body <> ''),
        w AS (SELECT session_id, url, min(fetch_id) AS fetch_id FROM u GROUP BY ALL)
        SELECT DISTINCT u.session_id, u.brand, u.page, u.fetch_id,
          len(regexp_extract_all(u.body, '<div class="product-inner"[^>]*>')) AS cards
        FROM u JOIN w ON w.fetch_id = u.fetch_id""")
    walk: dict[tuple, dict[int, tuple]] = {}
    for session, brand, page, fetch_id, cards in pages:
        if page is None:
            continue
        have = walk.setdefault((session, brand), {})
        if page not in have or fetch_id < have[page][0]:
            have[page] = (fetch_id, cards)
    expected = set()
    for (session, brand), have in walk.items():
        p = 1
        while p <= 100 and p in have and have[p][1] > 0:
            expected.add((session, brand, p, have[p][0]))
            p += 1
    got = {tuple(r) for r in ingest.listing_page_cutoff(spark, d).collect()}
    assert got == expected and expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_page_cutoff_walks_pages_in_order(spark, folder):
    import json
    import os

    from shelfwatch.operators import frontier

    d = _folder(folder)
    start = {p: n for p, n in duckdb_rows(d, """
        SELECT s.product_id, coalesce(max(r.pages), 0)
        FROM (SELECT DISTINCT product_id FROM product_snapshots WHERE source_name = 'sencha_skin') s
        LEFT JOIN review_pages r ON r.product_id = s.product_id GROUP BY ALL""")}
    rows = duckdb_rows(d, """
        SELECT product_id, page, fetch_id, any_value(body) FROM landed_pages
        WHERE source_name = 'sencha_skin' AND kind = 'review' AND status BETWEEN 200 AND 399
          AND body IS NOT NULL AND body <> '' GROUP BY ALL""")
    first: dict[tuple, tuple] = {}
    for pid, page, fetch_id, body in rows:
        if (pid, page) not in first or fetch_id < first[(pid, page)][0]:
            first[(pid, page)] = (fetch_id, body)

    def decoded(body):
        try:
            v = json.loads(body)
        except ValueError:
            return None
        if not isinstance(v, dict) or not isinstance(v.get("list_ratings"), list) or not v["list_ratings"]:
            return None
        t = v.get("total")
        return int(t) if isinstance(t, (int, float)) and not isinstance(t, bool) else 0

    expected = set()
    for pid in {p for p, _ in first}:
        page = start.get(pid, 0) + 1
        while page <= 100 and (pid, page) in first:
            fetch_id, body = first[(pid, page)]
            total = decoded(body)
            if total is None:
                break
            expected.add((pid, page, fetch_id))
            if page * 10 >= total:
                break
            page += 1
    got = {tuple(r) for r in frontier.review_page_cutoff(spark, d).collect()}
    assert got == expected and expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_listings_replay_sequentially(spark, folder):
    import os

    from shelfwatch.operators import ingest

    d = _folder(folder)
    when = dict(duckdb_rows(d, "SELECT fetch_id, min(fetched_at) FROM landed_pages GROUP BY fetch_id"))
    kept = {r.fetch_id for r in ingest.listing_page_cutoff(spark, d).collect()}
    cands = [(r.fetch_id, r.position, r.product_id)
             for r in extract.extract_listings_a(spark, d).collect() if r.reason is None and r.fetch_id in kept]
    cands += [(r.fetch_id, r.position, r.product_id)
              for r in extract.extract_listings_b(spark, d).collect() if r.reason is None]
    seen = {r[0] for r in duckdb_rows(d, "SELECT DISTINCT product_id FROM listings")}
    expected = set()
    for fetch_id, position, pid in sorted(cands, key=lambda c: (when[c[0]], c[0], c[1])):
        if pid not in seen:
            seen.add(pid)
            expected.add((pid, fetch_id * 65536 + position))
    got = {(r.product_id, r.listing_id) for r in ingest.insert_new_listings(spark, d).collect()}
    assert got == expected and expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_review_pages_replay_sequentially(spark, folder):
    import os

    from shelfwatch.operators import ingest

    d = _folder(folder)
    when = dict(duckdb_rows(d, "SELECT fetch_id, min(fetched_at) FROM landed_pages GROUP BY fetch_id"))
    snap = {r.product_id: r.snapshot_id for r in ingest.attach_latest_snapshot(spark, d).collect()}
    pages = extract.decode_review_pages(spark, d).collect()
    seen = {(p, n) for p, n in duckdb_rows(d, "SELECT DISTINCT product_id, pages FROM review_pages")}
    expected = set()
    for r in sorted(pages, key=lambda r: (when[r.fetch_id], r.fetch_id)):
        if r.product_id not in snap or (r.product_id, r.page) in seen:
            continue
        seen.add((r.product_id, r.page))
        expected.add((r.fetch_id, r.product_id, r.page, snap[r.product_id]))
    got = {(r.id, r.product_id, r.pages, r.product_snapshot_id)
           for r in ingest.insert_review_pages(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_brand_pages(spark, folder):
    import html
    import os
    from collections import defaultdict

    d = _folder(folder)

    def first_usable(source):
        rows = duckdb_rows(d, f"""
            SELECT session_id, url, fetch_id, any_value(body) FROM landed_pages
            WHERE source_name = '{source}' AND kind = 'brands' AND status BETWEEN 200 AND 399
              AND body IS NOT NULL AND body <> '' GROUP BY ALL""")
        best = {}
        for s, u, f, b in rows:
            if (s, u) not in best or f < best[(s, u)][0]:
                best[(s, u)] = (f, b)
        return best.values()

    want_a = defaultdict(set)
    for fetch_id, body in first_usable("mocha_beauty"):
        for v in re.findall(r'<input[^>]*data-filter="([^"]*)"[^>]*>', body):
            v = html.unescape(v)
            if "vendor" in v:
                b = v.split("=")[-1].strip().strip(")")
                if b:
                    want_a[b].add(fetch_id)
    got_a = {r.brand: r.pages for r in extract.extract_brands_filters(spark, d).collect()}
    assert got_a == {b: len(f) for b, f in want_a.items()}

    want_b = defaultdict(set)
    for fetch_id, body in first_usable("sencha_skin"):
        for v in re.findall(r'<span class="brand-title">([^<]*)</span>', body):
            b = html.unescape(v).strip()
            if b:
                want_b[b].add(fetch_id)
    got_b = {r.brand: r.pages for r in extract.extract_brands_directory(spark, d).collect()}
    assert got_b == {b: len(f) for b, f in want_b.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_pages_decode(spark, folder):
    import json
    import os

    d = _folder(folder)
    rows = duckdb_rows(d, """
        SELECT session_id, url, fetch_id, any_value(product_id), any_value(page), any_value(body) FROM landed_pages
        WHERE kind = 'review' AND status BETWEEN 200 AND 399 AND body IS NOT NULL AND body <> ''
        GROUP BY ALL""")
    best = {}
    for s, u, f, pid, page, body in rows:
        if (s, u) not in best or f < best[(s, u)][0]:
            best[(s, u)] = (f, pid, page, body)
    want = set()
    for f, pid, page, body in best.values():
        try:
            v = json.loads(body)
        except ValueError:
            continue
        if not isinstance(v, dict) or not isinstance(v.get("list_ratings"), list) or not v["list_ratings"]:
            continue
        t = v.get("total")
        total = int(t) if isinstance(t, (int, float)) and not isinstance(t, bool) else 0
        want.add((f, pid, page, total, len(v["list_ratings"])))
    got = {(r.fetch_id, r.product_id, r.page, r.total, r.review_count)
           for r in extract.decode_review_pages(spark, d).collect()}
    assert got == want and want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_listing_churn_against_run_sets(spark, folder):
    from shelfwatch.operators import ingest
    from shelfwatch.sources.tables import Tables

    d = _folder(folder)
    columns = "source_name, brand, session_id, url, status, body, fetched_at"
    landed, started = {}, {}
    for source, brand, session, url, status, body, at in duckdb_rows(
            d, f"SELECT {columns} FROM listing_runs UNION ALL SELECT {columns} FROM landed_pages WHERE kind = 'listing'"):
        run = (source, brand, session)
        pages = landed.setdefault(run, {})
        pages[url] = pages.get(url, False) or bool(body) and status is not None and 200 <= status <= 399
        started[run] = min(started.get(run, at), at)
    seen = {}
    t = Tables(spark, d)
    for log in (t.listing_runs, t.landed_pages):
        for r in ingest.listing_candidates(log).select("source_name", "brand", "session_id", "product_id").collect():
            seen.setdefault((r.source_name, r.brand, r.session_id), set()).add(r.product_id)
    by_brand = {}
    for (source, brand, session), pages in landed.items():
        if brand is not None and all(pages.values()):
            by_brand.setdefault((source, brand), []).append((started[source, brand, session], session))
    expected = set()
    for (source, brand), runs in by_brand.items():
        runs.sort()
        for (_, a), (_, b) in zip(runs, runs[1:]):
            for pid in seen.get((source, brand, a), set()) - seen.get((source, brand, b), set()):
                expected.add((source, brand, a, b, pid))
    got = {tuple(r) for r in ingest.listing_churn(spark, d).collect()}
    assert got == expected and (got or folder == "odd")
