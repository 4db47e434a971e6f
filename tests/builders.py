"""Small hand-made tables for rule tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from shelfwatch.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def page(fetch_id, kind, source, body, *, session="s1", url=None, brand=None, product_id=None,
         page_no=None, status=200, minutes=None):
    minutes = fetch_id if minutes is None else minutes
    return {
        "fetch_id": fetch_id, "session_id": session, "source_name": source, "kind": kind,
        "url": url or f"https://shop.example/{kind}/{fetch_id}", "brand": brand, "product_id": product_id,
        "page": page_no, "status": status, "body": body, "fetched_at": at(minutes), "landed_at": at(minutes),
    }
