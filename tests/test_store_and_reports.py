"""Stored-table laws and the written brand report."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from shelfwatch.sources import store
from shelfwatch.sources.tables import SCHEMAS


def test_append_then_read_back_by_source(spark, sf001, scratch):
    folder = os.path.join(scratch, "listings")
    listings = spark.read.schema(SCHEMAS["listings"]).parquet(os.path.join(sf001, "listings.parquet"))
    # An earlier and a later batch, split at the median creation time.
    mid = listings.select(F.percentile_approx(F.unix_micros("created_at"), 0.5)).first()[0]
    first = listings.where(F.unix_micros("created_at") <= mid)
    second = listings.where(F.unix_micros("created_at") > mid)
    store.append_rows(first, folder)
    before = store.read_rows(spark, folder, SCHEMAS["listings"], source="mocha_beauty")
    before_rows = sorted(map(tuple, before.collect()))
    store.append_rows(second, folder)
    after = store.read_rows(spark, folder, SCHEMAS["listings"], source="mocha_beauty")
    added = second.where(F.col("source_name") == "mocha_beauty")
    want = sorted(before_rows + [tuple(r) for r in added.select(*after.columns).collect()])
    assert sorted(map(tuple, after.collect())) == want
