"""Merging the folders of many runs while the stored tables are read."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfwatch.plans import maintenance
from shelfwatch.sources.store import RunStore
from shelfwatch.sources.tables import Tables


def same(one, other) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def add_runs(store: RunStore, names: list[str], rows) -> None:
    for name in names:
        store.write("listings", rows.withColumn("session_id", F.lit(name)), name)
        store.commit(name)


def test_merged_runs_read_the_same(spark, sf0001, scratch, monkeypatch):
    store, rows = RunStore(spark, sf0001, scratch), Tables(spark, sf0001).listings.limit(20).cache()
    add_runs(store, ["2026-01-01", "2026-01-02", "007"], rows.union(rows))
    store.write("listings", rows, "stopped")  # never committed
    before = store.table("listings")
    expected = spark.createDataFrame(before.collect(), before.schema)
    without = store.table("listings", exclude_run="007").count()

    # A merge that stops before its switch changes nothing.
    with monkeypatch.context() as patch:
        patch.setattr("shelfwatch.sources.store.json", SimpleNamespace(dumps=lambda value: 1 / 0, loads=json.loads))
        with pytest.raises(ZeroDivisionError):
            store.merge_runs("listings")
    assert store.segments("listings") == [] and same(store.table("listings"), expected)

    found = {row.table_name: row for row in maintenance.compact_tables(store).collect()}
    assert found["listings"].files_before >= 3 and found["listings"].files_after == 1
    assert found["listings"].row_count == expected.count() and found["review_pages"].files_before == 0
    assert same(store.table("listings"), expected) and same(before, expected)  # also for a reader from before
    assert store.table("listings", exclude_run="007").count() == without
    segments = store.segments("listings")
    assert store.merge_runs("listings") == (1, 1) and store.segments("listings") == segments
    assert len(store.replaced_folders("listings")) == 4  # three runs and the stopped merge
    with pytest.raises(ValueError, match="merged"):
        store.write("listings", rows, "007")

    add_runs(store, ["later"], rows)
    assert store.merge_runs("listings")[1] == 1 and len(store.segments("listings")) == 1
    assert store.table("listings").count() == expected.count() + 20
    monkeypatch.setattr("shelfwatch.sources.store.FULL_FILES", 0)
    add_runs(store, ["last"], rows.repartition(2))
    store.merge_runs("listings")
    assert len(store.segments("listings")) == 2  # a full folder is left alone
    assert store.table("listings").count() == expected.count() + 40
