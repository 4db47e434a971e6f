"""Upkeep of the stored tables: deletions, duplicates, missing columns and wrong payloads."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwatch.functions import jsonv, text
from shelfwatch.operators.audit import ID_COLUMNS, cascade_removals, cleanup_removals
from shelfwatch.operators.catalog import backfilled_listings, product_url_columns
from shelfwatch.operators.history import promoted_snapshots
from shelfwatch.sources.store import RunStore, VersionedTables, materialize, new_run_folder
from shelfwatch.sources.tables import FIRST_SHOP, SECOND_SHOP, Tables


def _without(df: DataFrame, removed: DataFrame, table: str) -> DataFrame:
    gone = removed.where(F.col("table_name") == table).select(F.col("row_id").alias(ID_COLUMNS[table]))
    return df.join(gone, ID_COLUMNS[table], "left_anti")


def maintain_tables(tables: VersionedTables) -> DataFrame:
    """One upkeep run: carry out deletion requests, remove duplicates among the
    rows that are left, fill the listings' product URLs from their payload, and
    switch to the new tables together. Returns the removed rows: table_name,
    row_id, stage ('request' or 'duplicate') and cause."""
    stored = {name: getattr(tables, name) for name in ID_COLUMNS}
    asked = materialize(cascade_removals(
        tables.deletion_requests, stored["listings"], stored["product_snapshots"], stored["review_pages"], stored["home_payloads"]))
    left = {name: _without(df, asked, name) for name, df in stored.items()}
    repeated = materialize(cleanup_removals(left["home_payloads"], left["product_snapshots"], left["review_pages"]))
    kept = {name: _without(df, repeated, name) for name, df in left.items()}
    tables.replace(kept | {"listings": backfilled_listings(kept["listings"])})
    rows = lambda df, stage: df.select("table_name", "row_id", F.lit(stage).alias("stage"), "cause")
    return rows(asked, "request").unionByName(rows(repeated, "duplicate"))


def store_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upkeep job once, with the new tables in a fresh folder; the removed rows."""
    return maintain_tables(VersionedTables(spark, data_dir, new_run_folder(spark, "store_maintenance")))


#: Characters that a wrong cut of '/products/' removed from the start of product URLs.
LOST_FROM_URLS = "/products"


@F.pandas_udf(StringType())
def _rewritten(data: pd.Series, suffix: pd.Series, url: pd.Series) -> pd.Series:
    """Payloads with all price labels divided by 100 where a label suffix is given,
    and with a new URL where one is given. Missing payloads stay missing."""

    def rewrite(text: str | None, suffix: str | None, url: str | None) -> str | None:
        if text is None:
            return None
        payload = json.loads(text)
        variant = payload.get("variant")
        variants = variant.get("variants") if isinstance(variant, dict) else None
        for item in [payload, *(variants if isinstance(variants, list) else [])] if suffix is not None else []:
            for key in ("final_price", "market_price"):
                label = item.get(key) if isinstance(item, dict) else None
                digits = re.sub("[^0-9]", "", label) if isinstance(label, str) else ""
                if digits:
                    item[key] = f"{int(digits) // 100_000:,}".replace(",", ".") + ".000" + suffix
        if url is not None:
            payload["url"] = url
        return json.dumps(payload, ensure_ascii=False)

    return pd.Series([rewrite(*row) for row in zip(data, suffix, url)], dtype=object)


def repaired_snapshots(snapshots: DataFrame, listings: DataFrame, shops: DataFrame) -> DataFrame:
    """(id, data) of the snapshots whose payload needs a repair, with the repaired one."""
    listed = product_url_columns(listings).where("product_url is not null").groupBy("source_name", "product_id").agg(
        text.product_handle(F.min_by("product_url", "listing_id")).alias("handle"))
    d = promoted_snapshots(snapshots).join(F.broadcast(shops.select("source_name", "label_suffix")), "source_name", "left").join(
        listed, ["source_name", "product_id"], "left")
    label = jsonv.text(F.col("v"), "$.final_price")
    hundredfold = F.col("price").cast("decimal(38,2)") * 100
    wrong_labels = (F.col("source_name") == FIRST_SHOP) & (label == text.price_label(hundredfold, "label_suffix")) & (
        label != text.price_label("price", "label_suffix"))
    url = jsonv.text(F.col("v"), "$.url")
    cut_url = (F.col("source_name") == SECOND_SHOP) & (url != F.col("handle")) & (
        url == F.regexp_replace("handle", f"^[{LOST_FROM_URLS}]+", ""))
    marked = d.select("id", "data", F.when(wrong_labels, F.col("label_suffix")).alias("suffix"), F.when(cut_url, F.col("handle")).alias("url"))
    return marked.where("suffix is not null or url is not null").select("id", _rewritten("data", "suffix", "url").alias("data"))


def repair_payloads(tables: VersionedTables) -> DataFrame:
    """Repair both snapshot tables and switch to them together: price labels that
    are 100 times too large and URLs that lost their first letters. Returns the
    changed rows with their labels and URL; a second run changes nothing."""
    changed, repaired = [], {}
    for name in ("product_snapshots", "snapshot_archive"):
        stored = getattr(tables, name)
        fixed = materialize(repaired_snapshots(stored, tables.listings, tables.shop_sources))
        new = fixed.select("id", F.col("data").alias("new_data"))
        repaired[name] = stored.join(new, "id", "left").withColumn("data", F.coalesce("new_data", "data")).select(*stored.columns)
        changed.append(fixed.withColumn("table_name", F.lit(name)).withColumn("v", jsonv.parse("data")))
    tables.replace(repaired)
    return changed[0].unionByName(changed[1]).select(
        "table_name", "id", *[jsonv.get(F.col("v"), f"$.{key}", "string").alias(key) for key in ("final_price", "market_price", "url")])


def repair_snapshot_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair job once, with the new tables in a fresh folder; the changed rows."""
    return repair_payloads(VersionedTables(spark, data_dir, new_run_folder(spark, "repair_snapshot_payloads")))


def compact_tables(store: RunStore) -> DataFrame:
    """Merge the small files that runs left in the stored tables.

    (table_name, row_count, files_before, files_after), one row per table.
    Readers see the same rows before, during and after it, and a second call
    changes no file. Replaced folders stay until their owner removes them:
    see ``RunStore.replaced_folders``."""
    rows = []
    for name in ID_COLUMNS:
        before, after = store.merge_runs(name)
        rows.append((name, store.table(name).count(), before, after))
    return store.spark.createDataFrame(rows, "table_name string, row_count long, files_before long, files_after long")


def table_versions(log: DataFrame) -> DataFrame:
    """Each version of a stored table that the upkeep log tells of: when it was
    written, its state, its files, rows and bytes, and the bytes that removing it frees.

    A version is what one run wrote of a table. It is 'removed', 'unfinished' if
    its run never switched to it, 'current' if its run was switched to last, or
    'old'. A file that another version uses too is not freed."""
    version = ["table_name", "run_id"]
    when = F.struct("logged_at", "entry_id")
    files = log.where("action = 'file' AND table_name IS NOT NULL AND path IS NOT NULL").groupBy(*version, "path").agg(
        F.max_by(F.struct(F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("bytes", F.lit(0)).alias("bytes")), when).alias("file"),
        F.max("logged_at").alias("written_at")).select(*version, "path", "file.*", "written_at")
    removed = log.where("action = 'remove'").select(*version, F.lit(True).alias("removed")).distinct()
    files = materialize(files.join(removed, version, "left").withColumn("removed", F.coalesce("removed", F.lit(False))))
    users = files.where("NOT removed").groupBy("path").agg(F.count("*").alias("users"))
    freed = F.when(~F.col("removed") & (F.col("users") == 1), F.col("bytes")).otherwise(0)
    versions = files.join(users, "path", "left").groupBy(*version, "removed").agg(
        F.max("written_at").alias("written_at"), F.count("*").alias("files"), F.sum("row_count").alias("row_count"),
        F.sum("bytes").alias("bytes"), F.sum(freed).alias("freed_bytes"))
    switched = log.where("action = 'switch'").groupBy("run_id").agg(F.max(when).alias("switched"))
    versions = materialize(versions.join(switched, "run_id", "left"))
    last = versions.where("NOT removed AND switched IS NOT NULL").groupBy("table_name").agg(F.max("switched").alias("last"))
    state = F.when(F.col("removed"), "removed").when(F.col("switched").isNull(), "unfinished").when(
        F.col("switched") == F.col("last"), "current").otherwise("old")
    return versions.join(last, "table_name", "left").select(
        *version, "written_at", state.alias("state"), "files", "row_count", "bytes", "freed_bytes")


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of all stored tables, to decide which can go."""
    return table_versions(Tables(spark, data_dir).upkeep_log)


# DuckDB statement stating what version_history returns.
VERSION_HISTORY_SQL = """
WITH f AS (
  SELECT table_name, run_id, path, max(logged_at) AS written_at,
    coalesce(arg_max(struct_pack(r := row_count), (logged_at, entry_id)).r, 0) AS row_count,
    coalesce(arg_max(struct_pack(b := bytes), (logged_at, entry_id)).b, 0) AS bytes
  FROM upkeep_log WHERE action = 'file' AND table_name IS NOT NULL AND path IS NOT NULL GROUP BY ALL),
v AS (
  SELECT table_name, run_id, max(written_at) AS written_at, count(*) AS files, sum(row_count) AS row_count, sum(bytes) AS bytes,
    EXISTS (FROM upkeep_log r WHERE r.action = 'remove' AND r.table_name = f.table_name AND r.run_id = f.run_id) AS gone,
    (SELECT max((logged_at, entry_id)) FROM upkeep_log s WHERE s.action = 'switch' AND s.run_id = f.run_id) AS switched
  FROM f GROUP BY table_name, run_id)
SELECT table_name, run_id, written_at,
  CASE WHEN gone THEN 'removed' WHEN switched IS NULL THEN 'unfinished'
    WHEN switched = (SELECT max(switched) FROM v o WHERE o.table_name = v.table_name AND NOT o.gone) THEN 'current' ELSE 'old' END AS state,
  files, CAST(row_count AS BIGINT) AS row_count, CAST(bytes AS BIGINT) AS bytes,
  CAST(CASE WHEN gone THEN 0 ELSE (
    SELECT coalesce(sum(f.bytes), 0) FROM f WHERE f.table_name = v.table_name AND f.run_id = v.run_id AND NOT EXISTS (
      FROM f g JOIN v w USING (table_name, run_id)
      WHERE g.path = f.path AND NOT w.gone AND (g.table_name, g.run_id) <> (f.table_name, f.run_id))) END AS BIGINT) AS freed_bytes
FROM v
"""
