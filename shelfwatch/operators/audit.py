"""Integrity checks over the stored tables: duplicate groups, orphans,
constraint breaks, cascading deletes and the duplicate cleanup.

Groups are found with grouped aggregations (partial, map-side); the rows to
remove are found by joining each row to its group's keeper, so a very large
duplicate group is split across tasks by the join (AQE skew handling) rather
than sorted inside one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import jsonv
from shelfwatch.operators.history import accepted_prices
from shelfwatch.operators.ingest import review_snapshot_checks
from shelfwatch.sources.store import VersionedTables, materialize, new_run_folder
from shelfwatch.sources.tables import Tables

ID_COLUMNS = {
    "listings": "listing_id",
    "product_snapshots": "id",
    "review_pages": "id",
    "home_payloads": "home_id",
}
MAX_TEXT = 100  # longest source_name, product_id and brand_id in code points


def home_content_key(home: DataFrame) -> DataFrame:
    """Home payloads with ``content``: a hash of the canonical JSON value."""
    return home.withColumn("content", F.sha2(jsonv.canonical("data"), 256))


def _groups(df: DataFrame, keys: list[str], order: list[str], id_col: str, ids_name: str) -> DataFrame:
    """Groups of more than one row by ``keys`` with their ids in ``order``.

    Groups are counted first, so ids are gathered only for repeated keys."""
    sizes = df.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(
        F.count("*").alias("duplicate_count")).where(F.col("duplicate_count") > 1)
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    rows = F.sort_array(F.collect_list(F.struct(*order, F.col(id_col).alias("__id"))))
    return (
        df.join(sizes, same)
        .groupBy(*keys, "duplicate_count")
        .agg(F.transform(rows, lambda r: r["__id"]).alias(ids_name))
    )


def duplicate_home_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored home payloads with equal JSON content, ids in creation order."""
    home = home_content_key(Tables(spark, data_dir).home_payloads).where(F.col("content").isNotNull())
    g = _groups(home, ["content"], ["created_at", "home_id"], "home_id", "home_ids")
    return g.select(
        F.col("home_ids")[0].alias("first_home_id"), "duplicate_count", "home_ids"
    ).orderBy(F.desc("duplicate_count"), "first_home_id")


def duplicate_product_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored snapshots sharing (product, price, sold count), NULLs grouped together."""
    snaps = accepted_prices(Tables(spark, data_dir).product_snapshots)
    g = _groups(snaps, ["product_id", "price", "bought"], ["created_at", "id"], "id", "snapshot_ids")
    return g.select("product_id", "price", "bought", "duplicate_count", "snapshot_ids").orderBy(
        F.desc("duplicate_count"), "product_id", "price", "bought"
    )


def duplicate_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored review pages sharing (product, page number)."""
    rp = Tables(spark, data_dir).review_pages
    g = _groups(rp, ["product_id", "pages"], ["created_at", "id"], "id", "review_ids")
    return g.select("product_id", "pages", "duplicate_count", "review_ids").orderBy(
        F.desc("duplicate_count"), "product_id", "pages"
    )


def orphan_reviews(review_pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    return review_pages.join(
        snapshots.select(F.col("id").alias("product_snapshot_id")), "product_snapshot_id", "left_anti"
    ).select(F.col("id").alias("review_id"), "product_id", "product_snapshot_id", "created_at")


def find_orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored review pages whose snapshot id does not exist, newest first."""
    t = Tables(spark, data_dir)
    return orphan_reviews(t.review_pages, t.product_snapshots).orderBy(
        F.desc("created_at"), F.desc("review_id")
    )


# ------------------------------------------------------------ cleanup


def _losers(df: DataFrame, keys: list[str], order: list[str], id_col: str) -> DataFrame:
    """Rows that are not the earliest of their key group (NULL keys group together)."""
    place = F.struct(*order, F.col(id_col).alias("__id"))
    keep = df.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.min(place).alias("__keep"))
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return df.join(keep, same).where(place != F.col("__keep")).select(F.col(id_col).alias("row_id"))


def cleanup_removals(home: DataFrame, snapshots: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Rows the duplicate cleanup removes, in its order: home payloads, snapshots
    (their review pages cascade), then review pages among those left."""
    h = home_content_key(home).where(F.col("content").isNotNull())
    home_gone = _losers(h, ["content"], ["created_at", "home_id"], "home_id")
    snaps = accepted_prices(snapshots)
    snap_gone = _losers(snaps, ["product_id", "price", "bought"], ["created_at", "id"], "id")
    cascaded = review_pages.join(
        snap_gone.select(F.col("row_id").alias("product_snapshot_id")), "product_snapshot_id", "left_semi"
    )
    left = review_pages.join(cascaded.select("id"), "id", "left_anti")
    review_gone = _losers(left, ["product_id", "pages"], ["created_at", "id"], "id")

    def tag(d, table, cause):
        return d.select(F.lit(table).alias("table_name"), "row_id", F.lit(cause).alias("cause"))

    return (
        tag(home_gone, "home_payloads", "duplicate")
        .unionByName(tag(snap_gone, "product_snapshots", "duplicate"))
        .unionByName(tag(cascaded.select(F.col("id").alias("row_id")), "review_pages", "cascade"))
        .unionByName(tag(review_gone, "review_pages", "duplicate"))
    )


def cleanup_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the home, snapshot and review tables without duplicates, as a
    new version in a fresh folder; the removed rows, with cause 'duplicate' or 'cascade'."""
    t = VersionedTables(spark, data_dir, new_run_folder(spark, "cleanup_duplicates"))
    removed = materialize(cleanup_removals(t.home_payloads, t.product_snapshots, t.review_pages))
    t.remove(removed, {name: ID_COLUMNS[name] for name in ("home_payloads", "product_snapshots", "review_pages")})
    return removed


def _table_names(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "table_name string")


def cleanup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the cleanup removes per table, cascaded review pages not counted."""
    t = Tables(spark, data_dir)
    counts = (
        cleanup_removals(t.home_payloads, t.product_snapshots, t.review_pages)
        .where(F.col("cause") == "duplicate")
        .groupBy("table_name")
        .agg(F.count("*").alias("n"))
    )
    names = _table_names(spark, ["home_payloads", "product_snapshots", "review_pages"])
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("deleted_count")
    )


# ------------------------------------------------------------ cascade delete


def cascade_removals(requests: DataFrame, listings: DataFrame, snapshots: DataFrame,
                     review_pages: DataFrame, home: DataFrame) -> DataFrame:
    """Rows removed by session and snapshot deletion requests, as cascading keys do.

    Request sets are joined, not broadcast by hand: AQE turns a join into a
    broadcast at run time only when the measured side is small.
    """
    sessions = requests.where(F.col("target") == "session").select("session_id").distinct()
    snap_req = requests.where(F.col("target") == "snapshot").select(
        F.col("snapshot_id").alias("id")).distinct()

    def by_session(d, id_col):
        return d.join(sessions, "session_id", "left_semi").select(F.col(id_col).alias("row_id"))

    snap_by_session = by_session(snapshots, "id")
    snap_by_request = snapshots.join(snap_req, "id", "left_semi").select(
        F.col("id").alias("row_id")).join(snap_by_session, "row_id", "left_anti")
    gone_snaps = snap_by_session.unionByName(snap_by_request)
    rev_by_session = by_session(review_pages, "id")
    rev_by_snap = (
        review_pages.join(gone_snaps.select(F.col("row_id").alias("product_snapshot_id")),
                          "product_snapshot_id", "left_semi")
        .select(F.col("id").alias("row_id"))
        .join(rev_by_session, "row_id", "left_anti")
    )

    def tag(d, table, cause):
        return d.select(F.lit(table).alias("table_name"), "row_id", F.lit(cause).alias("cause"))

    return (
        tag(by_session(listings, "listing_id"), "listings", "session")
        .unionByName(tag(snap_by_session, "product_snapshots", "session"))
        .unionByName(tag(snap_by_request, "product_snapshots", "snapshot"))
        .unionByName(tag(rev_by_session, "review_pages", "session"))
        .unionByName(tag(rev_by_snap, "review_pages", "snapshot"))
        .unionByName(tag(by_session(home, "home_id"), "home_payloads", "session"))
        .distinct()
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry out the deletion requests: rewrite the four stored tables, as a new
    version in a fresh folder; the removed rows, with their cause."""
    t = VersionedTables(spark, data_dir, new_run_folder(spark, "cascade_delete"))
    removed = materialize(cascade_removals(t.deletion_requests, t.listings, t.product_snapshots,
                                           t.review_pages, t.home_payloads))
    t.remove(removed, ID_COLUMNS)
    return removed


# ------------------------------------------------------------ constraints


def constraint_breaks(tables: dict[str, DataFrame], session_events: DataFrame) -> DataFrame:
    """Rows breaking not-null, length, unique-id or session-reference rules."""
    known = session_events.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    out = None
    for name, df in tables.items():
        id_col = ID_COLUMNS[name]
        nullable_ok = {"brand_id", "data"} if name == "listings" else set()
        checks = [
            F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name")))
            for c in df.columns if c not in nullable_ok
        ] + [
            F.when(F.char_length(c) > MAX_TEXT,
                   F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name")))
            for c in ("source_name", "product_id", "brand_id") if c in df.columns
        ]
        row_rules = df.select(
            F.col(id_col).alias("row_id"), F.explode(F.array(*checks)).alias("r")
        ).where(F.col("r").isNotNull()).select("row_id", "r.rule", "r.column_name")
        dup = (
            df.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where(F.col("count") > 1)
            .select(F.col(id_col).alias("row_id"), F.lit("duplicate_id").alias("rule"),
                    F.lit(id_col).alias("column_name"))
        )
        unknown = (
            df.where(F.col("session_id").isNotNull())
            .join(known, "session_id", "left_anti")
            .select(F.col(id_col).alias("row_id"), F.lit("unknown_session").alias("rule"),
                    F.lit("session_id").alias("column_name"))
        )
        part = row_rules.unionByName(dup).unionByName(unknown).select(
            F.lit(name).alias("table_name"), "row_id", "rule", "column_name"
        )
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def _stored(t: Tables) -> dict[str, DataFrame]:
    return {
        "listings": t.listings,
        "product_snapshots": t.product_snapshots,
        "review_pages": t.review_pages,
        "home_payloads": t.home_payloads,
    }


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that break a constraint of the stored schema."""
    t = Tables(spark, data_dir)
    return constraint_breaks(_stored(t), t.session_events)


def repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key groups holding more than one row (NULLs group together); counts only,
    so the audit never gathers the groups' id lists."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report of every integrity check over the stored tables, zeros included."""
    t = Tables(spark, data_dir)
    pairs = [("duplicate_groups", n) for n in ("home_payloads", "product_snapshots", "review_pages")]
    pairs += [("orphan_reviews", "review_pages"), ("other_product", "review_pages")]
    pairs += [(rule, n) for rule in ("not_null", "too_long", "duplicate_id", "unknown_session")
              for n in ID_COLUMNS]
    grid = spark.createDataFrame(pairs, "check_name string, table_name string")

    def counted(df, check, table):
        return df.agg(F.count("*").alias("findings")).select(
            F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "findings")

    found = (
        counted(repeated(home_content_key(t.home_payloads).where(F.col("content").isNotNull()), ["content"]),
                "duplicate_groups", "home_payloads")
        .unionByName(counted(repeated(accepted_prices(t.product_snapshots), ["product_id", "price", "bought"]),
                             "duplicate_groups", "product_snapshots"))
        .unionByName(counted(repeated(t.review_pages, ["product_id", "pages"]), "duplicate_groups",
                             "review_pages"))
        .unionByName(counted(orphan_reviews(t.review_pages, t.product_snapshots), "orphan_reviews",
                             "review_pages"))
        .unionByName(counted(
            review_snapshot_checks(t.review_pages, t.product_snapshots).where(
                F.col("reason") == "other_product"), "other_product", "review_pages"))
        .unionByName(
            constraint_breaks(_stored(t), t.session_events)
            .groupBy(F.col("rule").alias("check_name"), "table_name")
            .agg(F.count("*").alias("findings"))
        )
    )
    return grid.join(found, ["check_name", "table_name"], "left").select(
        "check_name", "table_name", F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings")
    )


def listing_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listings whose product has never been snapshotted."""
    t = Tables(spark, data_dir)
    return t.listings.join(
        t.product_snapshots.select("product_id"), "product_id", "left_anti"
    ).select("listing_id", "product_id", "source_name", "created_at")


def review_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review page numbers missing below each product's highest stored page."""
    rp = Tables(spark, data_dir).review_pages.select("product_id", "pages")
    present = rp.where(F.col("pages") >= 1).distinct()
    top = rp.groupBy("product_id").agg(F.max("pages").alias("m")).where(F.col("m") >= 1)
    every = top.select("product_id", F.explode(F.sequence(F.lit(1), F.col("m"))).alias("page"))
    return every.join(present.withColumnRenamed("pages", "page"), ["product_id", "page"], "left_anti")


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what queries above return, over the stored
# tables registered as views under their names. Tests compare them.

DUPLICATE_REVIEW_PAGES_SQL = """
SELECT product_id, pages, count(*) AS duplicate_count, list(id ORDER BY created_at, id) AS review_ids
FROM review_pages GROUP BY product_id, pages HAVING count(*) > 1
"""

FIND_ORPHAN_REVIEWS_SQL = """
SELECT id AS review_id, product_id, product_snapshot_id, created_at FROM review_pages r
WHERE NOT EXISTS (SELECT 1 FROM product_snapshots s WHERE s.id = r.product_snapshot_id)
"""

LISTING_SNAPSHOT_GAPS_SQL = """
SELECT listing_id, product_id, source_name, created_at FROM listings l
WHERE NOT EXISTS (SELECT 1 FROM product_snapshots s WHERE s.product_id = l.product_id)
"""

REVIEW_PAGE_GAPS_SQL = """
WITH m AS (SELECT product_id, max(pages) AS m FROM review_pages GROUP BY product_id HAVING max(pages) >= 1),
g AS (SELECT product_id, CAST(unnest(range(1, m + 1)) AS INTEGER) AS page FROM m)
SELECT product_id, page FROM g
WHERE NOT EXISTS (SELECT 1 FROM review_pages r WHERE r.product_id = g.product_id AND r.pages = g.page)
"""

CASCADE_DELETE_SQL = """
WITH s AS (SELECT DISTINCT session_id FROM deletion_requests WHERE target = 'session'),
sr AS (SELECT DISTINCT snapshot_id AS id FROM deletion_requests WHERE target = 'snapshot'),
snap_s AS (SELECT id FROM product_snapshots WHERE session_id IN (SELECT session_id FROM s)),
snap_r AS (SELECT id FROM product_snapshots WHERE id IN (SELECT id FROM sr) AND id NOT IN (SELECT id FROM snap_s)),
rev_s AS (SELECT id FROM review_pages WHERE session_id IN (SELECT session_id FROM s)),
rev_x AS (SELECT id FROM review_pages
          WHERE product_snapshot_id IN (SELECT id FROM snap_s UNION SELECT id FROM snap_r)
            AND id NOT IN (SELECT id FROM rev_s))
SELECT DISTINCT * FROM (
  SELECT 'listings' AS table_name, listing_id AS row_id, 'session' AS cause FROM listings
    WHERE session_id IN (SELECT session_id FROM s)
  UNION ALL SELECT 'product_snapshots', id, 'session' FROM snap_s
  UNION ALL SELECT 'product_snapshots', id, 'snapshot' FROM snap_r
  UNION ALL SELECT 'review_pages', id, 'session' FROM rev_s
  UNION ALL SELECT 'review_pages', id, 'snapshot' FROM rev_x
  UNION ALL SELECT 'home_payloads', home_id, 'session' FROM home_payloads
    WHERE session_id IN (SELECT session_id FROM s))
"""
