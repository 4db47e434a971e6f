"""Runs: the sessions table derived from the append-only run log, and the
per-run product totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.tables import Tables


def distinct_events(events: DataFrame) -> DataFrame:
    """The run log with repeated rows (same event_id) collapsed."""
    return events.dropDuplicates(["event_id"])


def session_product_totals(events: DataFrame, listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per session of the log: rows it really inserted and what its ingest events logged."""
    ev = distinct_events(events)
    inserted = (
        listings.select("session_id").unionByName(snapshots.select("session_id"))
        .groupBy("session_id").agg(F.count("*").alias("n"))
    )
    logged = ev.where(F.col("event") == "ingest").groupBy("session_id").agg(
        F.sum("inserted").cast("bigint").alias("logged_inserted")
    )
    ids = ev.select("session_id").distinct()
    return (
        ids.join(inserted, "session_id", "left")
        .join(logged, "session_id", "left")
        .select(
            "session_id",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("total_products"),
            "logged_inserted",
        )
    )


def session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: listings plus snapshots inserted, next to the logged ingest counts."""
    t = Tables(spark, data_dir)
    return session_product_totals(t.session_events, t.listings, t.product_snapshots)


def sessions_table(events: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per session: start, finish, status, duration and product total.

    A second finish moves finished_at and status but not the duration, which
    is measured to the first finish.
    """
    ev = distinct_events(events)
    is_start = F.col("event") == "start"
    is_finish = F.col("event") == "finish"
    order = F.struct("at", "event_id")
    g = ev.groupBy("session_id").agg(
        F.min("source_name").alias("source_name"),
        F.min(F.when(is_start, F.col("at"))).alias("started_at"),
        F.min(F.when(is_finish, F.col("at"))).alias("first_finish"),
        F.max_by(F.struct("at", "status"), F.when(is_finish, order)).alias("last_finish"),
    )
    finished = F.col("last_finish").isNotNull()
    return g.join(totals.select("session_id", "total_products"), "session_id", "left").select(
        "session_id",
        "source_name",
        "started_at",
        F.when(finished, F.col("last_finish.at")).alias("finished_at"),
        (F.col("first_finish") - F.col("started_at")).alias("time"),
        F.coalesce("total_products", F.lit(0)).cast("bigint").alias("total_products"),
        F.when(finished, F.coalesce(F.col("last_finish.status"), F.lit("completed")))
        .otherwise(F.lit("running")).alias("status"),
        F.col("started_at").alias("created_at"),
    )


def session_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions table built from the run log."""
    t = Tables(spark, data_dir)
    totals = session_product_totals(t.session_events, t.listings, t.product_snapshots)
    return sessions_table(t.session_events, totals)


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what the queries above return.

SESSION_TOTALS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM session_events),
ins AS (SELECT session_id, count(*) AS n FROM (
          SELECT session_id FROM listings UNION ALL SELECT session_id FROM product_snapshots)
        GROUP BY session_id),
lg AS (SELECT session_id, CAST(sum(inserted) AS BIGINT) AS logged FROM ev WHERE event = 'ingest'
       GROUP BY session_id)
SELECT ids.session_id, CAST(coalesce(ins.n, 0) AS BIGINT) AS total_products, lg.logged AS logged_inserted
FROM (SELECT DISTINCT session_id FROM ev) ids
LEFT JOIN ins ON ins.session_id = ids.session_id LEFT JOIN lg ON lg.session_id = ids.session_id
"""

SESSION_LIFECYCLE_SQL = f"""
WITH ev AS (SELECT DISTINCT * FROM session_events),
totals AS ({SESSION_TOTALS_SQL}),
g AS (SELECT session_id, min(source_name) AS source_name,
        min("at") FILTER (WHERE event = 'start') AS started_at,
        min("at") FILTER (WHERE event = 'finish') AS first_finish,
        max("at") FILTER (WHERE event = 'finish') AS last_finish,
        arg_max(status, "at") FILTER (WHERE event = 'finish') AS last_status
      FROM ev GROUP BY session_id)
SELECT g.session_id, g.source_name, g.started_at, g.last_finish AS finished_at,
  g.first_finish - g.started_at AS time, coalesce(t.total_products, 0) AS total_products,
  CASE WHEN g.last_finish IS NULL THEN 'running' ELSE coalesce(g.last_status, 'completed') END AS status,
  g.started_at AS created_at
FROM g LEFT JOIN totals t ON t.session_id = g.session_id
"""
