"""The fetch log: reducing landed HTTP attempts to usable pages, and fetch
health reports over it.

``landed_pages`` holds one row per attempt as delivered, including failures,
empty bodies, late arrivals and whole-row redeliveries (same fetch_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import timecols
from shelfwatch.sources.tables import Tables

PAGE_COLUMNS = [
    "fetch_id", "session_id", "source_name", "kind", "url", "brand", "product_id", "page",
    "body", "fetched_at",
]


def status_ok(status: "Column | str" = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.between(200, 399)


def has_body(body: "Column | str" = "body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return b.isNotNull() & (b != "")


def usable(status: str = "status", body: str = "body") -> Column:
    """A response that counts: a 2xx/3xx status and a non-empty body."""
    return F.coalesce(status_ok(status) & has_body(body), F.lit(False))


def usable_pages(landed: DataFrame, with_attempts: bool = True,
                 columns: list[str] | None = None) -> DataFrame:
    """One row per (session_id, url) that has a usable response: the usable
    attempt with the smallest fetch_id, plus ``attempts`` (distinct fetch_ids).

    A single grouped aggregation: ``min_by`` skips attempts whose ordering is
    NULL (the unusable ones), so failures still count as attempts but never
    win, and redelivered copies of a fetch_id collapse. The result depends only
    on the set of rows.
    """
    columns = columns or PAGE_COLUMNS
    rest = [c for c in columns if c not in ("session_id", "url")]
    pick = F.min_by(F.struct(*rest), F.when(usable(), F.col("fetch_id")))
    aggs = [pick.alias("w")]
    if with_attempts:
        # A set, bounded by the fetcher's retries: a distinct count would shuffle the bodies twice.
        aggs.append(F.size(F.collect_set("fetch_id")).alias("attempts"))
    out = landed.groupBy("session_id", "url").agg(*aggs).where(F.col("w").isNotNull())
    cols = [F.col(f"w.{c}").alias(c) if c in rest else F.col(c) for c in columns]
    if with_attempts:
        cols.append(F.col("attempts"))
    return out.select(*cols)


def pages_with_bodies(log: DataFrame) -> DataFrame:
    """``usable_pages`` of a fetch log in files, without a body in any aggregation.

    The attempts that win are found from narrow columns, each with the place of
    one of its copies: file and row number. Then their whole rows are read from
    there. Where the winners are few, they are sent to the scan and no body moves;
    else each body moves once, and Spark puts a Bloom filter of the winners
    before that move when it sees that it drops much of a large log.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    narrow = log.select("session_id", "url", "fetch_id", usable().alias("usable"), place.alias("place"))
    best = F.min(F.when(F.col("usable"), F.struct("fetch_id", "place"))).alias("best")
    # A set, bounded by the fetcher's retries, takes no second shuffle as a distinct count would.
    attempts = F.size(F.collect_set("fetch_id")).alias("attempts")
    winners = narrow.groupBy("session_id", "url").agg(best, attempts).where("best IS NOT NULL").select(
        F.col("best.fetch_id").alias("won"), F.col("best.place").alias("won_at"), "attempts")
    rows = log.select(*PAGE_COLUMNS, place.alias("place"))
    return rows.join(winners, (F.col("fetch_id") == F.col("won")) & (F.col("place") == F.col("won_at"))).select(*PAGE_COLUMNS, "attempts")


def scan_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable response per session and URL: the first successful attempt."""
    return pages_with_bodies(Tables(spark, data_dir).landed_pages)


def pages_of(landed: DataFrame, source: str | None, kind: str, columns: list[str] | None = None) -> DataFrame:
    """Usable pages of one shop and page kind (filters reach the Parquet scan).

    ``columns`` narrows what the shuffle carries; leave the body out unless
    the caller needs it.
    """
    d = landed.where(F.col("kind") == kind)
    if source is not None:
        d = d.where(F.col("source_name") == source)
    return usable_pages(d, with_attempts=False, columns=columns)


def _attempts(landed: DataFrame) -> DataFrame:
    """One row per distinct (session, source, kind, url, fetch_id) with its flags.

    Shuffled once on (session_id, url): every later per-URL and per-attempt
    step runs in place, and the body never leaves the scan (only its emptiness).
    """
    return (
        landed.select(
            "session_id", "source_name", "kind", "url", "fetch_id", "status",
            has_body().alias("has_body"), "fetched_at", "landed_at",
        )
        .repartition("session_id", "url")
        .groupBy("session_id", "source_name", "kind", "url", "fetch_id")
        .agg(
            F.count("*").alias("copies"),
            F.first("status").alias("status"),
            F.max("has_body").alias("has_body"),
            F.min("fetched_at").alias("fetched_at"),
            F.min("landed_at").alias("landed_at"),
        )
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, shop and page kind: attempts, failures, retries, redeliveries,
    late arrivals and usable pages."""
    a = _attempts(Tables(spark, data_dir).landed_pages)
    ok = F.coalesce(status_ok(), F.lit(False))
    per_attempt = a.select(
        "session_id", "source_name", "kind", "url", "copies",
        (~ok).alias("failed"),
        (ok & ~F.col("has_body")).alias("empty"),
        (ok & F.col("has_body")).alias("usable"),
        (F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 1 HOUR")).alias("late"),
    )
    per_url = per_attempt.groupBy("session_id", "source_name", "kind", "url").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("attempts"),
        F.max("usable").alias("usable"),
        F.count_if("failed").alias("failed"),
        F.count_if("empty").alias("empty"),
        F.count_if(F.coalesce("late", F.lit(False))).alias("late"),
    )
    return (
        per_url.groupBy("session_id", "source_name", "kind")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("attempts").alias("attempts"),
            F.count("*").alias("urls"),
            F.count_if("usable").alias("usable_urls"),
            F.count_if(F.col("attempts") > 1).alias("retried_urls"),
            F.sum("failed").alias("failed"),
            F.sum("empty").alias("empty"),
            F.sum("late").alias("late"),
        )
        .withColumn("redelivered", F.col("row_count") - F.col("attempts"))
        .select(
            "session_id", "source_name", "kind", "row_count", "attempts", "redelivered", "urls",
            "usable_urls", "retried_urls", "failed", "empty", "late",
        )
    )


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every URL fetched more than once in a run: statuses in order, and the winner.

    The list per (run, URL) is bounded by the fetcher's retry policy, not by
    data volume.
    """
    a = _attempts(Tables(spark, data_dir).landed_pages).withColumn(
        "usable", F.coalesce(status_ok() & F.col("has_body"), F.lit(False))
    )
    g = a.groupBy("session_id", "url").agg(
        F.count("*").cast("int").alias("attempts"),
        F.sort_array(F.collect_list(F.struct("fetch_id", "status"))).alias("chain"),
        F.min(F.when(F.col("usable"), F.col("fetch_id"))).alias("first_usable_fetch_id"),
    ).where(F.col("attempts") > 1)
    before = F.size(F.filter("chain", lambda x: x["fetch_id"] < F.col("first_usable_fetch_id")))
    return g.select(
        "session_id",
        "url",
        "attempts",
        F.transform("chain", lambda x: x["status"]).alias("statuses"),
        "first_usable_fetch_id",
        F.when(F.col("first_usable_fetch_id").isNotNull(), before).cast("int").alias(
            "attempts_before_success"
        ),
    )


def distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop and UTC day: exact usable product pages, approximate distinct products.

    Sketches merge across tasks; small counts stay exact.
    """
    pages = pages_of(Tables(spark, data_dir).landed_pages, None, "product",
                     ["fetch_id", "session_id", "url", "source_name", "product_id", "fetched_at"])
    return (
        pages.select("source_name", timecols.utc_day("fetched_at").alias("day"), "product_id")
        .groupBy("source_name", "day")
        .agg(
            F.count("*").alias("pages"),
            F.hll_sketch_estimate(F.hll_sketch_agg("product_id", 14)).alias("approx_products"),
        )
    )


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """Per shop, kind and UTC hour of fetch: ok, empty and failed attempts."""
    ok = F.coalesce(status_ok(), F.lit(False))
    return (
        attempts.select(
            "source_name", "kind", timecols.utc_hour_start("fetched_at").alias("window_start"),
            (ok & F.col("has_body")).alias("ok"),
            (ok & ~F.col("has_body")).alias("empty"),
        )
        .groupBy("source_name", "kind", "window_start")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("ok").alias("ok"),
            F.count_if("empty").alias("empty"),
        )
        .withColumn("failed", F.col("attempts") - F.col("ok") - F.col("empty"))
    )


def fetch_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcomes per shop, page kind and hour of fetch time (batch form)."""
    return fetch_outcomes(_attempts(Tables(spark, data_dir).landed_pages))


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what the queries above return, over the tables
# registered as views under their names. Tests compare them.

SCAN_LANDED_PAGES_SQL = """
WITH att AS (SELECT session_id, url, count(DISTINCT fetch_id) AS attempts FROM landed_pages GROUP BY ALL),
u AS (SELECT *, row_number() OVER (PARTITION BY session_id, url ORDER BY fetch_id) AS rn
      FROM (SELECT DISTINCT * FROM landed_pages)
      WHERE status BETWEEN 200 AND 399 AND body IS NOT NULL AND body <> '')
SELECT u.fetch_id, u.session_id, u.source_name, u.kind, u.url, u.brand, u.product_id, u.page, u.body,
  u.fetched_at, CAST(att.attempts AS INTEGER) AS attempts
FROM u JOIN att ON att.session_id = u.session_id AND att.url = u.url
WHERE rn = 1
"""

FETCH_HEALTH_SQL = """
WITH a AS (SELECT DISTINCT fetch_id, session_id, source_name, kind, url, status,
             (body IS NOT NULL AND body <> '') AS has_body, fetched_at, landed_at FROM landed_pages),
rows AS (SELECT session_id, source_name, kind, count(*) AS row_count FROM landed_pages GROUP BY ALL),
per_url AS (SELECT session_id, source_name, kind, url, count(*) AS n,
              bool_or(coalesce(status BETWEEN 200 AND 399, false) AND has_body) AS usable FROM a GROUP BY ALL),
urls AS (SELECT session_id, source_name, kind, count(*) AS urls, count(*) FILTER (WHERE usable) AS usable_urls,
           count(*) FILTER (WHERE n > 1) AS retried_urls FROM per_url GROUP BY ALL),
att AS (SELECT session_id, source_name, kind, count(*) AS attempts,
          count(*) FILTER (WHERE NOT coalesce(status BETWEEN 200 AND 399, false)) AS failed,
          count(*) FILTER (WHERE coalesce(status BETWEEN 200 AND 399, false) AND NOT has_body) AS empty,
          count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 1 HOUR) AS late
        FROM a GROUP BY ALL)
SELECT r.session_id, r.source_name, r.kind, r.row_count, t.attempts, r.row_count - t.attempts AS redelivered,
  u.urls, u.usable_urls, u.retried_urls, t.failed, t.empty, t.late
FROM rows r JOIN att t USING (session_id, source_name, kind) JOIN urls u USING (session_id, source_name, kind)
"""

RETRY_CHAINS_SQL = """
WITH a AS (SELECT DISTINCT session_id, url, fetch_id, status,
             coalesce(status BETWEEN 200 AND 399 AND body IS NOT NULL AND body <> '', false) AS ok
           FROM landed_pages),
g AS (SELECT session_id, url, count(*) AS attempts, list(status ORDER BY fetch_id) AS statuses,
        min(fetch_id) FILTER (WHERE ok) AS first_usable_fetch_id FROM a GROUP BY ALL HAVING count(*) > 1)
SELECT g.session_id, g.url, CAST(g.attempts AS INTEGER) AS attempts, g.statuses, g.first_usable_fetch_id,
  CAST(CASE WHEN g.first_usable_fetch_id IS NOT NULL THEN
    (SELECT count(*) FROM a WHERE a.session_id = g.session_id AND a.url = g.url
       AND a.fetch_id < g.first_usable_fetch_id) END AS INTEGER) AS attempts_before_success
FROM g
"""

FETCH_STATUS_WINDOWS_SQL = """
WITH a AS (SELECT DISTINCT fetch_id, source_name, kind, fetched_at, status,
             (body IS NOT NULL AND body <> '') AS has_body FROM landed_pages)
SELECT source_name, kind, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*) AS attempts,
  count(*) FILTER (WHERE coalesce(status BETWEEN 200 AND 399, false) AND has_body) AS ok,
  count(*) FILTER (WHERE coalesce(status BETWEEN 200 AND 399, false) AND NOT has_body) AS empty,
  count(*) FILTER (WHERE NOT coalesce(status BETWEEN 200 AND 399, false)) AS failed
FROM a GROUP BY ALL
"""


def fetch_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, page kind and UTC day of fetch: how late attempts land.

    Each distinct fetch_id counts once. ``attempts`` is exact; the median and
    99th percentile of landed_at minus fetched_at (seconds) come from
    mergeable quantile sketches, so no group is gathered in one task.
    """
    a = _attempts(Tables(spark, data_dir).landed_pages).select(
        "source_name", "kind", timecols.utc_day("fetched_at").alias("day"),
        timecols.seconds_between("landed_at", "fetched_at").alias("delay"),
    )
    q = F.percentile_approx("delay", [0.5, 0.99], 10000)
    return a.groupBy("source_name", "kind", "day").agg(
        F.count("*").alias("attempts"), q.alias("q"), F.max("delay").alias("max_delay_seconds")
    ).select(
        "source_name", "kind", "day", "attempts",
        F.col("q")[0].alias("p50_delay_seconds"), F.col("q")[1].alias("p99_delay_seconds"),
        "max_delay_seconds",
    )
