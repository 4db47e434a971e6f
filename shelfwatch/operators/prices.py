"""How prices behave over time, read from the stored snapshots and their
archive together: honest discounts, price indices, price elasticity, and how
fresh the known prices are.

A popular product's history can hold a large share of all rows, so no window
here orders a product's snapshots as a whole. Windows order either one day of
a product or its days and weeks, whose number the time span bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions import jsonv, timecols
from shelfwatch.operators.history import INT_MIN, PROMOTE_PRICE_BOUGHT_SQL, promoted_snapshots
from shelfwatch.operators.ordering import DAY_MICROS, with_previous
from shelfwatch.sources.tables import Tables

#: Days before a claimed discount whose lowest price it is measured against.
CLAIM_DAYS = 30
#: A price older than so many days at the end of a day is stale.
FRESH_DAYS = 7


def all_snapshots(t: Tables) -> DataFrame:
    """Current and archived snapshots with the table that holds them."""
    return t.product_snapshots.withColumn("table_name", F.lit("product_snapshots")).unionByName(
        t.snapshot_archive.withColumn("table_name", F.lit("snapshot_archive")))


def _brand_name() -> F.Column:
    return F.coalesce(jsonv.get(F.col("v"), "$.brand.name", "string"), F.lit("")).alias("brand_name")


def claimed_discounts(priced: DataFrame, days: int = CLAIM_DAYS) -> DataFrame:
    """Claims among priced snapshots with the lowest price of the days before.

    ``priced`` has table_name, id, source_name, product_id, created_at, price and
    claimed_percent (NULL for a snapshot that claims nothing). Each claim also
    looks back to the moment when its period began: a probe row there, between
    that day's snapshots, finds the price then in force and the day's later
    prices. Whole days in between are read from one row for each day.
    """
    product = ["source_name", "product_id"]
    rows = priced.select("*", F.unix_micros("created_at").alias("at"), F.lit(1).alias("is_row"))
    probes = rows.where(F.col("claimed_percent").isNotNull()).select(
        *[c for c in priced.columns if c != "price"], F.lit(None).cast("decimal(18,2)").alias("price"),
        (F.col("at") - days * DAY_MICROS).alias("at"), F.lit(0).alias("is_row"))
    events = rows.unionByName(probes).withColumn("day", F.floor(F.col("at") / DAY_MICROS).cast("int"))

    by_day = events.groupBy(*product, "day").agg(
        F.min("price").alias("lowest"),
        F.max_by("price", F.when(F.col("is_row") == 1, F.struct("at", "id"))).alias("last"))
    in_order = Window.partitionBy(*product).orderBy("day")
    by_day = by_day.select(
        *product, "day",
        F.min("lowest").over(in_order.rangeBetween(1 - days, -1)).alias("lowest_of_days"),
        F.last("last", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))

    # A probe stands before the snapshots of its own instant, which lie within the period.
    day = Window.partitionBy(*product, "day")
    earlier = day.orderBy("at", "is_row", "id").rowsBetween(Window.unboundedPreceding, -1)
    later = day.orderBy(F.desc("at"), F.desc("is_row"), F.desc("id")).rowsBetween(Window.unboundedPreceding, -1)
    seen = events.select(
        "*", F.min("price").over(earlier).alias("lowest_before"), F.last("price", ignorenulls=True).over(earlier).alias("last_before"),
        F.min("price").over(later).alias("lowest_after"),
    ).where(F.col("claimed_percent").isNotNull()).join(by_day, [*product, "day"])
    lowest = F.when(F.col("is_row") == 1, F.least("lowest_before", "lowest_of_days")).otherwise(
        F.least("lowest_after", F.coalesce("last_before", "carried")))
    return seen.groupBy("table_name", "id", *product, "created_at", "claimed_percent").agg(
        F.max("price").alias("price"), F.min(lowest).alias("lowest_prior_price"))


def discount_claims_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claimed discount against the lowest price of the 30 days before it:
    genuine if the price is lower than that, NULL without an earlier price."""
    percent = jsonv.number(F.col("v"), "$.discount_market_percent", "decimal(38,6)")
    claims = (percent == F.floor(percent)) & percent.between(INT_MIN, -1)
    priced = promoted_snapshots(all_snapshots(Tables(spark, data_dir))).where(F.col("price").isNotNull()).select(
        "table_name", "id", "source_name", "product_id", "created_at", "price",
        F.when(claims, percent.cast("int")).alias("claimed_percent"))
    return claimed_discounts(priced).select(
        "table_name", "id", "source_name", "product_id", "created_at", "claimed_percent", "price", "lowest_prior_price",
        (F.col("price") < F.col("lowest_prior_price")).alias("genuine"))


def weekly_index(prices: DataFrame) -> DataFrame:
    """Chained index from one price for each (source_name, brand_name, product_id, week)."""
    brand = ["source_name", "brand_name"]
    by_product = Window.partitionBy(*brand, "product_id").orderBy("week")
    last_week = F.lag("week").over(by_product) == F.date_sub("week", 7)
    change = F.log(F.col("price").cast("double") / F.lag("price").over(by_product).cast("double"))
    weeks = prices.select(*brand, "week", F.when(last_week, change).alias("change")).groupBy(*brand, "week").agg(
        F.count("*").alias("products"), F.count("change").alias("matched"), F.coalesce(F.avg("change"), F.lit(0.0)).alias("change"))
    so_far = F.sum("change").over(Window.partitionBy(*brand).orderBy("week"))
    return weeks.select(*brand, "week", "products", "matched", F.exp("change").alias("link"), (100 * F.exp(so_far)).alias("price_index"))


def brand_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly price index for each shop and brand, 100 in its first week. Only
    products priced in two successive weeks move it, so a changed range doesn't."""
    priced = promoted_snapshots(all_snapshots(Tables(spark, data_dir))).where("price > 0").select(
        "source_name", _brand_name(), "product_id", "created_at", "id", "price",
        timecols.iso_week_monday(timecols.utc_day("created_at")).alias("week"))
    return weekly_index(priced.groupBy("source_name", "brand_name", "product_id", "week").agg(
        F.max_by("price", F.struct("created_at", "id")).alias("price")))


def brand_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How units sold a day react to the price, for each shop and brand: the
    slope between their logarithms, within products. An interval between two
    snapshots of a product counts if its sold count rose."""
    known = promoted_snapshots(all_snapshots(Tables(spark, data_dir))).where("price > 0 and bought is not null").select(
        F.struct("source_name", "product_id").alias("product"), "created_at", "id", "price", "bought", _brand_name())
    steps = with_previous(known, "product", "created_at", "id", ["created_at", "price", "bought", "brand_name"])
    days = timecols.days_between("created_at", "previous.created_at")
    sold = F.col("bought").cast("long") - F.col("previous.bought")
    counted = steps.where((days > 0) & (sold > 0)).select(
        "product", F.col("previous.brand_name").alias("brand_name"), F.col("previous.price").alias("price"),
        F.log(F.col("previous.price").cast("double")).alias("x"), F.log(sold / days).alias("y"))
    by_product = counted.groupBy("product", "brand_name").agg(
        F.count("*").alias("n"), (F.min("price") != F.max("price")).alias("moved"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"))
    return by_product.groupBy(F.col("product.source_name").alias("source_name"), "brand_name").agg(
        F.count("*").alias("products"), F.sum("n").alias("intervals"),
        (F.sum(F.when(F.col("moved"), F.col("sxy"))) / F.sum(F.when(F.col("moved"), F.col("sxx")))).alias("elasticity"))


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed products for each shop and UTC day, and how many of them had no
    snapshot yet or none from the last seven days.

    A product turns stale on the seventh day after a day with snapshots, unless
    it has another one by then. Such turns are counted by day and summed up over
    the days, so products are never multiplied by days.
    """
    t = Tables(spark, data_dir)
    listed = t.listings.groupBy("source_name", "product_id").agg(F.min(timecols.utc_day("created_at")).alias("listed"))
    days = t.product_snapshots.select("product_id", "created_at").unionByName(
        t.snapshot_archive.select("product_id", "created_at")).select("product_id", timecols.utc_day("created_at").alias("day")).distinct()
    in_order = Window.partitionBy("product_id").orderBy("day")
    seen = days.select("product_id", "day", F.lead("day").over(in_order).alias("next"), F.lag("day").over(in_order).isNull().alias("first"))

    def turns(df: DataFrame, kind, start, end) -> DataFrame:
        """A product is of a kind from ``start`` until before ``end`` (NULL: for good)."""
        edges = F.array(F.struct(start.alias("day"), F.lit(1).alias("n")), F.struct(end.alias("day"), F.lit(-1).alias("n")))
        return df.where(end.isNull() | (start < end)).select("source_name", kind.alias("kind"), F.inline(edges)).where("day is not null")

    both = listed.join(seen, "product_id", "left")
    changes = (
        turns(listed, F.lit("listed"), F.col("listed"), F.lit(None).cast("date"))
        .unionByName(turns(both.where("first or day is null"), F.lit("never"), F.col("listed"), F.col("day")))
        .unionByName(turns(both.where("day is not null"), F.lit("stale"),
                           F.greatest("listed", F.date_add("day", FRESH_DAYS)), F.col("next"))))
    by_day = changes.groupBy("source_name", "day").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(kind) for kind in ("listed", "stale", "never")])
    last = t.product_snapshots.agg(F.max(timecols.utc_day("created_at")).alias("last"))
    calendar = listed.groupBy("source_name").agg(F.min("listed").alias("start")).crossJoin(F.broadcast(last)).where(
        "start <= last").select("source_name", F.explode(F.sequence("start", "last")).alias("day"))
    so_far = Window.partitionBy("source_name").orderBy("day")
    counts = calendar.join(by_day, ["source_name", "day"], "left").select("source_name", "day", *[
        F.coalesce(F.sum(kind).over(so_far), F.lit(0)).alias(name)
        for kind, name in (("listed", "listed"), ("stale", "stale"), ("never", "never_snapshotted"))])
    return counts.withColumn("stale_share", F.col("stale") / F.col("listed"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what the queries above return.

_PRICED_SQL = f"""
both_tables AS (SELECT 'product_snapshots' AS table_name, * FROM product_snapshots
                UNION ALL SELECT 'snapshot_archive', * FROM snapshot_archive),
p AS ({PROMOTE_PRICE_BOUGHT_SQL.replace("FROM product_snapshots", "FROM both_tables")}),
s AS (SELECT b.*, p.price, p.bought, coalesce(json_extract_string(b.data, '$.brand.name'), '') AS brand_name
      FROM both_tables b JOIN p ON p.id = b.id)
"""

DISCOUNT_CLAIMS_AUDIT_SQL = f"""
WITH {_PRICED_SQL},
k AS (SELECT *, json_extract(data, '$.discount_market_percent') AS c FROM s WHERE price IS NOT NULL),
c AS (SELECT *, CAST(CAST(c AS DOUBLE) AS INTEGER) AS claimed_percent FROM k
      WHERE json_type(c) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(c AS DOUBLE) < 0 AND CAST(c AS DOUBLE) = floor(CAST(c AS DOUBLE))),
l AS (SELECT c.table_name, c.id,
        least(min(k.price) FILTER (k.created_at >= c.created_at - INTERVAL 30 DAY),
              arg_max(k.price, (k.created_at, k.id)) FILTER (k.created_at < c.created_at - INTERVAL 30 DAY)) AS lowest
      FROM c LEFT JOIN k ON k.source_name = c.source_name AND k.product_id = c.product_id
        AND (k.created_at, k.id) < (c.created_at, c.id) GROUP BY ALL)
SELECT c.table_name, c.id, source_name, product_id, created_at, claimed_percent, price,
  lowest AS lowest_prior_price, price < lowest AS genuine
FROM c JOIN l ON l.id = c.id AND l.table_name = c.table_name
"""

BRAND_PRICE_INDEX_SQL = f"""
WITH {_PRICED_SQL},
w AS (SELECT source_name, brand_name, product_id, CAST(date_trunc('week', created_at) AS DATE) AS week,
        CAST(arg_max(price, (created_at, id)) AS DOUBLE) AS price
      FROM s WHERE price > 0 GROUP BY ALL),
m AS (SELECT w.source_name, w.brand_name, w.week, count(*) AS products, count(b.price) AS matched,
        coalesce(exp(avg(ln(w.price / b.price))), 1) AS link
      FROM w LEFT JOIN w b ON b.source_name = w.source_name AND b.brand_name = w.brand_name
        AND b.product_id = w.product_id AND b.week = w.week - 7 GROUP BY ALL)
SELECT *, 100 * exp(sum(ln(link)) OVER (PARTITION BY source_name, brand_name ORDER BY week)) AS price_index FROM m
"""

BRAND_PRICE_ELASTICITY_SQL = f"""
WITH {_PRICED_SQL},
n AS (SELECT *, lead(created_at) OVER w AS next_at, lead(bought) OVER w AS next_bought
      FROM s WHERE price > 0 AND bought IS NOT NULL
      WINDOW w AS (PARTITION BY source_name, product_id ORDER BY created_at, id)),
i AS (SELECT source_name, brand_name, product_id, ln(CAST(price AS DOUBLE)) AS x,
        ln((next_bought - bought) / ((epoch_us(next_at) - epoch_us(created_at)) / 86400e6)) AS y
      FROM n WHERE next_at > created_at AND next_bought > bought),
d AS (SELECT *, x - avg(x) OVER p AS dx, y - avg(y) OVER p AS dy, min(x) OVER p <> max(x) OVER p AS moved
      FROM i WINDOW p AS (PARTITION BY source_name, brand_name, product_id))
SELECT source_name, brand_name, count(DISTINCT product_id) AS products, count(*) AS intervals,
  sum(dx * dy) FILTER (moved) / sum(dx * dx) FILTER (moved) AS elasticity
FROM d GROUP BY ALL
"""

SNAPSHOT_FRESHNESS_SQL = """
WITH l AS (SELECT source_name, product_id, min(created_at) AS listed_at FROM listings GROUP BY ALL),
a AS (SELECT product_id, created_at FROM product_snapshots UNION ALL SELECT product_id, created_at FROM snapshot_archive),
r AS (SELECT source_name, date_trunc('day', min(listed_at)) AS start FROM l GROUP BY ALL),
d AS (SELECT source_name, unnest(generate_series(
        start, (SELECT date_trunc('day', max(created_at)) FROM product_snapshots), INTERVAL 1 DAY)) AS day FROM r),
e AS (SELECT d.source_name, d.day, l.product_id, max(a.created_at) AS latest
      FROM d JOIN l ON l.source_name = d.source_name AND l.listed_at < d.day + INTERVAL 1 DAY
      LEFT JOIN a ON a.product_id = l.product_id AND a.created_at < d.day + INTERVAL 1 DAY GROUP BY ALL)
SELECT source_name, CAST(day AS DATE) AS day, count(*) AS listed,
  count(*) FILTER (latest < day - INTERVAL 6 DAY) AS stale, count(*) FILTER (latest IS NULL) AS never_snapshotted,
  count(*) FILTER (latest < day - INTERVAL 6 DAY) / count(*) AS stale_share
FROM e GROUP BY ALL
"""
