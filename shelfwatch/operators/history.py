"""Snapshot history: typed price and sold count, the latest snapshot per
product, price history, and the catalog reports built on the current snapshot.

Snapshots store a JSON payload; ``typed_snapshots`` parses it once per row
and lifts the top-level price and sold count into typed columns, with a
reject reason for values that do not convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions import jsonv, text, timecols
from shelfwatch.operators.ordering import with_previous
from shelfwatch.sources.store import materialize
from shelfwatch.sources.tables import FIRST_SHOP, SECOND_SHOP, Tables

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def typed_values(v) -> tuple:
    """(price, bought, reason) columns from a parsed payload.

    A missing key or JSON null gives NULL and no reason. A price that is not a
    number or does not fit decimal(18,2) gives 'bad_price'; a sold count that is
    not a whole number in int range gives 'bad_bought'.
    """
    pk, bk = jsonv.kind(v, "$.price"), jsonv.kind(v, "$.bought")
    p_present = pk.isNotNull() & (pk != "VOID")
    b_present = bk.isNotNull() & (bk != "VOID")
    price = F.when(jsonv.is_number(v, "$.price"), jsonv.get(v, "$.price", "decimal(18,2)"))
    b_dec = F.when(jsonv.is_number(v, "$.bought"), jsonv.get(v, "$.bought", "decimal(38,6)"))
    b_ok = b_dec.isNotNull() & (b_dec == F.floor(b_dec)) & b_dec.between(INT_MIN, INT_MAX)
    bought = F.when(b_ok, b_dec.cast("int"))
    reason = F.when(p_present & price.isNull(), F.lit("bad_price")).when(
        b_present & ~F.coalesce(b_ok, F.lit(False)), F.lit("bad_bought")
    )
    return price, bought, reason


def typed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots with ``v`` (parsed payload), ``price``, ``bought`` and ``reason``."""
    d = snapshots.withColumn("v", jsonv.parse("data"))
    price, bought, reason = typed_values(F.col("v"))
    return d.withColumn("price", price).withColumn("bought", bought).withColumn("reason", reason)


def accepted_prices(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose payload price and sold count convert: the stored key columns."""
    return typed_snapshots(snapshots).where(F.col("reason").isNull())


def promoted_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every snapshot, with price and bought NULL where its values do not convert."""
    ok = F.col("reason").isNull()
    return (
        typed_snapshots(snapshots)
        .withColumn("price", F.when(ok, F.col("price")))
        .withColumn("bought", F.when(ok, F.col("bought")))
    )


def promote_price_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price and sold count of every stored snapshot whose values convert;
    the others go to the rejects."""
    snapshots = Tables(spark, data_dir).product_snapshots
    materialize(price_rejects(snapshots), "rejects/promote_price_bought")
    return accepted_prices(snapshots).select(
        "id", "product_id", "price", "bought"
    )


def price_rejects(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose price or sold count does not convert, with the reason."""
    return (
        typed_snapshots(snapshots)
        .where(F.col("reason").isNotNull())
        .select(
            F.lit("promote_price_bought").alias("stage"),
            F.col("id").alias("row_id"),
            "product_id",
            "reason",
        )
    )


def latest_snapshots(snapshots: DataFrame, *carry: str) -> DataFrame:
    """Per product_id the snapshot with the greatest (created_at, id).

    A grouped ``max_by`` rather than a window: partial aggregation keeps one
    candidate per product per map task, so a product with a very long history
    costs no more shuffle than any other.
    """
    fields = ["id", "created_at", *carry]
    best = F.max_by(F.struct(*fields), F.struct("created_at", "id"))
    return snapshots.groupBy("product_id").agg(best.alias("s")).select(
        "product_id", *[F.col(f"s.{f}").alias(f) for f in fields]
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's latest stored snapshot; ties on time go to the larger id."""
    return latest_snapshots(Tables(spark, data_dir).product_snapshots).select(
        "product_id", F.col("id").alias("snapshot_id"), "created_at"
    )


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot per product with its payload parsed and typed.

    Only the winners are parsed: the payload text rides through the
    aggregation, and parsing happens after it.
    """
    cur = latest_snapshots(snapshots, "source_name", "data").withColumn("v", jsonv.parse("data"))
    price, bought, reason = typed_values(F.col("v"))
    ok = reason.isNull()
    return cur.withColumn("price", F.when(ok, price)).withColumn("bought", F.when(ok, bought))


def first_listings(listings: DataFrame) -> DataFrame:
    """Per product_id the listing with the smallest listing_id and its payload url."""
    first = F.min_by(F.struct("listing_id", "data"), F.col("listing_id"))
    return listings.groupBy("product_id").agg(first.alias("l")).select(
        "product_id",
        F.col("l.listing_id").alias("listing_id"),
        jsonv.get(jsonv.parse(F.col("l.data")), "$.url", "string").alias("product_url"),
    )


def catalog(snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    cur = current_snapshots(snapshots)
    v = F.col("v")
    return cur.join(first_listings(listings), "product_id", "left").select(
        "product_id",
        F.col("id").alias("snapshot_id"),
        "created_at",
        "source_name",
        jsonv.get(v, "$.name", "string").alias("name"),
        jsonv.get(v, "$.brand.name", "string").alias("brand_name"),
        "price",
        "bought",
        jsonv.get(v, "$.final_price", "string").alias("final_price"),
        jsonv.get(v, "$.discount_market_percent", "int").alias("discount_market_percent"),
        "listing_id",
        "product_url",
        jsonv.get(v, "$.category_name", "string").alias("category_name"),
        v,
    )


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tracked product: current price, sold count, labels, listing link."""
    t = Tables(spark, data_dir)
    return catalog(t.product_snapshots, t.listings).drop("category_name", "v")


def snapshot_changes(typed: DataFrame) -> DataFrame:
    """Each typed snapshot with its price and sold-count change since the previous one."""
    d = with_previous(typed, "product_id", "created_at", "id", ["price", "bought"])
    return d.select(
        F.col("id").alias("snapshot_id"),
        "product_id",
        "price",
        "bought",
        "created_at",
        (F.col("price") - F.col("previous.price")).try_cast("decimal(18,2)").alias("price_change"),
        F.try_subtract(F.col("bought"), F.col("previous.bought")).alias("bought_change"),
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored snapshot with its change in price and sold count since the
    product's previous snapshot (all products at once, shops not separated)."""
    typed = promoted_snapshots(Tables(spark, data_dir).product_snapshots)
    return snapshot_changes(typed.select("id", "product_id", "price", "bought", "created_at"))


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose current price is below their previous snapshot's price."""
    hist = price_history(spark, data_dir)
    last = hist.groupBy("product_id").agg(
        F.max_by(F.struct("snapshot_id", "created_at", "price", "price_change"),
                 F.struct("created_at", "snapshot_id")).alias("h")
    ).select("product_id", "h.*")
    prev = (F.col("price") - F.col("price_change")).try_cast("decimal(18,2)")
    return (
        last.where(F.col("price_change") < 0)
        .withColumn("previous_price", prev)
        .select(
            "product_id",
            "snapshot_id",
            "created_at",
            "previous_price",
            "price",
            F.when(
                F.col("previous_price") != 0,
                (F.col("previous_price") - F.col("price")).cast("double")
                / F.col("previous_price").cast("double") * 100.0,
            ).alias("drop_percent"),
        )
    )


def daily_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price per product and UTC day from its first snapshot on, carried forward.

    Per-day facts are aggregated first (one row per product and day), so the
    window that carries prices forward orders days, never snapshots: its size
    per product is bounded by the span of days.
    """
    typed = promoted_snapshots(Tables(spark, data_dir).product_snapshots).withColumn(
        "day", timecols.utc_day("created_at")
    )
    priced = typed.where(F.col("price").isNotNull())
    day_facts = priced.groupBy("product_id", "day").agg(
        F.max_by("price", F.struct("created_at", "id")).alias("day_last"),
        F.min("price").alias("day_min"),
        F.max("price").alias("day_max"),
    )
    first_days = typed.groupBy("product_id").agg(F.min("day").alias("first_day"))
    last_day = typed.agg(F.max("day").alias("last_day"))
    days = first_days.crossJoin(F.broadcast(last_day)).select(
        "product_id", F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
    w = Window.partitionBy("product_id").orderBy("day")
    d = (
        days.join(day_facts, ["product_id", "day"], "left")
        .withColumn("price", F.last("day_last", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("prev_price", F.lag("price").over(w))
        .withColumn("is_first", F.row_number().over(w) == 1)
    )
    changed = (~F.col("is_first")) & F.col("day_min").isNotNull() & (
        ~F.col("day_min").eqNullSafe(F.col("prev_price"))
        | ~F.col("day_max").eqNullSafe(F.col("prev_price"))
    )
    return d.select("product_id", "day", F.col("price").cast("decimal(18,2)").alias("price"),
                    F.coalesce(changed, F.lit(False)).alias("changed"))


def discount_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten deepest current discounts per shop and brand.

    ``row_number() <= 10`` over a partitioned window is planned with a
    per-partition group limit before the shuffle, so a brand with many
    products ships at most ten candidates from each map task.
    """
    cur = current_snapshots(Tables(spark, data_dir).product_snapshots)
    v = F.col("v")
    cand = cur.select(
        "source_name",
        jsonv.get(v, "$.brand.name", "string").alias("brand_name"),
        "product_id",
        jsonv.get(v, "$.discount_market_percent", "int").alias("discount_market_percent"),
        "price",
    ).where(F.col("discount_market_percent") < 0)
    w = Window.partitionBy("source_name", "brand_name").orderBy(
        "discount_market_percent", "product_id"
    )
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10).select(
        "source_name", "brand_name", "rank", "product_id", "discount_market_percent", "price"
    )


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per day between each product's first and latest known sold counts."""
    typed = accepted_prices(Tables(spark, data_dir).product_snapshots).where(
        F.col("bought").isNotNull()
    )
    order = F.struct("created_at", "id")
    agg = typed.groupBy("product_id").agg(
        F.min_by(F.struct("bought", "created_at"), order).alias("f"),
        F.max_by(F.struct("bought", "created_at"), order).alias("l"),
        F.count("*").alias("n"),
    )
    days = timecols.days_between("l.created_at", "f.created_at")
    return agg.select(
        "product_id",
        F.col("f.bought").alias("first_bought"),
        F.col("l.bought").alias("last_bought"),
        days.alias("days"),
        F.when((F.col("n") > 1) & (days != 0),
               (F.col("l.bought").cast("double") - F.col("f.bought")) / days).alias("per_day"),
    )


def brand_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, brand and UTC day: snapshots, distinct products and price range."""
    typed = typed_snapshots(Tables(spark, data_dir).product_snapshots)
    price = F.when(F.col("reason").isNull(), F.col("price"))
    return (
        typed.select(
            "source_name",
            F.coalesce(jsonv.get(F.col("v"), "$.brand.name", "string"), F.lit("")).alias("brand_name"),
            timecols.utc_day("created_at").alias("day"),
            "product_id",
            price.alias("price"),
        )
        .groupBy("source_name", "brand_name", "day")
        .agg(
            F.count("*").alias("snapshots"),
            F.countDistinct("product_id").alias("products"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def _priced_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog(t.product_snapshots, t.listings).where(F.col("price").isNotNull())


def cross_shop_brand_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current average price of the same brand (by slug) in both shops."""
    cat = _priced_catalog(spark, data_dir).withColumn("slug", text.brand_slug("brand_name"))
    in_a = F.col("source_name") == FIRST_SHOP
    in_b = F.col("source_name") == SECOND_SHOP
    agg = cat.where(F.col("slug").isNotNull()).groupBy("slug").agg(
        F.count_if(in_a).alias("mocha_products"),
        F.count_if(in_b).alias("sencha_products"),
        F.avg(F.when(in_a, F.col("price").cast("double"))).alias("mocha_avg_price"),
        F.avg(F.when(in_b, F.col("price").cast("double"))).alias("sencha_avg_price"),
    )
    return agg.where((F.col("mocha_products") > 0) & (F.col("sencha_products") > 0)).withColumn(
        "ratio", F.col("sencha_avg_price") / F.col("mocha_avg_price")
    )


def variant_stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product the current variants: count, available, total stock, price range."""
    cur = current_snapshots(Tables(spark, data_dir).product_snapshots)
    arr = jsonv.get(F.col("v"), "$.variant.variants", "array<variant>")
    d = cur.select("product_id", arr.alias("vs")).where(F.size("vs") >= 1)
    avail = F.filter("vs", lambda x: F.coalesce(F.try_variant_get(x, "$.available", "boolean"), F.lit(False)))
    qty = F.aggregate(
        "vs", F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(F.try_variant_get(x, "$.qty", "bigint"), F.lit(0).cast("bigint")),
    )
    prices = F.filter(F.transform("vs", lambda x: F.try_variant_get(x, "$.price", "bigint")),
                      lambda p: p.isNotNull())
    return d.select(
        "product_id",
        F.size("vs").alias("variants"),
        F.size(avail).alias("available"),
        qty.alias("total_qty"),
        F.array_min(prices).alias("min_price"),
        F.array_max(prices).alias("max_price"),
        (F.size(avail) == 0).alias("sold_out"),
    )


def stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed products whose newest snapshot is over 14 days older than the newest overall."""
    t = Tables(spark, data_dir)
    snaps = t.product_snapshots.select("product_id", "created_at")
    newest = snaps.agg(F.max("created_at").alias("t_max"))
    last = snaps.groupBy("product_id").agg(F.max("created_at").alias("last_snapshot_at"))
    listed = t.listings.select("product_id", "source_name").distinct()
    return (
        listed.join(last, "product_id")
        .crossJoin(F.broadcast(newest))
        .where(F.col("last_snapshot_at") < F.col("t_max") - F.expr("INTERVAL 14 DAYS"))
        .select(
            "product_id",
            "source_name",
            "last_snapshot_at",
            timecols.days_between("t_max", "last_snapshot_at").alias("age_days"),
        )
    )


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current first-shop prices per product category."""
    t = Tables(spark, data_dir)
    cat = catalog(t.product_snapshots, t.listings).where(F.col("source_name") == FIRST_SHOP)
    return (
        cat.withColumn("category_name", F.coalesce("category_name", F.lit("")))
        .groupBy("category_name")
        .agg(
            F.count("*").alias("products"),
            F.count("price").alias("priced"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def brand_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current prices per shop and brand.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so no group is ever gathered whole.
    """
    cat = _priced_catalog(spark, data_dir)
    q = F.percentile_approx("price", [0.5, 0.9], 10000)
    return cat.groupBy("source_name", "brand_name").agg(
        F.count("*").alias("products"), q.alias("q")
    ).select(
        "source_name",
        "brand_name",
        "products",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
    )


def label_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose stored price label does not match their numeric price."""
    t = Tables(spark, data_dir)
    typed = accepted_prices(t.product_snapshots).where(F.col("price").isNotNull())
    # shop_sources is the fixed table of shop profiles (one row per shop).
    shops = F.broadcast(t.shop_sources.select("source_name", "label_suffix"))
    d = typed.join(shops, "source_name", "left").select(
        "id",
        "product_id",
        "source_name",
        "price",
        jsonv.get(F.col("v"), "$.final_price", "string").alias("final_price"),
        text.price_label("price", "label_suffix").alias("expected"),
    )
    got, want = text.price_digits("final_price"), text.price_digits("expected")
    ratio = F.when(
        F.col("final_price").isNotNull() & (got != 0) & (want != 0),
        got.cast("double") / want.cast("double"),
    )
    return d.where(
        F.col("final_price").isNull() | (F.col("final_price") != F.col("expected"))
    ).withColumn("ratio", ratio)


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what some of the queries above return, over the
# stored tables registered as views under their names. Tests compare them.

NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"

PROMOTE_PRICE_BOUGHT_SQL = f"""
WITH t AS (
  SELECT id, product_id,
    CASE WHEN json_valid(data) THEN json_type(data, '$.price') END AS pt,
    CASE WHEN json_valid(data) THEN json_type(data, '$.bought') END AS bt,
    CASE WHEN json_valid(data) THEN json_extract_string(data, '$.price') END AS ps,
    CASE WHEN json_valid(data) THEN json_extract_string(data, '$.bought') END AS bs
  FROM product_snapshots
), v AS (
  SELECT id, product_id, pt, bt,
    CASE WHEN pt IN {NUMBER_TYPES} THEN TRY_CAST(ps AS DECIMAL(18,2)) END AS price,
    CASE WHEN bt IN {NUMBER_TYPES} THEN TRY_CAST(bs AS DOUBLE) END AS b
  FROM t
)
SELECT id, product_id, price,
  CASE WHEN b = floor(b) AND b BETWEEN -2147483648 AND 2147483647 THEN CAST(b AS INTEGER) END AS bought
FROM v
WHERE NOT (pt IS NOT NULL AND pt <> 'NULL' AND price IS NULL)
  AND NOT (bt IS NOT NULL AND bt <> 'NULL'
           AND (b IS NULL OR b <> floor(b) OR b NOT BETWEEN -2147483648 AND 2147483647))
"""

LATEST_SNAPSHOT_SQL = """
SELECT product_id, id AS snapshot_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) AS rn
  FROM product_snapshots)
WHERE rn = 1
"""

PRICE_HISTORY_SQL = f"""
WITH p AS ({PROMOTE_PRICE_BOUGHT_SQL}),
s AS (SELECT s.id, s.product_id, s.created_at, p.price, p.bought
      FROM product_snapshots s LEFT JOIN p ON p.id = s.id)
SELECT id AS snapshot_id, product_id, price, bought, created_at,
  CAST(price - lag(price) OVER w AS DECIMAL(18,2)) AS price_change,
  bought - lag(bought) OVER w AS bought_change
FROM s WINDOW w AS (PARTITION BY product_id ORDER BY created_at, id)
"""

CURRENT_CATALOG_SQL = f"""
WITH p AS ({PROMOTE_PRICE_BOUGHT_SQL}),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) AS rn
                       FROM product_snapshots) WHERE rn = 1),
fl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY listing_id) AS rn
                      FROM listings) WHERE rn = 1)
SELECT cur.product_id, cur.id AS snapshot_id, cur.created_at, cur.source_name,
  json_extract_string(cur.data, '$.name') AS name,
  json_extract_string(cur.data, '$.brand.name') AS brand_name,
  p.price, p.bought,
  json_extract_string(cur.data, '$.final_price') AS final_price,
  TRY_CAST(json_extract_string(cur.data, '$.discount_market_percent') AS INTEGER) AS discount_market_percent,
  fl.listing_id,
  CASE WHEN json_valid(fl.data) THEN json_extract_string(fl.data, '$.url') END AS product_url
FROM cur LEFT JOIN p ON p.id = cur.id LEFT JOIN fl ON fl.product_id = cur.product_id
"""

SALES_VELOCITY_SQL = f"""
WITH p AS ({PROMOTE_PRICE_BOUGHT_SQL}),
s AS (SELECT s.id, s.product_id, s.created_at, p.bought FROM product_snapshots s JOIN p ON p.id = s.id
      WHERE p.bought IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at, id) AS a,
              row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) AS z,
              count(*) OVER (PARTITION BY product_id) AS n FROM s),
f AS (SELECT product_id, bought AS first_bought, created_at AS first_at FROM r WHERE a = 1),
l AS (SELECT product_id, bought AS last_bought, created_at AS last_at, n FROM r WHERE z = 1)
SELECT f.product_id, first_bought, last_bought,
  CAST(epoch_us(last_at) - epoch_us(first_at) AS DOUBLE) / 86400000000 AS days,
  CASE WHEN n > 1 AND last_at <> first_at
       THEN CAST(last_bought - first_bought AS DOUBLE)
            / (CAST(epoch_us(last_at) - epoch_us(first_at) AS DOUBLE) / 86400000000) END AS per_day
FROM f JOIN l ON l.product_id = f.product_id
"""

STALE_PRODUCTS_SQL = """
WITH t AS (SELECT max(created_at) AS t FROM product_snapshots),
last AS (SELECT product_id, max(created_at) AS last_snapshot_at FROM product_snapshots GROUP BY product_id)
SELECT DISTINCT l.product_id, l.source_name, last.last_snapshot_at,
  CAST(epoch_us(t.t) - epoch_us(last.last_snapshot_at) AS DOUBLE) / 86400000000 AS age_days
FROM listings l JOIN last ON last.product_id = l.product_id CROSS JOIN t
WHERE last.last_snapshot_at < t.t - INTERVAL 14 DAY
"""

BRAND_DAILY_SUMMARY_SQL = f"""
WITH p AS ({PROMOTE_PRICE_BOUGHT_SQL})
SELECT s.source_name,
  coalesce(CASE WHEN json_valid(s.data) THEN json_extract_string(s.data, '$.brand.name') END, '') AS brand_name,
  CAST(timezone('UTC', s.created_at) AS DATE) AS day,
  count(*) AS snapshots, count(DISTINCT s.product_id) AS products,
  avg(CAST(p.price AS DOUBLE)) AS avg_price, min(p.price) AS min_price, max(p.price) AS max_price
FROM product_snapshots s LEFT JOIN p ON p.id = s.id
GROUP BY ALL
"""


def price_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and ISO week: stored snapshots and how many changed the price.

    A change is a snapshot whose price differs from the product's previous
    snapshot (both non-NULL), as price_history defines it.
    """
    hist = price_history(spark, data_dir)
    week = timecols.iso_week_monday(timecols.utc_day("created_at"))
    changed = F.col("price_change").isNotNull() & (F.col("price_change") != 0)
    return hist.groupBy("product_id", week.alias("week")).agg(
        F.count("*").alias("snapshots"), F.count_if(changed).alias("price_changes")
    )


PRICE_CHANGE_FREQUENCY_SQL = f"""
WITH h AS ({PRICE_HISTORY_SQL})
SELECT product_id, CAST(date_trunc('week', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS week,
  count(*) AS snapshots, count(*) FILTER (WHERE price_change IS NOT NULL AND price_change <> 0) AS price_changes
FROM h GROUP BY ALL
"""


def variant_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each variant listed in a stored snapshot, with its price and stock change
    since the same variant's previous appearance.

    Variants are the elements of a snapshot payload's variant.variants list
    that carry a numeric id; a variant is identified by (product_id, id).
    Per variant, appearances are ordered by (created_at, snapshot id); the
    changes are NULL for the first appearance and when either side is NULL.
    Product-level prices hide such moves when only one variant changes.
    """
    snaps = Tables(spark, data_dir).product_snapshots.withColumn("v", jsonv.parse("data"))
    arr = jsonv.get(F.col("v"), "$.variant.variants", "array<variant>")
    x = F.col("x")
    rows = snaps.select("id", "product_id", "created_at", F.explode(arr).alias("x")).select(
        F.col("id").alias("snapshot_id"), "product_id", "created_at",
        jsonv.number(x, "$.id", "bigint").alias("variant_id"),
        jsonv.number(x, "$.price", "bigint").alias("price"),
        jsonv.number(x, "$.qty", "bigint").alias("qty"),
    ).where(F.col("variant_id").isNotNull())
    keyed = rows.withColumn("variant_key", F.struct("product_id", "variant_id"))
    d = with_previous(keyed, "variant_key", "created_at", "snapshot_id", ["price", "qty"])
    return d.select(
        "snapshot_id", "product_id", "variant_id", "created_at", "price", "qty",
        F.try_subtract(F.col("price"), F.col("previous.price")).alias("price_change"),
        F.try_subtract(F.col("qty"), F.col("previous.qty")).alias("qty_change"),
    )


VARIANT_PRICE_HISTORY_SQL = """
WITH s AS (
  SELECT id, product_id, created_at, unnest(CAST(json_extract(data, '$.variant.variants[*]') AS JSON[])) AS x
  FROM product_snapshots
  WHERE json_valid(data) AND json_type(data, '$.variant.variants') = 'ARRAY'),
v AS (
  SELECT id AS snapshot_id, product_id, created_at,
    CAST(json_extract_string(x, '$.id') AS BIGINT) AS variant_id,
    CASE WHEN json_type(x, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(TRY_CAST(json_extract_string(x, '$.price') AS DOUBLE) AS BIGINT) END AS price,
    CASE WHEN json_type(x, '$.qty') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(TRY_CAST(json_extract_string(x, '$.qty') AS DOUBLE) AS BIGINT) END AS qty
  FROM s WHERE json_type(x, '$.id') IN ('UBIGINT', 'BIGINT'))
SELECT snapshot_id, product_id, variant_id, created_at, price, qty,
  price - lag(price) OVER w AS price_change, qty - lag(qty) OVER w AS qty_change
FROM v WINDOW w AS (PARTITION BY product_id, variant_id ORDER BY created_at, snapshot_id)
"""
