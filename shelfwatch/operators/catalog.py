"""Brands, targets and listings: the target list, brand slugs, the brand
directory and report, loose brand matching, and listing-level reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions import jsonv, text, timecols
from shelfwatch.operators import extract as X
from shelfwatch.sources.tables import FIRST_SHOP, SECOND_SHOP, Tables


def brand_targets(lines: DataFrame) -> DataFrame:
    """Raw target-file lines to (list_name, brand, position).

    Lines are stripped of Unicode white space; blanks and '#' comments drop;
    repeats go case-sensitively, first kept. The target file is a small fixed
    table, so the per-list window is bounded by its length.
    """
    b = text.strip_ws("line")
    kept = lines.select("list_name", "line_no", b.alias("brand")).where(
        (F.col("brand") != "") & ~F.col("brand").startswith("#")
    )
    first = kept.groupBy("list_name", "brand").agg(F.min("line_no").alias("first_line"))
    w = Window.partitionBy("list_name").orderBy("first_line")
    return first.select(
        "list_name", "brand", F.row_number().over(w).cast("int").alias("position")
    )


def read_brand_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered list of distinct target brands per list."""
    return brand_targets(Tables(spark, data_dir).brand_target_lines)


def listing_brand(data_col: str = "data") -> F.Column:
    """A listing's brand.name from its payload; '' when absent, null or invalid."""
    return F.coalesce(jsonv.get(jsonv.parse(data_col), "$.brand.name", "string"), F.lit(""))


def brand_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection-URL slug of every target brand and every stored listing brand."""
    t = Tables(spark, data_dir)
    names = brand_targets(t.brand_target_lines).select("brand").unionByName(
        t.listings.select(listing_brand().alias("brand"))
    ).distinct()
    return names.select("brand", text.brand_slug("brand").alias("slug"))


def brand_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brands per shop and over both shops (source_name NULL)."""
    brands = X.shop_brands(Tables(spark, data_dir).landed_pages)
    return brands.rollup("source_name").agg(F.count_distinct("brand").alias("brand_count"))


def catalog_lines(brands: DataFrame) -> DataFrame:
    """Per shop, brands numbered in code-point order with their report line.

    Brands are numbered among those with the same first two letters; the
    number of brands before those letters is added. So a shop's brands are
    sorted in many tasks, and only its counts by letters in one.
    """
    d = brands.select("source_name", "brand", F.substring("brand", 1, 2).alias("letters"))
    shop = Window.partitionBy("source_name")
    before = F.sum("n").over(shop.orderBy("letters")) - F.col("n")
    counts = d.groupBy("source_name", "letters").agg(F.count("*").alias("n")).select(
        "source_name", "letters", before.alias("before"), F.sum("n").over(shop).alias("brand_count"))
    place = F.row_number().over(Window.partitionBy("source_name", "letters").orderBy("brand"))
    return d.withColumn("place", place).join(counts, ["source_name", "letters"]).withColumn(
        "rank", (F.col("before") + F.col("place")).cast("int")
    ).select(
        "source_name", "rank", "brand",
        F.format_string("%3d. %s", F.col("rank"), F.col("brand")).alias("line"), "brand_count"
    )


def brand_presence(brands: DataFrame) -> DataFrame:
    return brands.groupBy("brand").agg(
        F.max(F.col("source_name") == FIRST_SHOP).alias("in_mocha"),
        F.max(F.col("source_name") == SECOND_SHOP).alias("in_sencha"),
    )


#: Letters of the pieces by which names are looked up in each other.
GRAM = 3


def containing_pairs(parts: DataFrame, wholes: DataFrame) -> DataFrame:
    """(part, whole): each name of ``parts`` with every name of ``wholes`` that
    contains it. Both have one column of distinct names.

    An index lists the pieces of up to three letters of every whole. A part is
    looked up by the one of its own pieces that fewest wholes have, so the work
    grows with the pairs found, not with all pairs."""
    parts, wholes = parts.toDF("part"), wholes.toDF("whole")

    def pieces(name: str, size: int) -> F.Column:
        count = F.length(name) - (size - 1)
        return F.when(count > 0, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda at: F.substring(name, at, F.lit(size)))).otherwise(
            F.array().cast("array<string>"))

    of_whole = F.array_distinct(F.concat(F.array(F.lit("")), *[pieces("whole", size) for size in range(1, GRAM + 1)]))
    index = wholes.select("whole", F.explode(of_whole).alias("piece"))
    of_part = F.when(F.length("part") < GRAM, F.array("part")).otherwise(F.array_distinct(pieces("part", GRAM)))
    held = index.groupBy("piece").agg(F.count("*").alias("held"))
    rarest = parts.select("part", F.explode(of_part).alias("piece")).join(held, "piece").groupBy("part").agg(
        F.min(F.struct("held", "piece"))["piece"].alias("piece"))
    return rarest.join(index, "piece").where(F.col("whole").contains(F.col("part"))).select("part", "whole")


def matched_listings(listings: DataFrame, targets: DataFrame) -> DataFrame:
    """(target, listing) pairs whose lower-cased brand names contain each other.

    The distinct names of listings and targets are looked up in each other, then
    joined back to listings on the name.
    """
    l = listings.select(
        "listing_id", "source_name", "product_id",
        F.lower(listing_brand()).alias("brand_lc"),
        jsonv.get(jsonv.parse("data"), "$.url", "string").alias("url"),
    )
    names = l.select("brand_lc").distinct()
    tg = targets.select("list_name", F.col("brand").alias("target"), F.lower("brand").alias("target_lc"))
    wanted = tg.select("target_lc").distinct()
    either = containing_pairs(names, wanted).toDF("brand_lc", "target_lc").union(
        containing_pairs(wanted, names).select("whole", "part")).distinct()
    pairs = either.join(tg, "target_lc").select("brand_lc", "list_name", "target")
    return l.join(pairs, "brand_lc").select(
        "list_name", "target", "listing_id", "source_name", "product_id", "url"
    )


def match_listings_to_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target brand's stored listings by loose, case-insensitive containment."""
    t = Tables(spark, data_dir)
    return matched_listings(t.listings, brand_targets(t.brand_target_lines))


def target_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and shop: listings and products the loose match finds, zeros kept."""
    t = Tables(spark, data_dir)
    targets = brand_targets(t.brand_target_lines)
    counts = matched_listings(t.listings, targets).groupBy("list_name", "target", "source_name").agg(
        F.count_distinct("listing_id").alias("matched"),
        F.count_distinct("product_id").alias("products"),
    )
    shops = F.broadcast(t.shop_sources.select("source_name"))
    grid = targets.select("list_name", F.col("brand").alias("target")).crossJoin(shops)
    return grid.join(counts, ["list_name", "target", "source_name"], "left").select(
        "list_name", "target", "source_name",
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
    )


def sync_product_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's product URL column from its payload, and whether a
    one-off backfill may touch the row (the payload has a url key)."""
    return product_url_columns(Tables(spark, data_dir).listings).select(
        "listing_id", "product_url", "has_url_key"
    )


def product_url_columns(listings: DataFrame) -> DataFrame:
    v = jsonv.parse("data")
    d = listings.withColumn("v", v)
    url = jsonv.text(F.col("v"), "$.url")
    has_key = jsonv.is_object(F.col("v")) & jsonv.kind(F.col("v"), "$.url").isNotNull()
    return d.withColumn("product_url", F.when(url != "", url)).withColumn(
        "has_url_key", F.coalesce(has_key, F.lit(False))
    ).drop("v")


def backfilled_listings(listings: DataFrame) -> DataFrame:
    """The listings with the product URL of their payload. Where the payload has
    no url key, a listing keeps the URL that it has."""
    had = F.col("had") if "product_url" in listings.columns else F.lit(None).cast("string")
    found = product_url_columns(listings.withColumnRenamed("product_url", "had"))
    return found.withColumn("product_url", F.when(F.col("has_url_key"), F.col("product_url")).otherwise(had)).drop("had", "has_url_key")


def product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric id from product_id and handle from the product URL of listings."""
    l = Tables(spark, data_dir).listings
    d = l.select("product_id", jsonv.get(jsonv.parse("data"), "$.url", "string").alias("url")).distinct()
    return d.select(
        "product_id", "url",
        text.numeric_id("product_id").alias("numeric_id"),
        text.product_handle("url").alias("handle"),
    )


def catalog_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """First sightings per shop, brand and ISO week, with a running total.

    The running total is a window over (shop, brand) ordered by week: its
    size is the number of weeks, whatever the number of listings.
    """
    l = Tables(spark, data_dir).listings
    weekly = (
        l.select(
            "source_name",
            listing_brand().alias("brand_name"),
            timecols.iso_week_monday(timecols.utc_day("created_at")).alias("week"),
        )
        .groupBy("source_name", "brand_name", "week")
        .agg(F.count("*").alias("new_listings"))
    )
    w = Window.partitionBy("source_name", "brand_name").orderBy("week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return weekly.withColumn("cumulative", F.sum("new_listings").over(w))


def sold_out_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accepted second-shop cards marked sold out, per brand on the card."""
    cards = X.cards_b(X.listing_pages(Tables(spark, data_dir).landed_pages, SECOND_SHOP)).where(
        F.col("reason").isNull()
    )
    return cards.groupBy("brand_name").agg(
        F.count("*").alias("cards"),
        F.count_if("sold_out").alias("sold_out"),
    ).withColumn("share", F.col("sold_out") / F.col("cards"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what queries above return. White space at the
# ends is any Unicode white space, as in the Spark version.

_EDGE_WS = r"^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$"

READ_BRAND_TARGETS_SQL = f"""
WITH s AS (SELECT list_name, line_no, regexp_replace(line, '{_EDGE_WS}', '', 'g') AS brand
           FROM brand_target_lines),
k AS (SELECT list_name, brand, min(line_no) AS first_line FROM s
      WHERE brand <> '' AND NOT starts_with(brand, '#') GROUP BY list_name, brand)
SELECT list_name, brand, CAST(row_number() OVER (PARTITION BY list_name ORDER BY first_line) AS INTEGER)
  AS position
FROM k
"""

CATALOG_GROWTH_WEEKLY_SQL = """
WITH w AS (
  SELECT source_name,
    coalesce(CASE WHEN json_valid(data) THEN json_extract_string(data, '$.brand.name') END, '') AS brand_name,
    CAST(date_trunc('week', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS week
  FROM listings),
c AS (SELECT source_name, brand_name, week, count(*) AS new_listings FROM w GROUP BY ALL)
SELECT *, CAST(sum(new_listings) OVER (PARTITION BY source_name, brand_name ORDER BY week) AS BIGINT)
  AS cumulative
FROM c
"""

PRODUCT_KEYS_SQL = """
WITH d AS (SELECT DISTINCT product_id,
             CASE WHEN json_valid(data) THEN json_extract_string(data, '$.url') END AS url FROM listings)
SELECT product_id, url,
  CASE WHEN regexp_full_match(split_part(product_id, '-', -1), '[0-9]+')
       THEN TRY_CAST(split_part(product_id, '-', -1) AS BIGINT) END AS numeric_id,
  CASE WHEN starts_with(url, '/products/') THEN substr(url, 11) ELSE url END AS handle
FROM d
"""
