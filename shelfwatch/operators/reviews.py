"""Review pages and home payloads: resume points, rating histograms, volume
trends, and changes of home content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import jsonv, text, timecols
from shelfwatch.operators.audit import home_content_key
from shelfwatch.operators.history import latest_snapshots
from shelfwatch.operators.ordering import DAY_MICROS, exact_median, with_previous
from shelfwatch.sources.store import materialize
from shelfwatch.sources.tables import SECOND_SHOP, Tables


def latest_pages(snapshots: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Per second-shop product of the snapshots, the highest stored review page (0 if none)."""
    products = snapshots.where(F.col("source_name") == SECOND_SHOP).select("product_id").distinct()
    top = review_pages.groupBy("product_id").agg(F.max("pages").alias("top"))
    return products.join(top, "product_id", "left").select(
        "product_id", F.coalesce("top", F.lit(0)).cast("int").alias("latest_page")
    )


def latest_review_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each second-shop product's highest stored review page, 0 when none."""
    t = Tables(spark, data_dir)
    return latest_pages(t.product_snapshots, t.review_pages)


def review_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews per product and star rating over all stored review pages.

    Reviews are deduplicated on (product_id, review id) with a grouped
    aggregation, so a product with very many pages is combined map-side.
    """
    rp = Tables(spark, data_dir).review_pages.withColumn("v", jsonv.parse("data"))
    ratings = jsonv.get(F.col("v"), "$.list_ratings", "array<variant>")
    reviews = rp.where(jsonv.is_object(F.col("v"))).select(
        "product_id", "created_at", "id", F.explode(ratings).alias("r")
    )
    r = F.col("r")
    rating = jsonv.number(r, "$.rating", "decimal(38,6)")
    d = reviews.select(
        "product_id", "created_at", "id",
        jsonv.number(r, "$.id", "decimal(38,0)").alias("review_id"),
        rating.alias("rating"),
    ).where(
        F.col("review_id").isNotNull()
        & F.col("rating").isNotNull()
        & (F.col("rating") == F.floor("rating"))
        & F.col("rating").between(1, 5)
    )
    distinct = d.groupBy("product_id", "review_id").agg(
        F.max_by(F.col("rating").cast("int"), F.struct("created_at", "id")).alias("rating")
    )
    counts = distinct.groupBy("product_id", "rating").agg(F.count("*").alias("reviews"))
    totals = distinct.groupBy("product_id").agg(F.count("*").alias("total"))
    return counts.join(totals, "product_id").select(
        "product_id", "rating", "reviews", (F.col("reviews") / F.col("total")).alias("share")
    )


def review_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how the review total reported by the API grew across stored pages."""
    rp = Tables(spark, data_dir).review_pages.withColumn("v", jsonv.parse("data"))
    d = rp.select(
        "product_id", "created_at", "id",
        jsonv.number(F.col("v"), "$.total", "bigint").alias("total"),
    ).where(F.col("total").isNotNull())
    order = F.struct("created_at", "id")
    g = d.groupBy("product_id").agg(
        F.min_by(F.struct("total", "created_at"), order).alias("f"),
        F.max_by(F.struct("total", "created_at"), order).alias("l"),
    )
    return g.select(
        "product_id",
        F.col("f.total").alias("first_total"),
        F.col("l.total").alias("latest_total"),
        F.col("f.created_at").alias("first_at"),
        F.col("l.created_at").alias("latest_at"),
        (F.col("l.total") - F.col("f.total")).alias("growth"),
    )


def home_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored home payload whose content differs from the shop's previous one.

    There are only a few shops, so ordering per shop would put each shop's
    whole history in one task; ``with_previous`` orders within buckets of ten
    minutes and carries the last payload across them instead.
    """
    home = home_content_key(Tables(spark, data_dir).home_payloads).select(
        "home_id", "source_name", "created_at", "content"
    )
    d = with_previous(home, "source_name", "created_at", "home_id", ["home_id", "content"], bucket_micros=600_000_000)
    changed = F.col("previous").isNull() | ~F.col("content").eqNullSafe(F.col("previous.content"))
    return d.where(changed).select(
        "home_id", "source_name", "created_at", F.col("previous.home_id").alias("previous_home_id")
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating what queries above return.

LATEST_REVIEW_PAGE_SQL = """
SELECT p.product_id, CAST(coalesce(max(r.pages), 0) AS INTEGER) AS latest_page
FROM (SELECT DISTINCT product_id FROM product_snapshots WHERE source_name = 'sencha_skin') p
LEFT JOIN review_pages r ON r.product_id = p.product_id
GROUP BY p.product_id
"""

REVIEW_VOLUME_TREND_SQL = """
WITH d AS (SELECT product_id, created_at, id, CAST(json_extract_string(data, '$.total') AS BIGINT) AS total
           FROM review_pages
           WHERE json_valid(data) AND json_type(data, '$.total') IN ('UBIGINT', 'BIGINT')),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at, id) AS a,
              row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) AS z FROM d)
SELECT f.product_id, f.total AS first_total, l.total AS latest_total, f.created_at AS first_at,
  l.created_at AS latest_at, l.total - f.total AS growth
FROM (SELECT * FROM r WHERE a = 1) f JOIN (SELECT * FROM r WHERE z = 1) l ON l.product_id = f.product_id
"""


def review_author_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers with more than one distinct review of the same product.

    Reviews are identified by (product_id, review id) as in the rating
    histogram, so a review stored on several pages counts once.
    """
    rp = Tables(spark, data_dir).review_pages.withColumn("v", jsonv.parse("data"))
    ratings = jsonv.get(F.col("v"), "$.list_ratings", "array<variant>")
    r = F.col("r")
    d = rp.where(jsonv.is_object(F.col("v"))).select("product_id", F.explode(ratings).alias("r")).select(
        "product_id",
        jsonv.number(r, "$.id", "decimal(38,0)").alias("review_id"),
        jsonv.text(r, "$.customer_name").alias("customer_name"),
    ).where(F.col("review_id").isNotNull() & F.col("customer_name").isNotNull())
    return (
        d.groupBy("product_id", "customer_name")
        .agg(F.count_distinct("review_id").alias("reviews"))
        .where(F.col("reviews") > 1)
    )


REVIEW_AUTHOR_REPEATS_SQL = """
WITH r AS (
  SELECT product_id, unnest(CAST(json_extract(data, '$.list_ratings[*]') AS JSON[])) AS x
  FROM review_pages WHERE json_valid(data) AND json_type(data) = 'OBJECT'
    AND json_type(data, '$.list_ratings') = 'ARRAY'),
v AS (SELECT product_id, json_extract_string(x, '$.id') AS review_id,
        json_extract_string(x, '$.customer_name') AS customer_name
      FROM r WHERE json_type(x, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(x, '$.customer_name') = 'VARCHAR')
SELECT product_id, customer_name, count(DISTINCT review_id) AS reviews
FROM v GROUP BY ALL HAVING count(DISTINCT review_id) > 1
"""


def review_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and ISO week of the review's own date: distinct reviews and
    their mean star rating, to track sentiment over time.

    Reviews are identified by (product_id, review id); a review stored on
    several pages counts once, read from its latest stored copy. Reviews
    without a numeric id, an integer rating from 1 to 5 or a
    'YYYY-MM-DD...' date are left out.
    """
    rp = Tables(spark, data_dir).review_pages.withColumn("v", jsonv.parse("data"))
    ratings = jsonv.get(F.col("v"), "$.list_ratings", "array<variant>")
    r = F.col("r")
    made = jsonv.text(r, "$.created_at")
    day = F.try_to_timestamp(F.substring(made, 1, 10), F.lit("yyyy-MM-dd")).cast("date")
    d = rp.where(jsonv.is_object(F.col("v"))).select(
        "product_id", "created_at", "id", F.explode(ratings).alias("r")
    ).select(
        "product_id", "created_at", "id",
        jsonv.number(r, "$.id", "decimal(38,0)").alias("review_id"),
        jsonv.number(r, "$.rating", "decimal(38,6)").alias("rating"),
        F.when(made.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), day).alias("day"),
    ).where(
        F.col("review_id").isNotNull() & F.col("day").isNotNull()
        & (F.col("rating") == F.floor("rating")) & F.col("rating").between(1, 5)
    )
    latest = d.groupBy("product_id", "review_id").agg(
        F.max_by(F.struct("rating", "day"), F.struct("created_at", "id")).alias("x")
    )
    return latest.select(
        "product_id", timecols.iso_week_monday(F.col("x.day")).alias("week"),
        F.col("x.rating").cast("double").alias("rating"),
    ).groupBy("product_id", "week").agg(
        F.count("*").alias("reviews"), F.avg("rating").alias("mean_rating")
    )


REVIEW_RATING_TREND_SQL = """
WITH r AS (
  SELECT product_id, created_at AS row_at, id AS row_id,
    unnest(CAST(json_extract(data, '$.list_ratings[*]') AS JSON[])) AS x
  FROM review_pages WHERE json_valid(data) AND json_type(data) = 'OBJECT'
    AND json_type(data, '$.list_ratings') = 'ARRAY'),
v AS (
  SELECT product_id, row_at, row_id, json_extract_string(x, '$.id') AS review_id,
    CAST(json_extract_string(x, '$.rating') AS DOUBLE) AS rating,
    TRY_CAST(substr(json_extract_string(x, '$.created_at'), 1, 10) AS DATE) AS day
  FROM r
  WHERE json_type(x, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(x, '$.rating') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(x, '$.created_at') = 'VARCHAR'
    AND regexp_matches(json_extract_string(x, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')),
k AS (SELECT * FROM v WHERE day IS NOT NULL AND rating = floor(rating) AND rating BETWEEN 1 AND 5),
l AS (SELECT *, row_number() OVER (PARTITION BY product_id, review_id ORDER BY row_at DESC, row_id DESC) AS rn FROM k)
SELECT product_id, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS reviews, avg(rating) AS mean_rating
FROM l WHERE rn = 1 GROUP BY ALL
"""


def stored_reviews(review_pages: DataFrame) -> DataFrame:
    """One row for each review on each stored page: its place, numeric id, rating,
    content and date text. Elements without a numeric id are left out."""
    v = jsonv.parse("data")
    ratings = jsonv.get(F.col("v"), "$.list_ratings", "array<variant>")
    r = F.col("r")
    return review_pages.select("product_id", "created_at", "id", v.alias("v")).where(jsonv.is_object(F.col("v"))).select(
        "product_id", "created_at", "id", F.posexplode(ratings).alias("position", "r")).select(
        "product_id", "created_at", "id", "position", jsonv.number(r, "$.id", "decimal(38,0)").alias("review_id"),
        jsonv.number(r, "$.rating", "decimal(38,6)").alias("rating"),
        jsonv.text(r, "$.content").alias("content"), jsonv.text(r, "$.created_at").alias("made")).where("review_id is not null")


def first_captured(reviews: DataFrame, *fields: str) -> DataFrame:
    """Each review once, as the first stored page that holds it shows it."""
    first = F.min_by(F.struct("created_at", *fields), F.struct("created_at", "id", "position"))
    return reviews.groupBy("product_id", "review_id").agg(first.alias("x")).select("product_id", "review_id", "x.*")


def review_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a review's own date to the first stored page that holds it, for
    each product: how late reviews are picked up."""
    is_time = F.col("made").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z")
    made = F.when(is_time, F.try_to_timestamp("made", F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    reviews = materialize(first_captured(stored_reviews(Tables(spark, data_dir).review_pages), "made").select(
        "product_id", (F.unix_micros("created_at") - F.unix_micros(made)).alias("lag")))
    lags = reviews.groupBy("product_id").agg(
        F.count("*").alias("reviews"), F.count_if(F.col("lag").isNull()).alias("undated"),
        (F.avg("lag") / DAY_MICROS).alias("avg_lag"), (F.max("lag") / DAY_MICROS).alias("max_lag"))
    middle = exact_median(reviews, "product_id", "lag", width=3_600_000_000)
    return lags.join(middle, "product_id", "left").select(
        "product_id", "reviews", "undated", "avg_lag", (F.col("median") / DAY_MICROS).alias("median_lag"), "max_lag")


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each brand's bad reviews (1 or 2 stars) with the shares of its bad
    and good (4 or 5 stars) reviews that contain them.

    Words are counted by product before products meet their brand, so neither a
    popular product nor a large brand gathers its reviews in one place."""
    t = Tables(spark, data_dir)
    valid = stored_reviews(t.review_pages).where("rating = floor(rating) and rating between 1 and 5")
    once = first_captured(valid, "rating", "content").where("rating != 3").select(
        "product_id", (F.col("rating") < 3).alias("bad"), text.composed("content").alias("content"))
    counted = materialize(once.select("product_id", "bad", F.explode(F.concat(
        F.array(F.lit("")), F.coalesce(text.distinct_words("content"), F.array().cast("array<string>")))).alias("word"))
        .groupBy("product_id", "word").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")))
    latest = latest_snapshots(t.product_snapshots, "data").select(
        "product_id", F.coalesce(jsonv.get(jsonv.parse("data"), "$.brand.name", "string"), F.lit("")).alias("brand_name"))
    words = counted.join(latest, "product_id").groupBy("brand_name", "word").agg(F.sum("bad").alias("bad_reviews"), F.sum("good").alias("good_reviews"))
    # The empty word stands for the review itself.
    totals = words.where("word = ''").select("brand_name", F.col("bad_reviews").alias("bad"), F.col("good_reviews").alias("good"))
    bad_share = F.col("bad_reviews") / F.col("bad")
    good_share = F.when(F.col("good") > 0, F.col("good_reviews") / F.col("good")).otherwise(0.0)
    return words.where("word != '' and bad_reviews > 0").join(totals, "brand_name").select(
        "brand_name", "word", "bad_reviews", "good_reviews", bad_share.alias("bad_share"), good_share.alias("good_share"),
        (bad_share - good_share).alias("excess"))


_REVIEWS_SQL = """
r AS (SELECT product_id, created_at, id, unnest(CAST(json_extract(data, '$.list_ratings[*]') AS JSON[])) AS x,
        generate_subscripts(CAST(json_extract(data, '$.list_ratings[*]') AS JSON[]), 1) AS position
      FROM review_pages WHERE json_valid(data) AND json_type(data) = 'OBJECT' AND json_type(data, '$.list_ratings') = 'ARRAY'),
v AS (SELECT *, json_extract_string(x, '$.id') AS review_id, TRY_CAST(json_extract_string(x, '$.rating') AS DOUBLE) AS rating
      FROM r WHERE json_type(x, '$.id') IN ('UBIGINT', 'BIGINT'))
"""

REVIEW_CAPTURE_LAG_SQL = f"""
WITH {_REVIEWS_SQL},
f AS (SELECT product_id, review_id, min(created_at) AS seen,
        arg_min(coalesce(json_extract_string(x, '$.created_at'), ''), (created_at, id, position)) AS made
      FROM v GROUP BY ALL),
l AS (SELECT product_id, (epoch_us(seen) - epoch_us(try_strptime(made, '%Y-%m-%dT%H:%M:%SZ'))) / 86400e6 AS lag FROM f)
SELECT product_id, count(*) AS reviews, count(*) - count(lag) AS undated, avg(lag) AS avg_lag, median(lag) AS median_lag, max(lag) AS max_lag
FROM l GROUP BY ALL
"""

COMPLAINT_WORDS_SQL = f"""
WITH {_REVIEWS_SQL},
f AS (SELECT product_id, review_id, arg_min(rating, (created_at, id, position)) AS rating,
        arg_min(coalesce(json_extract_string(x, '$.content'), ''), (created_at, id, position)) AS content
      FROM v WHERE json_type(x, '$.rating') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND rating IN (1, 2, 3, 4, 5) GROUP BY ALL),
b AS (SELECT product_id, coalesce(json_extract_string(arg_max(data, (created_at, id)), '$.brand.name'), '') AS brand_name
      FROM product_snapshots GROUP BY ALL),
k AS (SELECT brand_name, rating < 3 AS bad,
        list_distinct(regexp_extract_all(lower(nfc_normalize(content)), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS words
      FROM f JOIN b ON b.product_id = f.product_id WHERE rating <> 3),
n AS (SELECT brand_name, count(*) FILTER (bad) AS bad, count(*) FILTER (NOT bad) AS good FROM k GROUP BY ALL),
w AS (SELECT brand_name, bad, unnest(words) AS word FROM k),
c AS (SELECT brand_name, word, count(*) FILTER (bad) AS bad_reviews, count(*) FILTER (NOT bad) AS good_reviews FROM w GROUP BY ALL)
SELECT c.brand_name, word, bad_reviews, good_reviews, bad_reviews / bad AS bad_share,
  coalesce(good_reviews / nullif(good, 0), 0) AS good_share, bad_reviews / bad - coalesce(good_reviews / nullif(good, 0), 0) AS excess
FROM c JOIN n ON n.brand_name = c.brand_name WHERE bad_reviews > 0
"""
