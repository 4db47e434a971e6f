"""The same thing under different names: brands by all their spellings, and
products that both shops sell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import jsonv, text
from shelfwatch.operators import extract as X
from shelfwatch.operators.catalog import listing_brand
from shelfwatch.operators.history import typed_values
from shelfwatch.sources.store import materialize
from shelfwatch.sources.tables import FIRST_SHOP, SECOND_SHOP, Tables

#: Least share of words that the names of one product have in common in both shops.
MIN_SIMILARITY = 0.5


def brand_key(spelling: F.Column) -> F.Column:
    """A brand's name whatever its Unicode form, case and white space."""
    return F.regexp_replace(text.strip_ws(F.lower(text.composed(spelling))), r"(?U)[\s\x1c-\x1f]+", " ")


def merge_spellings(seen: DataFrame, listed: DataFrame) -> DataFrame:
    """One row for each brand key, from (source_name, spelling) wherever brands are
    named and (source_name, product_id, spelling) of listed products."""
    spellings = seen.groupBy("spelling").agg(
        F.max(F.col("source_name") == FIRST_SHOP).alias("in_mocha"), F.max(F.col("source_name") == SECOND_SHOP).alias("in_sencha"))
    keys = materialize(spellings.select("*", brand_key(F.col("spelling")).alias("brand_key")).where("brand_key != ''"))
    pairs = listed.distinct()
    used = pairs.groupBy("spelling").agg(F.count("*").alias("n"))
    products = pairs.join(keys.select("spelling", "brand_key"), "spelling").groupBy("brand_key").agg(
        F.count_distinct("source_name", "product_id").alias("products"))
    brands = keys.join(used, "spelling", "left").groupBy("brand_key").agg(
        F.min_by("spelling", F.struct(-F.coalesce("n", F.lit(0)), F.col("spelling"))).alias("brand_name"),
        F.sort_array(F.collect_list("spelling")).alias("spellings"), F.max("in_mocha").alias("in_mocha"), F.max("in_sencha").alias("in_sencha"))
    return brands.join(products, "brand_key", "left").select(
        "brand_key", "brand_name", "spellings", F.coalesce("products", F.lit(0)).alias("products"), "in_mocha", "in_sencha")


def brand_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master list of brands named on brand pages, cards, listings or snapshots,
    written as a table in a fresh folder ``brand_master/<id>`` of the work folder."""
    t = Tables(spark, data_dir)
    cards = X.cards_b(X.listing_pages(t.landed_pages, SECOND_SHOP)).where("reason is null")
    listed = t.listings.select("source_name", "product_id", listing_brand().alias("spelling"))
    seen = (
        X.shop_brands(t.landed_pages).select("source_name", F.col("brand").alias("spelling"))
        .unionByName(cards.select("source_name", F.col("brand_name").alias("spelling")))
        .unionByName(listed.select("source_name", "spelling"))
        .unionByName(t.product_snapshots.select("source_name", listing_brand().alias("spelling"))))
    return materialize(merge_spellings(seen.where("spelling != ''"), listed.where("spelling != ''")), "brand_master")


def similar_names(ours: DataFrame, theirs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """(brand, sizes, words, match, similarity): for each of our names the most similar
    one of theirs with the same brand and sizes, by shared words as a share of all.

    Two names this similar share one of their rarest words, so only these are
    joined: of each name as many as it may miss, and one more. ``theirs`` has a
    column ``match`` that breaks ties, the smallest first."""
    group = ["brand", "sizes"]
    names = ours.select(*group, "words").unionByName(theirs.select(*group, "words")).distinct()
    words = names.select(*group, "words", F.explode("words").alias("word"))
    common = words.groupBy(*group, "word").agg(F.count("*").alias("n"))
    rarest = words.join(common, [*group, "word"]).groupBy(*group, "words").agg(
        F.sort_array(F.collect_list(F.struct("n", "word"))).alias("rarest"))
    leading = F.slice("rarest", F.lit(1), F.size("words") - F.ceil(F.size("words") * least).cast("int") + 1)
    leading = materialize(rarest.select(*group, "words", F.explode(leading["word"]).alias("word")))
    a = ours.select(*group, "words").distinct().join(leading, [*group, "words"])
    b = theirs.join(leading, [*group, "words"]).withColumnRenamed("words", "other")
    shared = F.size(F.array_intersect("words", "other"))
    similarity = shared / (F.size("words") + F.size("other") - shared)
    pairs = a.join(b, [*group, "word"]).withColumn("similarity", similarity).where(F.col("similarity") >= least)
    best = F.min_by(F.struct("match", "similarity"), F.struct(-F.col("similarity"), F.col("match")))
    return pairs.groupBy(*group, "words").agg(best.alias("best")).select(*group, "words", "best.*")


def match_products_across_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each first-shop product the most similar second-shop product of the same
    brand and size, with both current prices."""
    latest = Tables(spark, data_dir).product_snapshots.groupBy("source_name", "product_id").agg(
        F.max_by("data", F.struct("created_at", "id")).alias("data")).withColumn("v", jsonv.parse("data"))
    price, _, reason = typed_values(F.col("v"))
    words = F.array_sort(text.distinct_words(text.composed(jsonv.get(F.col("v"), "$.name", "string"))))
    products = materialize(latest.select(
        "source_name", "product_id", text.brand_slug(jsonv.get(F.col("v"), "$.brand.name", "string")).alias("brand"),
        words.alias("words"), F.when(reason.isNull(), price).alias("price"),
    ).where("brand != '' and size(words) > 0").withColumn("sizes", F.filter("words", lambda word: word.rlike(r"\p{Nd}"))))
    ours, theirs = (products.where(F.col("source_name") == shop) for shop in (FIRST_SHOP, SECOND_SHOP))
    found = similar_names(ours, theirs.groupBy("brand", "sizes", "words").agg(F.min("product_id").alias("match")))
    return ours.join(found, ["brand", "sizes", "words"]).join(
        theirs.select(F.col("product_id").alias("match"), F.col("price").alias("sencha_price")), "match").select(
        F.col("product_id").alias("mocha_product_id"), F.col("match").alias("sencha_product_id"), "similarity",
        F.col("price").alias("mocha_price"), "sencha_price", (F.col("sencha_price") - F.col("price")).try_cast("decimal(18,2)").alias("price_gap"))


# ------------------------------------------------------------ reference SQL
# DuckDB statement stating what match_products_across_shops returns, by comparing all pairs.

MATCH_PRODUCTS_ACROSS_SHOPS_SQL = r"""
WITH l AS (SELECT source_name, product_id, arg_max(data, (created_at, id)) AS data FROM product_snapshots GROUP BY ALL),
n AS (SELECT source_name, product_id,
        replace(replace(trim(lower(json_extract_string(data, '$.brand.name'))), ' ', '-'), chr(39), '') AS brand,
        list_sort(list_distinct(regexp_extract_all(lower(nfc_normalize(json_extract_string(data, '$.name'))), '[\p{L}\p{M}\p{Nd}]+'))) AS words,
        CASE WHEN json_type(data, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
          THEN CAST(json_extract_string(data, '$.price') AS DECIMAL(18,2)) END AS price FROM l),
p AS (SELECT a.product_id AS mocha_product_id, b.product_id AS sencha_product_id,
        len(list_intersect(a.words, b.words)) / len(list_distinct(list_concat(a.words, b.words))) AS similarity,
        a.price AS mocha_price, b.price AS sencha_price
      FROM n a JOIN n b ON a.source_name = 'mocha_beauty' AND b.source_name = 'sencha_skin' AND a.brand = b.brand AND a.brand <> ''
        AND list_filter(a.words, lambda w: regexp_matches(w, '\p{Nd}')) = list_filter(b.words, lambda w: regexp_matches(w, '\p{Nd}')))
SELECT *, sencha_price - mocha_price AS price_gap FROM p WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY mocha_product_id ORDER BY similarity DESC, sencha_product_id) = 1
"""
