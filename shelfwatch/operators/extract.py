"""Extraction: usable landed pages to brand, listing, product, variant and
review rows.

Each extractor is: usable attempts of one shop and kind (filters pushed to
the scan) → one Arrow pass that picks raw element texts and attributes
where the rows are read (``select_pages``) → one small shuffle keeping the
first usable attempt per (session, URL) → Catalyst expressions for every
rule. Page bodies are never shuffled. Each extractor returns all rows with a
``reason`` column; NULL means accepted, anything else is the reject reason
reported by ``reject_report``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import jsonv, text
from shelfwatch.functions.pages import select_pages
from shelfwatch.sources.landed import usable
from shelfwatch.sources.store import materialize as keep
from shelfwatch.sources.store import write_rejects
from shelfwatch.sources.tables import FIRST_SHOP, SECOND_SHOP, Tables

# Title of the single option list on the second shop's product pages.
SECOND_SHOP_OPTION_NAMES = ["Tiêu đề"]
# Second-shop brand links point at the all-products collection filtered by vendor.
SECOND_SHOP_BRAND_URL_PREFIX = "/collections/all?vendors="

_DIGITS = r"^[0-9]+\z"


def parsed_pages(landed: DataFrame, source: str | None, kind: str, picker: str, keep: list[str]) -> DataFrame:
    """Parse the usable pages of one shop and kind, then keep one per (session_id, url).

    Pages are parsed where the scan reads them; only the picked fields (never
    the body) are shuffled, to choose per (session_id, url) the usable attempt
    with the smallest fetch_id. Redelivered copies collapse in the same step.
    """
    d = landed.where(F.col("kind") == kind)
    if source is not None:
        d = d.where(F.col("source_name") == source)
    cols = list(dict.fromkeys(["fetch_id", "session_id", "url", *keep]))
    d = d.where(usable()).select(*cols, "body")
    parsed = select_pages(d, picker)
    fields = [c for c in parsed.columns if c not in ("session_id", "url")]
    best = F.min_by(F.struct(*fields), F.col("fetch_id"))
    return parsed.groupBy("session_id", "url").agg(best.alias("w")).select("session_id", "url", "w.*")


def shop_profiles(tables: Tables) -> DataFrame:
    """Shop profiles (price divisor, label suffix ...), broadcast: the table
    is fixed, one row per shop, and never grows with the data."""
    return F.broadcast(tables.shop_sources)


# ------------------------------------------------------------------ brands


def brand_filter_rows(landed: DataFrame) -> DataFrame:
    """(fetch_id, brand) from the first shop's brand-page filter inputs."""
    pages = parsed_pages(landed, FIRST_SHOP, "brands", "filter_values", ["fetch_id"])
    v = F.col("value")
    brand = F.regexp_replace(text.strip_ws(F.substring_index(v, "=", -1)), r"^\)+|\)+$", "")
    return (
        pages.select("fetch_id", F.explode("values").alias("value"))
        .where(v.contains("vendor"))
        .select("fetch_id", brand.alias("brand"))
        .where(F.col("brand") != "")
    )


def brand_directory_rows(landed: DataFrame) -> DataFrame:
    """(fetch_id, brand) from the second shop's brand directory."""
    pages = parsed_pages(landed, SECOND_SHOP, "brands", "brand_titles", ["fetch_id"])
    return (
        pages.select("fetch_id", F.explode("values").alias("brand"))
        .where(F.col("brand") != "")
    )


def _brand_pages(rows: DataFrame) -> DataFrame:
    return rows.groupBy("brand").agg(F.count_distinct("fetch_id").alias("pages"))


def extract_brands_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brands of the first shop's brand filter, with the pages they occur in."""
    return _brand_pages(brand_filter_rows(Tables(spark, data_dir).landed_pages))


def extract_brands_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brands of the second shop's brand directory, with their pages."""
    return _brand_pages(brand_directory_rows(Tables(spark, data_dir).landed_pages))


def shop_brands(landed: DataFrame) -> DataFrame:
    """(source_name, brand) distinct over both shops' brand pages."""
    a = brand_filter_rows(landed).select(F.lit(FIRST_SHOP).alias("source_name"), "brand")
    b = brand_directory_rows(landed).select(F.lit(SECOND_SHOP).alias("source_name"), "brand")
    return a.unionByName(b).distinct()


# ---------------------------------------------------------------- listings

_PAGE_KEYS = ["fetch_id", "session_id", "source_name", "brand", "page", "url", "fetched_at"]


def _card_reason(url, name, pid) -> F.Column:
    return (
        F.when(url.isNull() | (url == ""), F.lit("no_link"))
        .when(name.isNull() | (name == ""), F.lit("no_name"))
        .when(pid.isNull() | (pid == ""), F.lit("no_id"))
        .when(~pid.rlike(_DIGITS) | pid.try_cast("bigint").isNull(), F.lit("bad_id"))
    )


def listing_pages(landed: DataFrame, source: str) -> DataFrame:
    """Landed listing attempts of one shop (filters reach the scan)."""
    return landed.where((F.col("kind") == "listing") & (F.col("source_name") == source))


def cards_a(landed: DataFrame) -> DataFrame:
    """First-shop cards of the usable listing pages among ``landed``, one row per card."""
    picked = parsed_pages(landed, FIRST_SHOP, "listing", "cards_a", _PAGE_KEYS).withColumnRenamed(
        "url", "page_url")
    d = picked.select("*", F.posexplode("cards").alias("position", "card")).drop("cards")
    url = text.strip_ws(F.col("card.href"))
    name = F.col("card.link_text")
    pid = F.col("card.proid")
    reason = _card_reason(url, name, pid)
    return d.select(
        "fetch_id", "session_id", "source_name", "fetched_at", "page", "page_url",
        F.col("position").cast("int").alias("position"),
        pid.alias("product_id"),
        F.when(reason.isNull(), pid.try_cast("bigint")).alias("id"),
        name.alias("name"),
        url.alias("url"),
        "brand",
        reason.alias("reason"),
    )


def extract_listings_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-shop collection cards as listing rows, with a reason for each skipped card."""
    cards = cards_a(listing_pages(Tables(spark, data_dir).landed_pages, FIRST_SHOP))
    return cards.select("fetch_id", "position", "product_id", "id", "name", "url", "brand", "reason")


def cards_b(landed: DataFrame) -> DataFrame:
    """Second-shop cards with their raw offer fields, one row per card."""
    picked = parsed_pages(landed, SECOND_SHOP, "listing", "cards_b", _PAGE_KEYS).withColumnRenamed(
        "url", "page_url")
    d = picked.select("*", F.posexplode("cards").alias("position", "card")).drop("cards")
    c = F.col
    url = text.strip_ws(c("card.href"))
    name = c("card.link_text")
    dp = c("card.data_product_id")
    pid = F.when(dp.isNotNull() & (dp != ""), dp).otherwise(c("card.favorite_id"))
    brand_name = F.when(c("card.vendor_text").isNotNull(), c("card.vendor_text")).otherwise(c("brand"))
    reason = _card_reason(url, name, pid)
    return d.select(
        "fetch_id", "session_id", "source_name", "fetched_at", "page", "page_url", "brand",
        c("position").cast("int").alias("position"),
        pid.alias("product_id"),
        F.when(reason.isNull(), pid.try_cast("bigint")).alias("id"),
        name.alias("name"),
        url.alias("url"),
        brand_name.alias("brand_name"),
        F.concat(F.lit(SECOND_SHOP_BRAND_URL_PREFIX), brand_name).alias("brand_url"),
        reason.alias("reason"),
        c("card.price_text").alias("raw_price_text"),
        c("card.market_text").alias("raw_market_text"),
        c("card.sold_out").alias("sold_out"),
    )


def extract_listings_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-shop collection cards as listing rows with brand name and brand link."""
    cards = cards_b(listing_pages(Tables(spark, data_dir).landed_pages, SECOND_SHOP))
    return cards.select(
        "fetch_id", "position", "product_id", "id", "name", "url", "brand_name", "brand_url", "reason"
    )


def card_offers(cards: DataFrame, *keep: str) -> DataFrame:
    """Each card's offer, with the card columns to ``keep`` after it."""
    price_text = F.coalesce("raw_price_text", F.lit("0₫"))
    digits = F.regexp_replace(price_text, "[^0-9]", "")
    return cards.select(
        "fetch_id",
        "position",
        price_text.alias("price_text"),
        F.coalesce("raw_market_text", price_text).alias("market_text"),
        F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint")).alias("price"),
        "sold_out",
        *keep,
    )


def extract_card_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each second-shop card's shown price, struck price, numeric price and sold-out mark."""
    return card_offers(cards_b(listing_pages(Tables(spark, data_dir).landed_pages, SECOND_SHOP)))


# ------------------------------------------------------ first-shop products

_PRODUCT_KEYS = ["fetch_id", "session_id", "source_name", "product_id", "url", "fetched_at"]


def embedded_products(landed: DataFrame) -> DataFrame:
    """First-shop product pages: the embedded product object text and sold text."""
    picked = parsed_pages(landed, FIRST_SHOP, "product", "embedded_product", _PRODUCT_KEYS)
    return picked.withColumn("reason", F.when(F.col("payload").isNull(), F.lit("no_json")))


def extract_embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product object cut from each first-shop product page; 'no_json' when none."""
    return embedded_products(Tables(spark, data_dir).landed_pages).select(
        "fetch_id", "product_id", "payload", "sold_text", "reason"
    )


def _scaled(v, path: str, divisor) -> F.Column:
    """trunc(number at path / divisor); 0 when absent or null."""
    x = jsonv.get(v, path, "double")
    return F.coalesce((x / divisor).try_cast("bigint"), F.lit(0).cast("bigint"))


def normalized_products_a(embedded: DataFrame, shops: DataFrame) -> DataFrame:
    """Embedded objects mapped to normalized product fields, prices in whole đồng."""
    d = (
        embedded.where(F.col("payload").isNotNull())
        .join(shops.select("source_name", "price_divisor", "label_suffix"), "source_name", "left")
        # An object that repeats a key is read from its text with each key once.
        .withColumn("v", F.coalesce(jsonv.parse("payload"), jsonv.parse("payload_once")))
    )
    v, div, sfx = F.col("v"), F.col("price_divisor"), F.col("label_suffix")

    def s(path):
        return F.coalesce(jsonv.get(v, path, "string"), F.lit(""))

    price, market = _scaled(v, "$.price_min", div), _scaled(v, "$.compare_at_price_min", div)
    available = F.coalesce(jsonv.get(v, "$.available", "boolean"), F.lit(False))
    return d.select(
        *_PRODUCT_KEYS,
        jsonv.get(v, "$.id", "bigint").alias("id"),
        s("$.title").alias("name"),
        s("$.handle").alias("handle"),
        s("$.vendor").alias("brand_name"),
        s("$.type").alias("category_name"),
        price.alias("price"),
        market.alias("market"),
        text.price_label(price, sfx).alias("final_price"),
        text.price_label(market, sfx).alias("market_price"),
        text.discount_signed(price, market).alias("discount_market_percent"),
        F.coalesce(text.sold_first_run("sold_text"), F.lit(0)).try_cast("int").alias("bought"),
        available.alias("can_buy"),
        available.alias("is_saleable"),
        "v",
        "price_divisor",
        "label_suffix",
    )


def normalize_product_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-shop embedded product objects as normalized product fields."""
    t = Tables(spark, data_dir)
    d = normalized_products_a(embedded_products(t.landed_pages), shop_profiles(t))
    return d.select(
        "fetch_id", "product_id", "id", "name", F.col("handle").alias("url"), "brand_name",
        "category_name", "price", "market", "final_price", "market_price",
        "discount_market_percent", "bought", "can_buy", "is_saleable",
    )


def variants_a(normalized: DataFrame) -> DataFrame:
    """One row per embedded variant; the only variant of a product is lifted."""
    arr = F.coalesce(jsonv.get(F.col("v"), "$.variants", "array<variant>"),
                     F.array().cast("array<variant>"))
    d = normalized.select(
        "fetch_id", "v", "price_divisor", "label_suffix",
        (F.size(arr) == 1).alias("lifted"),
        F.posexplode(arr).alias("position", "x"),
    )
    x, div = F.col("x"), F.col("price_divisor")

    def num(path, divisor=None):
        val = jsonv.get(x, path, "double")
        if divisor is not None:
            val = val / divisor
        return F.coalesce(val.try_cast("bigint"), F.lit(0).cast("bigint"))

    price = num("$.price", div)
    return d.select(
        "fetch_id",
        F.col("position").cast("int").alias("position"),
        "lifted",
        jsonv.get(x, "$.id", "bigint").alias("variant_id"),
        F.coalesce(jsonv.get(x, "$.title", "string"), F.lit("")).alias("title"),
        jsonv.get(x, "$.sku", "string").alias("sku"),
        jsonv.get(x, "$.barcode", "string").alias("barcode"),
        F.coalesce(jsonv.get(x, "$.available", "boolean"), F.lit(False)).alias("available"),
        price.alias("price"),
        num("$.compare_at_price", div).alias("market"),
        text.price_label(price, F.col("label_suffix")).alias("final_price"),
        num("$.inventory_quantity").try_cast("int").alias("qty"),
        num("$.old_inventory_quantity").try_cast("int").alias("old_qty"),
        jsonv.get(F.col("v"), "$.options", "array<string>").alias("options"),
    )


def normalize_variants_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-shop embedded variants as rows; single variants are lifted to the product."""
    t = Tables(spark, data_dir)
    return variants_a(normalized_products_a(embedded_products(t.landed_pages), shop_profiles(t)))


# ----------------------------------------------------- second-shop products


def markup_pages(landed: DataFrame) -> DataFrame:
    """Second-shop product pages with their raw picked fields."""
    return parsed_pages(landed, SECOND_SHOP, "product", "product_markup", _PRODUCT_KEYS)


def parse_product_pages(landed: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Both shops' product pages parsed: (embedded objects, markup fields).

    ``materialize`` writes both once and reads them back, for plans that read
    them in several branches.
    """
    a, b = embedded_products(landed), markup_pages(landed)
    return (keep(a), keep(b)) if materialize else (a, b)


def markup_products(landed: DataFrame, shops: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Second-shop product pages read into normalized fields, with reason
    'no_price_digits' when a price text has no digits."""
    raw = markup_pages(landed) if raw is None else raw
    d = raw.join(
        shops.select("source_name", "label_suffix"), "source_name", "left"
    )
    c = F.col
    price_text = F.coalesce(c("price_text"), F.lit(""))
    market_text = F.coalesce(c("market_text"), F.lit(""))
    price, market = text.price_digits(price_text), text.price_digits(market_text)
    reason = F.when(price.isNull() | market.isNull(), F.lit("no_price_digits"))
    ok = reason.isNull()

    def keep(col):
        return F.when(ok, col)

    path = F.coalesce(text.url_path("url"), F.lit(""))
    sfx = c("label_suffix")
    return d.select(
        *_PRODUCT_KEYS,
        keep(text.numeric_id(c("product_id"))).alias("id"),
        keep(F.coalesce(c("name"), F.lit(""))).alias("name"),
        keep(text.product_handle(path)).alias("handle"),
        keep(F.coalesce(c("brand_text"), F.lit(""))).alias("brand_name"),
        keep(price).alias("price"),
        keep(market).alias("market"),
        keep(F.when(price_text == "", text.price_label(price, sfx)).otherwise(price_text)).alias("final_price"),
        keep(F.when(market_text == "", text.price_label(market, sfx)).otherwise(market_text)).alias("market_price"),
        keep(text.discount_signed(price, market)).alias("discount_market_percent"),
        keep(text.sold_strict(F.coalesce(c("sold_text"), F.lit(""))).try_cast("int")).alias("bought"),
        keep(F.lit(True)).alias("can_buy"),
        keep(F.lit(True)).alias("is_saleable"),
        reason.alias("reason"),
        keep(c("options")).alias("options"),
        "label_suffix",
    )


def extract_product_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-shop product page markup as normalized product fields."""
    t = Tables(spark, data_dir)
    return markup_products(t.landed_pages, shop_profiles(t)).select(
        "fetch_id", "product_id", "id", "name", F.col("handle").alias("url"), "brand_name",
        "price", "market", "final_price", "market_price", "discount_market_percent", "bought",
        "can_buy", "is_saleable", "reason",
    )


def variants_b(products: DataFrame) -> DataFrame:
    """Variant rows from the option list; absent and empty attributes differ."""
    d = products.where(F.col("reason").isNull()).select(
        "fetch_id", F.col("price").alias("page_price"), "label_suffix",
        (F.size("options") == 1).alias("lifted"),
        F.posexplode("options").alias("position", "o"),
    )
    c = F.col

    def digits(attr):
        return c(f"o.{attr}").rlike(_DIGITS)

    def as_int(attr):
        return c(f"o.{attr}").try_cast("bigint")

    lifted = c("lifted")
    price = (
        F.when(c("o.data_price").isNull(), F.lit(0).cast("bigint"))
        .when(digits("data_price"), F.floor(as_int("data_price") / 100).cast("bigint"))
        .otherwise(c("page_price"))
    )
    qty_multi = F.when(c("o.data_max").isNull(), F.lit(0)).when(
        digits("data_max"), as_int("data_max")).otherwise(F.lit(999))
    qty_one = F.when(digits("data_max"), as_int("data_max")).otherwise(F.lit(0))
    max_order = F.when(digits("data_max_order"), as_int("data_max_order")).otherwise(F.lit(0))
    available = F.when(c("o.data_max_order").isNull(), F.lit(False)).when(
        digits("data_max_order"), as_int("data_max_order") > 0).otherwise(F.lit(True))
    sku = F.coalesce(c("o.data_sku"), F.lit(""))

    def multi(col):
        return F.when(~lifted, col)

    return d.select(
        "fetch_id",
        c("position").cast("int").alias("position"),
        "lifted",
        multi(F.when(digits("value"), as_int("value"))).alias("variant_id"),
        multi(F.coalesce(c("o.data_title"), F.lit(""))).alias("title"),
        sku.alias("sku"),
        multi(sku).alias("barcode"),
        multi(price).alias("price"),
        multi(text.price_label(price, c("label_suffix"))).alias("final_price"),
        F.when(lifted, qty_one).otherwise(qty_multi).try_cast("int").alias("qty"),
        max_order.try_cast("int").alias("max_order"),
        multi(available).alias("available"),
        multi(F.array(*[F.lit(n) for n in SECOND_SHOP_OPTION_NAMES])).alias("options"),
    )


def extract_variants_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-shop variant options as rows, with absent-versus-empty defaults."""
    t = Tables(spark, data_dir)
    return variants_b(markup_products(t.landed_pages, shop_profiles(t)))


# ------------------------------------------------------------------ reviews


def decoded_review_pages(landed: DataFrame, with_payload: bool = True) -> DataFrame:
    """Usable review pages parsed; reason 'bad_json' or 'empty' for dropped ones.

    The JSON is decoded where the rows are read, so the shuffle that keeps
    the first usable attempt per (session, URL) carries only the decoded
    facts, plus the untouched payload when ``with_payload``.
    """
    d = landed.where((F.col("kind") == "review") & usable()).withColumn("v", jsonv.parse("body"))
    v = F.col("v")
    ratings = jsonv.get(v, "$.list_ratings", "array<variant>")
    is_array = jsonv.is_array(v, "$.list_ratings")
    reason = F.when(~jsonv.is_object(v), F.lit("bad_json")).when(
        ~is_array | (F.size(ratings) == 0), F.lit("empty")
    )
    total = F.coalesce(jsonv.get(v, "$.total", "int"), F.lit(0))
    facts = [
        F.col("fetch_id"), F.col("source_name"), F.col("product_id"), F.col("page"), F.col("fetched_at"),
        F.when(reason.isNull(), total).alias("total"),
        F.when(reason.isNull(), F.size(ratings)).alias("review_count"),
        reason.alias("reason"),
    ]
    if with_payload:
        facts.append(F.col("body").alias("payload"))
    best = F.min_by(F.struct(*facts), F.col("fetch_id"))
    return d.groupBy("session_id", "url").agg(best.alias("w")).select("session_id", "w.*")


def decode_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed review API pages with their total and review count; invalid and
    empty pages go to the rejects."""
    decoded = keep(decoded_review_pages(Tables(spark, data_dir).landed_pages))
    write_rejects(decoded.where(F.col("reason").isNotNull()), "decode_review_pages", "fetch_id")
    return decoded.where(F.col("reason").isNull()).select("fetch_id", "product_id", "page", "total", "review_count", "payload")


# ------------------------------------------------------------ text columns


def clean_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct price text in stored payloads and on cards, as numbers."""
    t = Tables(spark, data_dir)
    v = jsonv.parse("data")
    snaps = t.product_snapshots.select(v.alias("v"))
    stored = snaps.select(F.explode(F.array(
        jsonv.get(F.col("v"), "$.final_price", "string"),
        jsonv.get(F.col("v"), "$.market_price", "string"),
    )).alias("text"))
    offers = extract_card_offers(spark, data_dir).select(
        F.explode(F.array("price_text", "market_text")).alias("text"))
    texts = stored.unionByName(offers).distinct()
    return texts.select(
        "text",
        text.price_digits("text").alias("digits"),
        text.price_first_of_range("text").alias("first_of_range"),
    )


def clean_sold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sold-count text on product pages, read in three modes."""
    t = Tables(spark, data_dir)
    a = embedded_products(t.landed_pages).select(F.col("sold_text").alias("text"))
    b = parsed_pages(t.landed_pages, SECOND_SHOP, "product", "product_markup", _PRODUCT_KEYS).select(
        F.col("sold_text").alias("text"))
    texts = a.unionByName(b).where(F.col("text").isNotNull()).distinct()
    return texts.select(
        "text",
        text.sold_first_run("text").alias("first_run"),
        text.sold_strict("text").alias("strict"),
        text.sold_abbreviated("text").alias("abbreviated"),
    )


def observed_products(landed: DataFrame, shops: DataFrame,
                      parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Accepted product observations of both shops in one shape."""
    raw_a, raw_b = parsed if parsed is not None else parse_product_pages(landed)
    a = normalized_products_a(raw_a, shops).withColumn("reason", F.lit(None).cast("string"))
    b = markup_products(landed, shops, raw_b).where(F.col("reason").isNull())
    cols = [
        "fetch_id", "session_id", "source_name", "product_id", "url", "fetched_at", "id", "name",
        "handle", "brand_name", "price", "market", "final_price", "market_price",
        "discount_market_percent", "bought", "can_buy", "is_saleable",
    ]
    a = a.select(*cols, F.col("category_name"))
    b = b.select(*cols, F.lit(None).cast("string").alias("category_name"))
    return a.unionByName(b)


def discount_percents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed and rounded discounts of every distinct (price, market) observed."""
    t = Tables(spark, data_dir)
    pairs = observed_products(t.landed_pages, shop_profiles(t)).select("price", "market").distinct()
    return pairs.select(
        "price",
        "market",
        text.discount_signed("price", "market").alias("signed"),
        text.discount_rounded("market", "price").alias("rounded"),
    )


def price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of every distinct (shop, stored price)."""
    t = Tables(spark, data_dir)
    v = jsonv.parse("data")
    prices = t.product_snapshots.select(
        "source_name", jsonv.number(v, "$.price", "bigint").alias("price")
    ).where(F.col("price").isNotNull()).distinct()
    return prices.join(shop_profiles(t).select("source_name", "label_suffix"), "source_name").select(
        "source_name", "price", text.price_label("price", "label_suffix").alias("label")
    )
