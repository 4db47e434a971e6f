"""Fetch planning: the URLs to fetch next and which landed pages count.

The shops' paging loops become row generators (``sequence`` + ``explode``)
and cut-offs (windows over a bounded number of pages per group). The fetcher
reads the resulting plan table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions import text, timecols
from shelfwatch.operators import extract as X
from shelfwatch.operators.catalog import brand_targets, matched_listings
from shelfwatch.operators.ingest import observations, reviewed_products
from shelfwatch.operators.ordering import with_previous
from shelfwatch.operators.reviews import latest_pages
from shelfwatch.sources.store import materialize
from shelfwatch.sources.tables import SECOND_SHOP, Tables

MAX_REVIEW_PAGES = 100


def listing_urls(targets: DataFrame, shops: DataFrame) -> DataFrame:
    """Targets × shops to collection URLs: every page up to the shop's page cap,
    or one unpaged URL. Both inputs are small fixed tables."""
    d = targets.crossJoin(F.broadcast(shops.select(
        "source_name", "listing_url_template", "max_listing_pages")))
    slug = text.brand_slug("brand")
    paged = F.col("max_listing_pages") > 1
    pages = F.when(paged, F.sequence(F.lit(1), F.col("max_listing_pages"))).otherwise(
        F.array(F.lit(None).cast("int")))
    d = d.select("list_name", "brand", "source_name", "listing_url_template",
                 slug.alias("slug"), F.explode(pages).alias("page"))
    url = F.replace(F.col("listing_url_template"), F.lit("{brand}"), F.col("slug"))
    url = F.when(F.col("page").isNotNull(),
                 F.replace(url, F.lit("{page}"), F.col("page").cast("string"))).otherwise(url)
    return d.select("list_name", "brand", "source_name", F.col("page").cast("int").alias("page"),
                    url.alias("url"))


def listing_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection URLs to fetch for every target brand in every shop."""
    t = Tables(spark, data_dir)
    return listing_urls(brand_targets(t.brand_target_lines), t.shop_sources)


def resolve_url(ref: Column, base: Column) -> Column:
    """Resolve a reference against a base URL by the relative-reference rules.

    Absolute URLs stay as they are; '//host/path' takes the base scheme; '/path' replaces
    the base path; '?q' and '#f' keep the base path; a bare path is joined under
    the base path's directory. '.' and '..' segments of joined paths are removed.
    """
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    base_path = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    base_query = F.regexp_extract(base, r"^[^?#]*(\?[^#]*)?", 1)
    base_dir = F.when(base_path == "", F.lit("/")).otherwise(
        F.regexp_extract(base_path, r"^(.*/)", 1))
    relative = (
        F.when(ref.startswith("/"), F.concat(origin, ref))
        .when(ref.startswith("?"), F.concat(origin, base_path, ref))
        .when(ref.startswith("#"), F.concat(origin, base_path, base_query, ref))
        .otherwise(F.concat(origin, base_dir, ref))
    )
    return (
        F.when(ref.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), ref)
        .when(ref.startswith("//"), F.concat(scheme, F.lit(":"), ref))
        .otherwise(without_dot_segments(relative))
    )


def without_dot_segments(url: Column) -> Column:
    """A URL with the '.' and '..' segments of its path worked out, however
    many; a '..' above the root is dropped. Other parts are left alone."""
    parts = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)([^?#]*)(.*)$"
    segments = F.split(F.regexp_extract(url, parts, 2), "/", -1)
    last = F.element_at(segments, -1)
    kept = F.aggregate(
        F.slice(segments, 2, F.size(segments)), F.array().cast("array<string>"),
        lambda done, segment: F.when(segment == ".", done)
        .when(segment == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(segment))))
    path = F.concat(F.lit("/"), F.array_join(kept, "/"),
                    F.when(last.isin(".", "..") & (F.size(kept) > 0), F.lit("/")).otherwise(F.lit("")))
    return F.when(last.isNull() | ~F.exists(segments, lambda s: s.isin(".", "..")), url).otherwise(
        F.concat(F.regexp_extract(url, parts, 1), path, F.regexp_extract(url, parts, 3)))


def product_urls(matches: DataFrame, shops: DataFrame) -> DataFrame:
    """Matched listings' URLs resolved against their shop's base, once per URL."""
    d = matches.where(F.col("url").isNotNull() & (F.col("url") != "")).join(
        F.broadcast(shops.select("source_name", "base_url", "extractor")), "source_name"
    )
    resolved = d.select("source_name", resolve_url(F.col("url"), F.col("base_url")).alias("url"),
                        "product_id", "extractor")
    return resolved.groupBy("source_name", "url").agg(
        F.min("product_id").alias("product_id"), F.first("extractor").alias("extractor")
    )


def product_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product page URLs of the matched listings, with the shop's extractor."""
    t = Tables(spark, data_dir)
    matches = matched_listings(t.listings, brand_targets(t.brand_target_lines))
    return product_urls(matches, t.shop_sources)


#: Page numbers that one row is turned into at a time.
PAGES_AT_ONCE = 10_000


def numbered_pages(ranges: DataFrame, first: str, last: str) -> DataFrame:
    """One row for each ``page`` from ``first`` to ``last``, both included.

    Blocks of pages are numbered first, then the pages of each block, so that a
    total of billions needs no large array."""
    count = F.floor((F.col(last) - F.col(first)) / PAGES_AT_ONCE).cast("int")
    start = F.col(first) + F.col("block") * PAGES_AT_ONCE
    pages = F.sequence(start, F.least(start + (PAGES_AT_ONCE - 1), F.col(last)))
    return ranges.withColumn("block", F.explode(F.sequence(F.lit(0), count))).select(*ranges.columns, F.explode(pages).alias("page"))


def review_urls(attached: DataFrame, latest: DataFrame, decoded: DataFrame, shops: DataFrame) -> DataFrame:
    """The probe page after the last stored one, plus the rest once the probe landed."""
    profile = shops.where(F.col("source_name") == SECOND_SHOP).select(
        "review_url_template", "review_org_id", "review_page_size")
    base = attached.select("product_id", "numeric_id").join(latest, "product_id", "left").select(
        "product_id", "numeric_id", (F.coalesce("latest_page", F.lit(0)) + 1).alias("probe")
    )
    probe_pages = decoded.where(F.col("reason").isNull()).groupBy(
        "product_id", F.col("page").alias("probe")
    ).agg(F.min_by("total", "fetch_id").alias("total"))
    d = base.join(probe_pages, ["product_id", "probe"], "left").crossJoin(F.broadcast(profile))
    size = F.col("review_page_size")
    last = F.greatest(F.coalesce(F.ceil(F.col("total") / size).cast("int"), F.lit(0)), F.col("probe"))
    e = numbered_pages(d.withColumn("last", last), "probe", "last").select(
        "product_id", "numeric_id", "review_url_template", "review_org_id", size.alias("size"),
        F.struct("page", (F.col("page") == F.col("probe")).alias("is_probe")).alias("p"))
    url = F.col("review_url_template")
    for key, val in (("{org_id}", F.col("review_org_id")),
                     ("{product_id}", F.col("numeric_id").cast("string")),
                     ("{page}", F.col("p.page").cast("string")),
                     ("{limit}", F.col("size").cast("string"))):
        url = F.replace(url, F.lit(key), val)
    return e.select("product_id", "numeric_id", F.col("p.page").cast("int").alias("page"),
                    F.col("p.is_probe").alias("is_probe"), url.alias("url"))


def _review_inputs(t: Tables):
    shops = X.shop_profiles(t)
    attached = reviewed_products(t.landed_pages, shops, t.product_snapshots)
    latest = latest_pages(t.product_snapshots, t.review_pages)
    decoded = X.decoded_review_pages(t.landed_pages, with_payload=False)
    return attached, latest, decoded, shops


def review_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review API pages to fetch next for the second shop's products."""
    t = Tables(spark, data_dir)
    return review_urls(*_review_inputs(t))


def review_walk(landed: DataFrame, latest: DataFrame, max_page: int = MAX_REVIEW_PAGES) -> DataFrame:
    """The sequential paging rule over landed review pages.

    From the page after the last stored one, pages are kept while each landed
    usably and decodes with reviews; the walk ends after the first page whose
    number times the page size reaches the total, and never passes the cap.
    Windows per product are bounded by the page cap.
    """
    decoded = X.decoded_review_pages(landed.where(F.col("source_name") == SECOND_SHOP), with_payload=False)
    per_page = decoded.groupBy("product_id", "page").agg(
        F.min_by(F.struct("fetch_id", "total", "reason"), F.col("fetch_id")).alias("d")
    ).select("product_id", "page", "d.*")
    d = per_page.join(latest, "product_id", "left").withColumn(
        "start", F.coalesce("latest_page", F.lit(0)) + 1
    ).where((F.col("page") >= F.col("start")) & (F.col("page") <= max_page))
    w = Window.partitionBy("product_id").orderBy("page")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    kept = F.col("reason").isNull()
    closing = kept & (F.col("page") * 10 >= F.col("total"))
    d = (
        d.withColumn("rn", F.row_number().over(w))
        .withColumn("bad_before", F.coalesce(F.max((~kept).cast("int")).over(before), F.lit(0)))
        .withColumn("closed_before", F.coalesce(F.max(closing.cast("int")).over(before), F.lit(0)))
    )
    return d.where(
        (F.col("page") == F.col("start") + F.col("rn") - 1)
        & kept & (F.col("bad_before") == 0) & (F.col("closed_before") == 0)
    ).select("product_id", "page", "fetch_id")


def review_page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review pages kept by the sequential paging rule, with the chosen fetch."""
    t = Tables(spark, data_dir)
    return review_walk(t.landed_pages, latest_pages(t.product_snapshots, t.review_pages))


def fetch_plan(listing: DataFrame, product: DataFrame, review: DataFrame) -> DataFrame:
    """Union of the three frontiers, one row per (kind, url)."""
    a = listing.groupBy("url", "source_name").agg(
        F.min("brand").alias("brand"), F.min("page").alias("page")
    ).select(F.lit("listing").alias("kind"), "url", "source_name", "brand",
             F.lit(None).cast("string").alias("product_id"), "page")
    b = product.select(F.lit("product").alias("kind"), "url", "source_name",
                       F.lit(None).cast("string").alias("brand"), "product_id",
                       F.lit(None).cast("int").alias("page"))
    c = review.select(F.lit("review").alias("kind"), "url", F.lit(SECOND_SHOP).alias("source_name"),
                      F.lit(None).cast("string").alias("brand"), "product_id", "page")
    plan = a.unionByName(b).unionByName(c)
    return plan.groupBy("kind", "url").agg(
        F.min_by(F.struct("source_name", "brand", "product_id", "page"),
                 F.struct("source_name", "product_id")).alias("r")
    ).select("kind", "url", "r.*")


def next_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every URL the fetcher should get next: collection, product and review
    pages. The plan is written as a table, which the fetcher reads, in a fresh
    folder ``next_fetch_plan/<id>`` of the work folder."""
    t = Tables(spark, data_dir)
    targets = brand_targets(t.brand_target_lines)
    listing = listing_urls(targets, t.shop_sources)
    product = product_urls(matched_listings(t.listings, targets), t.shop_sources)
    review = review_urls(*_review_inputs(t))
    return materialize(fetch_plan(listing, product, review), "next_fetch_plan")


def card_changes(cards: DataFrame, runs: DataFrame) -> DataFrame:
    """Cards that are new or differ in price or sold-out mark from the product's
    card in the latest earlier run that shows it.

    ``cards`` has session_id, product_id, fetched_at, fetch_id, position, url, price
    and sold_out, ``runs`` session_id and started. The window orders the runs that
    show a product, one card for each."""
    first = F.min_by(F.struct("url", "price", "sold_out"), F.struct("fetched_at", "fetch_id", "position"))
    shown = cards.groupBy("session_id", "product_id").agg(first.alias("card")).join(runs, "session_id")
    earlier = F.lag("card").over(Window.partitionBy("product_id").orderBy("started", "session_id"))
    d = shown.withColumn("earlier", earlier)
    price = ~F.col("card.price").eqNullSafe(F.col("earlier.price"))
    sold_out = ~F.col("card.sold_out").eqNullSafe(F.col("earlier.sold_out"))
    change = F.when(F.col("earlier").isNull(), "new").when(price & sold_out, "both").when(price, "price").when(sold_out, "sold_out")
    return d.select(
        "session_id", "product_id", "card.url", change.alias("change"), F.col("earlier.price").alias("previous_price"), "card.price",
        F.col("earlier.sold_out").alias("previous_sold_out"), "card.sold_out").where("change is not null")


def changed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-shop products whose card is new or changed in a weekly listing run.
    The product URLs of the latest run are written for the fetcher, in a fresh
    folder ``changed_card_urls/<id>`` of the work folder."""
    t = Tables(spark, data_dir)
    runs = t.listing_runs.groupBy("session_id").agg(
        F.min("fetched_at").alias("started"), F.max(F.col("source_name") == SECOND_SHOP).alias("of_shop"))
    cards = X.cards_b(X.listing_pages(t.listing_runs, SECOND_SHOP)).where("reason is null")
    changes = materialize(card_changes(X.card_offers(cards, "session_id", "product_id", "fetched_at", "url"), runs))
    latest = runs.where("of_shop").agg(F.max_by("session_id", F.struct("started", "session_id")).alias("session_id"))
    urls = changes.join(latest, "session_id", "left_semi").select(F.lit(SECOND_SHOP).alias("source_name"), "url", "product_id")
    materialize(product_urls(urls, t.shop_sources), "changed_card_urls")
    return changes


def price_change_rates(observed: DataFrame, until: DataFrame) -> DataFrame:
    """Per product how often its price changed while it was observed, and how many
    changes that makes from its last observation to ``until`` (one row, ``now``)."""
    known = observed.where("price != 0").select(
        F.struct("source_name", "product_id").alias("product"), "fetched_at", "fetch_id", "price")
    steps = with_previous(known, "product", "fetched_at", "fetch_id", ["price"])
    days = timecols.days_between("last.fetched_at", "first_at")
    by_product = steps.groupBy("product").agg(
        F.count("*").alias("observations"), F.count_if(F.col("price") != F.col("previous.price")).alias("changes"),
        F.min("fetched_at").alias("first_at"),
        F.max_by(F.struct("price", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("last"))
    return by_product.crossJoin(F.broadcast(until)).select(
        "product.*", "observations", "changes", "last.price", F.col("last.fetched_at").alias("last_fetched_at"), days.alias("observed_days"),
        F.when(days != 0, F.col("changes") / days).alias("changes_per_day"), "now",
    ).withColumn("missed_changes", F.col("changes_per_day") * timecols.days_between("now", "last_fetched_at")).drop("now")


def recrawl_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many price changes each fetched product has probably had since its last
    fetch. The fetcher reads them from ``recrawl_priorities/<id>`` in the work folder."""
    t = Tables(spark, data_dir)
    observed = materialize(observations(t.landed_pages, X.shop_profiles(t)).select(
        "source_name", "product_id", "fetched_at", "fetch_id", "price"))
    until = t.landed_pages.agg(F.max("fetched_at").alias("now"))
    return materialize(price_change_rates(observed, until), "recrawl_priorities")
