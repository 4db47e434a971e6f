"""Ingest: which landed rows become new stored rows.

Every "insert unless already present" rule is the same set-based plan: keep
the first candidate per key (a grouped ``min_by``, combined map-side so a hot
key ships one candidate per task), then ``left_anti`` join against the key
columns of the stored table. Nothing is probed row by row, and replaying the
same input adds nothing because the stored rows then hold every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions import jsonv
from shelfwatch.operators import extract as X
from shelfwatch.operators.history import accepted_prices, latest_snapshots
from shelfwatch.sources.landed import usable
from shelfwatch.sources.store import appended, materialize
from shelfwatch.sources.tables import FIRST_SHOP, SECOND_SHOP, Tables

MAX_LISTING_PAGES = 100
LISTING_ID_SHIFT = 65536  # listing_id = fetch_id * 65536 + card position


# ------------------------------------------------------------ listing pages


def cut_listing_cards(cards: DataFrame, max_pages: int = MAX_LISTING_PAGES) -> DataFrame:
    """First-shop cards on the unbroken run of pages from page 1, per (run, brand).

    A page counts when it has at least one card (rejected cards too). All work
    is windows over (session_id, brand), whose size is bounded by the page cap
    times the cards per page; one shuffle serves all three windows.
    """
    d = cards.where(F.col("page").between(1, max_pages))
    by_page = Window.partitionBy("session_id", "brand", "page")
    d = d.withColumn("page_fetch", F.min("fetch_id").over(by_page)).where(
        F.col("fetch_id") == F.col("page_fetch")
    )
    by_brand = Window.partitionBy("session_id", "brand").orderBy("page")
    return d.withColumn("page_rank", F.dense_rank().over(by_brand)).where(
        F.col("page") == F.col("page_rank")
    ).drop("page_fetch", "page_rank")


def listing_page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and brand, the collection pages from page 1 up to the first gap."""
    cards = X.cards_a(X.listing_pages(Tables(spark, data_dir).landed_pages, FIRST_SHOP))
    return cut_listing_cards(cards).select("session_id", "brand", "page", "fetch_id").distinct()


def listing_candidates(landed: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Accepted cards of both shops in one shape, first-shop cards on kept pages only.

    With ``targets``, only pages whose landed brand is a target count.
    """
    pages_a = X.listing_pages(landed, FIRST_SHOP)
    pages_b = X.listing_pages(landed, SECOND_SHOP)
    if targets is not None:
        names = targets.select("brand").distinct()
        pages_a = pages_a.join(names, "brand", "left_semi")
        pages_b = pages_b.join(names, "brand", "left_semi")
    a = cut_listing_cards(X.cards_a(pages_a)).where(F.col("reason").isNull())
    b = X.cards_b(pages_b).where(F.col("reason").isNull())
    return listing_candidates_from(a, b)


def listing_candidates_from(a: DataFrame, b: DataFrame, cut: bool = False) -> DataFrame:
    """Accepted first- and second-shop cards as listing candidates with payloads.

    First-shop payloads name the search term as brand; second-shop payloads
    carry the card's brand name and brand link.
    """
    if cut:
        a = cut_listing_cards(a)
    listing_a = F.to_json(F.struct(
        F.col("id"), F.lit(None).cast("string").alias("sku"), F.col("name"), F.col("url"),
        F.struct(F.col("brand").alias("name")).alias("brand"),
    ), {"ignoreNullFields": "false"})
    listing_b = F.to_json(F.struct(
        F.col("id"), F.lit(None).cast("string").alias("sku"), F.col("name"), F.col("url"),
        F.struct(F.col("brand_name").alias("name"), F.col("brand_url").alias("url")).alias("brand"),
    ), {"ignoreNullFields": "false"})
    cols = ["fetch_id", "position", "session_id", "source_name", "fetched_at", "product_id", "url",
            "brand", "brand_name"]
    return (
        a.withColumn("brand_name", F.col("brand")).select(*cols, listing_a.alias("data"), "page")
        .unionByName(b.select(*cols, listing_b.alias("data"), "page"))
    )


def new_listings(candidates: DataFrame, stored: DataFrame,
                 order: tuple = ("fetched_at", "fetch_id", "position")) -> DataFrame:
    """The first sighting of each product never listed before, as listing rows."""
    first = F.min_by(F.struct(*candidates.columns), F.struct(*order))
    winners = candidates.groupBy("product_id").agg(first.alias("c")).select("c.*")
    fresh = winners.join(stored.select("product_id"), "product_id", "left_anti")
    return fresh.select(
        (F.col("fetch_id") * LISTING_ID_SHIFT + F.col("position")).alias("listing_id"),
        "session_id",
        "source_name",
        "product_id",
        F.lit(None).cast("string").alias("brand_id"),
        F.col("fetched_at").alias("created_at"),
        F.when(F.col("url") != "", F.col("url")).alias("product_url"),
        "data",
    )


def insert_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append listings for products never seen before to the stored ones; the
    first sighting wins. Returns the appended rows."""
    t = Tables(spark, data_dir)
    return appended(spark, data_dir, "listings", new_listings(listing_candidates(t.landed_pages), t.listings)).select(
        "listing_id", "session_id", "source_name", "product_id", "brand_id", "created_at", "product_url", "data")


# ------------------------------------------------------------ listing batches


def batch_elements(batches: DataFrame) -> DataFrame:
    """One row per element of each valid batch array, with its reject reason."""
    v = jsonv.parse("products")
    d = batches.withColumn("v", v).withColumn(
        "is_array", jsonv.is_array(F.col("v"))
    )
    arr = jsonv.get(F.col("v"), "$", "array<variant>")
    e = d.where("is_array").select(
        "batch_id", "session_id", "source_name", "submitted_at",
        F.posexplode(arr).alias("position", "x"),
    )
    x = F.col("x")
    pid = jsonv.text(x, "$.product_id")
    return e.select(
        "batch_id", "session_id", "source_name", "submitted_at",
        F.col("position").cast("int").alias("position"),
        pid.alias("product_id"),
        jsonv.get(x, "$.brand_id", "string").alias("brand_id"),
        F.when(pid.isNull() | (pid == ""), F.lit("bad_element")).alias("reason"),
    )


def batch_rejects(batches: DataFrame) -> DataFrame:
    """Bad elements and batches that are no array: (stage, row_id, product_id, reason)."""
    stage = F.lit("batch_insert_listings").alias("stage")
    elements = batch_elements(batches).where(F.col("reason").isNotNull()).select(
        stage, (F.col("batch_id") * LISTING_ID_SHIFT + F.col("position")).alias("row_id"), "product_id", "reason")
    return elements.unionByName(batches.where(~jsonv.is_array(jsonv.parse("products"))).select(
        stage, F.col("batch_id").alias("row_id"), F.lit(None).cast("string").alias("product_id"), F.lit("bad_json").alias("reason")))


def batch_inserts(elements: DataFrame, stored: DataFrame) -> DataFrame:
    """Elements that insert: first valid occurrence of a product_id never stored."""
    ok = elements.where(F.col("reason").isNull())
    first = F.min_by(F.struct(*ok.columns), F.struct("submitted_at", "batch_id", "position"))
    return (
        ok.groupBy("product_id").agg(first.alias("e")).select("e.*")
        .join(stored.select("product_id"), "product_id", "left_anti")
    )


def batch_listing_rows(inserted: DataFrame) -> DataFrame:
    """Inserted batch elements as listing rows (no payload)."""
    return inserted.select(
        (F.col("batch_id") * LISTING_ID_SHIFT + F.col("position")).alias("listing_id"),
        "session_id", "source_name", "product_id", "brand_id",
        F.col("submitted_at").alias("created_at"),
        F.lit(None).cast("string").alias("product_url"),
        F.lit(None).cast("string").alias("data"),
    )


def batch_report(batches: DataFrame, listings: DataFrame) -> DataFrame:
    elements = batch_elements(batches)
    inserted = batch_inserts(elements, listings).groupBy("batch_id").agg(
        F.count("*").alias("n_inserted"))
    rejected = elements.where(F.col("reason").isNotNull()).groupBy("batch_id").agg(
        F.count("*").alias("n_rejected"))
    v = jsonv.parse("products")
    is_array = jsonv.is_array(v)
    size = F.size(jsonv.get(v, "$", "array<variant>"))
    base = batches.select("batch_id", is_array.alias("ok"), size.alias("size"))
    return (
        base.join(inserted, "batch_id", "left")
        .join(rejected, "batch_id", "left")
        .select(
            "batch_id",
            F.when(F.col("ok"), F.col("size")).otherwise(0).cast("int").alias("elements"),
            F.coalesce("n_inserted", F.lit(0)).cast("int").alias("inserted"),
            F.coalesce("n_rejected", F.lit(0)).cast("int").alias("rejected"),
            F.when(~F.col("ok"), F.lit("bad_json")).alias("reason"),
        )
    )


def batch_insert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batches' new listings to the stored ones, and the bad elements
    and batches to the rejects; per listing batch its elements, inserted and
    rejected counts."""
    t = Tables(spark, data_dir)
    appended(spark, data_dir, "listings", batch_listing_rows(batch_inserts(batch_elements(t.listing_batches), t.listings)),
             rejects=batch_rejects(t.listing_batches))
    return batch_report(t.listing_batches, t.listings)


# ------------------------------------------------------------ snapshots


def observations(landed: DataFrame, shops: DataFrame,
                 parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Accepted product observations with the stored key types."""
    return X.observed_products(landed, shops, parsed).withColumn(
        "price", F.col("price").try_cast("decimal(18,2)")
    ).withColumn("bought", F.col("bought").cast("int"))


def stored_keys(snapshots: DataFrame) -> DataFrame:
    return accepted_prices(snapshots).select("product_id", "price", "bought")


def new_snapshots(obs: DataFrame, snapshots: DataFrame, order: tuple = ("fetched_at", "fetch_id"),
                  keys: DataFrame | None = None, keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Observations whose (product, price, bought) was never stored nor seen earlier.

    One pass: the first observation per key is kept (an observation with a
    NULL price or count is a group of its own), then one anti join with plain
    equality drops keys already stored; a NULL never equals anything, so such
    observations are always kept. Finally ids already stored are dropped, so
    replaying the same pages adds nothing.

    ``keys`` are the stored (product_id, price, bought), if they are known
    already; else the payloads of ``snapshots`` are parsed for them. ``keep``
    stores the result of the first two steps.
    """
    keys = stored_keys(snapshots) if keys is None else keys
    # Only what a snapshot row is made of takes part in the aggregation.
    obs = obs.select("fetch_id", "product_id", "session_id", "source_name", "price", "bought", "fetched_at")
    null_key = F.col("price").isNull() | F.col("bought").isNull()
    first = F.min_by(F.struct(*obs.columns), F.struct(*order))
    keyed = (
        obs.groupBy("product_id", "price", "bought", F.when(null_key, F.col("fetch_id")).alias("__solo"))
        .agg(first.alias("o"))
        .select("o.*")
        .join(keys, ["product_id", "price", "bought"], "left_anti")
    )
    # Ids are unique, and the new rows are few: they go to the stored ids, not the other way round.
    keyed = keep(keyed)
    replayed = snapshots.select(F.col("id").alias("fetch_id")).join(keyed.select("fetch_id"), "fetch_id", "left_semi")
    return keyed.join(replayed, "fetch_id", "left_anti")


def snapshot_rows(fresh: DataFrame) -> DataFrame:
    return fresh.select(
        F.col("fetch_id").alias("id"), "product_id", "session_id", "source_name", "price",
        "bought", F.col("fetched_at").alias("created_at"),
    )


# ------------------------------------------------------------ home payloads


def home_pages(landed: DataFrame) -> DataFrame:
    """Usable home pages with their canonical content hash; reason 'bad_json'
    when the body is not valid JSON (or repeats a key). The hash is computed
    where the rows are read."""
    canon = jsonv.canonical("body")
    d = landed.where((F.col("kind") == "home") & usable()).select(
        "session_id", "url", "fetch_id", "source_name", "fetched_at", "body",
        F.sha2(canon, 256).alias("content"),
        F.when(canon.isNull(), F.lit("bad_json")).alias("reason"),
    )
    best = F.min_by(F.struct("fetch_id", "source_name", "fetched_at", "body", "content", "reason"),
                    F.col("fetch_id"))
    return d.groupBy("session_id", "url").agg(best.alias("w")).select("session_id", "w.*")


def home_rejects(pages: DataFrame) -> DataFrame:
    """Home pages that hold no valid JSON: (stage, row_id, product_id, reason)."""
    return pages.where(F.col("reason").isNotNull()).select(
        F.lit("insert_home_payloads").alias("stage"), F.col("fetch_id").alias("row_id"),
        F.lit(None).cast("string").alias("product_id"), "reason")


def new_home_payloads(pages: DataFrame, stored: DataFrame) -> DataFrame:
    ok = pages.where(F.col("reason").isNull())
    first = F.min_by(F.struct(*ok.columns), F.struct("fetched_at", "fetch_id"))
    stored_content = stored.select(F.sha2(jsonv.canonical("data"), 256).alias("content")).where(
        F.col("content").isNotNull()
    )
    return (
        ok.groupBy("content").agg(first.alias("p")).select("p.*")
        .join(stored_content, "content", "left_anti")
        .select(
            F.col("fetch_id").alias("home_id"), "session_id", "source_name",
            F.col("body").alias("data"), F.col("fetched_at").alias("created_at"),
        )
    )


def insert_home_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the home API payloads whose JSON content equals no stored or
    earlier payload to the stored ones, and invalid ones to the rejects; the
    appended rows."""
    t = Tables(spark, data_dir)
    pages = materialize(home_pages(t.landed_pages))
    return appended(spark, data_dir, "home_payloads", new_home_payloads(pages, t.home_payloads), rejects=home_rejects(pages))


# ------------------------------------------------------------ review pages


def parsed_markup_ids(landed: DataFrame, shops: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Second-shop products parsed in this run with a usable numeric id."""
    return (
        X.markup_products(landed, shops, raw)
        .where(F.col("reason").isNull() & F.col("id").isNotNull() & (F.col("id") != 0))
        .select("product_id", F.col("id").alias("numeric_id"))
        .distinct()
    )


def attach_snapshots(products: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each product's numeric id and its latest snapshot id (inner: none, no row)."""
    latest = latest_snapshots(snapshots.select("id", "product_id", "created_at"))
    return products.join(latest, "product_id").select(
        "product_id", "numeric_id", F.col("id").alias("snapshot_id")
    )


def snapshots_after_insert(landed: DataFrame, shops: DataFrame, snapshots: DataFrame,
                           parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Stored snapshots plus those this run's observations add (key columns only)."""
    return with_added(snapshots, snapshot_rows(new_snapshots(observations(landed, shops, parsed), snapshots)))


def with_added(snapshots: DataFrame, added: DataFrame) -> DataFrame:
    """(id, product_id, created_at) of stored and added snapshots."""
    columns = ["id", "product_id", "created_at"]
    return snapshots.select(*columns).unionByName(added.select(*columns))


def reviewed_products(landed: DataFrame, shops: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Second-shop products parsed in this run with their numeric id and latest
    snapshot, this run's included.

    A product_id may occur in both shops, so first-shop snapshots count too;
    only first-shop pages of the second shop's products are parsed for them.
    """
    markup = materialize(X.markup_pages(landed))
    # The shared pages are few: they are found by narrow columns, then read by their ids.
    first_shop = (F.col("kind") == "product") & (F.col("source_name") == FIRST_SHOP)
    ids = materialize(landed.where(first_shop).select("fetch_id", "product_id").join(
        markup.select("product_id").distinct(), "product_id", "left_semi").select("fetch_id").distinct())
    shared = landed.where(first_shop).join(ids, "fetch_id", "left_semi")
    snaps = snapshots_after_insert(landed, shops, snapshots, (X.embedded_products(shared), markup))
    return attach_snapshots(parsed_markup_ids(landed, shops, markup), snaps)


def attach_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-shop products parsed in this run with their latest snapshot id."""
    t = Tables(spark, data_dir)
    return reviewed_products(t.landed_pages, X.shop_profiles(t), t.product_snapshots)


def review_candidates(decoded: DataFrame, attached: DataFrame) -> DataFrame:
    """Decoded review pages tied to their product's latest snapshot; reason
    'no_snapshot' when the product has none."""
    ok = decoded.where(F.col("reason").isNull()).drop("reason")
    return ok.join(attached.select("product_id", "snapshot_id"), "product_id", "left").withColumn(
        "reason", F.when(F.col("snapshot_id").isNull(), F.lit("no_snapshot"))
    )


def review_rejects(candidates: DataFrame) -> DataFrame:
    """Decoded review pages that can't be stored, as their product has no snapshot."""
    return candidates.where(F.col("reason").isNotNull()).select(
        F.lit("insert_review_pages").alias("stage"), F.col("fetch_id").alias("row_id"), "product_id", "reason")


def unstored_review_pages(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """The first accepted candidate of each (product, page) that isn't stored."""
    ok = candidates.where(F.col("reason").isNull())
    first = F.min_by(F.struct(*ok.columns), F.struct("fetched_at", "fetch_id"))
    return (
        ok.groupBy("product_id", "page").agg(first.alias("r")).select("r.*")
        .join(stored.select("product_id", F.col("pages").alias("page")), ["product_id", "page"],
              "left_anti")
    )


def new_review_pages(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """The candidates to store, as review page rows."""
    return unstored_review_pages(candidates, stored).select(
        F.col("fetch_id").alias("id"),
        F.col("payload").alias("data"),
        "product_id",
        F.col("snapshot_id").alias("product_snapshot_id"),
        "session_id",
        F.col("page").alias("pages"),
        F.col("fetched_at").alias("created_at"),
    )


def insert_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed review pages whose (product, page) is new to the stored ones,
    tied to their product's latest snapshot, and pages of products without one to
    the rejects; the appended rows."""
    t = Tables(spark, data_dir)
    attached = reviewed_products(t.landed_pages, X.shop_profiles(t), t.product_snapshots)
    candidates = materialize(review_candidates(X.decoded_review_pages(t.landed_pages), attached))
    return appended(spark, data_dir, "review_pages", new_review_pages(candidates, t.review_pages), rejects=review_rejects(candidates))


def review_snapshot_checks(review_pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each review page with reason 'missing_snapshot', 'other_product' or NULL."""
    snaps = snapshots.select(F.col("id").alias("product_snapshot_id"),
                             F.col("product_id").alias("snapshot_product"))
    d = review_pages.join(snaps, "product_snapshot_id", "left")
    reason = F.when(F.col("snapshot_product").isNull(), F.lit("missing_snapshot")).when(
        F.col("snapshot_product") != F.col("product_id"), F.lit("other_product")
    )
    return d.select(
        "id", "product_id", "product_snapshot_id", reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def validate_review_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept review pages whose snapshot exists and belongs to the same product."""
    t = Tables(spark, data_dir)
    return review_snapshot_checks(t.review_pages, t.product_snapshots)


# ------------------------------------------------------------ reference SQL
# DuckDB statement stating what validate_review_snapshots returns.

VALIDATE_REVIEW_SNAPSHOTS_SQL = """
SELECT id, product_id, product_snapshot_id, reason IS NULL AS accepted, reason FROM (
  SELECT r.id, r.product_id, r.product_snapshot_id,
    CASE WHEN s.id IS NULL THEN 'missing_snapshot'
         WHEN s.product_id <> r.product_id THEN 'other_product' END AS reason
  FROM review_pages r LEFT JOIN product_snapshots s ON s.id = r.product_snapshot_id)
"""


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on a brand's collection pages in one run and absent from the
    same brand's next run in that shop: candidates for delisting.

    Reads the weekly runs of the listing log and those of the fetch log. Cards
    are the accepted listing candidates (first-shop cards on the kept pages);
    fetches without a brand have no part.
    """
    t = Tables(spark, data_dir)
    attempts = t.listing_runs.unionByName(t.landed_pages).where(F.col("kind") == "listing")
    return churn_between_runs(listing_candidates(attempts), complete_listing_runs(attempts))


def complete_listing_runs(attempts: DataFrame) -> DataFrame:
    """(source, brand, run, started) of the runs in which every page asked for
    a brand landed at last. A run cut short by a failed page says nothing
    about the products it didn't reach; a run whose pages hold no cards does."""
    pages = attempts.groupBy("source_name", "brand", "session_id", "url").agg(
        F.max(usable()).alias("landed"), F.min("fetched_at").alias("started"))
    return pages.groupBy("source_name", "brand", "session_id").agg(
        F.min("started").alias("started"), F.min("landed").alias("complete")).where("complete").drop("complete")


def churn_between_runs(candidates: DataFrame, runs: DataFrame) -> DataFrame:
    """(source, brand, run, next run, product) for products a run saw and the
    brand's next run in that shop did not. The window is bounded by the number
    of runs of a brand, not by its cards."""
    w = Window.partitionBy("source_name", "brand").orderBy("started", "session_id")
    nxt = runs.select("source_name", "brand", "session_id",
                      F.lead("session_id").over(w).alias("next_session_id")).where(
        F.col("next_session_id").isNotNull())
    items = candidates.select("source_name", "brand", "session_id", "product_id").distinct()
    later = items.select("source_name", "brand", F.col("session_id").alias("next_session_id"), "product_id")
    return (
        items.join(nxt, ["source_name", "brand", "session_id"])
        .join(later, ["source_name", "brand", "next_session_id", "product_id"], "left_anti")
        .select("source_name", "brand", "session_id", "next_session_id", "product_id")
    )
