"""Declared schemas of the stored and landed tables, and their readers.

Every table is read with an explicit schema: no inference pass over the
files, and a file with a drifted column type fails loudly instead of
silently changing the plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I, _TS = T.LongType(), T.StringType(), T.IntegerType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_ATTEMPTS = _schema(
    ("fetch_id", _L), ("session_id", _S), ("source_name", _S), ("kind", _S), ("url", _S),
    ("brand", _S), ("product_id", _S), ("page", _I), ("status", _I), ("body", _S),
    ("fetched_at", _TS), ("landed_at", _TS),
)

_SNAPSHOTS = _schema(
    ("id", _L), ("product_id", _S), ("session_id", _S), ("source_name", _S), ("data", _S), ("created_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "landed_pages": _ATTEMPTS,
    "listing_runs": _ATTEMPTS,
    "session_events": _schema(
        ("event_id", _L), ("session_id", _S), ("source_name", _S), ("event", _S),
        ("status", _S), ("inserted", _I), ("at", _TS),
    ),
    "listings": _schema(
        ("listing_id", _L), ("session_id", _S), ("source_name", _S), ("product_id", _S),
        ("brand_id", _S), ("created_at", _TS), ("data", _S),
    ),
    "product_snapshots": _SNAPSHOTS,
    "snapshot_archive": _SNAPSHOTS,
    "review_pages": _schema(
        ("id", _L), ("data", _S), ("product_id", _S), ("product_snapshot_id", _L),
        ("session_id", _S), ("pages", _I), ("created_at", _TS),
    ),
    "home_payloads": _schema(
        ("home_id", _L), ("session_id", _S), ("source_name", _S), ("data", _S), ("created_at", _TS),
    ),
    "upkeep_log": _schema(
        ("entry_id", _L), ("run_id", _S), ("action", _S), ("table_name", _S), ("path", _S), ("row_count", _L),
        ("bytes", _L), ("logged_at", _TS),
    ),
    "listing_batches": _schema(
        ("batch_id", _L), ("session_id", _S), ("source_name", _S), ("products", _S),
        ("submitted_at", _TS),
    ),
    "deletion_requests": _schema(
        ("request_id", _L), ("target", _S), ("session_id", _S), ("snapshot_id", _L),
        ("requested_at", _TS),
    ),
    "brand_target_lines": _schema(
        ("line_id", _L), ("list_name", _S), ("line_no", _I), ("line", _S),
    ),
    "shop_sources": _schema(
        ("source_name", _S), ("base_url", _S), ("brands_url", _S), ("listing_url_template", _S),
        ("product_url_template", _S), ("review_url_template", _S), ("review_org_id", _S),
        ("review_page_size", _I), ("max_listing_pages", _I), ("price_divisor", _I),
        ("label_suffix", _S), ("extractor", _S),
    ),
}

# Stored tables as jobs write them: the promoted columns ride along.
_WRITTEN_SNAPSHOTS = T.StructType(
    _SNAPSHOTS.fields + [T.StructField("price", T.DecimalType(18, 2), True), T.StructField("bought", _I, True)]
)

WRITTEN_SCHEMAS: dict[str, T.StructType] = {
    "listings": T.StructType(SCHEMAS["listings"].fields + [T.StructField("product_url", _S, True)]),
    "product_snapshots": _WRITTEN_SNAPSHOTS,
    "snapshot_archive": _WRITTEN_SNAPSHOTS,
    "review_pages": SCHEMAS["review_pages"],
    "home_payloads": SCHEMAS["home_payloads"],
    "session_events": SCHEMAS["session_events"],
}

# The two shops, by their profile names in shop_sources.
FIRST_SHOP = "mocha_beauty"
SECOND_SHOP = "sencha_skin"


def table_path(base_dir: str, name: str) -> str:
    """Location of a table under a data folder: ``<dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).listings``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
