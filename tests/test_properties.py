"""Properties of the jobs: partition counts and batch splits change nothing."""

from __future__ import annotations

import os

from shelfwatch.operators import history, ingest
from shelfwatch.sources.tables import SCHEMAS


def _data_folder(spark, sf001: str, folder: str, landed) -> str:
    """A data folder with the given landed pages and every other table as is."""
    os.makedirs(folder, exist_ok=True)
    for name in SCHEMAS:
        if name != "landed_pages":
            os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    landed.write.mode("overwrite").parquet(os.path.join(folder, "landed_pages.parquet"))
    return folder


def test_days_and_weeks_do_not_depend_on_the_session_time_zone(spark, sf001):
    from shelfwatch.operators import catalog, reviews
    from shelfwatch.sources import landed

    queries = [history.daily_price_series, history.brand_daily_summary, catalog.catalog_growth_weekly,
               landed.distinct_products_approx, reviews.review_rating_trend]
    old = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for tz in ("UTC", "Asia/Ho_Chi_Minh"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            seen.append([sorted(map(tuple, q(spark, sf001).collect()), key=repr) for q in queries])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert seen[0] == seen[1]
