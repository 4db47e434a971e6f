"""Queries against their DuckDB reference SQL over the shared test tables."""

from __future__ import annotations

import pytest

from shelfwatch.operators import catalog
from shelfwatch.sources import landed
from tests.compare import duckdb_rows


def test_fetch_latency_quantiles_are_within_bounds(spark, sf001):
    """The approximate quantiles are delays that occur, ranked within 1% of the
    exact rank, checked against the exact delays of each group."""
    got = {(r.source_name, r.kind, r.day): r for r in landed.fetch_latency_quantiles(spark, sf001).collect()}
    exact = duckdb_rows(sf001, """
        SELECT source_name, kind, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
          list(CAST(epoch_us(landed_at) - epoch_us(fetched_at) AS DOUBLE) / 1e6 ORDER BY 1) AS delays
        FROM (SELECT DISTINCT fetch_id, source_name, kind, fetched_at, landed_at FROM landed_pages)
        GROUP BY ALL""")
    assert len(got) == len(exact)
    for source, kind, day, delays in exact:
        r = got[(source, kind, day)]
        delays = sorted(delays)
        n = len(delays)
        assert r.attempts == n and r.max_delay_seconds == pytest.approx(delays[-1])
        for q, v in ((0.5, r.p50_delay_seconds), (0.99, r.p99_delay_seconds)):
            ranks = [i + 1 for i, x in enumerate(delays) if x == pytest.approx(v)]
            target = -(-q * n // 1)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
