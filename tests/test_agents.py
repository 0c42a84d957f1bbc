"""Agent views without exact SQL: the approximate distinct count."""

from __future__ import annotations

import duckdb

from queuelens import jobs
from tests.compare import duckdb_rows


def test_approx_agents_within_bounds(spark, odd, sf01):
    for folder in (odd, sf01):
        _, exact = duckdb_rows(
            folder,
            """SELECT CAST(timezone('America/Lima', timezone('UTC', date_trunc('hour', interval_start_utc))) AS DATE) AS d,
                   queue, count(DISTINCT agent) AS n
               FROM interval_stats WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
               GROUP BY 1, 2""",
        )
        got = {(r.date_local, r.queue): r.agents_approx for r in jobs.approx_agents_seen(spark, folder).collect()}
        assert set(got) == {(d, q) for d, q, _ in exact}
        for d, q, n in exact:
            bound = 1 if n < 20 else round(0.05 * n)
            assert abs(got[(d, q)] - n) <= bound, (d, q, n, got[(d, q)])
    assert duckdb.__version__
