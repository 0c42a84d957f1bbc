"""Active agents against exact counts, and the call forecast against what came."""

from __future__ import annotations

import os
from datetime import timedelta

import duckdb
import pytest

from queuelens import jobs
from queuelens.functions.text import sql_clean_key

_ROWS = f"""
    SELECT *, CAST(timezone('America/Lima', timezone('UTC', interval_start_utc)) AS TIMESTAMP) AS t
    FROM read_parquet('FOLDER/interval_stats.parquet')
    WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM read_parquet('FOLDER/queues.parquet'))"""


def test_active_agents_are_close_to_exact(spark, odd, sf01):
    for folder in (odd, sf01):
        sql = f"""
            WITH r AS (SELECT DISTINCT CAST(t AS DATE) AS day, queue, agent FROM ({_ROWS}) WHERE {sql_clean_key('agent')} IS NOT NULL),
            d AS (SELECT CAST(unnest(range(DATE '2025-08-01', DATE '2025-11-01', INTERVAL 1 DAY)) AS DATE) AS day)
            SELECT d.day, r.queue, count(DISTINCT r.agent) FROM d JOIN r ON r.day <= d.day AND r.day > d.day - 30
            GROUP BY GROUPING SETS ((d.day, r.queue), (d.day))"""
        exact = {(day, queue): n for day, queue, n in duckdb.sql(sql.replace("FOLDER", folder)).fetchall()}
        got = {(r.date_local, r.queue): r.agents_approx for r in jobs.active_agents_30d(spark, folder).collect()}
        assert len(got) == 92 * 15 and exact.keys() <= got.keys()
        for key, n in got.items():
            true = exact.get(key, 0)
            assert abs(n - true) <= (0 if true == 0 else 1 if true < 20 else 0.05 * true)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, data_root, name):
    folder = os.path.join(data_root, name)
    sound = "CASE WHEN {0} BETWEEN 0 AND 10000 THEN {0} ELSE 0 END"
    calls = f"sum({sound.format('n_answered')} + {sound.format('n_abandoned')})"
    rows = duckdb.sql(f"SELECT queue, date_trunc('hour', t) AS hour, {calls} FROM ({_ROWS}) GROUP BY ALL".replace("FOLDER", folder)).fetchall()
    actual = {(queue, hour): int(n) for queue, hour, n in rows}
    week = timedelta(days=7)
    forecast = jobs.queue_call_forecast(spark, folder).collect()
    assert len(forecast) == 14 * 168 and all(r.expected_calls >= 0 for r in forecast)
    came = [actual.get((r.queue, r.hour_local), 0) for r in forecast]
    error = sum((r.expected_calls - n) ** 2 for r, n in zip(forecast, came, strict=True))
    repeated = sum((actual.get((r.queue, r.hour_local - week), 0) - n) ** 2 for r, n in zip(forecast, came, strict=True))
    assert error <= 0.8 * repeated
    assert 0.5 < sum(r.expected_calls for r in forecast) / sum(came) < 2
