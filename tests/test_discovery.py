"""Discovery loads against a queue-at-a-time model run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from queuelens import jobs
from queuelens.plans.discovery import run_discovery_load
from queuelens.plans.loads import CLEANED_BATCH_CTE, INCREMENTAL_RANGES_CTE, ROSTER_IDS_CTE
from tests.compare import TABLES

EPOCH = "TIMESTAMP '2025-08-01 05:00:00'"
NOW = "TIMESTAMP '2025-10-31 17:00:00'"


def sequential_model(folder: str, scope: str):
    """Visit queues in order, one range query per queue, growing the roster queue by queue."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(f"CREATE TABLE ranges AS WITH {ROSTER_IDS_CTE}, {INCREMENTAL_RANGES_CTE} SELECT * FROM ranges")
    roster = {r[0] for r in con.execute(f"WITH {ROSTER_IDS_CTE} SELECT agent FROM roster").fetchall()}
    initial = set(roster)
    queues = [r[0] for r in con.execute("SELECT queue FROM queues ORDER BY queue_order").fetchall()]
    rows, alerts = [], []

    def batch(queue, start):
        sql = f"""WITH batch_rows AS (
            SELECT * FROM interval_stats WHERE hkey3 = '*' AND hkey4 = '*' AND queue = ?
              AND interval_start_utc BETWEEN {start} AND {NOW}),
            {CLEANED_BATCH_CTE}
            SELECT * FROM cleaned c"""
        return con.execute(sql, [queue]).fetchall()

    for q in queues:
        start = f"(SELECT start_utc FROM ranges WHERE queue = '{q}')"
        probe = batch(q, start)
        if not probe:
            continue
        agents = {r[1] for r in probe if r[1] is not None}
        known = roster if scope == "first_queue" else initial
        new = sorted(agents - known)
        alerts += [(q, a) for a in new]
        final = batch(q, EPOCH) if new else probe
        roster |= set(new)
        stored = con.execute(
            "SELECT hour_local, agent, queue FROM agent_hour_kpis WHERE queue = ?", [q]
        ).fetchall()
        stored_keys = set(stored)
        rows += [r for r in final if (r[0], r[1], r[2]) not in stored_keys]
    return rows, alerts, roster


def test_backfill_queues_marks_first_queue(spark, odd):
    plan = jobs.backfill_queues(spark, odd).collect()
    by_agent = {}
    for r in plan:
        by_agent.setdefault(r.agent, []).append(r)
    for rows in by_agent.values():
        firsts = [r for r in rows if r.first_queue]
        assert len(firsts) == 1
        assert firsts[0].queue_order == min(r.queue_order for r in rows)
