"""Hourly discovery upkeep against a plain model that runs one load after the other."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from queuelens import jobs
from queuelens import schema as S
from queuelens.plans import discovery_upkeep
from queuelens.plans.discovery_upkeep import run_discovery_upkeep
from queuelens.sources.kpi_table import CommitsFailed, KpiTable
from queuelens.sources.tables import Dataset
from queuelens.util import fresh_dir

HOUR, LIMA = timedelta(hours=1), timedelta(hours=-5)
EPOCH = datetime(2025, 8, 1, 5)
_COUNTERS = ("n_answered", "n_abandoned", "t_talk", "t_available")


def _real(text):
    return None if text is None or text in ("NULL", "null") or text.strip() == "" else text


def _total(rows, name):
    values = [r[name] for r in rows if r[name] is not None]
    return sum(values) if values else None


def _kpis(rows):
    answered, abandoned, talk, free = (_total(rows, c) for c in _COUNTERS)
    received = None if answered is None or abandoned is None else answered + abandoned
    mean = int(Decimal(talk) / answered) if talk is not None and answered else None
    hours = None if free is None else float((Decimal(free) / 3600).quantize(Decimal("0.01"), ROUND_HALF_UP))
    return received, answered, mean, hours


def _fetch(folder, sql, *names):
    for name in names:
        sql = sql.replace(name, f"read_parquet('{folder}/{name}.parquet')")
    cursor = duckdb.connect().execute(sql)
    columns = [d[0] for d in cursor.description]
    return [dict(zip(columns, r, strict=True)) for r in cursor.fetchall()]


def plain_model(folder, roster, first, last):
    """Every load by itself: find new agents, pick the ranges, store the missing keys, extend the roster."""
    queues = [r["queue"] for r in _fetch(folder, "SELECT * FROM queues ORDER BY queue_order", "queues")]
    totals = defaultdict(list)
    for r in _fetch(folder, "SELECT * FROM interval_stats WHERE hkey3 = '*' AND hkey4 = '*'", "interval_stats"):
        totals[r["queue"]].append(r)
    stored = {(r["hour_local"], r["agent"], r["queue"]) for r in _fetch(folder, "SELECT * FROM agent_hour_kpis", "agent_hour_kpis")}
    marks = {q: max((h for h, _, k in stored if k == q), default=None) for q in queues}
    known, out, tick = set(roster), {}, first
    while tick <= last:
        seen = {q: [r for r in totals[q] if r["written_utc"] <= tick and r["interval_start_utc"] <= tick] for q in queues}
        start = {q: EPOCH if marks[q] is None else marks[q] - LIMA - 2 * HOUR for q in queues}
        new, reload = set(), {q for q in queues if marks[q] is None}
        for q in queues:
            agents = {_real(r["agent"]) for r in seen[q] if r["interval_start_utc"] >= start[q]} - known - new - {None}
            new |= agents
            reload |= {q} if agents else set()
        for q in queues:
            groups = defaultdict(list)
            for r in seen[q]:
                if r["interval_start_utc"] >= (EPOCH if q in reload else start[q]):
                    groups[r["interval_start_utc"].replace(minute=0, second=0), r["agent"]].append(r)
            for hour, agent in sorted(groups, key=lambda g: (g[0], g[1] is not None, g[1] or "")):
                key = (hour + LIMA, _real(agent), q)
                marks[q] = max(marks[q] or key[0], key[0])
                if key not in stored:
                    stored.add(key)
                    out[key] = (*_kpis(groups[hour, agent]), tick, q in reload)
        known |= new
        tick += HOUR
    return out, known


def _found(rows):
    return {(r.hour_local, r.agent, r.queue): (r.received, r.answered, r.avg_talk_s, r.available_h, r.tick_utc, r.backfill) for r in rows.collect()}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_upkeep_equals_plain_model(spark, odd, data_root, name):
    folder = odd if name == "odd" else os.path.join(data_root, name)
    roster = [r.agent for r in jobs.load_roster(spark, folder).collect()]
    expected, _ = plain_model(folder, roster, datetime(2025, 10, 21), datetime(2025, 10, 31, 17))
    rows = jobs.hourly_discovery_upkeep(spark, folder)
    assert {backfill for *_, backfill in expected.values()} == {True, False}
    assert rows.count() == len(expected) and _found(rows) == expected


def test_restarts_go_on_from_what_is_stored(spark, odd, monkeypatch):
    """Stopped runs of a few days each store what one long run does, roster included."""
    ds, first, last = Dataset(spark, odd), datetime(2025, 10, 21), datetime(2025, 10, 24)
    roster = jobs.load_roster(spark, odd)
    expected, known = plain_model(odd, [r.agent for r in roster.collect()], first, last)
    table, state = KpiTable(fresh_dir(spark, "test-kpis"), (ds.kpi_table_path(),)), fresh_dir(spark, "test-upkeep")

    def run(now):
        return run_discovery_upkeep(spark, ds.interval_stats(), table, ds.queues(), roster, state, jobs.settings(spark).with_now(now), first)

    def stop(*_):
        raise KeyboardInterrupt

    rows = _found(run(datetime(2025, 10, 22)))
    with monkeypatch.context() as m:  # stopped when the rows are stored and the roster is not
        m.setattr(discovery_upkeep, "save_roster", stop)
        with pytest.raises(KeyboardInterrupt):
            run(datetime(2025, 10, 23))
    rows |= _found(run(last))
    assert rows == expected and run(last).count() == 0
    appended = table.read_appended(spark)
    assert appended.count() == appended.select(*S.KEY_COLUMNS).distinct().count() == len(expected)
    assert {r.agent for r in discovery_upkeep.saved_ids(spark, f"{state}/roster").collect()} == known


def test_agent_with_outer_space_is_new_once(spark, tmp_path):
    """Made-up counters of one agent whose id ends in a space."""
    start = datetime(2025, 10, 21, 1)
    rows = [(start + i * HOUR, "ab ", "Q1", "*", "*", *[1] * len(S.COUNTER_COLUMNS), start + i * HOUR) for i in range(4)]
    stats = spark.createDataFrame(rows, S.INTERVAL_STATS)
    queues, roster = spark.createDataFrame([("Q1", 1)], S.QUEUES), spark.createDataFrame([("ab",)], "agent string")
    table, state = KpiTable(str(tmp_path / "kpis")), str(tmp_path / "state")
    for hours in (1, 2, 3):
        now = jobs.settings(spark).with_now(start + hours * HOUR)
        run_discovery_upkeep(spark, stats, table, queues, roster, state, now, start)
    alerts = spark.read.parquet(*[f"{state}/new-agents/{v}" for v in os.listdir(f"{state}/new-agents")])
    assert [(r.tick_utc, r.queue, r.agent) for r in alerts.collect()] == [(start, "Q1", "ab ")]
    stored = table.read(spark)
    assert stored.count() == 4 and stored.where(F.col("loaded_at").isNull()).count() == 0


def test_failed_queue_is_stored_by_the_next_run(spark, odd, monkeypatch):
    from queuelens.sources import kpi_table

    ds, first = Dataset(spark, odd), datetime(2025, 10, 21)
    table, state = KpiTable(fresh_dir(spark, "test-kpis")), fresh_dir(spark, "test-upkeep")
    write = kpi_table.append_kpis

    def fail_for_one(rows, table, queue, **options):
        if queue == "SOUTH_Billing":
            raise OSError("disk full")
        return write(rows, table, queue, **options)

    def run():
        return run_discovery_upkeep(spark, ds.interval_stats(), table, ds.queues(), jobs.load_roster(spark, odd), state, jobs.settings(spark).with_now(first), first)

    with monkeypatch.context() as m:
        m.setattr(kpi_table, "append_kpis", fail_for_one)
        with pytest.raises(CommitsFailed, match="SOUTH_Billing"):
            run()
    others = table.read(spark).count()
    rows = run()
    assert 0 < others < rows.count() == table.read(spark).count()
