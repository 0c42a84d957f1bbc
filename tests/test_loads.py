"""Load behaviour: append-only writes, reruns, audits, restarts and per-queue commits."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from queuelens import jobs
from queuelens import schema as S
from queuelens.plans.loads import incremental_new_rows, run_load
from queuelens.sources.kpi_table import KpiTable, append_kpis, scan_kpi_table
from queuelens.sources.tables import Dataset
from queuelens.util import fresh_dir


@pytest.fixture(scope="module")
def loaded(spark, odd):
    ds = Dataset(spark, odd)
    table = KpiTable(fresh_dir(spark, "test-kpis"), (ds.kpi_table_path(),))
    st = jobs.settings(spark)
    roster = jobs._roster(spark, ds)
    first = run_load(spark, ds.interval_stats(), table, ds.queues(), st, roster)
    return ds, table, st, roster, first


def test_audit_adds_up(loaded):
    _, _, _, _, first = loaded
    for r in first.audit.collect():
        assert r.rows_read == r.inserted + r.skipped
    inserted = sum(r.inserted for r in first.audit.collect())
    assert inserted == first.inserted.count() > 0


def test_rerun_inserts_nothing(spark, loaded):
    ds, table, st, roster, _ = loaded
    again = run_load(spark, ds.interval_stats(), table, ds.queues(), st, roster)
    assert again.inserted.count() == 0
    assert all(r.inserted == 0 for r in again.audit.collect())


def test_rerun_after_a_stop_before_the_marks_inserts_nothing(spark, odd, monkeypatch):
    ds, st = Dataset(spark, odd), jobs.settings(spark)
    table = KpiTable(fresh_dir(spark, "test-kpis"))

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(KpiTable, "write_marks", stop)
    with pytest.raises(KeyboardInterrupt):
        run_load(spark, ds.interval_stats(), table, ds.queues(), st)
    stored = table.read(spark).count()
    monkeypatch.undo()
    again = run_load(spark, ds.interval_stats(), KpiTable(table.path), ds.queues(), st)
    assert stored > 0 and again.inserted.count() == 0 and table.read(spark).count() == stored


def test_stored_rows_never_change_and_keys_stay_unique(spark, loaded):
    ds, table, _, _, first = loaded
    stored = scan_kpi_table(spark, ds.kpi_table_path())
    whole = table.read(spark)
    assert whole.count() == stored.count() + first.inserted.count()
    appended = table.read_appended(spark)
    keys = appended.groupBy("hour_local", "agent", "queue").count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert appended.select("loaded_at").distinct().count() <= appended.select("queue").distinct().count()


def test_each_queue_commits_to_its_own_folder(loaded):
    _, table, _, _, first = loaded
    folders = [d for d in os.listdir(table.path) if d.startswith("queue_key=")]
    assert len(folders) == len([c for c in first.commits.values() if c["loaded_at"]])
    assert all(c["error"] is None for c in first.commits.values())


def test_restart_catches_up_from_marks(spark, odd):
    """A run after a long outage loads everything since the stored marks, as an on-time run would."""
    ds = Dataset(spark, odd)
    st = jobs.settings(spark)
    roster = jobs._roster(spark, ds)
    table = KpiTable(fresh_dir(spark, "test-kpis"), (ds.kpi_table_path(),))
    early = st.with_now(st.now - timedelta(days=3))
    run_load(spark, ds.interval_stats(), table, ds.queues(), early, roster)
    run_load(spark, ds.interval_stats(), table, ds.queues(), st, roster)
    late = run_load(spark, ds.interval_stats(), table, ds.queues(), st, roster)
    assert late.inserted.count() == 0
    # every key a single on-time load would add is stored after the restart
    fresh = incremental_new_rows(ds.interval_stats(), scan_kpi_table(spark, ds.kpi_table_path()), ds.queues(), st, roster)
    stored = table.read(spark).select("hour_local", "agent", "queue")
    missing = fresh.join(stored, [fresh[c].eqNullSafe(stored[c]) for c in ("hour_local", "agent", "queue")], "left_anti")
    assert missing.count() == 0


def test_empty_append_writes_nothing(spark, odd):
    table = KpiTable(fresh_dir(spark, "test-kpis"))
    empty = scan_kpi_table(spark, os.path.join(odd, "missing-table.parquet"))
    assert empty.count() == 0 and empty.columns[-1] == "loaded_at"
    assert append_kpis(empty.drop("loaded_at"), table, "q") is None
    assert not os.path.exists(table.path)


def test_closed_hours_stop_before_current_hour(spark, odd):
    rows = jobs.closed_hours_load(spark, odd)
    newest = rows.agg(F.max("hour_local")).first()[0]
    st = jobs.settings(spark)
    assert newest is None or newest < datetime(2025, 10, 31, 12, 0)  # 17:00 UTC is 12:00 in Lima
    assert st.now == datetime(2025, 10, 31, 17, 0)


def test_kept_marks_equal_a_scan_of_the_table(spark, loaded):
    _, table, _, _, _ = loaded
    kept = {(r.queue, r.hwm_local) for r in table.stored_marks(spark).collect()}
    scanned = table.read(spark).groupBy("queue").agg(F.max("hour_local").alias("m")).collect()
    assert kept == {(r.queue, r.m) for r in scanned}
    assert os.path.isdir(table.marks_folder)


def test_appends_land_in_queue_and_month_folders(loaded):
    _, table, _, _, _ = loaded
    queue_dirs = [d for d in os.listdir(table.path) if d.startswith("queue_key=")]
    months = {m for d in queue_dirs for m in os.listdir(os.path.join(table.path, d)) if m.startswith("month_local=")}
    assert queue_dirs and months
    assert all(m.endswith("-01") for m in months)


def test_append_kpis_job_adds_one_queue(spark, odd):
    from queuelens.sql import reference_sql_without_load_time
    from tests.compare import duckdb_rows

    whole = jobs.append_kpis(spark, odd)
    stored = scan_kpi_table(spark, os.path.join(odd, "agent_hour_kpis.parquet"))
    _, backfill = duckdb_rows(odd, reference_sql_without_load_time()["backfill_from_epoch"])
    billing = [r for r in backfill if r[2] == jobs.APPEND_QUEUE]
    assert whole.count() == stored.count() + len(billing)
    appended = whole.where(F.col("loaded_at") > F.lit("2026-01-01").cast("timestamp"))
    assert appended.count() == len(billing)
    assert appended.select("loaded_at").distinct().count() == 1


def test_commits_pick_their_rows_in_many_tasks(spark, tmp_path):
    """No task of a queue's commit reads the rows of all queues."""
    hour = datetime(2025, 10, 1)
    rows = spark.createDataFrame([(hour, f"a{i}", f"q{i % 2}", *[None] * len(S.KPI_COLUMNS)) for i in range(80)], S.KPI_ROW)
    context = spark.sparkContext
    context.setJobGroup("one-commit", "append")
    try:
        append_kpis(rows, KpiTable(str(tmp_path / "kpis")), "q0", row_count=40)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("one-commit") for s in tracker.getJobInfo(job).stageIds]
    assert max(info.numTasks for info in map(tracker.getStageInfo, stages) if info) == rows.rdd.getNumPartitions() > 1
