"""Streaming monitors: arrival-ordered files, restarts on the same checkpoint, batch equality."""

from __future__ import annotations

from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from queuelens import jobs
from queuelens import schema as S
from queuelens.operators.agents import STREAM_NEW_AGENTS_SQL
from queuelens.sources.kpi_table import KpiTable, scan_kpi_table
from queuelens.sources.tables import Dataset
from queuelens.streaming import changelog, hourly
from queuelens.streaming.hourly import start_hourly_kpis_stream
from queuelens.streaming.monitors import STREAM_QUEUE_HOUR_VOLUME_SQL, run_new_agents_stream, run_queue_hour_volume_stream
from tests.compare import diff_results, duckdb_rows, spark_rows


def _arrival_chunks(folder, n):
    table = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/interval_stats.parquet') ORDER BY written_utc").arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def _write(chunk: pa.Table, path):
    pq.write_table(chunk, str(path), coerce_timestamps="us")


@pytest.mark.parametrize("monitor", ["volume", "new_agents"])
def test_restart_neither_loses_nor_repeats(spark, odd, tmp_path, monitor, monkeypatch):
    monkeypatch.setattr(changelog, "FOLD_BATCHES", 2)
    ds = Dataset(spark, odd)
    src = tmp_path / "arrivals"
    src.mkdir()
    chunks = _arrival_chunks(odd, 4)
    state = str(tmp_path / "state")

    def run():
        if monitor == "volume":
            return run_queue_hour_volume_stream(spark, str(src), ds.queues(), "America/Lima", state)
        return run_new_agents_stream(spark, str(src), ds.queues(), jobs._roster(spark, ds), state)

    for i in range(2):
        _write(chunks[i], src / f"part-{i}.parquet")
    partial = run().count()
    for i in range(2, 4):
        _write(chunks[i], src / f"part-{i}.parquet")
    run()
    final = run()  # a restart with nothing new changes nothing
    assert len(list((tmp_path / "state" / "snapshots").iterdir())) == 1
    sql = STREAM_QUEUE_HOUR_VOLUME_SQL if monitor == "volume" else STREAM_NEW_AGENTS_SQL
    columns, expected = duckdb_rows(odd, sql)
    _, got = spark_rows(final, columns)
    problem = diff_results(got, expected)
    assert problem is None, problem
    assert 0 < partial <= len(expected)


def _backlog(spark, tmp_path):
    """Three counter files with one row each, and the queue they belong to."""
    src = tmp_path / "arrivals"
    for hour in (8, 9, 10):
        at = datetime(2025, 10, 1, hour)
        row = (at, "someone", "q", "*", "*", *[1] * len(S.COUNTER_COLUMNS), at)
        spark.createDataFrame([row], S.INTERVAL_STATS).coalesce(1).write.mode("append").parquet(str(src))
    return src, spark.createDataFrame([("q", 1)], S.QUEUES)


@pytest.mark.parametrize("monitor", ["volume", "new_agents"])
def test_backlog_of_files_is_one_batch(spark, tmp_path, monitor):
    src, queues = _backlog(spark, tmp_path)
    state = str(tmp_path / "state")
    if monitor == "volume":
        run_queue_hour_volume_stream(spark, str(src), queues, "America/Lima", state)
    else:
        run_new_agents_stream(spark, str(src), queues, spark.createDataFrame([("known",)], "agent string"), state)
    assert [p.name for p in (tmp_path / "state" / "changes" / "span=0").iterdir()] == ["number=0"]


def test_upkeep_loads_a_backlog_of_files_once(spark, tmp_path, monkeypatch):
    src, queues = _backlog(spark, tmp_path)
    ticks = []
    monkeypatch.setattr(hourly, "run_load", lambda spark, stats, table, queues, settings, allow_list: ticks.append(stats.count()))
    st = jobs.settings(spark)
    start_hourly_kpis_stream(spark, str(src), queues, KpiTable(str(tmp_path / "kpis")), str(tmp_path / "state"), st).awaitTermination()
    assert ticks == [3]


def test_jobs_read_single_file_tables(spark, odd):
    assert jobs.stream_queue_hour_volume(spark, odd).count() > 0


def test_running_upkeep_loads_files_that_arrive_later(spark, odd, tmp_path):
    ds = Dataset(spark, odd)
    src, st = tmp_path / "arrivals", jobs.settings(spark)
    src.mkdir()
    table = KpiTable(str(tmp_path / "kpis"))
    days = ["2025-08-03", "2025-08-04", "2025-08-05"]

    def arrive(since, until):
        picked = f"SELECT * FROM read_parquet('{odd}/interval_stats.parquet') WHERE written_utc >= '{since}' AND written_utc < '{until}'"
        duckdb.sql(f"COPY ({picked}) TO '{tmp_path}/{since}.parquet'")
        (tmp_path / f"{since}.parquet").rename(src / f"{since}.parquet")

    arrive(*days[:2])
    query = start_hourly_kpis_stream(spark, str(src), ds.queues(), table, str(tmp_path / "state"), st, every="1 second")
    try:
        query.processAllAvailable()
        before = table.read(spark).agg(F.max("hour_local")).first()[0]
        arrive(*days[1:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert before < datetime(2025, 8, 4) < table.read(spark).agg(F.max("hour_local")).first()[0]
