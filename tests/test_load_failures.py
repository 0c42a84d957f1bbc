"""Loads that meet odd values, failing writes, queues without rows and an earlier roster."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from queuelens import jobs
from queuelens import schema as S
from queuelens.operators.cleaning import null_tokens
from queuelens.operators.marks import load_ranges, restrict_to_ranges
from queuelens.plans.discovery import run_discovery_load
from queuelens.plans.loads import run_load
from queuelens.plans.responses_load import number_text_to_double, number_text_to_long
from queuelens.sources import kpi_table
from queuelens.sources.kpi_table import CommitsFailed, KpiTable
from queuelens.sources.responses import decode_query_frames, response_gaps, response_status
from queuelens.sources.tables import Dataset
from queuelens.util import fresh_dir


def test_number_text(spark):
    texts = ["1.9999999", "-1.9", "1e20", "Infinity", "1.5d", "1.5e3", "x", None, "9223372036854775807", "-0.5", "1e999"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", number_text_to_long(F.col("t")), number_text_to_double(F.col("t"))).orderBy("i").collect()
    assert [r[1] for r in got] == [1, -1, None, None, None, 1500, None, None, 9223372036854775807, 0, None]
    assert [r[2] for r in got] == [1.9999999, -1.9, 1e20, None, None, 1500.0, None, None, 9.223372036854775807e18, -0.5, None]


def test_deeply_nested_body_fails_alone(spark):
    good = json.dumps({"results": {"A": {"frames": [{"schema": {"fields": [{"name": "time"}]}, "data": {"values": [[1]]}}]}}})
    rows = spark.createDataFrame([(1, "Q", "[" * 200_000), (2, "Q", good)], "response_id long, queue string, body string")
    assert {r.response_id: (r.status, r.reason) for r in response_status(rows).collect()} == {1: ("failed", "invalid_json"), 2: ("ok", None)}


def test_half_characters_stop_no_response(spark):
    """Made-up bodies whose escapes hold half a character, in a value and in a field name."""
    body = json.dumps({"results": {"A": {"frames": [{"schema": {"fields": [{"name": "time"}, {"name": "NAME"}]}, "data": {"values": [[1], ["VALUE"]]}}]}}})
    bodies = [body, body.replace("VALUE", "a\\ud800b"), body.replace("NAME", "\\udfff"), body.replace("VALUE", "\\ud83d\\ude00")]
    rows = spark.createDataFrame([(i, "Q", b) for i, b in enumerate(bodies)], "response_id long, queue string, body string")
    got = {r.response_id: r.fields for r in decode_query_frames(rows).collect()}
    assert got == {
        0: {"time": "1", "NAME": "VALUE"}, 1: {"time": "1", "NAME": "a\ufffdb"},
        2: {"time": "1", "\ufffd": "VALUE"}, 3: {"time": "1", "NAME": "\U0001f600"},
    }
    assert response_status(rows).where("status = 'ok'").count() == len(bodies)


def test_decoder_runs_once_per_body(spark, odd):
    plan = jobs.null_tokens(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_status_adds_up(spark, odd):
    status = jobs.load_all_queues_status(spark, odd)
    assert status.agg(F.sum("inserted")).first()[0] == jobs.load_all_queues(spark, odd).count()
    assert status.where("inserted + skipped <> rows_read or (status = 'failed' and rows_read > 0)").count() == 0


def test_failed_queue_is_named_and_loads_on_rerun(spark, odd, monkeypatch):
    ds, st = Dataset(spark, odd), jobs.settings(spark)
    table = KpiTable(fresh_dir(spark, "test-failures"))
    write = kpi_table.append_kpis

    def fail_for_one(rows, table, queue, **options):
        if queue == "SOUTH_Billing":
            raise OSError("disk full")
        return write(rows, table, queue, **options)

    monkeypatch.setattr(kpi_table, "append_kpis", fail_for_one)
    with pytest.raises(CommitsFailed, match="SOUTH_Billing"):
        run_load(spark, ds.interval_stats(), table, ds.queues(), st)
    stored = {r[0] for r in table.read(spark).select("queue").distinct().collect()}
    assert len(stored) > 3 and "SOUTH_Billing" not in stored
    monkeypatch.undo()
    again = {r[0] for r in run_load(spark, ds.interval_stats(), table, ds.queues(), st).inserted.select("queue").distinct().collect()}
    assert again == {"SOUTH_Billing"}


def test_queue_without_rows_does_not_widen_other_scans(spark, odd):
    ds, st = Dataset(spark, odd), jobs.settings(spark)
    marks = spark.sql("SELECT 'EAST_Renewals' AS queue, 1 AS queue_order, TIMESTAMP_NTZ '2025-10-30 10:00:00' AS hwm_local"
                      " UNION ALL SELECT 'SOUTH_Collections', 2, NULL")
    rows = restrict_to_ranges(ds.interval_stats(), load_ranges(marks, st))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Or(And(Eq" in plan[plan.index("PushedFilters"):], "each queue's own range reaches the scan"
    oldest = rows.where("queue = 'EAST_Renewals'").agg(F.min("interval_start_utc")).first()[0]
    assert oldest >= datetime(2025, 10, 30, 13)


def test_second_discovery_run_knows_the_agents(spark, odd):
    ds, st = Dataset(spark, odd), jobs.settings(spark)
    table, folder = KpiTable(fresh_dir(spark, "test-discovery"), (ds.kpi_table_path(),)), fresh_dir(spark, "test-roster")
    runs = [run_discovery_load(spark, ds.interval_stats(), table, ds.queues(), jobs._roster(spark, ds), folder, st) for _ in range(2)]
    assert runs[0].new_agents.count() > 0 and runs[1].new_agents.count() == 0
    marked = {r[0] for r in table.read(spark).select("queue").distinct().collect()}
    assert not [r for r in runs[1].ranges.collect() if r["backfill"] and r["queue"] in marked]


def test_response_gaps_of_made_up_ranges(spark):
    good = json.dumps({"results": {"A": {"frames": [{"schema": {"fields": [{"name": "time"}]}, "data": {"values": [[]]}}]}}})
    hour = lambda h: datetime(2025, 8, 1, h)
    rows = [
        ("A", 1, 3, good), ("A", 3, 4, good), ("A", 3, 4, good), ("A", 6, 8, good), ("A", 7, 12, good), ("A", 5, 5, good),
        ("A", 4, 6, ""), ("A", 2, 5, "x"), ("A", 0, 4, ""), ("B", 0, 12, "x"), ("C", 0, 23, good), ("other", 0, 1, good),
    ]
    rows = [(i, q, hour(a), hour(b), datetime(2025, 8, 2), body) for i, (q, a, b, body) in enumerate(rows)]
    queues = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3), ("D", 4)], S.QUEUES)
    gaps = response_gaps(spark.createDataFrame(rows, S.QUERY_RESPONSES), queues, hour(0), hour(10))
    assert sorted(map(tuple, gaps.collect())) == [
        ("A", hour(0), hour(1), 1), ("A", hour(4), hour(6), 2), ("B", hour(0), hour(10), 1), ("D", hour(0), hour(10), 0),
    ]


def test_null_tokens_leaves_other_values_alone(spark):
    values = {"time": "NULL", "a": "NULL", "b": "null", "c": "", "d": " NULL ", "e": "Null", "f": "  ", "g": None, "NULL": "x"}
    rows = spark.createDataFrame([(1, values), (2, {}), (3, None)], "pos int, fields map<string,string>")
    cleaned = {k: None if k in "abc" else v for k, v in values.items()}
    assert {r.pos: r.fields for r in null_tokens(rows).collect()} == {1: cleaned, 2: {}, 3: None}
