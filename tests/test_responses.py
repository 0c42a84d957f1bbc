"""Decoding saved proxy responses, their status, and loads from them."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone
from decimal import Decimal, InvalidOperation

import duckdb
import pandas as pd

from queuelens import jobs
from queuelens import schema as S
from queuelens.plans.responses_load import plan_response_load
from queuelens.sources import responses
from queuelens.sources.kpi_table import KpiTable
from queuelens.sources.responses import decode_query_frames, response_status
from queuelens.sources.tables import Dataset
from queuelens.util import fresh_dir
from tests.compare import diff_results, spark_rows

# A made-up response body in the proxy's column-major format.
SMALL_BODY = (
    '{"results": {"A": {"frames": [{'
    '"schema": {"fields": [{"name": "time"}, {"name": "cName"}, {"name": "Recibidas"}]},'
    '"data": {"values": [[1754024400000, 1.754028e12, 1754031600000], ["a", "NULL", "c"], [5, null]]}'
    "}]}}}"
)


def _responses(spark, bodies):
    now = datetime(2025, 8, 2, tzinfo=timezone.utc)
    rows = [(i, "Q1", datetime(2025, 8, 1), datetime(2025, 8, 2), now + timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, S.QUERY_RESPONSES)


def test_small_frame_decodes_to_shortest_column(spark):
    rows = decode_query_frames(_responses(spark, [SMALL_BODY])).orderBy("pos").collect()
    assert [r.pos for r in rows] == [0, 1]
    assert rows[0].fields == {"time": "1754024400000", "cName": "a", "Recibidas": "5"}
    assert rows[1].fields == {"time": "1.754028e12", "cName": "NULL", "Recibidas": None}


def test_status_reasons(spark):
    bodies = [
        SMALL_BODY,
        "",
        "   ",
        '{"results": {"A": {"frames": [',  # cut short
        '{"error": "timeout"}',
        '{"results": {"A": {"frames": []}}}',
        '{"results": {"A": {"frames": [{"schema": {"fields": [{"name": "x"}]}, "data": {"values": [[1]]}}]}}}',
        '{"results": {"A": {"frames": [{"schema": {"fields": [{"name": "time"}]}, "data": {"values": [[]]}}]}}}',
    ]
    got = {r.response_id: (r.status, r.reason, r.rows, r.ragged) for r in response_status(_responses(spark, bodies)).collect()}
    assert got == {
        0: ("ok", None, 2, True),
        1: ("failed", "empty", 0, None),
        2: ("failed", "empty", 0, None),
        3: ("failed", "invalid_json", 0, None),
        4: ("failed", "no_frame", 0, None),
        5: ("failed", "no_frame", 0, None),
        6: ("failed", "no_time_field", 0, None),
        7: ("ok", None, 0, False),
    }


def test_repeated_field_name_later_wins(spark):
    body = json.dumps({"results": {"A": {"frames": [{
        "schema": {"fields": [{"name": "time"}, {"name": "cName"}, {"name": "cName"}]},
        "data": {"values": [[1], ["first"], ["second"]]}}]}}})
    (row,) = decode_query_frames(_responses(spark, [body])).collect()
    assert row.fields == {"time": "1", "cName": "second"}


def python_decode(body):
    """Independent reference decoder: keeps number text exactly as written."""
    if body is None or not body.strip():
        return None
    try:
        doc = json.loads(body, parse_float=str, parse_int=str)
        frame = doc["results"]["A"]["frames"][0]
        names = [f["name"] for f in frame["schema"]["fields"]]
    except (ValueError, KeyError, IndexError, TypeError):
        return None
    if "time" not in names:
        return None
    cols = frame["data"]["values"]
    n = min(len(c) for c in cols[: len(names)]) if names else 0
    out = []
    for pos in range(n):
        fields = {}
        for name, col in zip(names, cols):
            v = col[pos]
            fields[name] = v if v is None or isinstance(v, str) else json.dumps(v)
        out.append((pos, fields))
    return out


def _collect_responses(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(f"SELECT response_id, queue, received_at, body FROM read_parquet('{folder}/query_responses.parquet')").fetchall()


def test_decode_matches_python_reference(spark, odd):
    expected = []
    for rid, queue, _, body in _collect_responses(odd):
        for pos, fields in python_decode(body) or []:
            expected.append((rid, queue, pos, fields))
    got = decode_query_frames(Dataset(spark, odd).query_responses())
    _, got_rows = spark_rows(got, ["response_id", "queue", "pos", "fields"])
    problem = diff_results(got_rows, expected)
    assert problem is None, problem


def _number(text, integral):
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None if integral else float(value)
    return int(value) if integral else float(value)


def _clean(v):
    if v is None or v in ("", "NULL", "null") or (v.strip() == "" and v.isspace() or v == ""):
        return None
    return v


def test_load_all_queues_matches_python_model(spark, odd):
    from zoneinfo import ZoneInfo

    configured = {r[0] for r in duckdb.sql(f"SELECT queue FROM read_parquet('{odd}/queues.parquet')").fetchall()}
    stored = {
        (r[0], r[1], r[2])
        for r in duckdb.sql(f"SELECT hour_local, agent, queue FROM read_parquet('{odd}/agent_hour_kpis.parquet')").fetchall()
    }
    seen, expected = set(), []
    lima = ZoneInfo("America/Lima")
    for rid, queue, received, body in sorted(_collect_responses(odd), key=lambda r: (r[2], r[0])):
        if queue not in configured:
            continue
        for pos, f in python_decode(body) or []:
            ms = _number(f.get("time"), True)
            if ms is None:
                continue
            hour = (datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)).astimezone(lima).replace(tzinfo=None)
            key = (hour, _clean(f.get("cName")), _clean(f.get("cReportGroup")))
            values = []
            for (name, dtype), label in zip(S.KPI_TYPES, S.REPORT_LABELS):
                text = f.get(label)
                text = None if text in ("", "NULL", "null") else text
                v = _number(text, dtype.typeName() == "long")
                values.append(None if isinstance(v, float) and math.isnan(v) else v)
            if key in seen or key in stored:
                continue
            seen.add(key)
            expected.append((*key, *values))
    ds = Dataset(spark, odd)
    got, _ = plan_response_load(ds.query_responses(), KpiTable(fresh_dir(spark, "test-kpis"), (ds.kpi_table_path(),)), ds.queues(), "America/Lima")
    _, got_rows = spark_rows(got, list(S.KPI_ROW_COLUMNS))
    assert expected
    problem = diff_results(got_rows, expected)
    assert problem is None, problem


def test_epoch_ms_job(spark, odd):
    rows = jobs.epoch_ms_to_local(spark, odd).collect()
    for r in rows:
        if r.time_ms is not None:
            utc = datetime(1970, 1, 1) + timedelta(milliseconds=r.time_ms)
            assert r.hour_local == utc - timedelta(hours=5)


def python_status(body):
    """Reference status of one body: (status, reason, rows, ragged)."""
    if body is None or not body.strip():
        return ("failed", "empty", 0, None)
    try:
        doc = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return ("failed", "invalid_json", 0, None)
    try:
        frame = doc["results"]["A"]["frames"][0]
        assert isinstance(frame, dict)
    except (KeyError, IndexError, TypeError, AssertionError):
        return ("failed", "no_frame", 0, None)
    names = [f.get("name") for f in frame.get("schema", {}).get("fields", [])]
    if "time" not in names:
        return ("failed", "no_time_field", 0, None)
    cols = frame.get("data", {}).get("values", [])
    lengths = [len(c) for c in cols]
    rows = len(python_decode(body))
    return ("ok", None, rows, len(set(lengths)) > 1)


def test_status_matches_python_reference(spark, odd, sf01):
    reasons = set()
    for folder in (odd, sf01):
        expected = [(rid, queue, *python_status(body)) for rid, queue, _, body in _collect_responses(folder)]
        got = response_status(Dataset(spark, folder).query_responses())
        _, rows = spark_rows(got, ["response_id", "queue", "status", "reason", "rows", "ragged"])
        problem = diff_results(rows, expected)
        assert problem is None, problem
        reasons |= {r[3] for r in expected}
    assert reasons >= {"no_frame", "no_time_field", None}


def test_bodies_are_split_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(responses, "TEXT_AT_ONCE", 2 * len(SMALL_BODY))
    bodies = [SMALL_BODY, None, SMALL_BODY, "", SMALL_BODY]
    parts = list(responses.split_bodies(iter([pd.Series(bodies), pd.Series([], dtype=object)])))
    assert [p["reason"].tolist() for p in parts] == [[None, "empty", None], ["empty", None]]
