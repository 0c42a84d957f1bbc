"""Golden rows for the KPI arithmetic: ties, zero guards, NULLs and negatives."""

from __future__ import annotations

from datetime import datetime

import pytest

from queuelens import schema as S
from queuelens.operators.kpis import hourly_kpis, queue_hourly_kpis

DAY = datetime(2025, 8, 1)


def _row(agent, minute, **counters):
    values = {c: 0 for c in S.COUNTER_COLUMNS}
    values.update(counters)
    return (DAY.replace(hour=5, minute=minute), agent, "q1", "*", "*", *[values[c] for c in S.COUNTER_COLUMNS], DAY)


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        _row("a", 0, n_answered=2, n_abandoned=1, n_abandoned_sl1=1, t_talk=100, t_hold=13, t_wait_answered=10,
             t_wait_abandoned=4, t_available=1800, t_on_acd=100, t_on_other_acd=50, t_dnd=60, t_acw=18, t_on_non_acd=30,
             t_not_available=60, t_logged_in=1800, n_outbound=3, n_outbound_acd=1, t_outbound=100, t_outbound_acd=30),
        _row("a", 30, n_answered=1, n_abandoned=1, t_talk=60, t_hold=10, t_wait_answered=7, t_wait_abandoned=5,
             t_available=1818, t_on_acd=60, t_logged_in=1800, t_outbound=5),
        _row("b", 0),
        _row("c", 0, n_outbound=4, t_outbound_acd=18),
        _row("d", 0, t_on_acd=900, t_on_other_acd=None),
        _row("d", 30, t_on_acd=100, t_on_other_acd=100, t_available=200),
        _row("e", 0, n_answered=2, n_abandoned=None),
        # breakdown rows never count
        (DAY.replace(hour=5), "a", "q1", "x", "*", *[99] * 19, DAY),
        (DAY.replace(hour=5), "a", "q1", None, "*", *[99] * 19, DAY),
    ]
    df = spark.createDataFrame(rows, S.INTERVAL_STATS)
    out = {r["agent"]: r.asDict() for r in hourly_kpis(df, "America/Lima").collect()}
    return df, out


EXPECTED = {
    "received": (5, 0, 0, 0, None),
    "answered": (3, 0, 0, 0, 2),
    "abandoned": (2, 0, 0, 0, None),
    "abandoned_5s": (1, 0, 0, 0, 0),
    "avg_talk_s": (53, None, None, None, 0),
    "hold_pct": (14.38, None, None, None, None),
    "avg_wait_answered_s": (5, None, None, None, 0),
    "avg_wait_abandoned_s": (4, None, None, None, None),
    "available_h": (1.01, 0, 0, 0.06, 0),
    "talk_h": (0.06, 0, 0, 0.31, 0),
    "dnd_h": (0.02, 0, 0, 0, 0),
    "acw_h": (0.01, 0, 0, 0, 0),
    "unavailable_h": (0.03, 0, 0, 0, 0),
    "logged_in_h": (1, 0, 0, 0, 0),
    "acd_h": (1.08, 0, 0, 0.11, 0),
    "available_pct": (93.06, None, None, 50, None),
    "talk_pct": (5.4, None, None, 275, None),
    "dnd_pct": (1.54, None, None, 0, None),
    "manual_out_calls": (2, 0, 4, 0, 0),
    "manual_out_h": (0.02, 0, -0.01, 0, 0),
    "avg_manual_out_s": (37, None, -4, None, None),
}


@pytest.mark.parametrize("kpi", list(EXPECTED))
def test_golden_kpi(golden, kpi):
    _, out = golden
    got = tuple(out[a][kpi] for a in "abcde")
    assert got == EXPECTED[kpi]


def test_golden_keys_and_hour(golden):
    _, out = golden
    assert sorted(out) == list("abcde")
    assert {r["hour_local"] for r in out.values()} == {datetime(2025, 8, 1, 0, 0)}
    assert list(next(iter(out.values()))) == list(S.KPI_ROW_COLUMNS)


def test_queue_level_sums_all_agents(golden):
    df, _ = golden
    (row,) = queue_hourly_kpis(df, "America/Lima").collect()
    # received: NULL because agent e's abandoned sum is NULL only within e; across the queue it is 5
    assert row["answered"] == 3 + 2
    assert row["abandoned"] == 2
    assert row["received"] == 7


def test_null_agent_is_one_group(spark):
    rows = [_row(None, 0, n_answered=1), _row(None, 30, n_answered=2), _row("", 0, n_answered=4)]
    out = hourly_kpis(spark.createDataFrame(rows, S.INTERVAL_STATS)).collect()
    assert sorted((r["agent"] is None, r["answered"]) for r in out) == [(False, 4), (True, 3)]


def test_report_labels_keep_order_and_spaces(golden):
    from queuelens.operators.kpis import report_labels

    df, _ = golden
    labelled = report_labels(hourly_kpis(df, "America/Lima"))
    assert labelled.columns == ["time", "cName", "cReportGroup", *S.REPORT_LABELS]
    assert "TMO s tHablado/int " in labelled.columns and "Tiempo Hablado  H" in labelled.columns
    row = {r["cName"]: r for r in labelled.collect()}["a"]
    assert row["% Hold"] == 14.38 and row["Recibidas"] == 5
