"""Roster reading, saving and growth."""

from __future__ import annotations

import os

from queuelens.operators.agents import extend_roster


def _lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no long, line string")


def test_extend_never_shrinks_and_skips_blank(spark):
    roster = spark.createDataFrame([(1, "A"), (2, "b")], "line_no long, agent string")
    new = spark.createDataFrame([("Q", "B"), ("Q", None), ("Q", " "), ("Q", "A")], "queue string, agent string")
    assert sorted(r.agent for r in extend_roster(roster, new).collect()) == ["A", "B", "b"]
