"""Diagnostics over the counters: how their groupings are dealt over tasks."""

from __future__ import annotations

from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import pytest

from queuelens import schema as S
from queuelens.operators.quality import source_repeated_rows, source_revisions


@pytest.mark.parametrize("report", [source_repeated_rows, source_revisions])
def test_rows_are_grouped_only_where_equal_keys_meet(spark, report):
    """Nearly every counter row is a group of its own, so grouping them while scanning only fills memory."""
    at, rest = datetime(2025, 10, 1), [None] * (len(S.COUNTER_COLUMNS) - 1)
    rows = [(at, None, "q", "*", "*", answered, *rest, at) for answered in (1, 1, 2)]
    found = report(spark.createDataFrame(rows, S.INTERVAL_STATS))
    text = StringIO()
    with redirect_stdout(text):
        found.explain()
    plan = text.getvalue()
    assert plan.count("Exchange") == 1
    assert plan.rindex("Aggregate") < plan.index("Exchange")
    (row,) = found.collect()
    assert row.asDict().get("copies", 2) == 2 and row.asDict().get("rows", 3) == 3
