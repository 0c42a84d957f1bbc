"""Row filters on the interval counters.

All comparisons are exact: text is neither trimmed nor case-folded, and NULL
never matches.  Literal bounds are plain column predicates, so they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.time import ntz_literal
from queuelens.util import broadcast_if_small

TOTAL_MARKER = "*"


def total_rows_condition(stats: DataFrame | None = None) -> Column:
    """Both hierarchy keys equal the literal '*' (the agent-queue total row)."""
    return (F.col("hkey3") == TOTAL_MARKER) & (F.col("hkey4") == TOTAL_MARKER)


def filter_total_rows(stats: DataFrame) -> DataFrame:
    """Keep agent-queue total rows; breakdown rows and NULL keys are dropped."""
    return stats.where(total_rows_condition())


def filter_time_range(stats: DataFrame, start_utc: datetime, end_utc: datetime) -> DataFrame:
    """Keep rows with ``start_utc <= interval_start_utc <= end_utc`` (both inclusive)."""
    ts = F.col("interval_start_utc")
    return stats.where((ts >= ntz_literal(start_utc)) & (ts <= ntz_literal(end_utc)))


def filter_queues(stats: DataFrame, queues: DataFrame) -> DataFrame:
    """Keep rows whose queue equals a configured queue exactly (broadcast semi join)."""
    configured = broadcast_if_small(queues.select("queue").where(F.col("queue").isNotNull()))
    return stats.join(configured, on="queue", how="left_semi").select(*stats.columns)


def filter_agents(stats: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Keep rows whose agent equals an allow-listed id exactly.

    ``allow_list`` has an ``agent`` column; repeated ids do not repeat rows.
    """
    allowed = broadcast_if_small(allow_list.select("agent").where(F.col("agent").isNotNull()).distinct())
    return stats.join(allowed, on="agent", how="left_semi").select(*stats.columns)


# Reference SQL (DuckDB) of the filters, with the time-range job's bounds.
FILTER_TOTAL_ROWS_SQL = "SELECT * FROM interval_stats WHERE hkey3 = '*' AND hkey4 = '*'"
FILTER_TIME_RANGE_SQL = """\
SELECT * FROM interval_stats
WHERE interval_start_utc BETWEEN TIMESTAMP '2025-10-01 05:00:00' AND TIMESTAMP '2025-10-08 05:00:00'
"""
FILTER_QUEUES_SQL = "SELECT * FROM interval_stats WHERE queue IN (SELECT queue FROM queues)"
HOUR_BUCKET_SQL = "SELECT interval_start_utc, date_trunc('hour', interval_start_utc) AS hour_utc FROM interval_stats"
SCAN_INTERVAL_STATS_SQL = "SELECT * FROM interval_stats"
