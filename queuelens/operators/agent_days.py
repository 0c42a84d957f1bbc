"""Agents by day: stored summaries for counting active agents, and working shifts.

A summary is a sketch of fixed size that estimates how many different agents it has
seen.  Summaries merge, so any span of days is counted without the counters, and an
agent of several days or queues counts once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions import utc_to_local
from queuelens.functions.text import sql_clean_key
from queuelens.operators.agents import known_agent
from queuelens.operators.filters import filter_queues, total_rows_condition

# 2**14 registers: a standard error under 1 % in at most 16 KB.
_SKETCH_SIZE = 14


def _agent_rows(stats: DataFrame, queues: DataFrame) -> DataFrame:
    """Total rows of configured queues that name an agent."""
    return filter_queues(stats.where(total_rows_condition() & known_agent().isNotNull()), queues)


def daily_agent_summaries(stats: DataFrame, queues: DataFrame, zone: str) -> DataFrame:
    """One summary of the agents with rows per ``date_local`` and ``queue``."""
    day = F.to_date(utc_to_local(F.col("interval_start_utc"), zone)).alias("date_local")
    return _agent_rows(stats, queues).groupBy(day, "queue").agg(F.hll_sketch_agg("agent", F.lit(_SKETCH_SIZE)).alias("agents"))


def active_agents(summaries: DataFrame, queues: DataFrame, first: date, last: date, days: int = 30) -> DataFrame:
    """Estimated different agents of the ``days`` up to each date from ``first`` to ``last``.

    One row per date and queue, and one per date with ``queue`` NULL for all queues
    together; 0 where nobody was active.
    """
    everybody = summaries.groupBy("date_local").agg(F.hll_union_agg("agents").alias("agents"))
    daily = summaries.select("date_local", "queue", "agents").unionByName(everybody.withColumn("queue", F.lit(None).cast("string")))
    until = F.sequence(F.greatest("date_local", F.lit(first)), F.least(F.date_add("date_local", days - 1), F.lit(last)))
    counts = F.col("date_local").between(F.date_sub(F.lit(first), days - 1), F.lit(last))
    spans = daily.where(counts).select(F.explode(until).alias("date_local"), "queue", "agents")
    estimated = spans.groupBy("date_local", "queue").agg(F.hll_sketch_estimate(F.hll_union_agg("agents")).alias("agents_approx"))

    names = queues.select("queue").distinct().unionByName(queues.sparkSession.createDataFrame([(None,)], "queue string"))
    grid = names.select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date_local"), "queue")
    same = (grid["date_local"] == estimated["date_local"]) & grid["queue"].eqNullSafe(estimated["queue"])
    return grid.join(estimated, same, "left").select(grid["date_local"], grid["queue"], F.coalesce("agents_approx", F.lit(0)).cast("long").alias("agents_approx"))


def agent_shifts(stats: DataFrame, queues: DataFrame, zone: str, interval_min: int = 30, break_h: int = 2) -> DataFrame:
    """Working shifts: an agent's covered time without an uncovered stretch of more than ``break_h`` hours.

    Each row covers its interval, in whatever queue.  ``covered_h`` counts overlaps once,
    ``longest_break_h`` is the longest uncovered stretch inside the shift, ``answered``
    is NULL when no row counts calls.  Rows are first summed by agent and interval, so
    a login with many rows reaches the windows as one row per interval.
    """
    rows = _agent_rows(stats, queues).groupBy("agent", "interval_start_utc").agg(F.collect_set("queue").alias("_queues"), F.sum("n_answered").alias("_answered"))
    start = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col("interval_start_utc"))
    in_order = Window.partitionBy("agent").orderBy("_start")
    rows = rows.withColumn("_start", start).withColumn("_end", start + 60 * interval_min)
    rows = rows.withColumn("_reached", F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("_gap", F.greatest(F.col("_start") - F.col("_reached"), F.lit(0)))
    begins = F.when(F.coalesce(F.col("_gap") > 3600 * break_h, F.lit(True)), 1).otherwise(0)
    rows = rows.withColumn("_begins", begins).withColumn("_shift", F.sum("_begins").over(in_order))
    covered = F.col("_end") - F.greatest("_start", F.when(F.col("_begins") == 0, F.col("_reached")))
    by_shift = rows.groupBy("agent", "_shift").agg(
        F.min("interval_start_utc").alias("_from"),
        F.timestamp_add("MINUTE", F.lit(interval_min), F.max("interval_start_utc")).alias("_to"),
        (F.sum(covered) / 3600).alias("covered_h"),
        (F.max(F.when(F.col("_begins") == 0, F.col("_gap")).otherwise(0)) / 3600).alias("longest_break_h"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_queues")))).cast("long").alias("queues"),
        F.sum("_answered").alias("answered"),
    )
    local = [utc_to_local(F.col(c), zone).alias(name) for c, name in (("_from", "start_local"), ("_to", "end_local"))]
    return by_shift.select("agent", *local, "covered_h", "longest_break_h", "queues", "answered")


# Reference SQL (DuckDB), zone America/Lima: the minutes of each shift, one by one.
AGENT_SHIFTS_SQL = f"""\
WITH rows AS (
    SELECT agent, queue, interval_start_utc AS t, n_answered FROM interval_stats
    WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues) AND {sql_clean_key('agent')} IS NOT NULL
),
minutes AS (SELECT DISTINCT agent, unnest(range(t, t + INTERVAL 30 MINUTE, INTERVAL 1 MINUTE)) AS m FROM rows),
gaps AS (SELECT *, date_diff('minute', lag(m) OVER (PARTITION BY agent ORDER BY m), m) - 1 AS gap FROM minutes),
numbered AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 120) OVER (PARTITION BY agent ORDER BY m) AS shift FROM gaps),
shifts AS (
    SELECT agent, shift, min(m) AS t0, max(m) + INTERVAL 1 MINUTE AS t1, count(*) / 60 AS covered_h,
        coalesce(max(gap) FILTER (WHERE gap <= 120), 0) / 60 AS longest_break_h
    FROM numbered GROUP BY agent, shift
)
SELECT s.agent, CAST(timezone('America/Lima', timezone('UTC', t0)) AS TIMESTAMP) AS start_local,
    CAST(timezone('America/Lima', timezone('UTC', t1)) AS TIMESTAMP) AS end_local, covered_h, longest_break_h,
    count(DISTINCT queue) AS queues, CAST(sum(n_answered) AS BIGINT) AS answered
FROM shifts s JOIN rows r ON r.agent = s.agent AND r.t >= t0 AND r.t < t1
GROUP BY ALL
"""
