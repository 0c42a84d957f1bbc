"""Data-quality diagnostics over the counters and the stored KPI table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens import schema as S
from queuelens.functions import hour_bucket, strip_space, utc_to_local
from queuelens.functions.text import sql_strip
from queuelens.operators.filters import filter_queues, total_rows_condition
from queuelens.operators.keys import near_offset_change
from queuelens.operators.kpis import HOURLY_KPIS_SQL, hourly_kpis_with_source
from queuelens.plans.loads import CLEANED_BATCH_CTE, NOT_STORED
from queuelens.util import broadcast_if_small, null_safe_key_condition, spread_by

_KEY5 = ("interval_start_utc", "agent", "queue", "hkey3", "hkey4")


def late_rows(stats: DataFrame, queues: DataFrame, lookback: timedelta) -> DataFrame:
    """Total rows written more than ``lookback`` after the end of their UTC hour.

    Such rows arrive after the incremental window of their hour has passed, so
    an hourly load may never pick them up.  ``late_s`` counts whole seconds
    from the hour's end to the write.
    """
    rows = filter_queues(stats.where(total_rows_condition()), queues)
    hour_end = F.timestamp_add("HOUR", F.lit(1), hour_bucket(F.col("interval_start_utc")))
    late_by = F.timestamp_diff("MICROSECOND", hour_end, F.col("written_utc"))
    limit_us = int(lookback.total_seconds()) * 1_000_000
    return rows.where(late_by > F.lit(limit_us)).select(
        "interval_start_utc", "agent", "queue", "written_utc",
        F.timestamp_diff("SECOND", hour_end, F.col("written_utc")).alias("late_s"),
    )


def source_repeated_rows(stats: DataFrame) -> DataFrame:
    """Counter rows that occur more than once, identical in all 25 columns (NULLs equal)."""
    cols = list(S.INTERVAL_STATS_COLUMNS)
    counted = spread_by(stats, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def source_revisions(stats: DataFrame) -> DataFrame:
    """Counter keys whose rows carry at least two distinct tuples of the 19 counters.

    The rows are shuffled once, by key.  The first aggregation (key plus counters)
    collapses identical copies, the second groups the few versions of each key.
    """
    versions = spread_by(stats, *_KEY5).groupBy(*_KEY5, *S.COUNTER_COLUMNS).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("written_utc").alias("_first"),
        F.max("written_utc").alias("_last"),
    )
    per_key = versions.groupBy(*_KEY5).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_rows").alias("rows"),
        F.min("_first").alias("first_written_utc"),
        F.max("_last").alias("last_written_utc"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        *_KEY5, "versions", F.col("rows").cast("long"), "first_written_utc", "last_written_utc"
    )


def target_repeated_keys(target: DataFrame) -> DataFrame:
    """KPI keys stored more than once (NULLs equal), with copies and first and last load times."""
    grouped = target.groupBy(*S.KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return grouped.where(F.col("copies") > 1)


def stale_stored_hours(target: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored KPI rows that no longer match what the counters give now.

    Each stored row is matched null-safe on its key to the recomputed row.  No
    match gives ``missing_source`` true; otherwise ``differing`` lists the KPI
    columns whose values differ (NULL differs from any value, doubles are
    compared at 2 places), in report order.  Fully matching rows are dropped.
    """
    t = target.alias("t")
    r = recomputed.select(*S.KPI_ROW_COLUMNS, F.lit(True).alias("_found")).alias("r")
    joined = t.join(r, null_safe_key_condition(t, r, S.KEY_COLUMNS), "left")

    def differs(c: str):
        a, b = F.col(f"t.{c}"), F.col(f"r.{c}")
        if c in S.DOUBLE_KPIS:
            a, b = F.round(a, 2), F.round(b, 2)
        return F.when(~a.eqNullSafe(b), F.lit(c))

    names = F.array_compact(F.array(*[differs(c) for c in S.KPI_COLUMNS]))
    missing = F.col("r._found").isNull()
    out = joined.select(
        *[F.col(f"t.{c}").alias(c) for c in S.KEY_COLUMNS],
        F.col("t.loaded_at").alias("loaded_at"),
        missing.alias("missing_source"),
        F.when(missing, F.array().cast("array<string>")).otherwise(names).alias("differing"),
    )
    return out.where(F.col("missing_source") | (F.size("differing") > 0))


def target_gaps(recomputed: DataFrame, target: DataFrame, marks: DataFrame, lookback: timedelta) -> DataFrame:
    """Recomputed keys older than their queue's mark minus the lookback that are not stored.

    Incremental loads never reach below that point, so these hours stay
    missing unless a backfill runs.
    """
    lookback_s = int(lookback.total_seconds())
    floor = marks.where(F.col("hwm_local").isNotNull()).select(
        F.col("queue").alias("_mq"), F.timestamp_add("SECOND", F.lit(-lookback_s), F.col("hwm_local")).alias("_floor")
    )
    old = recomputed.join(
        broadcast_if_small(floor), (F.col("queue") == F.col("_mq")) & (F.col("hour_local") < F.col("_floor")), "left_semi"
    )
    keys = target.select(*S.KEY_COLUMNS)
    missing = old.join(keys, null_safe_key_condition(old, keys, S.KEY_COLUMNS), "left_anti")
    return missing.select(*S.KEY_COLUMNS, "received")


def unconfigured_queues(stats: DataFrame, queues: DataFrame) -> DataFrame:
    """Report groups in the counters that match no configured queue exactly.

    ``near`` is the configured queue equal to it after stripping white space
    and lower-casing both (lowest ``queue_order`` if several), else NULL.
    """
    per_queue = stats.where(F.col("queue").isNotNull()).groupBy("queue").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("interval_start_utc").alias("first_interval_utc"),
        F.max("interval_start_utc").alias("last_interval_utc"),
    )
    configured = broadcast_if_small(queues.select("queue", "queue_order"))
    other = per_queue.join(configured.select("queue"), "queue", "left_anti")
    norm = configured.select(
        F.lower(strip_space(F.col("queue"))).alias("_norm"), F.col("queue").alias("_near"), "queue_order"
    ).groupBy("_norm").agg(F.min_by("_near", "queue_order").alias("near"))
    matched = other.withColumn("_norm", F.lower(strip_space(F.col("queue")))).join(broadcast_if_small(norm), "_norm", "left")
    return matched.select("queue", F.col("rows").cast("long"), "first_interval_utc", "last_interval_utc", "near")


def kpi_outliers(kpis: DataFrame) -> DataFrame:
    """One row per (KPI row, reason) for each plain bound it breaks; NULL never breaks a bound."""
    reasons = [
        ("talk_pct_over_100", F.col("talk_pct") > 100),
        ("negative_manual_out", (F.col("manual_out_calls") < 0) | (F.col("manual_out_h") < 0)),
        ("logged_in_over_hour", F.col("logged_in_h") > 1),
        (
            "negative_counter",
            (F.col("received") < 0) | (F.col("answered") < 0) | (F.col("abandoned") < 0) | (F.col("abandoned_5s") < 0),
        ),
    ]
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons]))
    return kpis.select(*S.KEY_COLUMNS, F.explode(flags).alias("reason"))


def local_hour_collisions(stats: DataFrame, zone: str) -> DataFrame:
    """Local KPI keys that two or more UTC hours map to when ``zone``'s clock moves back.

    Only hours next to a clock change can collide, so only those groups are
    gathered; ``utc_hours`` therefore holds at most a few values per key.
    """
    totals = stats.where(total_rows_condition())
    hours = totals.select(hour_bucket(F.col("interval_start_utc")).alias("hour_utc"), "agent", "queue")
    near = hours.where(near_offset_change(F.col("hour_utc"), zone)).distinct()
    local = near.withColumn("hour_local", utc_to_local(F.col("hour_utc"), zone))
    grouped = local.groupBy(*S.KEY_COLUMNS).agg(F.array_sort(F.collect_list("hour_utc")).alias("utc_hours"))
    return grouped.where(F.size("utc_hours") >= 2).select(
        *S.KEY_COLUMNS, "utc_hours", F.col("utc_hours")[0].alias("kept_utc")
    )


def hourly_kpis_in_zone(stats: DataFrame, zone: str) -> DataFrame:
    """Hourly KPIs of total rows in ``zone`` with their UTC hour (for collision checks)."""
    return hourly_kpis_with_source(stats.where(total_rows_condition()), zone)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), snapshot settings: zone America/Lima, lookback 2 hours.


def _stale_diff(c: str) -> str:
    a, b = (f"round(t.{c}, 2)", f"round(c.{c}, 2)") if c in S.DOUBLE_KPIS else (f"t.{c}", f"c.{c}")
    return f"CASE WHEN {a} IS DISTINCT FROM {b} THEN '{c}' END"


_STALE_DIFFS = "        [" + ", ".join(_stale_diff(c) for c in S.KPI_COLUMNS) + "] AS diffs"

LATE_ROWS_SQL = """\
SELECT interval_start_utc, agent, queue, written_utc,
    CAST(date_diff('second', date_trunc('hour', interval_start_utc) + INTERVAL 1 HOUR, written_utc) AS BIGINT) AS late_s
FROM interval_stats
WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
  AND written_utc > date_trunc('hour', interval_start_utc) + INTERVAL 3 HOUR
"""

SOURCE_REPEATED_ROWS_SQL = """\
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM interval_stats GROUP BY ALL HAVING count(*) > 1
"""

SOURCE_REVISIONS_SQL = """\
WITH v AS (
    SELECT interval_start_utc, agent, queue, hkey3, hkey4,
        count(*) AS n, min(written_utc) AS first_w, max(written_utc) AS last_w
    FROM interval_stats
    GROUP BY interval_start_utc, agent, queue, hkey3, hkey4, n_answered, n_abandoned, n_abandoned_sl1, n_outbound,
        n_outbound_acd, t_talk, t_hold, t_wait_answered, t_wait_abandoned, t_available, t_on_acd, t_on_other_acd,
        t_dnd, t_acw, t_on_non_acd, t_not_available, t_logged_in, t_outbound, t_outbound_acd
)
SELECT interval_start_utc, agent, queue, hkey3, hkey4, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows,
    min(first_w) AS first_written_utc, max(last_w) AS last_written_utc
FROM v GROUP BY ALL HAVING count(*) >= 2
"""

TARGET_REPEATED_KEYS_SQL = """\
SELECT hour_local, agent, queue, CAST(count(*) AS BIGINT) AS copies,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM agent_hour_kpis GROUP BY ALL HAVING count(*) > 1
"""

UNCONFIGURED_QUEUES_SQL = f"""\
WITH g AS (
    SELECT queue, CAST(count(*) AS BIGINT) AS rows, min(interval_start_utc) AS first_interval_utc,
        max(interval_start_utc) AS last_interval_utc
    FROM interval_stats WHERE queue IS NOT NULL AND queue NOT IN (SELECT queue FROM queues) GROUP BY queue
),
n AS (
    SELECT lower({sql_strip('queue')}) AS norm, arg_min(queue, queue_order) AS near FROM queues GROUP BY 1
)
SELECT g.queue, g.rows, g.first_interval_utc, g.last_interval_utc, n.near
FROM g LEFT JOIN n ON lower({sql_strip('g.queue')}) = n.norm
"""

KPI_OUTLIERS_SQL = f"""\
WITH k AS ({HOURLY_KPIS_SQL})
SELECT hour_local, agent, queue, 'talk_pct_over_100' AS reason FROM k WHERE talk_pct > 100
UNION ALL
SELECT hour_local, agent, queue, 'negative_manual_out' FROM k WHERE manual_out_calls < 0 OR manual_out_h < 0
UNION ALL
SELECT hour_local, agent, queue, 'logged_in_over_hour' FROM k WHERE logged_in_h > 1
UNION ALL
SELECT hour_local, agent, queue, 'negative_counter' FROM k
WHERE received < 0 OR answered < 0 OR abandoned < 0 OR abandoned_5s < 0
"""

LOCAL_HOUR_COLLISIONS_SQL = """\
WITH h AS (
    SELECT DISTINCT date_trunc('hour', interval_start_utc) AS hour_utc, agent, queue
    FROM interval_stats WHERE hkey3 = '*' AND hkey4 = '*'
),
l AS (
    SELECT CAST(timezone('Europe/Madrid', timezone('UTC', hour_utc)) AS TIMESTAMP) AS hour_local, agent, queue, hour_utc FROM h
)
SELECT hour_local, agent, queue, list_sort(list(hour_utc)) AS utc_hours, min(hour_utc) AS kept_utc
FROM l GROUP BY ALL HAVING count(*) >= 2
"""

STALE_STORED_HOURS_SQL = f"""\
WITH batch_rows AS (
    SELECT * FROM interval_stats
    WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
      AND interval_start_utc BETWEEN TIMESTAMP '2025-08-01 05:00:00' AND TIMESTAMP '2025-10-31 17:00:00'
),
{CLEANED_BATCH_CTE},
j AS (
    SELECT t.*, c.hour_local IS NULL AS missing_source,
{_STALE_DIFFS}
    FROM agent_hour_kpis t LEFT JOIN cleaned c
      ON t.hour_local = c.hour_local AND t.agent IS NOT DISTINCT FROM c.agent AND t.queue IS NOT DISTINCT FROM c.queue
)
SELECT hour_local, agent, queue, loaded_at, missing_source,
    CASE WHEN missing_source THEN []::VARCHAR[] ELSE list_filter(diffs, lambda x: x IS NOT NULL) END AS differing
FROM j
WHERE missing_source OR len(list_filter(diffs, lambda x: x IS NOT NULL)) > 0
"""

TARGET_GAPS_SQL = f"""\
WITH batch_rows AS (
    SELECT * FROM interval_stats
    WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
      AND interval_start_utc BETWEEN TIMESTAMP '2025-08-01 05:00:00' AND TIMESTAMP '2025-10-31 17:00:00'
),
{CLEANED_BATCH_CTE},
marks AS (
    SELECT q.queue, max(k.hour_local) AS hwm_local FROM queues q JOIN agent_hour_kpis k ON k.queue = q.queue GROUP BY q.queue
)
SELECT c.hour_local, c.agent, c.queue, c.received
FROM cleaned c JOIN marks m ON c.queue = m.queue AND c.hour_local < m.hwm_local - INTERVAL 2 HOUR
WHERE {NOT_STORED}
"""
