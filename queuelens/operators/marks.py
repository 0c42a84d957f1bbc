"""Per-queue high-water marks and the load ranges derived from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions import hour_bucket, local_to_utc, utc_to_local
from queuelens.functions.time import ntz_literal
from queuelens.operators.filters import filter_queues, total_rows_condition
from queuelens.settings import LoadSettings
from queuelens.util import broadcast_if_small


def _ts(value: datetime):
    return ntz_literal(value)


def high_water_marks(target: DataFrame, queues: DataFrame) -> DataFrame:
    """Newest stored ``hour_local`` per configured queue (``hwm_local``), NULL when none.

    One row per queue in ``queues`` with its ``queue_order``; stored queues
    that are not configured give no row.  Queue text is matched exactly.
    """
    marks = target.groupBy("queue").agg(F.max("hour_local").alias("hwm_local"))
    return queues.select("queue", "queue_order").join(marks, "queue", "left")


def marks_for_queues(stored_marks: DataFrame, queues: DataFrame) -> DataFrame:
    """Per-queue marks (``queue``, ``hwm_local``) joined onto the configured queues."""
    return queues.select("queue", "queue_order").join(stored_marks.select("queue", "hwm_local"), "queue", "left")


def load_ranges(
    marks: DataFrame,
    settings: LoadSettings,
    backfill_queues: DataFrame | None = None,
) -> DataFrame:
    """UTC range each queue's next load reads (``start_utc``, ``end_utc``, both inclusive).

    The start is the epoch for a queue with no stored hour or one listed in
    ``backfill_queues`` (a ``queue`` column), otherwise the mark minus the
    lookback, read as local time and converted to UTC.  It is not clamped to
    the epoch.  Starting from the mark lets a run catch up after an outage.
    """
    hwm = F.col("hwm_local")
    ranged = marks
    backfill = hwm.isNull()
    if backfill_queues is not None:
        flagged = backfill_queues.select("queue").distinct().withColumn("_backfill", F.lit(True))
        ranged = ranged.join(broadcast_if_small(flagged), "queue", "left")
        backfill = backfill | F.coalesce(F.col("_backfill"), F.lit(False))
    lookback_s = int(settings.lookback.total_seconds())
    incremental_start = local_to_utc(F.timestamp_add("SECOND", F.lit(-lookback_s), hwm), settings.zone)
    return ranged.select(
        "queue",
        F.when(backfill, _ts(settings.epoch_utc)).otherwise(incremental_start).alias("start_utc"),
        _ts(settings.end_utc).alias("end_utc"),
        backfill.alias("backfill"),
    )


def restrict_to_ranges(stats: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows whose queue has a range and whose interval start lies inside it (both ends inclusive).

    There is one range per configured queue, so the ranges become literal
    predicates, one per queue.  The Parquet scan then skips each queue's old
    hours by itself: a queue that never had rows does not make the others read
    back to the epoch.
    """
    ts = F.col("interval_start_utc")
    inside = F.lit(False)
    for r in ranges.select("queue", "start_utc", "end_utc").distinct().collect():
        inside = inside | ((F.col("queue") == r["queue"]) & (ts >= _ts(r["start_utc"])) & (ts <= _ts(r["end_utc"])))
    return stats.where(inside)


def local_to_utc_hours(target: DataFrame, zone: str) -> DataFrame:
    """Distinct stored local hours with the UTC instants they stand for (whole seconds)."""
    hours = target.select("hour_local").distinct()
    return hours.select("hour_local", local_to_utc(F.col("hour_local"), zone).alias("hour_utc"))


def load_lag_by_queue(target: DataFrame, stats: DataFrame, queues: DataFrame, settings: LoadSettings) -> DataFrame:
    """How far each configured queue's stored KPIs lag behind its counters up to ``now``.

    ``newest_local`` is the newest total-row interval (floored to the UTC hour,
    shown in local time) at or before now; ``lag_hours`` the whole hours from
    the mark to it, negative when the mark is newer.
    """
    ts = F.col("interval_start_utc")
    recent = filter_queues(stats.where(total_rows_condition() & (ts <= _ts(settings.now))), queues)
    newest = recent.groupBy("queue").agg(F.max(ts).alias("_newest_utc"))
    marks = high_water_marks(target, queues)
    newest_local = utc_to_local(hour_bucket(F.col("_newest_utc")), settings.zone)
    joined = marks.join(newest, "queue", "left").withColumn("newest_local", newest_local)
    return joined.select(
        "queue",
        "hwm_local",
        "newest_local",
        F.timestamp_diff("HOUR", F.col("hwm_local"), F.col("newest_local")).alias("lag_hours"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), snapshot settings: zone America/Lima, lookback 2
# hours, epoch 2025-08-01 05:00 UTC, now 2025-10-31 17:00:00 UTC.

HIGH_WATER_MARKS_SQL = """\
SELECT q.queue, q.queue_order, max(k.hour_local) AS hwm_local
FROM queues q LEFT JOIN agent_hour_kpis k ON k.queue = q.queue
GROUP BY q.queue, q.queue_order
"""

LOAD_RANGES_SQL = f"""\
WITH m AS ({HIGH_WATER_MARKS_SQL})
SELECT queue,
    CASE WHEN hwm_local IS NULL THEN TIMESTAMP '2025-08-01 05:00:00'
         ELSE CAST(timezone('UTC', timezone('America/Lima', hwm_local - INTERVAL 2 HOUR)) AS TIMESTAMP) END AS start_utc,
    TIMESTAMP '2025-10-31 17:00:00' AS end_utc,
    hwm_local IS NULL AS backfill
FROM m
"""

RESTRICT_TO_RANGES_SQL = f"""\
WITH r AS ({LOAD_RANGES_SQL})
SELECT s.* FROM interval_stats s
WHERE EXISTS (SELECT 1 FROM r WHERE r.queue = s.queue AND s.interval_start_utc BETWEEN r.start_utc AND r.end_utc)
"""

LOCAL_TO_UTC_SQL = """\
SELECT DISTINCT hour_local, CAST(timezone('UTC', timezone('America/Lima', hour_local)) AS TIMESTAMP) AS hour_utc
FROM agent_hour_kpis
"""

LOAD_LAG_BY_QUEUE_SQL = f"""\
WITH m AS ({HIGH_WATER_MARKS_SQL}),
n AS (
    SELECT queue, CAST(timezone('America/Lima', timezone('UTC', date_trunc('hour', max(interval_start_utc)))) AS TIMESTAMP) AS newest_local
    FROM interval_stats
    WHERE hkey3 = '*' AND hkey4 = '*' AND interval_start_utc <= TIMESTAMP '2025-10-31 17:00:00'
    GROUP BY queue
)
SELECT m.queue, m.hwm_local, n.newest_local, CAST(date_diff('hour', m.hwm_local, n.newest_local) AS BIGINT) AS lag_hours
FROM m LEFT JOIN n ON n.queue = m.queue
"""
