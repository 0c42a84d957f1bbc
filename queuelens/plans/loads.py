"""Incremental and backfill loads of the hourly KPI table.

One load, for every configured queue at once:

1. high-water marks of the stored table, per queue;
2. load ranges from the marks (or the epoch), per queue;
3. total rows of each queue inside its range (one predicate per queue, pushed to
   the Parquet scan), optionally allow-listed agents;
4. hourly KPIs (one hash aggregation with a map-side partial step);
5. key cleaning and one row per key;
6. the stored-key check, null-safe, against each queue's stored hours that the batch can hit;
7. the per-queue audit, counted on the persisted batch before any write;
8. one append commit per queue with its load time, the commits running
   as concurrent Spark jobs.

Stored rows are never updated (first write wins), so a rerun with the same
``now`` inserts nothing, and a restart after an outage catches up from the
stored marks.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens import schema as S
from queuelens.functions.text import sql_clean_key, sql_strip
from queuelens.operators.cleaning import clean_keys
from queuelens.operators.filters import filter_agents, total_rows_condition
from queuelens.operators.keys import first_row_per_key, flag_stored
from queuelens.operators.kpis import KPI_SUMS_SQL, KPI_VALUES_SQL, hourly_kpis_with_source
from queuelens.operators.marks import high_water_marks, load_ranges, marks_for_queues, restrict_to_ranges
from queuelens.settings import LoadSettings
from queuelens.sources.kpi_table import KpiTable, append_per_queue, since_condition


def cleaned_kpis(rows: DataFrame, zone: str) -> DataFrame:
    """Hourly KPIs of total rows, keys cleaned, one row per key (KPI row columns)."""
    kpis = hourly_kpis_with_source(rows.where(total_rows_condition()), zone)
    return first_row_per_key(clean_keys(kpis), zone).select(*S.KPI_ROW_COLUMNS)


def build_batch(
    stats: DataFrame,
    ranges: DataFrame,
    settings: LoadSettings,
    allow_list: DataFrame | None = None,
) -> DataFrame:
    """KPI rows of every ranged queue over its own range, cleaned, one per key."""
    rows = restrict_to_ranges(stats.where(total_rows_condition()), ranges)
    if allow_list is not None:
        rows = filter_agents(rows, allow_list)
    return cleaned_kpis(rows, settings.zone)


def stored_since(ranges: DataFrame) -> dict[str | None, datetime]:
    """Per queue, the earliest stored local hour a load over ``ranges`` can collide with.

    A batch has local hours no earlier than its range's start; a day of slack
    covers any zone offset.  Queues without a mark are looked up as well: a load
    that stopped after its commits left rows there, and a queue without any has
    no folder to read.  Cleaning can turn a blank queue to NULL, so such rows are
    looked up too.
    """
    starts = {r["queue"]: r["start_utc"] - timedelta(days=1) for r in ranges.select("queue", "start_utc").collect()}
    return starts | ({None: min(starts.values())} if starts else {})


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("queue", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("backfill", T.BooleanType()),
    ]
)


@dataclass
class LoadResult:
    """What a load did: rows appended, per-queue audit, ranges used and commit status."""

    inserted: DataFrame
    audit: DataFrame
    ranges: DataFrame
    commits: dict


def plan_load(
    stats: DataFrame,
    target: DataFrame | KpiTable,
    queues: DataFrame,
    settings: LoadSettings,
    allow_list: DataFrame | None = None,
    backfill_queues: DataFrame | None = None,
    marks: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The flagged batch (``is_new``) and the ranges of one load, not yet executed.

    ``target`` is the stored table: a :class:`KpiTable` (its kept marks are
    used and only the months the batch can hit are read) or any DataFrame of
    stored rows (marks are then computed from it).  ``marks`` (queue,
    queue_order, hwm_local) may be passed when the caller already has them.
    """
    spark = stats.sparkSession
    if marks is None:
        marks = queue_marks(target, queues)
    marks = spark.createDataFrame(marks.collect(), marks.schema)  # one row per configured queue
    ranges = load_ranges(marks, settings, backfill_queues)
    ranges = spark.createDataFrame(ranges.collect(), ranges.schema)
    since = stored_since(ranges)
    stored = target.read_since(spark, since) if isinstance(target, KpiTable) else target.where(since_condition(since))
    return flag_stored(build_batch(stats, ranges, settings, allow_list), stored), ranges


def queue_marks(target: DataFrame | KpiTable, queues: DataFrame) -> DataFrame:
    """Per configured queue: ``queue_order`` and the newest stored hour ``hwm_local``."""
    if isinstance(target, KpiTable):
        return marks_for_queues(target.stored_marks(queues.sparkSession), queues)
    return high_water_marks(target, queues)


def incremental_new_rows(
    stats: DataFrame,
    target: DataFrame,
    queues: DataFrame,
    settings: LoadSettings,
    allow_list: DataFrame | None = None,
    backfill_queues: DataFrame | None = None,
) -> DataFrame:
    """The rows a load would append (no ``loaded_at``), without writing them."""
    flagged, _ = plan_load(stats, target, queues, settings, allow_list, backfill_queues)
    return flagged.where("is_new").drop("is_new")


def audit_from_flagged(flagged: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per ranged queue: rows read, inserted and skipped, and whether it was a backfill."""
    counts = flagged.groupBy("queue").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("is_new")).alias("inserted")
    )
    joined = ranges.select("queue", "backfill").join(counts, "queue", "left")
    return joined.select(
        "queue",
        F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        (F.coalesce("rows_read", F.lit(0)) - F.coalesce("inserted", F.lit(0))).cast("long").alias("skipped"),
        "backfill",
    )


def execute_load(
    spark: SparkSession,
    flagged: DataFrame,
    ranges: DataFrame,
    table: KpiTable,
) -> LoadResult:
    """Compute the audit from the flagged batch, then append new rows with one commit per queue.

    The batch is persisted (memory, spilling to disk) so that the audit and
    the commits read it once; a lost executor's blocks are recomputed from
    the plan.  The audit is taken before anything is written.
    """
    batch = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        audit_rows = audit_from_flagged(batch, ranges).collect()
        audit = spark.createDataFrame(audit_rows, AUDIT_SCHEMA)
        to_write = {r["queue"]: r["inserted"] for r in sorted(audit_rows, key=lambda r: r["queue"]) if r["inserted"] > 0}
        commits = append_per_queue(batch.where(F.col("is_new")).drop("is_new"), table, to_write)
    finally:
        batch.unpersist()
    return LoadResult(inserted=appended_by(spark, table, commits), audit=audit, ranges=ranges, commits=commits)


def appended_by(spark: SparkSession, table: KpiTable, commits: dict) -> DataFrame:
    """The rows ``commits`` appended to ``table``, read back from its files."""
    stamps = [c["loaded_at"] for c in commits.values() if c["loaded_at"] is not None]
    appended = table.read_appended(spark)
    if not stamps:
        return appended.where(F.lit(False))
    return appended.where(F.col("loaded_at").isin(*[F.lit(s).cast("timestamp") for s in stamps]))


def run_load(
    spark: SparkSession,
    stats: DataFrame,
    table: KpiTable,
    queues: DataFrame,
    settings: LoadSettings,
    allow_list: DataFrame | None = None,
) -> LoadResult:
    """One incremental load (allow-list mode when ``allow_list`` is given) into ``table``."""
    flagged, ranges = plan_load(stats, table, queues, settings, allow_list)
    return execute_load(spark, flagged, ranges, table)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the loads, with the snapshot settings: zone
# America/Lima, lookback 2 hours, epoch 2025-08-01 00:00 local (05:00 UTC),
# now 2025-10-31 17:00:00 UTC.  ``loaded_at`` is left out: it is the write time.

_KPI_NAMES = ", ".join(S.KPI_COLUMNS)

ROSTER_IDS_CTE = f"""\
roster_lines AS (
    SELECT line_no, {sql_strip('line')} AS agent FROM agent_roster
),
roster AS (
    SELECT line_no, agent FROM roster_lines WHERE agent <> ''
    UNION ALL
    SELECT NULL, 'POOLTEMP' WHERE NOT EXISTS (SELECT 1 FROM roster_lines WHERE agent <> '')
)"""

INCREMENTAL_RANGES_CTE = """\
marks AS (
    SELECT q.queue, q.queue_order, max(k.hour_local) AS hwm_local
    FROM queues q LEFT JOIN agent_hour_kpis k ON k.queue = q.queue
    GROUP BY q.queue, q.queue_order
),
ranges AS (
    SELECT queue,
        CASE WHEN hwm_local IS NULL THEN TIMESTAMP '2025-08-01 05:00:00'
             ELSE CAST(timezone('UTC', timezone('America/Lima', hwm_local - INTERVAL 2 HOUR)) AS TIMESTAMP) END AS start_utc,
        TIMESTAMP '2025-10-31 17:00:00' AS end_utc,
        hwm_local IS NULL AS backfill
    FROM marks
)"""

CLEANED_BATCH_CTE = f"""\
batch_sums AS (
    SELECT date_trunc('hour', interval_start_utc) AS hour_utc, agent, queue,
{KPI_SUMS_SQL}
    FROM batch_rows
    GROUP BY ALL
),
batch_kpis AS (
    SELECT CAST(timezone('America/Lima', timezone('UTC', hour_utc)) AS TIMESTAMP) AS hour_local, hour_utc,
        agent AS agent_raw, queue AS queue_raw,
        {sql_clean_key('agent')} AS agent, {sql_clean_key('queue')} AS queue,
{KPI_VALUES_SQL}
    FROM batch_sums
),
batch_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY hour_local, agent, queue
        ORDER BY hour_utc, agent_raw NULLS FIRST, queue_raw NULLS FIRST) AS rn
    FROM batch_kpis
),
cleaned AS (
    SELECT hour_local, agent, queue, {_KPI_NAMES} FROM batch_ranked WHERE rn = 1
)"""

NOT_STORED = """\
NOT EXISTS (
    SELECT 1 FROM agent_hour_kpis k
    WHERE k.hour_local = c.hour_local AND k.agent IS NOT DISTINCT FROM c.agent AND k.queue IS NOT DISTINCT FROM c.queue
)"""

BACKFILL_ROWS_SQL = f"""\
WITH batch_rows AS (
    SELECT * FROM interval_stats
    WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
      AND interval_start_utc BETWEEN TIMESTAMP '2025-08-01 05:00:00' AND TIMESTAMP '2025-10-31 17:00:00'
),
{CLEANED_BATCH_CTE}
SELECT * FROM cleaned
"""

NEW_ROWS_SQL = f"""\
WITH batch_rows AS (
    SELECT * FROM interval_stats
    WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
      AND interval_start_utc BETWEEN TIMESTAMP '2025-08-01 05:00:00' AND TIMESTAMP '2025-10-31 17:00:00'
),
{CLEANED_BATCH_CTE}
SELECT * FROM cleaned c WHERE {NOT_STORED}
"""


def _allow_listed_load_sql(end_bound: str) -> str:
    return f"""\
WITH {ROSTER_IDS_CTE},
{INCREMENTAL_RANGES_CTE},
batch_rows AS (
    SELECT s.* FROM interval_stats s JOIN ranges r ON s.queue = r.queue
    WHERE s.hkey3 = '*' AND s.hkey4 = '*'
      AND s.interval_start_utc >= r.start_utc AND {end_bound}
      AND s.agent IN (SELECT agent FROM roster)
),
{CLEANED_BATCH_CTE}
SELECT * FROM cleaned c WHERE {NOT_STORED}
"""


INCREMENTAL_LOAD_ROWS_SQL = _allow_listed_load_sql("s.interval_start_utc <= r.end_utc")
CLOSED_HOURS_LOAD_ROWS_SQL = _allow_listed_load_sql("s.interval_start_utc < TIMESTAMP '2025-10-31 17:00:00'")

LOAD_AUDIT_SQL = f"""\
WITH {ROSTER_IDS_CTE},
{INCREMENTAL_RANGES_CTE},
batch_rows AS (
    SELECT s.* FROM interval_stats s JOIN ranges r ON s.queue = r.queue
    WHERE s.hkey3 = '*' AND s.hkey4 = '*'
      AND s.interval_start_utc BETWEEN r.start_utc AND r.end_utc
      AND s.agent IN (SELECT agent FROM roster)
),
{CLEANED_BATCH_CTE},
flagged AS (SELECT c.queue, {NOT_STORED} AS is_new FROM cleaned c)
SELECT r.queue,
    CAST(count(f.queue) AS BIGINT) AS rows_read,
    CAST(count(f.queue) FILTER (WHERE f.is_new) AS BIGINT) AS inserted,
    CAST(count(f.queue) FILTER (WHERE NOT f.is_new) AS BIGINT) AS skipped,
    r.backfill
FROM ranges r LEFT JOIN flagged f ON f.queue = r.queue
GROUP BY r.queue, r.backfill
"""

FIRST_ROW_PER_KEY_SQL = f"""\
WITH batch_rows AS (SELECT * FROM interval_stats WHERE hkey3 = '*' AND hkey4 = '*'),
{CLEANED_BATCH_CTE}
SELECT * FROM cleaned
"""
