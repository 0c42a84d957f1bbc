"""Hourly discovery loads that carry the KPI table and the roster from tick to tick.

At each tick, all agents of every queue's incremental range load.  An agent who is
not on the roster then makes one tick reload the first queue that shows them from
the epoch, and is on the roster from the next tick on.

All ticks that are due are computed as one plan, as after an outage, instead of one
load per tick:

* marks do not depend on reloads, which reach the same newest hour, so every
  tick's incremental ranges are known up front;
* an agent is new at the first tick whose incremental range shows them;
* that gives the reloads, hence every tick's full ranges, and each key loads at
  the first tick whose range holds one of its counters, from those seen then.

The outcome is written below the state folder before it is applied: rows first, then
the roster, then a mark that the ticks are finished.  A run that stopped is applied
again from there, without what the table already holds.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens import schema as S
from queuelens.functions.time import ntz_literal, utc_instant
from queuelens.operators.agents import extend_roster, known_agent
from queuelens.operators.filters import total_rows_condition
from queuelens.operators.keys import new_rows
from queuelens.operators.marks import load_ranges, restrict_to_ranges
from queuelens.plans.loads import queue_marks, stored_since
from queuelens.plans.replay import rows_of_first_tick, tick_marks, with_arrival
from queuelens.settings import LoadSettings
from queuelens.sources.kpi_table import KpiTable, append_per_queue, latest_version
from queuelens.sources.roster import save_roster, saved_ids
from queuelens.util import broadcast_if_small

TICK = timedelta(hours=1)
UPKEEP_ROW = T.StructType([*S.KPI_ROW.fields, T.StructField("tick_utc", T.TimestampNTZType()), T.StructField("backfill", T.BooleanType())])
_VERSION = "%Y%m%dT%H%M%S"


def _small(df: DataFrame) -> DataFrame:
    """``df``, of at most one row per queue and tick, as a local table."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def first_tick_in_range(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """``rows`` with ``_first_visible``, the first tick whose range holds them; other rows are dropped.

    ``starts`` has the ``start_utc`` of each ``queue`` and ``tick``.  Starts mostly rise, so
    a row outside the range of its first possible tick can only come in where the start falls.
    """
    ts, by_tick = F.col("interval_start_utc"), Window.partitionBy("queue").orderBy("tick")
    falling = starts.withColumn("_last", F.lag("start_utc").over(by_tick)).where("start_utc < _last")
    falls = falling.groupBy("queue").agg(F.sort_array(F.collect_list(F.struct("tick", "start_utc"))).alias("_falls"))
    at_first = starts.select("queue", F.col("tick").alias("_visible_from"), F.col("start_utc").alias("_start"))
    placed = rows.join(F.broadcast(at_first), ["queue", "_visible_from"]).join(F.broadcast(falls), "queue", "left")
    later = F.get(F.filter("_falls", lambda f: (f["tick"] > F.col("_visible_from")) & (f["start_utc"] <= ts)), F.lit(0))["tick"]
    first = F.when(F.col("_start") <= ts, F.col("_visible_from")).otherwise(later)
    return placed.withColumn("_first_visible", first).where(F.col("_first_visible").isNotNull()).drop("_start", "_falls")


def new_agents_by_tick(probe: DataFrame, queues: DataFrame, roster: DataFrame) -> DataFrame:
    """The alert: (``tick``, ``queue``, ``agent``) where an agent who is not on the roster first shows up.

    ``first_queue`` marks the one of them with the lowest ``queue_order``.
    """
    ids = broadcast_if_small(roster.select("agent").where(F.col("agent").isNotNull()).distinct())
    seen = probe.select("queue", known_agent().alias("agent"), "_first_visible").where(F.col("agent").isNotNull())
    seen = seen.groupBy("queue", "agent").agg(F.min("_first_visible").alias("tick")).join(ids, "agent", "left_anti")
    seen = seen.join(F.broadcast(queues.select("queue", "queue_order")), "queue")
    by_agent = Window.partitionBy("agent")
    first = F.min(F.struct("tick", "queue_order")).over(by_agent)
    alert = seen.withColumn("_first", first).where(F.col("tick") == F.col("_first.tick"))
    return alert.select("tick", "queue", "agent", (F.col("queue_order") == F.col("_first.queue_order")).alias("first_queue"))


def upkeep_rows(
    stats: DataFrame,
    table: KpiTable,
    queues: DataFrame,
    roster: DataFrame,
    settings: LoadSettings,
    first_tick: datetime,
    last_tick: datetime,
    scope: str = "first_queue",
) -> tuple[DataFrame, DataFrame]:
    """What the ticks insert (KPI rows with ``tick_utc`` and ``backfill``), and their new agents."""
    spark = stats.sparkSession
    settings = settings.with_now(last_tick)
    marks = _small(queue_marks(table, queues))
    written = stats.where(total_rows_condition() & (F.col("written_utc") <= ntz_literal(last_tick)))

    def arrived(ranges: DataFrame) -> DataFrame:
        return with_arrival(restrict_to_ranges(written, ranges), F.broadcast(marks.select("queue", "hwm_local")), settings, first_tick)

    # A queue's first mark can put its next start up to the lookback before the epoch.
    ranges = load_ranges(marks, settings).withColumn("start_utc", F.col("start_utc") - F.lit(settings.lookback))
    probe = arrived(_small(ranges))
    by_tick = _small(tick_marks(probe, marks, settings, first_tick, last_tick))
    alert = new_agents_by_tick(first_tick_in_range(probe, by_tick), queues, roster).cache()

    reloads = alert.where("first_queue") if scope == "first_queue" else alert
    reloads = reloads.select("queue", "tick").distinct().withColumn("_reload", F.lit(True))
    backfill = F.col("mark").isNull() | F.coalesce("_reload", F.lit(False))
    start = F.when(backfill, ntz_literal(settings.epoch_utc)).otherwise(F.col("start_utc"))
    starts = _small(by_tick.join(reloads, ["queue", "tick"], "left").select("queue", "tick", start.alias("start_utc"), backfill.alias("backfill")))

    ranges = _small(starts.groupBy("queue").agg(F.min("start_utc").alias("start_utc")).withColumn("end_utc", ntz_literal(last_tick)))
    located = first_tick_in_range(arrived(ranges), starts.drop("backfill"))
    loaded = rows_of_first_tick(located, F.broadcast(starts), settings.zone).select(*S.KPI_ROW_COLUMNS, "tick_utc")
    loaded = new_rows(loaded, table.read_since(spark, stored_since(ranges)))
    flags = starts.select("queue", F.col("tick").alias("tick_utc"), "backfill")
    rows = loaded.join(F.broadcast(flags), ["queue", "tick_utc"], "left")
    return rows.select(*S.KPI_ROW_COLUMNS, "tick_utc", F.coalesce("backfill", F.lit(False)).alias("backfill")), alert


def _apply(spark: SparkSession, version: str, table: KpiTable, roster: DataFrame, state: str, again: bool) -> DataFrame:
    """Store the outcome ``version`` in the table, then in the roster, and mark it finished."""
    rows = spark.read.parquet(f"{state}/rows/{version}")
    missing = rows
    if again:
        hours = rows.groupBy("queue").agg(F.min("hour_local").alias("hour")).collect()
        missing = new_rows(rows, table.read_since(spark, {r["queue"]: r["hour"] for r in hours})).cache()
    counts = {r["queue"]: r["count"] for r in missing.groupBy("queue").count().collect()}
    append_per_queue(missing.withColumn("loaded_at", utc_instant(F.col("tick_utc"))), table, counts)
    save_roster(spark, extend_roster(roster, spark.read.parquet(f"{state}/new-agents/{version}")), f"{state}/roster")
    spark.range(1).coalesce(1).write.mode("append").parquet(f"{state}/finished/{version}")
    return rows


def run_discovery_upkeep(
    spark: SparkSession,
    stats: DataFrame,
    table: KpiTable,
    queues: DataFrame,
    roster: DataFrame,
    state: str,
    settings: LoadSettings,
    first_tick: datetime,
    scope: str = "first_queue",
) -> DataFrame:
    """Run every hourly discovery load due by ``settings.now`` and return the rows they stored.

    ``state`` keeps the grown roster, each run's new agents (``new-agents``) and the
    last finished tick between runs.  The first run starts at ``first_tick`` with
    ``roster``.  Rows are stamped with their tick as load time.  When a queue's rows
    cannot be written the others still are, :class:`CommitsFailed` names it, and the
    next run stores them before it goes on.
    """
    def newest(part: str) -> str | None:
        path = latest_version(spark, f"{state}/{part}")
        return path and path.rsplit("/", 1)[1]

    def known() -> DataFrame:
        saved = saved_ids(spark, f"{state}/roster")
        return roster if saved is None else saved

    planned, finished, stored = newest("new-agents"), newest("finished"), []
    if planned != finished:
        stored.append(_apply(spark, planned, table, known(), state, again=True))
        finished = planned
    if finished:
        first_tick = datetime.strptime(finished.partition("-")[0], f"version={_VERSION}") + TICK
    last_tick = settings.now.replace(minute=0, second=0, microsecond=0)
    if first_tick <= last_tick:
        rows, alert = upkeep_rows(stats, table, queues, known(), settings, first_tick, last_tick, scope)
        version = f"version={last_tick:{_VERSION}}-{datetime.now(timezone.utc):{_VERSION}%f}"
        rows.write.parquet(f"{state}/rows/{version}")
        alert.select(F.col("tick").alias("tick_utc"), "queue", "agent").write.parquet(f"{state}/new-agents/{version}")
        alert.unpersist()
        stored.append(_apply(spark, version, table, known(), state, again=False))
    return reduce(DataFrame.unionByName, stored, spark.createDataFrame([], UPKEEP_ROW))
