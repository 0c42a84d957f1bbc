"""Discovery-mode loads: all agents load, new agents trigger a backfill.

The probe of a run is each configured queue's incremental range.  An agent
seen in a probe but not on the roster is new.  With ``scope='first_queue'``
each new agent backfills only the lowest-ordered queue whose probe shows it;
with ``scope='all_queues'`` every such queue is backfilled.  A backfilled
queue's range starts at the epoch, the others keep their incremental range,
and all queues then load in one plan.  The rows are written before the
roster, and the roster is saved as a new version holding the old ids plus
the new agents.

The probe needs only the distinct (queue, agent) pairs of the ranged total
rows, so KPIs are aggregated once, over the final ranges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators.agents import backfill_queues, detect_new_agents, extend_roster
from queuelens.operators.filters import total_rows_condition
from queuelens.operators.marks import load_ranges, restrict_to_ranges
from queuelens.plans.loads import LoadResult, execute_load, plan_load, queue_marks
from queuelens.settings import LoadSettings
from queuelens.sources.kpi_table import KpiTable
from queuelens.sources.roster import current_roster, save_roster
from queuelens.util import fresh_dir


def stage_small(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` below the work root, release its cache and read it back.

    The alert pairs are used after the load; reading them from files keeps
    them stable and frees the cached copy.
    """
    path = fresh_dir(spark, "alerts")
    df.write.parquet(path)
    df.unpersist()
    return spark.read.parquet(path)

SCOPES = ("first_queue", "all_queues")


def probe_new_agents(
    stats: DataFrame,
    target: DataFrame | KpiTable,
    queues: DataFrame,
    roster: DataFrame,
    settings: LoadSettings,
    marks: DataFrame | None = None,
) -> DataFrame:
    """(queue, agent) pairs of each queue's incremental range whose agent is not on the roster."""
    ranges = load_ranges(marks if marks is not None else queue_marks(target, queues), settings)
    probe = restrict_to_ranges(stats.where(total_rows_condition()), ranges)
    return detect_new_agents(probe, roster)


def backfill_plan(stats: DataFrame, target: DataFrame, queues: DataFrame, roster: DataFrame, settings: LoadSettings) -> DataFrame:
    """Per (new agent, queue whose probe shows it): queue order and whether it is the first such queue."""
    return backfill_queues(probe_new_agents(stats, target, queues, roster, settings), queues)


def queues_to_backfill(plan: DataFrame, scope: str) -> DataFrame:
    """The queues a discovery run reloads from the epoch under ``scope``."""
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")
    chosen = plan.where(F.col("first_queue")) if scope == "first_queue" else plan
    return chosen.select("queue").distinct()


@dataclass
class DiscoveryResult(LoadResult):
    new_agents: DataFrame = None
    roster_path: str | None = None
    roster_lines: DataFrame = None


def discovery_rows(
    stats: DataFrame, target: DataFrame | KpiTable, queues: DataFrame, roster: DataFrame, settings: LoadSettings, scope: str = "first_queue"
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The flagged batch, ranges, alert pairs and backfill plan of a discovery run (lazy)."""
    marks = queue_marks(target, queues).cache()
    new_pairs = probe_new_agents(stats, target, queues, roster, settings, marks).cache()
    plan = backfill_queues(new_pairs, queues)
    flagged, ranges = plan_load(stats, target, queues, settings, None, queues_to_backfill(plan, scope), marks)
    return flagged, ranges, new_pairs, plan


def run_discovery_load(
    spark: SparkSession,
    stats: DataFrame,
    table: KpiTable,
    queues: DataFrame,
    roster: DataFrame,
    roster_folder: str,
    settings: LoadSettings,
    scope: str = "first_queue",
) -> DiscoveryResult:
    """Run a discovery load into ``table`` and save the grown roster into ``roster_folder``.

    The run starts from the newest roster saved in that folder, and from
    ``roster`` when there is none, so agents found by one run are known to the
    next.  When rows of a queue cannot be written the roster stays as it is.
    """
    roster = current_roster(spark, roster_folder, roster)
    flagged, ranges, new_pairs, _ = discovery_rows(stats, table, queues, roster, settings, scope)
    loaded = execute_load(spark, flagged, ranges, table)
    new_pairs = stage_small(spark, new_pairs)
    path, lines = save_roster(spark, extend_roster(roster, new_pairs), roster_folder)
    return DiscoveryResult(
        inserted=loaded.inserted,
        audit=loaded.audit,
        ranges=loaded.ranges,
        commits=loaded.commits,
        new_agents=new_pairs,
        roster_path=path,
        roster_lines=lines,
    )
