"""Agent-level views: who was seen where, who is new, spelling variants, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions import clean_key, hour_bucket, strip_space, utc_to_local
from queuelens.functions.text import sql_clean_key, sql_strip
from queuelens.operators.filters import filter_queues, total_rows_condition
from queuelens.plans.loads import ROSTER_IDS_CTE
from queuelens.util import broadcast_if_small


def known_agent(c="agent"):
    """The agent text when it is a real id: not NULL, '', 'NULL', 'null' or white space only."""
    return clean_key(F.col(c) if isinstance(c, str) else c)


def agents_seen(batch: DataFrame, queues: DataFrame) -> DataFrame:
    """Distinct real agent ids per configured queue, sorted by code point, and how many.

    ``batch`` holds the counter rows to inspect.  The (queue, agent) pairs are
    made distinct before they are gathered, so each queue's list holds each
    agent once.  Queues without rows give 0 and an empty list.
    """
    pairs = batch.select("queue", known_agent().alias("agent")).where(F.col("agent").isNotNull()).distinct()
    per_queue = pairs.groupBy("queue").agg(
        F.count(F.lit(1)).alias("n_agents"), F.array_sort(F.collect_list("agent")).alias("agents")
    )
    joined = queues.select("queue").join(per_queue, "queue", "left")
    return joined.select(
        "queue",
        F.coalesce("n_agents", F.lit(0)).cast("long").alias("n_agents"),
        F.coalesce("agents", F.array().cast("array<string>")).alias("agents"),
    )


def watchlist_presence(batch: DataFrame, queues: DataFrame, watchlist: list[str]) -> DataFrame:
    """Per (configured queue, watched id): 'present', 'absent', or 'empty' when the queue has no rows.

    Ids are compared exactly (case-sensitive).
    """
    pairs = queues.select("queue", F.explode(F.array(*[F.lit(w) for w in watchlist])).alias("agent"))
    rows = batch.groupBy("queue").agg(F.count(F.lit(1)).alias("_rows"))
    watched = F.broadcast(pairs.select("agent").distinct())
    present = batch.join(watched, "agent", "left_semi").select("queue", "agent").distinct().withColumn("_present", F.lit(True))
    out = pairs.join(rows, "queue", "left").join(present, ["queue", "agent"], "left")
    status = (
        F.when(F.coalesce("_rows", F.lit(0)) == 0, "empty")
        .when(F.col("_present"), "present")
        .otherwise("absent")
    )
    return out.select("queue", "agent", status.alias("status"))


def detect_new_agents(batch: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct (queue, agent) pairs whose real agent id is not on the roster (exact match).

    These rows are the new-agent alert.
    """
    pairs = batch.select("queue", known_agent().alias("agent")).where(F.col("agent").isNotNull()).distinct()
    ids = broadcast_if_small(roster.select("agent").where(F.col("agent").isNotNull()).distinct())
    return pairs.join(ids, "agent", "left_anti").select("queue", "agent")


def extend_roster(roster: DataFrame, new_agents: DataFrame) -> DataFrame:
    """The roster ids plus newly found agents, as a set; NULL and blank ids are never added."""
    old = roster.select("agent")
    new = new_agents.select(known_agent().alias("agent")).where(F.col("agent").isNotNull())
    return old.unionByName(new).where(F.col("agent").isNotNull()).distinct()


def backfill_queues(new_agents: DataFrame, queues: DataFrame) -> DataFrame:
    """Per (new agent, queue showing it): ``queue_order`` and whether it is the agent's first queue.

    The first queue (lowest ``queue_order``) is the one a first-queue discovery
    run reloads; an all-queues run reloads every listed queue.
    """
    with_order = new_agents.join(broadcast_if_small(queues.select("queue", "queue_order")), "queue")
    first = Window.partitionBy("agent").orderBy(F.col("queue_order").asc())
    return with_order.select(
        "agent", "queue", "queue_order", (F.row_number().over(first) == 1).alias("first_queue")
    )


def agent_case_variants(stats: DataFrame) -> DataFrame:
    """Logins spelled several ways that differ only in case or surrounding white space.

    ``canonical`` is the text stripped of white space and lower-cased; rows are
    first counted per stored spelling (map-side combined), so each canonical
    group only gathers its few spellings.
    """
    spellings = stats.where(F.col("agent").isNotNull()).groupBy("agent").agg(F.count(F.lit(1)).alias("_rows"))
    canon = spellings.withColumn("canonical", F.lower(strip_space(F.col("agent"))))
    grouped = canon.where(F.col("canonical") != "").groupBy("canonical").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("agent")).alias("variants"), F.sum("_rows").alias("rows")
    )
    return grouped.where(F.col("_n") >= 2).select("canonical", "variants", F.col("rows").cast("long"))


def agent_activity_span(stats: DataFrame) -> DataFrame:
    """First and last active interval per (agent, queue), distinct intervals, rows and logged-in seconds."""
    totals = stats.where(total_rows_condition())
    ts = F.col("interval_start_utc")
    return totals.groupBy("agent", "queue").agg(
        F.min(ts).alias("first_interval_utc"),
        F.max(ts).alias("last_interval_utc"),
        F.count_distinct(ts).alias("intervals"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("t_logged_in").alias("logged_in_s"),
    )


def approx_agents_seen(stats: DataFrame, queues: DataFrame, zone: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct agents per (local date, configured queue), HyperLogLog++ with ``rsd``.

    A fixed-size sketch per group is merged across tasks, so hot agents and
    large days cost no more than small ones.
    """
    totals = filter_queues(stats.where(total_rows_condition()), queues)
    day = F.to_date(utc_to_local(hour_bucket(F.col("interval_start_utc")), zone))
    return totals.groupBy(day.alias("date_local"), "queue").agg(
        F.approx_count_distinct("agent", rsd).cast("long").alias("agents_approx")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), snapshot settings: zone America/Lima, epoch
# 2025-08-01 05:00 UTC, now 2025-10-31 17:00:00 UTC, seed roster POOLTEMP.

_SINCE_EPOCH = """\
since_epoch AS (
    SELECT * FROM interval_stats
    WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
      AND interval_start_utc BETWEEN TIMESTAMP '2025-08-01 05:00:00' AND TIMESTAMP '2025-10-31 17:00:00'
)"""

AGENTS_SEEN_SQL = f"""\
WITH {_SINCE_EPOCH},
a AS (SELECT DISTINCT queue, {sql_clean_key('agent')} AS agent FROM since_epoch)
SELECT q.queue, CAST(count(a.agent) AS BIGINT) AS n_agents,
    coalesce(list_sort(list(a.agent) FILTER (WHERE a.agent IS NOT NULL)), []::VARCHAR[]) AS agents
FROM queues q LEFT JOIN a ON a.queue = q.queue
GROUP BY q.queue
"""

WATCHLIST_PRESENCE_SQL = f"""\
WITH {_SINCE_EPOCH},
w AS (SELECT unnest(['POOLTEMP', 'QZZZZZZZ']) AS agent)
SELECT q.queue, w.agent,
    CASE WHEN NOT EXISTS (SELECT 1 FROM since_epoch s WHERE s.queue = q.queue) THEN 'empty'
         WHEN EXISTS (SELECT 1 FROM since_epoch s WHERE s.queue = q.queue AND s.agent = w.agent) THEN 'present'
         ELSE 'absent' END AS status
FROM queues q, w
"""

DETECT_NEW_AGENTS_SQL = f"""\
WITH {ROSTER_IDS_CTE}, {_SINCE_EPOCH}
SELECT DISTINCT queue, {sql_clean_key('agent')} AS agent FROM since_epoch
WHERE {sql_clean_key('agent')} IS NOT NULL AND agent NOT IN (SELECT agent FROM roster)
"""

EXTEND_ROSTER_SQL = f"""\
WITH {ROSTER_IDS_CTE}, {_SINCE_EPOCH}
SELECT agent FROM roster
UNION
SELECT agent FROM since_epoch
WHERE {sql_clean_key('agent')} IS NOT NULL AND agent NOT IN (SELECT agent FROM roster)
"""

FILTER_AGENTS_SQL = f"""\
WITH {ROSTER_IDS_CTE}
SELECT * FROM interval_stats WHERE agent IN (SELECT agent FROM roster)
"""

LOAD_ROSTER_SQL = f"""\
WITH {ROSTER_IDS_CTE}
SELECT line_no, agent FROM roster
"""

SAVE_ROSTER_SQL = f"""\
WITH {ROSTER_IDS_CTE}
SELECT CAST(row_number() OVER (ORDER BY agent) AS BIGINT) AS line, agent FROM roster
"""

AGENT_CASE_VARIANTS_SQL = f"""\
WITH s AS (SELECT agent, count(*) AS n FROM interval_stats WHERE agent IS NOT NULL GROUP BY agent),
c AS (SELECT lower({sql_strip('agent')}) AS canonical, agent, n FROM s)
SELECT canonical, list_sort(list(agent)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM c WHERE canonical <> '' GROUP BY canonical HAVING count(*) >= 2
"""

AGENT_ACTIVITY_SPAN_SQL = """\
SELECT agent, queue, min(interval_start_utc) AS first_interval_utc, max(interval_start_utc) AS last_interval_utc,
    CAST(count(DISTINCT interval_start_utc) AS BIGINT) AS intervals, CAST(count(*) AS BIGINT) AS rows,
    CAST(sum(t_logged_in) AS BIGINT) AS logged_in_s
FROM interval_stats WHERE hkey3 = '*' AND hkey4 = '*' GROUP BY agent, queue
"""

STREAM_NEW_AGENTS_SQL = f"""\
WITH {ROSTER_IDS_CTE}
SELECT queue, agent, min(interval_start_utc) AS first_interval_utc, min(written_utc) AS first_written_utc,
    CAST(count(*) AS BIGINT) AS rows
FROM interval_stats
WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
  AND {sql_clean_key('agent')} IS NOT NULL AND agent NOT IN (SELECT agent FROM roster)
GROUP BY queue, agent
"""
