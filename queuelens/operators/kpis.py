"""The 21 hourly KPIs.

Counters are summed once per group (20 sums: one of them adds two counters
per row before summing) and every KPI is derived from those sums, so a single
hash aggregation with a map-side partial step does all the work.

``S(x)`` skips NULLs and is NULL when every input is NULL; any KPI with a NULL
operand is NULL.  Averages truncate toward zero and are NULL for a zero
divisor; hours and percentages are exact decimals rounded to 2 places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens import schema as S
from queuelens.functions import hour_bucket, hours, idiv, pct, utc_to_local
from queuelens.functions.text import clean_key, sql_clean_key
from queuelens.operators.filters import total_rows_condition

# Per-row addition summed as one term of the ACD time (differs from adding two
# sums when one operand is NULL).
_ACD_TALK_ROW = "_s_talk_row"


def kpi_sums() -> list[Column]:
    """The 20 sums every KPI is derived from, named ``_s_<counter>``."""
    sums = [F.sum(c).alias(f"_s_{c}") for c in S.COUNTER_COLUMNS]
    sums.append(F.sum(F.col("t_on_other_acd") + F.col("t_on_acd")).alias(_ACD_TALK_ROW))
    return sums


def partial_kpi_sums() -> list[Column]:
    """The 20 sums as partial sums named like the inputs, for a two-level aggregation.

    Summing these partials again with :func:`kpi_sums_of_partials` gives the
    same values (and the same NULLs) as :func:`kpi_sums` over the raw rows.
    """
    sums = [F.sum(c).alias(c) for c in S.COUNTER_COLUMNS]
    sums.append(F.sum(F.col("t_on_other_acd") + F.col("t_on_acd")).alias(_ACD_TALK_ROW))
    return sums


def kpi_sums_of_partials() -> list[Column]:
    """:func:`kpi_sums` over rows of :func:`partial_kpi_sums`."""
    sums = [F.sum(c).alias(f"_s_{c}") for c in S.COUNTER_COLUMNS]
    sums.append(F.sum(_ACD_TALK_ROW).alias(_ACD_TALK_ROW))
    return sums


def kpi_columns() -> list[Column]:
    """The 21 KPI columns, in report order, computed from :func:`kpi_sums`."""
    s = {c: F.col(f"_s_{c}") for c in S.COUNTER_COLUMNS}
    talk = s["t_on_other_acd"] + s["t_on_acd"]
    acd = s["t_available"] + F.col(_ACD_TALK_ROW) + s["t_dnd"]
    man_n = s["n_outbound"] - s["n_outbound_acd"]
    man_t = s["t_outbound"] - s["t_outbound_acd"]
    return [
        (s["n_abandoned"] + s["n_answered"]).alias("received"),
        s["n_answered"].alias("answered"),
        s["n_abandoned"].alias("abandoned"),
        s["n_abandoned_sl1"].alias("abandoned_5s"),
        idiv(s["t_talk"], s["n_answered"]).alias("avg_talk_s"),
        pct(s["t_hold"], s["t_talk"]).alias("hold_pct"),
        idiv(s["t_wait_answered"], s["n_answered"]).alias("avg_wait_answered_s"),
        idiv(s["t_wait_abandoned"], s["n_abandoned"]).alias("avg_wait_abandoned_s"),
        hours(s["t_available"]).alias("available_h"),
        hours(talk).alias("talk_h"),
        hours(s["t_dnd"]).alias("dnd_h"),
        hours(s["t_acw"]).alias("acw_h"),
        hours(s["t_on_non_acd"] + s["t_not_available"]).alias("unavailable_h"),
        hours(s["t_logged_in"]).alias("logged_in_h"),
        hours(acd).alias("acd_h"),
        pct(s["t_available"], acd).alias("available_pct"),
        pct(talk, acd).alias("talk_pct"),
        pct(s["t_dnd"], acd).alias("dnd_pct"),
        man_n.alias("manual_out_calls"),
        hours(man_t).alias("manual_out_h"),
        idiv(man_t, man_n).alias("avg_manual_out_s"),
    ]


def aggregate_kpis(
    rows: DataFrame, group_by: list[Column | str], keep: list[Column | str], count_rows: bool = False
) -> DataFrame:
    """Group ``rows`` and derive the 21 KPIs; ``keep`` selects the output key columns.

    With ``count_rows`` the output also carries ``source_rows``, the group's
    input row count.
    """
    aggs = kpi_sums() + ([F.count(F.lit(1)).alias("source_rows")] if count_rows else [])
    kept = list(keep) + (["source_rows"] if count_rows else [])
    return rows.groupBy(*group_by).agg(*aggs).select(*kept, *kpi_columns())


def hourly_kpis_with_source(stats: DataFrame, zone: str) -> DataFrame:
    """Hourly KPI rows plus the UTC hour they came from (``hour_utc``) and ``source_rows``.

    Expects rows already restricted to total rows.  Groups by
    (UTC hour, agent, queue) exactly as stored: text is compared exactly and a
    NULL agent is one group.
    """
    bucketed = stats.withColumn("hour_utc", hour_bucket(F.col("interval_start_utc")))
    return aggregate_kpis(
        bucketed,
        ["hour_utc", "agent", "queue"],
        [utc_to_local(F.col("hour_utc"), zone).alias("hour_local"), "agent", "queue", "hour_utc"],
        count_rows=True,
    )


def hourly_kpis(stats: DataFrame, zone: str = "America/Lima") -> DataFrame:
    """Per-agent hourly KPIs in local time from raw interval counters.

    Keeps the agent-queue total rows (both hierarchy keys exactly '*'), groups
    them by (interval start floored to the UTC hour, agent, queue) and returns
    ``hour_local`` (that hour in ``zone``), ``agent``, ``queue`` and the 21 KPIs.
    Hours without counters give no row.
    """
    kpis = hourly_kpis_with_source(stats.where(total_rows_condition()), zone)
    return kpis.select(*S.KPI_ROW_COLUMNS)


def queue_hourly_kpis(stats: DataFrame, zone: str = "America/Lima") -> DataFrame:
    """Queue-level hourly KPIs over all agents (NULL agents included).

    Same KPI definitions as :func:`hourly_kpis`, with every sum taken over all
    of the queue's total rows in the hour.
    """
    hour_utc = hour_bucket(F.col("interval_start_utc"))
    rows = stats.where(total_rows_condition()).withColumn("hour_utc", hour_utc)
    return aggregate_kpis(
        rows,
        ["hour_utc", "queue"],
        [utc_to_local(F.col("hour_utc"), zone).alias("hour_local"), "queue"],
    )


def queue_daily_service(stats: DataFrame, zone: str = "America/Lima") -> DataFrame:
    """Answer and abandon rates per queue and local day, all agents together.

    Sums run over the whole day's rows; rates are NULL on days without calls.
    """
    day = F.to_date(utc_to_local(hour_bucket(F.col("interval_start_utc")), zone))
    rows = stats.where(total_rows_condition()).withColumn("date_local", day)
    daily = aggregate_kpis(rows, ["date_local", "queue"], ["date_local", "queue"])
    return daily.select(
        "date_local", "queue", "received", "answered", "abandoned", "abandoned_5s",
        pct(F.col("answered"), F.col("received")).alias("answered_pct"),
        pct(F.col("abandoned"), F.col("received")).alias("abandoned_pct"),
        "avg_wait_answered_s", "avg_wait_abandoned_s",
    )


def agent_talk_ranking(stats: DataFrame, zone: str = "America/Lima") -> DataFrame:
    """Mean talk time per answered call of each agent and of their queue, by local month.

    ``talk_rank`` is 1 for the shortest mean in the month and queue; ties share
    it.  Blank agents have no row but count in their queue's mean.
    """
    month = F.trunc(utc_to_local(hour_bucket(F.col("interval_start_utc")), zone), "month")
    rows = stats.where(total_rows_condition()).withColumn("month_local", month)
    queue = aggregate_kpis(rows, ["month_local", "queue"], ["month_local", "queue"])
    queue = queue.select("month_local", "queue", F.col("avg_talk_s").alias("queue_avg_talk_s"))
    agents = aggregate_kpis(rows.where(clean_key(F.col("agent")).isNotNull()), ["month_local", "queue", "agent"], ["month_local", "queue", "agent"])
    by_talk = Window.partitionBy("month_local", "queue").orderBy(F.col("avg_talk_s").asc_nulls_last())
    rank = F.when(F.col("avg_talk_s").isNotNull(), F.rank().over(by_talk)).cast("long")
    ranked = agents.where("answered > 0").withColumn("talk_rank", rank)
    return ranked.join(queue, ["month_local", "queue"]).select(
        "month_local", "queue", "agent", "answered", "avg_talk_s", "queue_avg_talk_s", "talk_rank"
    )


def agent_daily_kpis(stats: DataFrame, zone: str = "America/Lima") -> DataFrame:
    """Daily KPIs per agent and queue on local calendar days.

    ``date_local`` is the local date of the interval's UTC hour; sums run over
    the whole day's rows (not over hourly values).
    """
    hour_utc = hour_bucket(F.col("interval_start_utc"))
    day = F.to_date(utc_to_local(hour_utc, zone))
    rows = stats.where(total_rows_condition()).withColumn("date_local", day)
    return aggregate_kpis(rows, ["date_local", "agent", "queue"], ["date_local", "agent", "queue"])


def report_labels(kpis: DataFrame) -> DataFrame:
    """Project key columns and the 21 KPIs under the legacy report labels, in order."""
    return kpis.select(
        F.col("hour_local").alias("time"),
        F.col("agent").alias(S.RESPONSE_AGENT_FIELD),
        F.col("queue").alias(S.RESPONSE_QUEUE_FIELD),
        *[F.col(c).alias(label) for c, label in zip(S.KPI_COLUMNS, S.REPORT_LABELS)],
    )


def order_report(kpis: DataFrame) -> DataFrame:
    """Order KPI rows for presentation: queue, hour, agent; NULL first, code-point text order."""
    return kpis.orderBy(F.col("queue").asc_nulls_first(), F.col("hour_local").asc_nulls_first(), F.col("agent").asc_nulls_first())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Quotients are rounded in integers, halves away from
# zero, because DuckDB divides decimals as doubles.

KPI_SUMS_SQL = """\
    CAST(SUM(n_answered) AS BIGINT) AS s_n_answered,
    CAST(SUM(n_abandoned) AS BIGINT) AS s_n_abandoned,
    CAST(SUM(n_abandoned_sl1) AS BIGINT) AS s_n_abandoned_sl1,
    CAST(SUM(n_outbound) AS BIGINT) AS s_n_outbound,
    CAST(SUM(n_outbound_acd) AS BIGINT) AS s_n_outbound_acd,
    CAST(SUM(t_talk) AS BIGINT) AS s_t_talk,
    CAST(SUM(t_hold) AS BIGINT) AS s_t_hold,
    CAST(SUM(t_wait_answered) AS BIGINT) AS s_t_wait_answered,
    CAST(SUM(t_wait_abandoned) AS BIGINT) AS s_t_wait_abandoned,
    CAST(SUM(t_available) AS BIGINT) AS s_t_available,
    CAST(SUM(t_on_acd) AS BIGINT) AS s_t_on_acd,
    CAST(SUM(t_on_other_acd) AS BIGINT) AS s_t_on_other_acd,
    CAST(SUM(t_dnd) AS BIGINT) AS s_t_dnd,
    CAST(SUM(t_acw) AS BIGINT) AS s_t_acw,
    CAST(SUM(t_on_non_acd) AS BIGINT) AS s_t_on_non_acd,
    CAST(SUM(t_not_available) AS BIGINT) AS s_t_not_available,
    CAST(SUM(t_logged_in) AS BIGINT) AS s_t_logged_in,
    CAST(SUM(t_outbound) AS BIGINT) AS s_t_outbound,
    CAST(SUM(t_outbound_acd) AS BIGINT) AS s_t_outbound_acd,
    CAST(SUM(t_on_other_acd + t_on_acd) AS BIGINT) AS s_talk_row
"""

KPI_VALUES_SQL = """\
    s_n_abandoned + s_n_answered AS received,
    s_n_answered AS answered,
    s_n_abandoned AS abandoned,
    s_n_abandoned_sl1 AS abandoned_5s,
    s_t_talk // nullif(s_n_answered, 0) AS avg_talk_s,
    CAST(sign((100 * s_t_hold)) * sign(s_t_talk) * ((200 * abs((100 * s_t_hold)) + abs(s_t_talk)) // nullif(2 * abs(s_t_talk), 0)) AS DOUBLE) / 100 AS hold_pct,
    s_t_wait_answered // nullif(s_n_answered, 0) AS avg_wait_answered_s,
    s_t_wait_abandoned // nullif(s_n_abandoned, 0) AS avg_wait_abandoned_s,
    CAST(sign(s_t_available) * sign(3600) * ((200 * abs(s_t_available) + abs(3600)) // nullif(2 * abs(3600), 0)) AS DOUBLE) / 100 AS available_h,
    CAST(sign((s_t_on_other_acd + s_t_on_acd)) * sign(3600) * ((200 * abs((s_t_on_other_acd + s_t_on_acd)) + abs(3600)) // nullif(2 * abs(3600), 0)) AS DOUBLE) / 100 AS talk_h,
    CAST(sign(s_t_dnd) * sign(3600) * ((200 * abs(s_t_dnd) + abs(3600)) // nullif(2 * abs(3600), 0)) AS DOUBLE) / 100 AS dnd_h,
    CAST(sign(s_t_acw) * sign(3600) * ((200 * abs(s_t_acw) + abs(3600)) // nullif(2 * abs(3600), 0)) AS DOUBLE) / 100 AS acw_h,
    CAST(sign((s_t_on_non_acd + s_t_not_available)) * sign(3600) * ((200 * abs((s_t_on_non_acd + s_t_not_available)) + abs(3600)) // nullif(2 * abs(3600), 0)) AS DOUBLE) / 100 AS unavailable_h,
    CAST(sign(s_t_logged_in) * sign(3600) * ((200 * abs(s_t_logged_in) + abs(3600)) // nullif(2 * abs(3600), 0)) AS DOUBLE) / 100 AS logged_in_h,
    CAST(sign((s_t_available + s_talk_row + s_t_dnd)) * sign(3600) * ((200 * abs((s_t_available + s_talk_row + s_t_dnd)) + abs(3600)) // nullif(2 * abs(3600), 0)) AS DOUBLE) / 100 AS acd_h,
    CAST(sign((100 * s_t_available)) * sign((s_t_available + s_talk_row + s_t_dnd)) * ((200 * abs((100 * s_t_available)) + abs((s_t_available + s_talk_row + s_t_dnd))) // nullif(2 * abs((s_t_available + s_talk_row + s_t_dnd)), 0)) AS DOUBLE) / 100 AS available_pct,
    CAST(sign((100 * (s_t_on_other_acd + s_t_on_acd))) * sign((s_t_available + s_talk_row + s_t_dnd)) * ((200 * abs((100 * (s_t_on_other_acd + s_t_on_acd))) + abs((s_t_available + s_talk_row + s_t_dnd))) // nullif(2 * abs((s_t_available + s_talk_row + s_t_dnd)), 0)) AS DOUBLE) / 100 AS talk_pct,
    CAST(sign((100 * s_t_dnd)) * sign((s_t_available + s_talk_row + s_t_dnd)) * ((200 * abs((100 * s_t_dnd)) + abs((s_t_available + s_talk_row + s_t_dnd))) // nullif(2 * abs((s_t_available + s_talk_row + s_t_dnd)), 0)) AS DOUBLE) / 100 AS dnd_pct,
    (s_n_outbound - s_n_outbound_acd) AS manual_out_calls,
    CAST(sign((s_t_outbound - s_t_outbound_acd)) * sign(3600) * ((200 * abs((s_t_outbound - s_t_outbound_acd)) + abs(3600)) // nullif(2 * abs(3600), 0)) AS DOUBLE) / 100 AS manual_out_h,
    (s_t_outbound - s_t_outbound_acd) // nullif((s_n_outbound - s_n_outbound_acd), 0) AS avg_manual_out_s
"""


HOURLY_KPIS_SQL = f"""\
WITH sums AS (
    SELECT date_trunc('hour', interval_start_utc) AS hour_utc, agent, queue,
{KPI_SUMS_SQL}
    FROM interval_stats
    WHERE hkey3 = '*' AND hkey4 = '*'
    GROUP BY ALL
)
SELECT CAST(timezone('America/Lima', timezone('UTC', hour_utc)) AS TIMESTAMP) AS hour_local, agent, queue,
{KPI_VALUES_SQL}
FROM sums
"""

QUEUE_HOURLY_KPIS_SQL = f"""\
WITH sums AS (
    SELECT date_trunc('hour', interval_start_utc) AS hour_utc, queue,
{KPI_SUMS_SQL}
    FROM interval_stats
    WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
    GROUP BY ALL
)
SELECT CAST(timezone('America/Lima', timezone('UTC', hour_utc)) AS TIMESTAMP) AS hour_local, queue,
{KPI_VALUES_SQL}
FROM sums
"""

AGENT_DAILY_KPIS_SQL = f"""\
WITH sums AS (
    SELECT CAST(timezone('America/Lima', timezone('UTC', date_trunc('hour', interval_start_utc))) AS DATE) AS date_local,
        agent, queue,
{KPI_SUMS_SQL}
    FROM interval_stats
    WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
    GROUP BY ALL
)
SELECT date_local, agent, queue,
{KPI_VALUES_SQL}
FROM sums
"""

QUEUE_DAILY_SERVICE_SQL = f"""\
WITH sums AS (
    SELECT CAST(timezone('America/Lima', timezone('UTC', date_trunc('hour', interval_start_utc))) AS DATE) AS date_local, queue,
{KPI_SUMS_SQL}
    FROM interval_stats
    WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
    GROUP BY ALL
),
kpis AS (SELECT date_local, queue, {KPI_VALUES_SQL} FROM sums)
SELECT date_local, queue, received, answered, abandoned, abandoned_5s,
    CAST(sign(answered) * sign(received) * ((20000 * abs(answered) + abs(received)) // nullif(2 * abs(received), 0)) AS DOUBLE) / 100 AS answered_pct,
    CAST(sign(abandoned) * sign(received) * ((20000 * abs(abandoned) + abs(received)) // nullif(2 * abs(received), 0)) AS DOUBLE) / 100 AS abandoned_pct,
    avg_wait_answered_s, avg_wait_abandoned_s
FROM kpis
"""

AGENT_TALK_RANKING_SQL = f"""\
WITH rows AS (
    SELECT CAST(date_trunc('month', timezone('America/Lima', timezone('UTC', date_trunc('hour', interval_start_utc)))) AS DATE) AS month_local, *
    FROM interval_stats
    WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
),
means AS (
    SELECT month_local, queue, agent, grouping(agent) AS whole_queue,
        CAST(sum(n_answered) AS BIGINT) AS answered, CAST(sum(t_talk) // nullif(sum(n_answered), 0) AS BIGINT) AS mean
    FROM rows GROUP BY GROUPING SETS ((month_local, queue, agent), (month_local, queue))
),
agents AS (SELECT * FROM means WHERE whole_queue = 0 AND answered > 0 AND {sql_clean_key('agent')} IS NOT NULL)
SELECT a.month_local, a.queue, a.agent, a.answered, a.mean AS avg_talk_s, q.mean AS queue_avg_talk_s,
    CASE WHEN a.mean IS NOT NULL THEN 1 + (
        SELECT count(*) FROM agents b WHERE b.month_local = a.month_local AND b.queue = a.queue AND b.mean < a.mean) END AS talk_rank
FROM agents a JOIN means q ON q.whole_queue = 1 AND q.month_local = a.month_local AND q.queue = a.queue
"""

ORDER_REPORT_SQL = f"""\
SELECT * FROM ({HOURLY_KPIS_SQL}) AS kpis
ORDER BY queue NULLS FIRST, hour_local NULLS FIRST, agent NULLS FIRST
"""
