"""Runnable jobs: one ``(spark, data_dir)`` function per report or load.

``data_dir`` is a dataset folder holding ``interval_stats``,
``agent_hour_kpis``, ``agent_roster``, ``query_responses`` and ``queues`` as
Parquet tables (``<data_dir>/<name>.parquet``).  Input tables are only read;
jobs that write (loads, roster saves, streams) write into a fresh folder under
the shared work root named by ``spark.checkpoint.dir`` and return what they
wrote, read back from there.

Run settings come from the session conf, with these defaults (the cut-off of
the bundled snapshot, so that reruns are repeatable):

* ``queuelens.zone``            -- America/Lima
* ``queuelens.lookback_hours``  -- 2
* ``queuelens.epoch_local``     -- 2025-08-01 00:00:00
* ``queuelens.now_utc``         -- 2025-10-31 17:00:00
* ``queuelens.roster_seed``     -- POOLTEMP (comma separated ids)
* ``queuelens.roster_dir``      -- none; names the folder where discovery loads keep the grown roster
* ``queuelens.watchlist``       -- POOLTEMP,QZZZZZZZ
* ``queuelens.replay_from_utc`` -- 2025-10-21 00:00:00, the first tick of the hourly jobs
* ``queuelens.forecast_from``   -- 2025-10-24 00:00:00, the first local hour of the call forecast
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens import schema as S
from queuelens.functions import hour_bucket
from queuelens.functions.time import utc_instant
from queuelens.operators import agent_days as AD
from queuelens.operators import agents as A
from queuelens.operators import quality as Q
from queuelens.operators.cleaning import clean_keys, null_blanks as null_blanks_op, null_tokens as null_tokens_op
from queuelens.operators.filters import (
    filter_agents as filter_agents_op,
    filter_queues as filter_queues_op,
    filter_time_range as filter_time_range_op,
    filter_total_rows as filter_total_rows_op,
    total_rows_condition,
)
from queuelens.operators.forecast import queue_call_forecast as queue_call_forecast_op
from queuelens.operators.keys import first_row_per_key as first_row_per_key_op, new_rows as new_rows_op
from queuelens.operators.kpis import (
    agent_daily_kpis as agent_daily_kpis_op,
    agent_talk_ranking as agent_talk_ranking_op,
    hourly_kpis as hourly_kpis_op,
    hourly_kpis_with_source,
    order_report as order_report_op,
    queue_daily_service as queue_daily_service_op,
    queue_hourly_kpis as queue_hourly_kpis_op,
    report_labels as report_labels_op,
)
from queuelens.operators.marks import (
    high_water_marks as high_water_marks_op,
    load_lag_by_queue as load_lag_by_queue_op,
    load_ranges as load_ranges_op,
    local_to_utc_hours,
    restrict_to_ranges as restrict_to_ranges_op,
)
from queuelens.plans import discovery as D
from queuelens.plans.discovery_upkeep import run_discovery_upkeep
from queuelens.plans.loads import (
    audit_from_flagged,
    cleaned_kpis,
    plan_load,
    run_load,
)
from queuelens.plans.replay import replay_hourly_loads
from queuelens.plans.responses_load import epoch_ms_rows, plan_response_load
from queuelens.plans.table_care import repair_kpi_table as repair_kpi_table_plan
from queuelens.settings import LoadSettings
from queuelens.sources import responses as R
from queuelens.sources.kpi_table import KpiTable, append_per_queue, scan_kpi_table as scan_kpi_table_src
from queuelens.sources.roster import load_roster as load_roster_src, save_roster as save_roster_src
from queuelens.sources.tables import Dataset
from queuelens.streaming import monitors
from queuelens.streaming.hourly import start_hourly_kpis_stream
from queuelens.streaming.response_load import loaded_rows, start_response_load
from queuelens.util import fresh_dir, staged

_DEFAULTS = {
    "queuelens.zone": "America/Lima",
    "queuelens.lookback_hours": "2",
    "queuelens.epoch_local": "2025-08-01 00:00:00",
    "queuelens.now_utc": "2025-10-31 17:00:00",
    "queuelens.roster_seed": "POOLTEMP",
    "queuelens.watchlist": "POOLTEMP,QZZZZZZZ",
    "queuelens.replay_from_utc": "2025-10-21 00:00:00",
    "queuelens.forecast_from": "2025-10-24 00:00:00",
}
# Fixed parameters of the single-purpose filter and sink jobs.
TIME_RANGE_UTC = (datetime(2025, 10, 1, 5, 0, 0), datetime(2025, 10, 8, 5, 0, 0))
APPEND_QUEUE = "SOUTH_Billing"
DST_ZONE = "Europe/Madrid"


def _conf(spark: SparkSession, key: str) -> str:
    return spark.conf.get(key, _DEFAULTS[key])


def _ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def settings(spark: SparkSession) -> LoadSettings:
    """Load settings from the session conf (see the module docstring)."""
    return LoadSettings(
        zone=_conf(spark, "queuelens.zone"),
        lookback=timedelta(hours=float(_conf(spark, "queuelens.lookback_hours"))),
        epoch_local=_ts(_conf(spark, "queuelens.epoch_local")),
        now_utc=_ts(_conf(spark, "queuelens.now_utc")),
    )


def _ids(spark: SparkSession, key: str) -> list[str]:
    return [x for x in _conf(spark, key).split(",") if x]


def _roster(spark: SparkSession, ds: Dataset) -> DataFrame:
    return load_roster_src(spark, ds.roster_lines(), _ids(spark, "queuelens.roster_seed"))


def _stored(spark: SparkSession, ds: Dataset) -> DataFrame:
    return scan_kpi_table_src(spark, ds.kpi_table_path())


def _since_epoch(ds: Dataset, st: LoadSettings) -> DataFrame:
    """Total rows of configured queues from the epoch to now (both inclusive)."""
    stats = filter_time_range_op(ds.interval_stats().where(total_rows_condition()), st.epoch_utc, st.now)
    return filter_queues_op(stats, ds.queues())


def _backfill_rows(ds: Dataset, st: LoadSettings) -> DataFrame:
    """KPI rows of every configured queue from the epoch to now, cleaned, one per key."""
    return cleaned_kpis(_since_epoch(ds, st), st.zone)


# ---------------------------------------------------------------- KPI reports


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-agent hourly KPIs in local time over the whole counter table."""
    return hourly_kpis_op(Dataset(spark, data_dir).interval_stats(), settings(spark).zone)


def queue_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue-level hourly KPIs over all agents of the configured queues."""
    ds = Dataset(spark, data_dir)
    return queue_hourly_kpis_op(filter_queues_op(ds.interval_stats(), ds.queues()), settings(spark).zone)


def agent_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs per agent and configured queue on local calendar days."""
    ds = Dataset(spark, data_dir)
    return agent_daily_kpis_op(filter_queues_op(ds.interval_stats(), ds.queues()), settings(spark).zone)


def queue_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily answer and abandon rates per configured queue on local calendar days."""
    ds = Dataset(spark, data_dir)
    return queue_daily_service_op(filter_queues_op(ds.interval_stats(), ds.queues()), settings(spark).zone)


def agent_talk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent's mean talk time per call against their queue's, by local month, with a rank."""
    ds = Dataset(spark, data_dir)
    return agent_talk_ranking_op(filter_queues_op(ds.interval_stats(), ds.queues()), settings(spark).zone)


def queue_call_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected calls per configured queue and hour of the week that begins at ``queuelens.forecast_from``."""
    ds = Dataset(spark, data_dir)
    return queue_call_forecast_op(ds.interval_stats(), ds.queues(), _ts(_conf(spark, "queuelens.forecast_from")), settings(spark).zone)


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly KPIs ordered for presentation by queue, hour and agent."""
    return order_report_op(hourly_kpis(spark, data_dir))


def kpi_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly KPI rows that break plain bounds, one row per reason."""
    return Q.kpi_outliers(hourly_kpis(spark, data_dir))


def local_hour_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI keys two UTC hours map to in a daylight-saving zone (Europe/Madrid)."""
    return Q.local_hour_collisions(Dataset(spark, data_dir).interval_stats(), DST_ZONE)


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly KPIs with cleaned keys, one row per key (earliest UTC hour, then raw agent)."""
    st = settings(spark)
    stats = Dataset(spark, data_dir).interval_stats().where(total_rows_condition())
    kpis = clean_keys(hourly_kpis_with_source(stats, st.zone))
    return first_row_per_key_op(kpis, st.zone).select(*S.KPI_ROW_COLUMNS)


def null_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly KPIs with blank key text and NaN doubles set to NULL."""
    return null_blanks_op(hourly_kpis(spark, data_dir))


# ------------------------------------------------------------ filters, scans


def scan_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter table read with its declared schema."""
    return Dataset(spark, data_dir).interval_stats()


def scan_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored KPI table read with its declared schema (empty when missing)."""
    return _stored(spark, Dataset(spark, data_dir))


def filter_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_total_rows_op(Dataset(spark, data_dir).interval_stats())


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = TIME_RANGE_UTC
    return filter_time_range_op(Dataset(spark, data_dir).interval_stats(), start, end)


def filter_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return filter_queues_op(ds.interval_stats(), ds.queues())


def filter_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return filter_agents_op(ds.interval_stats(), _roster(spark, ds))


def hour_bucket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interval start with its UTC hour."""
    ts = F.col("interval_start_utc")
    return Dataset(spark, data_dir).interval_stats().select(ts, hour_bucket(ts).alias("hour_utc"))


def local_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored local hours with their UTC instants."""
    return local_to_utc_hours(_stored(spark, Dataset(spark, data_dir)), settings(spark).zone)


# ------------------------------------------------------- marks, ranges, keys


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return high_water_marks_op(_stored(spark, ds), ds.queues())


def load_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return load_ranges_op(high_water_marks_op(_stored(spark, ds), ds.queues()), settings(spark))


def restrict_to_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter rows inside their queue's next load range."""
    ds = Dataset(spark, data_dir)
    ranges = load_ranges(spark, data_dir)
    return restrict_to_ranges_op(ds.interval_stats(), ranges)


def load_lag_by_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return load_lag_by_queue_op(_stored(spark, ds), ds.interval_stats(), ds.queues(), settings(spark))


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed KPI rows (epoch to now) whose key is not stored yet."""
    ds = Dataset(spark, data_dir)
    return new_rows_op(_backfill_rows(ds, settings(spark)), _stored(spark, ds))


def target_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.target_repeated_keys(_stored(spark, Dataset(spark, data_dir)))


def stale_stored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return Q.stale_stored_hours(_stored(spark, ds), _backfill_rows(ds, settings(spark)))


def target_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    st = settings(spark)
    stored = _stored(spark, ds)
    marks = high_water_marks_op(stored, ds.queues())
    return Q.target_gaps(_backfill_rows(ds, st), stored, marks, st.lookback)


# ---------------------------------------------------------- source quality


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return Q.late_rows(ds.interval_stats(), ds.queues(), settings(spark).lookback)


def source_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.source_repeated_rows(Dataset(spark, data_dir).interval_stats())


def source_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.source_revisions(Dataset(spark, data_dir).interval_stats())


def unconfigured_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return Q.unconfigured_queues(ds.interval_stats(), ds.queues())


# ------------------------------------------------------------------- agents


def agents_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return A.agents_seen(_since_epoch(ds, settings(spark)), ds.queues())


def watchlist_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return A.watchlist_presence(_since_epoch(ds, settings(spark)), ds.queues(), _ids(spark, "queuelens.watchlist"))


def detect_new_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return A.detect_new_agents(_since_epoch(ds, settings(spark)), _roster(spark, ds))


def extend_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    roster = _roster(spark, ds)
    return A.extend_roster(roster, A.detect_new_agents(_since_epoch(ds, settings(spark)), roster))


def agent_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.agent_case_variants(Dataset(spark, data_dir).interval_stats())


def agent_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.agent_activity_span(Dataset(spark, data_dir).interval_stats())


def approx_agents_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return A.approx_agents_seen(ds.interval_stats(), ds.queues(), settings(spark).zone)


def active_agents_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated different agents of the last 30 days, per date and queue, counted from stored daily summaries."""
    ds, st = Dataset(spark, data_dir), settings(spark)
    summaries = staged(AD.daily_agent_summaries(ds.interval_stats(), ds.queues(), st.zone), "agent-days")
    today = st.now.replace(tzinfo=timezone.utc).astimezone(ZoneInfo(st.zone)).date()
    return AD.active_agents(summaries, ds.queues(), st.epoch_local.date(), today)


def agent_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent's working shifts over all configured queues, with covered hours and the longest break."""
    ds = Dataset(spark, data_dir)
    return AD.agent_shifts(ds.interval_stats(), ds.queues(), settings(spark).zone)


def backfill_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return D.backfill_plan(ds.interval_stats(), _stored(spark, ds), ds.queues(), _roster(spark, ds), settings(spark))


# ------------------------------------------------------------------ roster


def load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return _roster(spark, Dataset(spark, data_dir))


def save_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the loaded roster as a new text version and return its lines."""
    _, lines = save_roster_src(spark, _roster(spark, Dataset(spark, data_dir)), fresh_dir(spark, "roster"))
    return lines


# ---------------------------------------------------------------- responses


def decode_query_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.decode_query_frames(Dataset(spark, data_dir).query_responses())


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.response_status(Dataset(spark, data_dir).query_responses())


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_tokens_op(decode_query_frames(spark, data_dir))


def epoch_ms_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    return epoch_ms_rows(decode_query_frames(spark, data_dir), settings(spark).zone)


def _load_responses(spark: SparkSession, data_dir: str) -> tuple[KpiTable, DataFrame]:
    """Load all saved responses into a fresh copy of the KPI table and save the outcome of each."""
    ds = Dataset(spark, data_dir)
    table = _fresh_table(spark, ds)
    rows, status = plan_response_load(ds.query_responses(), table, ds.queues(), settings(spark).zone)
    _append_all(rows, table)
    return table, staged(status, "response-status")


def load_all_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append KPI rows decoded from saved responses to a fresh copy of the KPI table."""
    table, _ = _load_responses(spark, data_dir)
    return table.read_appended(spark)


def load_all_queues_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of the load from saved responses, per response of a configured queue."""
    _, status = _load_responses(spark, data_dir)
    return status


def response_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches from the epoch to now that no usable saved response covers, per configured queue."""
    ds = Dataset(spark, data_dir)
    st = settings(spark)
    return R.response_gaps(ds.query_responses(), ds.queues(), st.epoch_utc, st.now)


def _append_all(rows: DataFrame, table: KpiTable) -> None:
    """Append staged rows of every queue to ``table``."""
    append_per_queue(rows, table, {r["queue"]: r["count"] for r in rows.groupBy("queue").count().collect()})


# -------------------------------------------------------------------- loads


def _fresh_table(spark: SparkSession, ds: Dataset) -> KpiTable:
    return KpiTable(fresh_dir(spark, "kpis"), (ds.kpi_table_path(),))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly allow-list load; returns the rows it appended, with their load time."""
    ds = Dataset(spark, data_dir)
    res = run_load(spark, ds.interval_stats(), _fresh_table(spark, ds), ds.queues(), settings(spark), _roster(spark, ds))
    return res.inserted


def closed_hours_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-list load that stops before the UTC hour holding ``now``."""
    ds = Dataset(spark, data_dir)
    st = settings(spark)
    closed = LoadSettings(st.zone, st.lookback, st.epoch_local, st.now_utc, closed_hours_only=True)
    res = run_load(spark, ds.interval_stats(), _fresh_table(spark, ds), ds.queues(), closed, _roster(spark, ds))
    return res.inserted


def backfill_from_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of every configured queue and agent into an empty KPI table."""
    ds = Dataset(spark, data_dir)
    res = run_load(spark, ds.interval_stats(), KpiTable(fresh_dir(spark, "kpis")), ds.queues(), settings(spark))
    return res.inserted


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-queue rows read, inserted and skipped by one allow-list load (counted before writing)."""
    ds = Dataset(spark, data_dir)
    flagged, ranges = plan_load(ds.interval_stats(), _stored(spark, ds), ds.queues(), settings(spark), _roster(spark, ds))
    return audit_from_flagged(flagged, ranges)


def append_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one queue's recomputed rows to a copy of the KPI table and read the table back."""
    ds = Dataset(spark, data_dir)
    table = _fresh_table(spark, ds)
    rows = staged(_backfill_rows(ds, settings(spark)).where(F.col("queue") == F.lit(APPEND_QUEUE)), "rows")
    append_per_queue(rows, table, [APPEND_QUEUE])
    return table.read(spark)


def repair_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a version of the KPI table with wrong, missing and repeated rows put right; says what was done to each key."""
    ds = Dataset(spark, data_dir)
    return repair_kpi_table_plan(spark, fresh_dir(spark, "kpis"), _backfill_rows(ds, settings(spark)), (ds.kpi_table_path(),))


def _discovery(spark: SparkSession, data_dir: str, scope: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    res = D.run_discovery_load(
        spark, ds.interval_stats(), _fresh_table(spark, ds), ds.queues(), _roster(spark, ds),
        spark.conf.get("queuelens.roster_dir", None) or fresh_dir(spark, "roster"), settings(spark), scope,
    )
    return res.inserted


def discovery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovery load: the first queue showing a new agent is reloaded from the epoch."""
    return _discovery(spark, data_dir, "first_queue")


def discovery_load_all_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovery load: every queue showing a new agent is reloaded from the epoch."""
    return _discovery(spark, data_dir, "all_queues")


def hourly_discovery_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovery loads of every hour up to now into a copy of the KPI table, each knowing the agents found before."""
    ds = Dataset(spark, data_dir)
    return run_discovery_upkeep(
        spark, ds.interval_stats(), _fresh_table(spark, ds), ds.queues(), _roster(spark, ds), fresh_dir(spark, "upkeep"),
        settings(spark), _ts(_conf(spark, "queuelens.replay_from_utc")),
    )


def replay_hourly_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows hourly allow-list loads would have stored, tick by tick, with the inserting tick."""
    ds = Dataset(spark, data_dir)
    st = settings(spark)
    rows = replay_hourly_loads(
        ds.interval_stats(), _stored(spark, ds), ds.queues(), _roster(spark, ds), st,
        _ts(_conf(spark, "queuelens.replay_from_utc")), st.now,
    )
    rows = staged(rows, "rows")
    _append_all(rows.withColumn("loaded_at", utc_instant(F.col("tick_utc"))), _fresh_table(spark, ds))
    return rows


# ---------------------------------------------------------------- streaming


def stream_new_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live list of agents not on the roster, from the counters read as a stream."""
    ds = Dataset(spark, data_dir)
    return monitors.run_new_agents_stream(spark, ds.path("interval_stats"), ds.queues(), _roster(spark, ds), fresh_dir(spark, "stream"))


def stream_queue_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-queue hourly call volumes, from the counters read as a stream."""
    ds = Dataset(spark, data_dir)
    return monitors.run_queue_hour_volume_stream(
        spark, ds.path("interval_stats"), ds.queues(), settings(spark).zone, fresh_dir(spark, "stream")
    )


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a copy of the KPI table current from the counters read as a stream.

    Runs one load per arriving batch over everything available now and returns
    the rows appended.
    """
    ds = Dataset(spark, data_dir)
    table = _fresh_table(spark, ds)
    query = start_hourly_kpis_stream(
        spark, ds.path("interval_stats"), ds.queues(), table, fresh_dir(spark, "stream-checkpoint"), settings(spark), _roster(spark, ds)
    )
    query.awaitTermination()
    return table.read_appended(spark)


def stream_response_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved responses, read as a stream, into a copy of the KPI table; returns its new rows."""
    ds, state = Dataset(spark, data_dir), fresh_dir(spark, "response-load")
    start_response_load(spark, ds.path("query_responses"), ds.queues(), _fresh_table(spark, ds), settings(spark).zone, state).awaitTermination()
    return loaded_rows(spark, state)


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly KPIs under the legacy report's column labels, in report order."""
    return report_labels_op(hourly_kpis(spark, data_dir))
