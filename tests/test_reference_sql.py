"""Every job with reference SQL returns exactly the SQL's rows, on small and odd data."""

from __future__ import annotations

import pytest

from queuelens import jobs
from queuelens.sql import reference_sql, reference_sql_without_load_time
from tests.compare import diff_results, duckdb_rows, spark_rows

# Job name -> job function, for every job with reference SQL.
JOBS = {
    "hourly_kpis": jobs.hourly_kpis,
    "queue_hourly_kpis": jobs.queue_hourly_kpis,
    "agent_daily_kpis": jobs.agent_daily_kpis,
    "queue_daily_service": jobs.queue_daily_service,
    "agent_talk_ranking": jobs.agent_talk_ranking,
    "agent_shifts": jobs.agent_shifts,
    "filter_agents": jobs.filter_agents,
    "order_report": jobs.order_report,
    "high_water_marks": jobs.high_water_marks,
    "load_ranges": jobs.load_ranges,
    "restrict_to_ranges": jobs.restrict_to_ranges,
    "local_to_utc": jobs.local_to_utc,
    "load_lag_by_queue": jobs.load_lag_by_queue,
    "filter_total_rows": jobs.filter_total_rows,
    "filter_time_range": jobs.filter_time_range,
    "filter_queues": jobs.filter_queues,
    "hour_bucket": jobs.hour_bucket_report,
    "scan_interval_stats": jobs.scan_interval_stats,
    "new_rows": jobs.new_rows,
    "first_row_per_key": jobs.first_row_per_key,
    "null_blanks": jobs.null_blanks,
    "load_audit": jobs.load_audit,
    "late_rows": jobs.late_rows,
    "source_repeated_rows": jobs.source_repeated_rows,
    "source_revisions": jobs.source_revisions,
    "target_repeated_keys": jobs.target_repeated_keys,
    "unconfigured_queues": jobs.unconfigured_queues,
    "kpi_outliers": jobs.kpi_outliers,
    "local_hour_collisions": jobs.local_hour_collisions,
    "stale_stored_hours": jobs.stale_stored_hours,
    "target_gaps": jobs.target_gaps,
    "agents_seen": jobs.agents_seen,
    "watchlist_presence": jobs.watchlist_presence,
    "detect_new_agents": jobs.detect_new_agents,
    "extend_roster": jobs.extend_roster,
    "load_roster": jobs.load_roster,
    "save_roster": jobs.save_roster,
    "agent_case_variants": jobs.agent_case_variants,
    "agent_activity_span": jobs.agent_activity_span,
    "stream_new_agents": jobs.stream_new_agents,
    "stream_queue_hour_volume": jobs.stream_queue_hour_volume,
    "backfill_from_epoch": jobs.backfill_from_epoch,
    "incremental_load": jobs.incremental_load,
    "closed_hours_load": jobs.closed_hours_load,
}
SQL = {**reference_sql(), **reference_sql_without_load_time()}


def test_every_reference_query_has_a_job():
    assert set(SQL) == set(JOBS)


def _check(spark, folder, name):
    columns, expected = duckdb_rows(folder, SQL[name])
    _, got = spark_rows(JOBS[name](spark, folder), columns)
    problem = diff_results(got, expected, ordered=(name == "order_report"))
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_on_odd_data(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("name", ["hourly_kpis", "incremental_load", "stale_stored_hours", "agents_seen", "source_revisions"])
def test_matches_reference_on_sf0001(spark, sf001, name):
    _check(spark, sf001, name)
