"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each query reads the dataset tables as views named after them
(``interval_stats``, ``agent_hour_kpis``, ``agent_roster``, ``queues``).
The queries live beside the code they describe; this module only indexes
them.  ``reference_sql`` covers jobs whose every column is fixed;
``reference_sql_without_load_time`` covers loads, whose ``loaded_at`` is the
write time and is left out.
"""

from __future__ import annotations

from queuelens.operators import agent_days as AD
from queuelens.operators import agents as A
from queuelens.operators import cleaning as C
from queuelens.operators import filters as Fl
from queuelens.operators import kpis as K
from queuelens.operators import marks as M
from queuelens.operators import quality as Q
from queuelens.plans import loads as L
from queuelens.streaming import monitors as SM


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL giving exactly the job's rows and columns."""
    return {
        "hourly_kpis": K.HOURLY_KPIS_SQL,
        "queue_hourly_kpis": K.QUEUE_HOURLY_KPIS_SQL,
        "agent_daily_kpis": K.AGENT_DAILY_KPIS_SQL,
        "queue_daily_service": K.QUEUE_DAILY_SERVICE_SQL,
        "agent_talk_ranking": K.AGENT_TALK_RANKING_SQL,
        "agent_shifts": AD.AGENT_SHIFTS_SQL,
        "filter_agents": A.FILTER_AGENTS_SQL,
        "order_report": K.ORDER_REPORT_SQL,
        "high_water_marks": M.HIGH_WATER_MARKS_SQL,
        "load_ranges": M.LOAD_RANGES_SQL,
        "restrict_to_ranges": M.RESTRICT_TO_RANGES_SQL,
        "local_to_utc": M.LOCAL_TO_UTC_SQL,
        "load_lag_by_queue": M.LOAD_LAG_BY_QUEUE_SQL,
        "filter_total_rows": Fl.FILTER_TOTAL_ROWS_SQL,
        "filter_time_range": Fl.FILTER_TIME_RANGE_SQL,
        "filter_queues": Fl.FILTER_QUEUES_SQL,
        "hour_bucket": Fl.HOUR_BUCKET_SQL,
        "scan_interval_stats": Fl.SCAN_INTERVAL_STATS_SQL,
        "new_rows": L.NEW_ROWS_SQL,
        "first_row_per_key": L.FIRST_ROW_PER_KEY_SQL,
        "null_blanks": C.NULL_BLANKS_SQL,
        "load_audit": L.LOAD_AUDIT_SQL,
        "late_rows": Q.LATE_ROWS_SQL,
        "source_repeated_rows": Q.SOURCE_REPEATED_ROWS_SQL,
        "source_revisions": Q.SOURCE_REVISIONS_SQL,
        "target_repeated_keys": Q.TARGET_REPEATED_KEYS_SQL,
        "unconfigured_queues": Q.UNCONFIGURED_QUEUES_SQL,
        "kpi_outliers": Q.KPI_OUTLIERS_SQL,
        "local_hour_collisions": Q.LOCAL_HOUR_COLLISIONS_SQL,
        "stale_stored_hours": Q.STALE_STORED_HOURS_SQL,
        "target_gaps": Q.TARGET_GAPS_SQL,
        "agents_seen": A.AGENTS_SEEN_SQL,
        "watchlist_presence": A.WATCHLIST_PRESENCE_SQL,
        "detect_new_agents": A.DETECT_NEW_AGENTS_SQL,
        "extend_roster": A.EXTEND_ROSTER_SQL,
        "load_roster": A.LOAD_ROSTER_SQL,
        "save_roster": A.SAVE_ROSTER_SQL,
        "agent_case_variants": A.AGENT_CASE_VARIANTS_SQL,
        "agent_activity_span": A.AGENT_ACTIVITY_SPAN_SQL,
        "stream_new_agents": A.STREAM_NEW_AGENTS_SQL,
        "stream_queue_hour_volume": SM.STREAM_QUEUE_HOUR_VOLUME_SQL,
    }


def reference_sql_without_load_time() -> dict[str, str]:
    """Load job name -> DuckDB SQL of its rows without ``loaded_at``."""
    return {
        "backfill_from_epoch": L.BACKFILL_ROWS_SQL,
        "incremental_load": L.INCREMENTAL_LOAD_ROWS_SQL,
        "closed_hours_load": L.CLOSED_HOURS_LOAD_ROWS_SQL,
    }
