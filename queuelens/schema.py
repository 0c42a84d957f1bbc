"""Declared schemas of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 interval counters, in source order.  n_* are call counts, t_* seconds.
COUNTER_COLUMNS: tuple[str, ...] = (
    "n_answered",
    "n_abandoned",
    "n_abandoned_sl1",
    "n_outbound",
    "n_outbound_acd",
    "t_talk",
    "t_hold",
    "t_wait_answered",
    "t_wait_abandoned",
    "t_available",
    "t_on_acd",
    "t_on_other_acd",
    "t_dnd",
    "t_acw",
    "t_on_non_acd",
    "t_not_available",
    "t_logged_in",
    "t_outbound",
    "t_outbound_acd",
)

INTERVAL_STATS = T.StructType(
    [
        T.StructField("interval_start_utc", T.TimestampNTZType()),
        T.StructField("agent", T.StringType()),
        T.StructField("queue", T.StringType()),
        T.StructField("hkey3", T.StringType()),
        T.StructField("hkey4", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in COUNTER_COLUMNS],
        T.StructField("written_utc", T.TimestampNTZType()),
    ]
)
INTERVAL_STATS_COLUMNS: tuple[str, ...] = tuple(INTERVAL_STATS.fieldNames())

# Group key of a KPI row: local hour, agent login, queue.
KEY_COLUMNS: tuple[str, ...] = ("hour_local", "agent", "queue")

# The 21 KPIs in report order, with their Spark types.
KPI_TYPES: tuple[tuple[str, T.DataType], ...] = (
    ("received", T.LongType()),
    ("answered", T.LongType()),
    ("abandoned", T.LongType()),
    ("abandoned_5s", T.LongType()),
    ("avg_talk_s", T.LongType()),
    ("hold_pct", T.DoubleType()),
    ("avg_wait_answered_s", T.LongType()),
    ("avg_wait_abandoned_s", T.LongType()),
    ("available_h", T.DoubleType()),
    ("talk_h", T.DoubleType()),
    ("dnd_h", T.DoubleType()),
    ("acw_h", T.DoubleType()),
    ("unavailable_h", T.DoubleType()),
    ("logged_in_h", T.DoubleType()),
    ("acd_h", T.DoubleType()),
    ("available_pct", T.DoubleType()),
    ("talk_pct", T.DoubleType()),
    ("dnd_pct", T.DoubleType()),
    ("manual_out_calls", T.LongType()),
    ("manual_out_h", T.DoubleType()),
    ("avg_manual_out_s", T.LongType()),
)
KPI_COLUMNS: tuple[str, ...] = tuple(name for name, _ in KPI_TYPES)
DOUBLE_KPIS: tuple[str, ...] = tuple(n for n, t in KPI_TYPES if isinstance(t, T.DoubleType))

# Report labels of the 21 KPIs, in the same order as KPI_COLUMNS.  These are the
# column names the statistics proxy returns and the legacy report expects,
# spaces included (two labels end in a space or hold a doubled space).
REPORT_LABELS: tuple[str, ...] = (
    "Recibidas",
    "Respondidas",
    "Abandonadas",
    "Abandonadas 5s",
    "TMO s tHablado/int ",
    "% Hold",
    "TME Respondida",
    "TME Abandonada",
    "Tiempo Disponible H",
    "Tiempo Hablado  H",
    "Tiempo Recarga  H",
    "Tiempo ACW  H",
    "Tiempo No Disponible  H",
    "Tiempo Total LoggedIn",
    "Hora ACD",
    "% Disponible",
    "% Hablado",
    "% Recarga",
    "Int. Salientes manuales",
    "Tiempo en int. salientes manuales (H)",
    "TMO s Int. Salientes manuales",
)
# Field names of the time and key columns in a proxy response.
RESPONSE_TIME_FIELD = "time"
RESPONSE_AGENT_FIELD = "cName"
RESPONSE_QUEUE_FIELD = "cReportGroup"

KPI_ROW = T.StructType(
    [
        T.StructField("hour_local", T.TimestampNTZType()),
        T.StructField("agent", T.StringType()),
        T.StructField("queue", T.StringType()),
        *[T.StructField(n, t) for n, t in KPI_TYPES],
    ]
)
KPI_TABLE = T.StructType([*KPI_ROW.fields, T.StructField("loaded_at", T.TimestampType())])
KPI_ROW_COLUMNS: tuple[str, ...] = tuple(KPI_ROW.fieldNames())
KPI_TABLE_COLUMNS: tuple[str, ...] = tuple(KPI_TABLE.fieldNames())

ROSTER_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

QUEUES = T.StructType(
    [T.StructField("queue", T.StringType()), T.StructField("queue_order", T.IntegerType())]
)

QUERY_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("queue", T.StringType()),
        T.StructField("range_from_utc", T.TimestampNTZType()),
        T.StructField("range_to_utc", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
