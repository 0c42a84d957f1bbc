"""Loading KPI rows decoded from saved proxy responses.

Responses are decoded as a set (one Spark job for all of them); a response
that fails to decode is reported and gives no rows, the rest load.  Rows are
taken in ``received_at`` then ``response_id`` then position order: a key
(null-safe) is kept only from its first row, and only when not stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens import schema as S
from queuelens.functions import epoch_ms_to_local
from queuelens.operators.cleaning import null_blanks, null_tokens
from queuelens.operators.filters import filter_queues
from queuelens.operators.keys import new_rows
from queuelens.sources.kpi_table import KpiTable
from queuelens.sources.responses import frame_rows, frame_status, frames
from queuelens.util import staged


_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_LAST_MS = 253_402_300_799_999  # the end of the year 9999


def number_text_to_long(c: Column) -> Column:
    """JSON number text -> bigint truncated toward zero; NULL for other text and for numbers beyond bigint."""
    plain = F.regexp_extract(c, r"^(-?[0-9]+)(\.[0-9]+)?$", 1).try_cast("bigint")
    return F.when(c.rlike(_JSON_NUMBER), F.coalesce(plain, c.try_cast("decimal(38,18)").try_cast("bigint")))


def number_text_to_double(c: Column) -> Column:
    """JSON number text -> double; NULL for other text and for numbers beyond double."""
    number = c.try_cast("double")
    return F.when(c.rlike(_JSON_NUMBER) & (F.abs(number) < F.lit(float("inf"))), number)


def ms_to_local(ms: Column, zone: str) -> Column:
    """Local wall time of epoch milliseconds; NULL outside the years -9999 to 9999."""
    return epoch_ms_to_local(F.when(F.abs(ms) <= _LAST_MS, ms), zone)


def time_ms(fields: Column) -> Column:
    """The time field as whole epoch milliseconds (fraction dropped), NULL if missing or not a number."""
    return number_text_to_long(F.element_at(fields, F.lit(S.RESPONSE_TIME_FIELD)))


def epoch_ms_rows(decoded: DataFrame, zone: str) -> DataFrame:
    """Decoded rows with ``time_ms`` and its local wall time ``hour_local``."""
    ms = time_ms(F.col("fields"))
    return decoded.select("response_id", "pos", ms.alias("time_ms"), ms_to_local(ms, zone).alias("hour_local"))


def kpi_rows_from_fields(decoded: DataFrame, zone: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Map decoded fields by name to KPI row columns (report labels -> KPI names)."""
    f = F.col("fields")
    typed = []
    for (name, dtype), label in zip(S.KPI_TYPES, S.REPORT_LABELS):
        text = F.try_element_at(f, F.lit(label))
        conv = number_text_to_double(text) if dtype.typeName() == "double" else number_text_to_long(text)
        typed.append(conv.alias(name))
    return decoded.select(
        "response_id",
        "pos",
        ms_to_local(time_ms(f), zone).alias("hour_local"),
        F.try_element_at(f, F.lit(S.RESPONSE_AGENT_FIELD)).alias("agent"),
        F.try_element_at(f, F.lit(S.RESPONSE_QUEUE_FIELD)).alias("queue"),
        *typed,
        *carry,
    )


def first_rows(split: DataFrame, zone: str) -> DataFrame:
    """The first cleaned KPI row of each key in split responses, with its ``response_id``.

    Rows without an hour are left out.  The first row per key is a ``min_by``
    aggregation ordered by (received_at, response_id, pos), which combines map-side:
    a key repeated by many overlapping responses never gathers in one task.
    """
    decoded = null_tokens(frame_rows(split, carry=("received_at",)))
    rows = null_blanks(kpi_rows_from_fields(decoded, zone, carry=("received_at",))).where(F.col("hour_local").isNotNull())
    first = F.min_by(F.struct("response_id", *S.KPI_COLUMNS), F.struct("received_at", "response_id", "pos")).alias("_first")
    return rows.groupBy(*S.KEY_COLUMNS).agg(first).select(*S.KEY_COLUMNS, "_first.*")


def plan_response_load(responses: DataFrame, table: KpiTable, queues: DataFrame, zone: str) -> tuple[DataFrame, DataFrame]:
    """The rows a load of ``responses`` inserts, with their ``response_id``, and the outcome of each response.

    Only responses of configured queues take part.  Each body is decoded once, and
    the table is read from the earliest decoded hour of each queue on.
    """
    spark = responses.sparkSession
    split = staged(frames(filter_queues(responses, queues)), "frames")
    found = staged(first_rows(split, zone), "response-rows")
    earliest = found.groupBy("queue").agg(F.min("hour_local").alias("hour")).collect()
    rows = staged(new_rows(found, table.read_since(spark, {r["queue"]: r["hour"] for r in earliest})), "new-rows")
    return rows, load_status(split, rows)


def load_status(split: DataFrame, loaded: DataFrame) -> DataFrame:
    """Outcome per split response: loaded or failed, why, rows read, inserted and skipped.

    ``loaded`` holds the rows that the load inserted, with their ``response_id``.
    """
    inserted = loaded.groupBy("response_id").agg(F.count("*").alias("inserted"))
    count = F.coalesce("inserted", F.lit(0)).cast("long")
    return frame_status(split).join(inserted, "response_id", "left").select(
        "response_id", "queue", F.when(F.col("status") == "failed", "failed").otherwise("loaded").alias("status"), "reason",
        F.col("rows").alias("rows_read"), count.alias("inserted"), (F.col("rows") - count).alias("skipped"),
    )
