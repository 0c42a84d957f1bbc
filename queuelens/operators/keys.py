"""Key handling of KPI rows: one row per key within a batch, and the stored-key check."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens import schema as S
from queuelens.functions import utc_to_local
from queuelens.util import null_safe_key_condition

# Widest clock change a zone has made; hours this close to a change are the
# only ones two UTC hours can share.
_MAX_SHIFT = timedelta(hours=3)


def near_offset_change(hour_utc: Column, zone: str) -> Column:
    """True when ``zone``'s UTC offset differs between 3 hours before and after ``hour_utc``."""
    before = utc_to_local(hour_utc - F.expr("INTERVAL 3 HOURS"), zone)
    after = utc_to_local(hour_utc + F.expr("INTERVAL 3 HOURS"), zone)
    return F.timestamp_diff("SECOND", before, after) != F.lit(int(2 * _MAX_SHIFT.total_seconds()))


def first_row_per_key(kpis: DataFrame, zone: str, lead_order: str | None = None) -> DataFrame:
    """Keep one KPI row per (hour_local, agent, queue), NULLs equal.

    Input rows carry ``hour_utc`` and the key text before cleaning
    (``agent_raw``, ``queue_raw``).  Among rows sharing a key the smallest
    ``lead_order`` value wins when given, then the earliest UTC hour, then the raw agent in code-point order with NULL first (then the
    raw queue likewise).  The winner's values are returned unchanged.

    Rows can only share a key when cleaning turned a key to NULL or when the
    zone's clock moved back, so only those rows go through the window; every
    other row passes straight on and the batch is not shuffled a second time.
    When the rows come from an aggregation (a ``source_rows`` column), the
    split is guarded by that aggregate output: the optimizer then cannot push
    the split below the aggregation, and both branches share one scan and
    one exchange instead of reading the input twice.
    """
    candidate = F.col("agent").isNull() | F.col("queue").isNull() | near_offset_change(F.col("hour_utc"), zone)
    if "source_rows" in kpis.columns:
        candidate = F.when(F.col("source_rows") > 0, candidate).otherwise(F.lit(True))
    marked = kpis.withColumn("_candidate", candidate)
    unique = marked.where(~F.col("_candidate"))
    shared = marked.where(F.col("_candidate"))
    lead = [F.col(lead_order).asc()] if lead_order else []
    order = Window.partitionBy(*S.KEY_COLUMNS).orderBy(
        *lead, F.col("hour_utc").asc(), F.col("agent_raw").asc_nulls_first(), F.col("queue_raw").asc_nulls_first()
    )
    winners = shared.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")
    return unique.unionByName(winners).drop("_candidate")


def stored_keys(target: DataFrame) -> DataFrame:
    """Distinct stored keys (hour_local, agent, queue) of a KPI table."""
    return target.select(*S.KEY_COLUMNS).distinct()


def new_rows(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose (hour_local, agent, queue) is not stored in ``target``.

    Keys are compared null-safe (a NULL agent matches a stored NULL agent) and
    as exact text.  Measures are never compared, so the first write wins.
    """
    keys = target.select(*S.KEY_COLUMNS)
    return batch.join(keys, null_safe_key_condition(batch, keys, S.KEY_COLUMNS), "left_anti")


def flag_stored(batch: DataFrame, target: DataFrame) -> DataFrame:
    """``batch`` with ``is_new``: false when its key is already stored (null-safe)."""
    keys = stored_keys(target).withColumn("_stored", F.lit(True))
    b, k = batch.alias("b"), keys.alias("k")
    cond = null_safe_key_condition(b, k, S.KEY_COLUMNS)
    joined = b.join(k, cond, "left")
    return joined.select(*[F.col(f"b.{c}") for c in batch.columns], F.col("k._stored").isNull().alias("is_new"))
