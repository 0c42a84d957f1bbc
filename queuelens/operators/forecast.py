"""Call forecasts per queue and hour, for planning staff."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions import hour_bucket, local_to_utc, utc_to_local
from queuelens.functions.time import ntz_literal
from queuelens.operators.filters import filter_queues, total_rows_condition

HISTORY_WEEKS = 8
# Counts outside 0 to this are faults of the source and add nothing.
MOST_CALLS = 10_000
_HOURS = 7 * 24


def _sound(count: Column) -> Column:
    return F.when(count.between(0, MOST_CALLS), count).otherwise(0)


def queue_call_forecast(stats: DataFrame, queues: DataFrame, first_hour: datetime, zone: str) -> DataFrame:
    """Expected calls of each queue in each of the 168 local hours from ``first_hour`` on.

    Only counters written before ``first_hour`` are used.  The same hour of the last
    ``HISTORY_WEEKS`` weeks is averaged, later weeks counting more; weeks before a
    queue's first call are left out.  Hours just before the forecast whose counters
    are still to come count as they are.  Queues without calls expect none.
    """
    start = ntz_literal(first_hour)
    start_utc = local_to_utc(start, zone)
    ts = F.col("interval_start_utc")
    recent = (F.col("written_utc") < start_utc) & (ts < start_utc) & (ts >= F.timestamp_add("HOUR", F.lit(-_HOURS * HISTORY_WEEKS - 24), start_utc))
    rows = filter_queues(stats.where(total_rows_condition() & recent), queues)
    calls = F.sum(_sound(F.col("n_answered")) + _sound(F.col("n_abandoned")))
    hourly = rows.groupBy("queue", utc_to_local(hour_bucket(ts), zone).alias("hour")).agg(calls.alias("calls"))

    ago = F.timestamp_diff("HOUR", F.col("hour"), start)  # 1 for the last hour before the forecast
    hourly = hourly.withColumn("week", F.ceil(ago / _HOURS)).withColumn("hour_no", F.pmod(-ago, F.lit(_HOURS))).where(F.col("week").between(1, HISTORY_WEEKS))
    weight = lambda week: F.lit(HISTORY_WEEKS + 1) - week
    weeks = hourly.where("calls > 0").groupBy("queue").agg(F.max("week").alias("weeks"))
    total = F.aggregate(F.sequence(F.lit(1), F.col("weeks").cast("int")), F.lit(0), lambda sum_, week: sum_ + weight(week))
    means = hourly.groupBy("queue", "hour_no").agg(F.sum(F.col("calls") * weight(F.col("week"))).alias("weighted"))
    means = means.join(weeks.withColumn("total", total), "queue").select("queue", "hour_no", (F.col("weighted") / F.col("total")).alias("mean"))

    grid = queues.select("queue").distinct().select("queue", F.explode(F.sequence(F.lit(0), F.lit(_HOURS - 1))).alias("hour_no"))
    hour = F.timestamp_add("HOUR", F.col("hour_no"), start)
    return grid.join(means, ["queue", "hour_no"], "left").select("queue", hour.alias("hour_local"), F.coalesce("mean", F.lit(0.0)).alias("expected_calls"))
