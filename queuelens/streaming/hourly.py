"""Keeping the KPI table current while counters arrive.

The arriving counters are the trigger, not the input: each micro-batch runs the
ordinary incremental load over the counters written so far.  It lists the
counter folder anew, so files that arrive while the stream runs are read.  Epoch, run time and
the marks of every queue therefore hold as in any other load, and a counter that
arrives late is read as long as its hour lies in its queue's range.  No watermark
drops rows.  A batch that is run again after a failure finds its rows stored and
adds nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.time import ntz_literal
from queuelens.plans.loads import run_load
from queuelens.settings import LoadSettings
from queuelens.sources.kpi_table import KpiTable
from queuelens.sources.tables import scan_interval_stats
from queuelens.streaming.monitors import read_counter_stream


def next_hour(moment: datetime) -> datetime:
    """``moment`` when it is a whole hour, otherwise the hour after it."""
    hour = moment.replace(minute=0, second=0, microsecond=0)
    return hour if hour == moment else hour + timedelta(hours=1)


def start_hourly_kpis_stream(
    spark: SparkSession,
    path: str,
    queues: DataFrame,
    table: KpiTable,
    checkpoint: str,
    settings: LoadSettings,
    allow_list: DataFrame | None = None,
    every: str | None = None,
):
    """Start the upkeep of ``table`` from the counter files that arrive at ``path``.

    It looks for new files ``every`` so often ("1 hour"), and without that handles
    what exists and stops.  All files that have arrived make one batch, so a backlog
    is caught up by one load, as after any outage.  A batch loads at the first whole hour by which its counters were written, at
    the latest at ``settings.now_utc``.
    """

    def load_batch(arrived: DataFrame, batch_id: int) -> None:
        newest = arrived.agg(F.max("written_utc")).first()[0]
        if newest is not None:
            tick = min(next_hour(newest), settings.now)
            written = scan_interval_stats(spark, path).where(F.col("written_utc") <= ntz_literal(tick))
            run_load(spark, written, table, queues, settings.with_now(tick), allow_list)

    writer = read_counter_stream(spark, path).select("written_utc").writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()
