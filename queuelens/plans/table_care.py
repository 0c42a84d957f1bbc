"""Care of a long-lived KPI table: merging its small files and putting its rows right.

Both write a new version of the table (see :mod:`queuelens.sources.kpi_versions`),
so reports go on reading the old one until the new one is complete.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens import schema as S
from queuelens.sources.kpi_table import ROWS_PER_FILE, KpiTable
from queuelens.sources.kpi_versions import all_files, content, current_table, files_by_month, last_append, publish, write_rows
from queuelens.util import staged


class RowsDiffer(RuntimeError):
    """The rewritten files do not hold the rows of the old ones; the old version stays current."""


def compact_kpi_table(spark: SparkSession, root: str, seed_paths: tuple[str, ...] = ()) -> DataFrame:
    """Merge the files of each queue and month of the table below ``root`` that has too many.

    A month whose rows lie in one folder, in one file for each begun million rows
    at most, is taken over as it is, so only months that loads have added to are
    read and written.  The new version is published after its rows have been
    compared with the old ones.

    Returns ``queue``, ``month_local``, ``rows``, ``files_before`` and ``files_after``.
    """
    table = current_table(spark, root, seed_paths)
    appended = last_append(spark, table)
    month, folder = Window.partitionBy("queue", "month_local"), Window.partitionBy("folder")
    found = files_by_month(spark, table).withColumn("alone", (F.count("*").over(month) == 1) & (F.count("*").over(folder) == 1))
    tidy = F.col("alone") & (F.col("files") <= F.floor(F.col("rows") / ROWS_PER_FILE) + 1)
    before = spark.createDataFrame(found.withColumn("tidy", tidy).collect(), "queue string, month_local date, folder string, rows long, files long, alone boolean, tidy boolean")
    kept = [r["folder"] for r in before.where("tidy").collect()]
    crowded = [r["folder"] for r in before.where("not tidy").select("folder").distinct().collect()]
    new = table
    if crowded:
        old_rows = all_files(spark, table).where(F.col("folder").isin(crowded)).drop("folder")
        target = f"{root}/rows/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        write_rows(old_rows, target)
        if content(KpiTable(target).read_appended(spark)) != content(old_rows):
            raise RowsDiffer(f"{target} does not hold the rows it was made from")
        folders = all_files(spark, KpiTable(target)).select("folder").distinct().collect()
        new = publish(spark, root, table, appended, [*kept, *(r["folder"] for r in folders)])
        new.save_marks(table.stored_marks(spark))
    sums = before.groupBy("queue", "month_local").agg(F.sum("rows").alias("rows"), F.sum("files").alias("files_before"))
    after = files_by_month(spark, new).groupBy("queue", "month_local").agg(F.sum("files").alias("files_after"))
    same = sums["queue"].eqNullSafe(after["queue"]) & (sums["month_local"] == after["month_local"])
    return sums.join(after, same).select(sums["queue"], sums["month_local"], "rows", "files_before", "files_after")


def repaired_rows(stored: DataFrame, recomputed: DataFrame, now: datetime) -> DataFrame:
    """One row per key of either side, with what was done about it in ``action``.

    Keys are compared exactly, NULL equal to NULL.  A recomputed row wins; without
    one the key's stored row of the earliest ``loaded_at`` stays.  ``action`` is
    ``added`` without a stored row, ``no_source`` without a recomputed one, ``corrected``
    if a stored row differs from it in a KPI (doubles at 2 places), else ``kept``.
    All rows of a key meet in one aggregation that combines on the map side.
    """
    rounded = F.struct(*[F.round(c, 2).alias(c) if c in S.DOUBLE_KPIS else F.col(c) for c in S.KPI_COLUMNS])
    known = stored.select(*S.KPI_ROW_COLUMNS, "loaded_at", F.lit(True).alias("is_stored"))
    fresh = recomputed.select(*S.KPI_ROW_COLUMNS, F.lit(None).cast("timestamp").alias("loaded_at"), F.lit(False).alias("is_stored"))
    by_key = known.unionByName(fresh).groupBy(*S.KEY_COLUMNS).agg(
        F.count_if("is_stored").alias("stored_rows"),
        F.min(F.when(F.col("is_stored"), F.struct("loaded_at", *S.KPI_COLUMNS))).alias("first_stored"),
        F.min(F.when(~F.col("is_stored"), F.struct(*S.KPI_COLUMNS))).alias("recomputed"),
        (~F.min(rounded).eqNullSafe(F.max(rounded))).alias("differs"),
    )
    action = (
        F.when(F.col("stored_rows") == 0, "added").when(F.col("recomputed").isNull(), "no_source").when(F.col("differs"), "corrected").otherwise("kept")
    )
    values = [F.when(F.col("recomputed").isNull(), F.col(f"first_stored.{c}")).otherwise(F.col(f"recomputed.{c}")).alias(c) for c in S.KPI_COLUMNS]
    written = F.timestamp_seconds(F.lit(now.timestamp()))
    loaded_at = F.when(action.isin("added", "corrected"), written).otherwise(F.col("first_stored.loaded_at"))
    return by_key.select(*S.KEY_COLUMNS, *values, loaded_at.alias("loaded_at"), "stored_rows", action.alias("action"))


def repair_kpi_table(spark: SparkSession, root: str, recomputed: DataFrame, seed_paths: tuple[str, ...] = ()) -> DataFrame:
    """Publish a version of the table below ``root`` whose rows are right; returns :func:`repaired_rows`.

    Repairing it again with the same ``recomputed`` rows changes no KPI and adds no row.
    """
    table = current_table(spark, root, seed_paths)
    appended = last_append(spark, table)
    rows = staged(repaired_rows(table.read(spark), recomputed, datetime.now(timezone.utc)), "repair")
    target = f"{root}/rows/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    write_rows(rows.select(*S.KPI_TABLE_COLUMNS), target)
    publish(spark, root, table, appended, [target]).save_marks(rows.groupBy("queue").agg(F.max("hour_local").alias("hwm_local")))
    return rows
