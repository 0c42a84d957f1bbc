"""Rewriting a KPI table while others read it.

A rewritten table is a new version: its rows are written and checked first, and
a list of the folders that hold them is published last, in one step.  A reader
sees the version that was current when it opened the table; no folder of an older
one is touched.  Loads append to a folder of their own below each version.

Rewriting is a writer like a load: rows that a load appends to the old version in
the meantime would be missing from the new one, so publishing fails if there are any.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens import schema as S
from queuelens.sources.kpi_table import MONTH_PARTITION, QUEUE_PARTITION, ROWS_PER_FILE, KpiTable, latest_version


def _month() -> Column:
    return F.trunc(F.to_date("hour_local"), "month")


class TableChanged(RuntimeError):
    """A load appended to the table while a new version was being written."""


def current_table(spark: SparkSession, root: str, seed_paths: tuple[str, ...] = ()) -> KpiTable:
    """The version last published below ``root``; before the first one, a table over ``seed_paths``."""
    latest = latest_version(spark, f"{root}/published")
    if latest is None:
        return KpiTable(f"{root}/appended/first", seed_paths)
    folders = sorted(r["folder"] for r in spark.read.parquet(latest).collect())  # one per queue and month
    return KpiTable(f"{root}/appended/{latest.rsplit('/', 1)[1]}", tuple(folders))


def all_files(spark: SparkSession, table: KpiTable) -> DataFrame:
    """Every row of ``table`` with ``folder``, the folder of its file; a filter on it skips whole files."""
    rows = KpiTable(table.path, (*table.seed_paths, table.path)).snapshots(spark)
    folder = F.lit("") if rows.isEmpty() else F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    return rows.withColumn("folder", folder)


def files_by_month(spark: SparkSession, table: KpiTable) -> DataFrame:
    """Where the rows of each queue and month lie: ``queue``, ``month_local``, ``folder``, ``rows`` and ``files``."""
    by_file = all_files(spark, table).groupBy("queue", _month().alias(MONTH_PARTITION), "folder", F.input_file_name().alias("file")).count()
    return by_file.groupBy("queue", MONTH_PARTITION, "folder").agg(F.sum("count").alias("rows"), F.count("*").alias("files"))


def write_rows(rows: DataFrame, folder: str) -> None:
    """Write stored rows by queue and month, in one file for each begun million rows at most."""
    slices = rows.groupBy(F.col("queue").alias("_queue"), _month().alias("_month")).agg(F.floor(F.count("*") / ROWS_PER_FILE + 1).alias("_slices"))
    placed = rows.withColumn(MONTH_PARTITION, _month())
    placed = placed.join(F.broadcast(slices), placed["queue"].eqNullSafe(slices["_queue"]) & (placed[MONTH_PARTITION] == slices["_month"]))
    part = F.floor((F.dayofmonth("hour_local") - 1) * F.col("_slices") / 31)
    key = F.when(F.col("queue").isNull(), "none").otherwise(F.substring(F.sha1("queue"), 1, 16))
    placed = placed.withColumn(QUEUE_PARTITION, key).repartition(QUEUE_PARTITION, MONTH_PARTITION, part)
    placed = placed.sortWithinPartitions(QUEUE_PARTITION, MONTH_PARTITION, "hour_local")
    placed.select(*S.KPI_TABLE_COLUMNS, QUEUE_PARTITION, MONTH_PARTITION).write.partitionBy(QUEUE_PARTITION, MONTH_PARTITION).parquet(folder)


def content(rows: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for equal rows in any order, repeats counted."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*S.KPI_TABLE_COLUMNS).cast("decimal(38,0)"))).first())


def publish(spark: SparkSession, root: str, old: KpiTable, appended_before: str | None, folders: list[str]) -> KpiTable:
    """Make ``folders`` the current version; ``appended_before`` is :func:`last_append` of when the rewrite began."""
    if last_append(spark, old) != appended_before:
        raise TableChanged(f"{old.path} received rows while its new version was written; rewrite it again")
    stamp = f"version={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    spark.createDataFrame([(f,) for f in folders], "folder string").coalesce(1).write.parquet(f"{root}/published/{stamp}")
    return current_table(spark, root)


def last_append(spark: SparkSession, table: KpiTable) -> str | None:
    """The marks that the last load of ``table`` left."""
    return latest_version(spark, table.marks_folder)
