"""Typed readers for the tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``interval_stats``, ``agent_hour_kpis``, ``agent_roster``, ``query_responses``
and ``queues``.  Every reader applies the declared schema and fails on a missing
or mistyped column, so a changed source never loads silently as NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from queuelens import schema as S


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless ``found`` has every declared column with its type."""
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{what}: column {field.name!r} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{what}: column {field.name!r} is {have[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )


def read_declared(spark: SparkSession, path: str, declared: T.StructType, what: str) -> DataFrame:
    """Read Parquet at ``path`` with ``declared`` as its schema, after checking the files.

    The check reads only file footers; the scan then uses the declared schema,
    so column pruning and filter pushdown apply as usual.
    """
    check_schema(spark.read.parquet(path).schema, declared, what)
    return spark.read.schema(declared).parquet(path)


def scan_interval_stats(spark: SparkSession, path: str) -> DataFrame:
    """The interval counter table with its 25 declared columns, every row as stored."""
    return read_declared(spark, path, S.INTERVAL_STATS, "interval_stats")


def read_queues(spark: SparkSession, path: str) -> DataFrame:
    """The configured queue list: ``queue``, ``queue_order``."""
    return read_declared(spark, path, S.QUEUES, "queues")


def read_roster_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """Saved roster lines (``line_no``, ``line``), or None when the table is missing."""
    if not path_exists(spark, path):
        return None
    return read_declared(spark, path, S.ROSTER_LINES, "agent_roster")


def read_query_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved bodies of statistics-proxy answers, one row per queue request."""
    return read_declared(spark, path, S.QUERY_RESPONSES, "query_responses")


@dataclass(frozen=True)
class Dataset:
    """The tables of one dataset folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def interval_stats(self) -> DataFrame:
        return scan_interval_stats(self.spark, self.path("interval_stats"))

    def queues(self) -> DataFrame:
        return read_queues(self.spark, self.path("queues"))

    def roster_lines(self) -> DataFrame | None:
        return read_roster_lines(self.spark, self.path("agent_roster"))

    def query_responses(self) -> DataFrame:
        return read_query_responses(self.spark, self.path("query_responses"))

    def kpi_table_path(self) -> str:
        return self.path("agent_hour_kpis")
