"""The append-only hourly KPI table.

Rows are written once and never updated or deleted.  Loads append Parquet
files under ``queue_key=<hash of the queue>/month_local=<first day of the
local month>/``:

* each queue's commit writes its own folder, so commits of different queues
  never share a temporary directory and run at the same time;
* the month partition lets the stored-key check of an incremental load list
  and read only the months it can hit, while a backfill still writes only a
  few files per queue (day folders would split it into one small file per
  queue and day);
* each commit range-partitions its rows on ``hour_local`` and sorts them, so
  every file covers a narrow span of hours and Parquet statistics skip the
  rest.

The newest stored hour per queue (the high-water mark) is kept beside the
data in ``_marks/version=<time>/``: every append writes a new version holding
the old marks merged with the hours it committed, so an hourly load reads a
file with one row per queue instead of scanning the table.  Spark ignores the
``_marks`` folder when it reads the rows.

A table may start from read-only snapshots (``seed_paths``) written by earlier
systems; their rows count as stored, and their marks are computed once, on
the first load, and then kept in ``_marks`` like any other.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens import schema as S
from queuelens.functions.time import ntz_literal
from queuelens.sources.tables import path_exists, check_schema, read_declared

QUEUE_PARTITION = "queue_key"
MONTH_PARTITION = "month_local"
STORED_LAYOUT = T.StructType(
    [
        *S.KPI_TABLE.fields,
        T.StructField(QUEUE_PARTITION, T.StringType()),
        T.StructField(MONTH_PARTITION, T.DateType()),
    ]
)
MARKS = T.StructType([T.StructField("queue", T.StringType()), T.StructField("hwm_local", T.TimestampNTZType())])
_VERSION_PREFIX = "version="

# Rows per written file: about 200 MB of KPI rows.
ROWS_PER_FILE = 1_000_000


def queue_key(queue: str | None) -> str:
    """Folder key of a queue: a hash, so any queue text makes a safe folder name."""
    if queue is None:
        return "none"
    return hashlib.sha1(queue.encode("utf-8")).hexdigest()[:16]


def empty_kpi_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], S.KPI_TABLE)


def scan_kpi_table(spark: SparkSession, path: str) -> DataFrame:
    """Every stored KPI row with the 25 declared columns; a missing table reads as empty."""
    if not path_exists(spark, path):
        return empty_kpi_table(spark)
    return read_declared(spark, path, S.KPI_TABLE, "agent_hour_kpis").select(*S.KPI_TABLE_COLUMNS)


def _month_start(value: datetime):
    return value.date().replace(day=1)


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete ``version=...`` below ``folder``, or None."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(name)
    return f"{folder}/{max(done)}" if done else None


class CommitsFailed(RuntimeError):
    """Some queues' rows could not be written; ``commits`` has the outcome of every queue."""

    def __init__(self, commits: dict):
        self.commits = commits
        failed = {q: c["error"] for q, c in commits.items() if c["error"]}
        super().__init__(f"rows of queues {sorted(map(str, failed))} were not written: {failed}")


def since_condition(since: dict[str | None, datetime]) -> Column:
    """Stored rows of the queues in ``since`` at or after each queue's local hour."""
    kept = F.lit(False)
    for queue, hour in since.items():
        kept = kept | (F.col("queue").eqNullSafe(F.lit(queue).cast("string")) & (F.col("hour_local") >= ntz_literal(hour)))
    return kept


@dataclass(frozen=True)
class KpiTable:
    """A KPI table: ``path`` receives appends; ``seed_paths`` are read-only earlier rows."""

    path: str
    seed_paths: tuple[str, ...] = field(default_factory=tuple)
    _derived: dict = field(default_factory=dict, compare=False, hash=False, repr=False)

    @property
    def marks_folder(self) -> str:
        return f"{self.path.rstrip('/')}/_marks"

    def snapshots(self, spark: SparkSession) -> DataFrame:
        """The rows of ``seed_paths``, read in one scan; missing folders count as empty."""
        paths = [p for p in self.seed_paths if path_exists(spark, p)]
        if not paths:
            return empty_kpi_table(spark)
        files = spark.read.option("recursiveFileLookup", True)
        check_schema(files.parquet(*paths).schema, S.KPI_TABLE, "agent_hour_kpis")
        return files.schema(S.KPI_TABLE).parquet(*paths)

    def read(self, spark: SparkSession, min_hour_local: datetime | None = None) -> DataFrame:
        """All stored rows, optionally only those at or after ``min_hour_local``.

        The bound prunes month folders of appended rows and is pushed to every
        Parquet scan, which skips row groups whose hours all lie before it.
        """
        parts = [self.snapshots(spark)] if self.seed_paths else []
        if path_exists(spark, self.path):
            appended = spark.read.schema(STORED_LAYOUT).parquet(self.path)
            if min_hour_local is not None:
                appended = appended.where(F.col(MONTH_PARTITION) >= F.lit(_month_start(min_hour_local)))
            parts.append(appended.select(*S.KPI_TABLE_COLUMNS))
        if not parts:
            return empty_kpi_table(spark)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if min_hour_local is not None:
            out = out.where(F.col("hour_local") >= ntz_literal(min_hour_local))
        return out

    def read_since(self, spark: SparkSession, since: dict[str | None, datetime]) -> DataFrame:
        """Stored rows of the queues in ``since``, each from its own local hour on.

        Folders of other queues and of earlier months are not listed.
        """
        parts = [self.snapshots(spark).where(since_condition(since))] if self.seed_paths else []
        if since and path_exists(spark, self.path):
            folders = F.lit(False)
            for queue, hour in since.items():
                folders = folders | ((F.col(QUEUE_PARTITION) == queue_key(queue)) & (F.col(MONTH_PARTITION) >= F.lit(_month_start(hour))))
            appended = spark.read.schema(STORED_LAYOUT).parquet(self.path).where(folders & since_condition(since))
            parts.append(appended.select(*S.KPI_TABLE_COLUMNS))
        out = empty_kpi_table(spark)
        for p in parts:
            out = out.unionByName(p)
        return out

    def read_appended(self, spark: SparkSession) -> DataFrame:
        """Only the rows appended to ``path`` (empty when nothing was appended)."""
        if not path_exists(spark, self.path):
            return empty_kpi_table(spark)
        return spark.read.schema(STORED_LAYOUT).parquet(self.path).select(*S.KPI_TABLE_COLUMNS)

    def stored_marks(self, spark: SparkSession) -> DataFrame:
        """Newest stored ``hour_local`` per queue (``queue``, ``hwm_local``).

        Read from the latest marks version; a table without one (a new table
        over seed snapshots) computes them from its rows.
        """
        latest = latest_version(spark, self.marks_folder)
        if latest is not None:
            self._derived.pop("marks", None)
            return spark.read.schema(MARKS).parquet(latest)
        if "marks" not in self._derived:
            derived = self.read(spark).groupBy("queue").agg(F.max("hour_local").alias("hwm_local"))
            self._derived["marks"] = derived.cache()
        return self._derived["marks"]

    def write_marks(self, spark: SparkSession, committed: DataFrame) -> str:
        """Write a new marks version: the stored marks merged with ``committed`` (queue, hwm_local)."""
        merged = self.stored_marks(spark).unionByName(committed.select("queue", "hwm_local"))
        return self.save_marks(merged.groupBy("queue").agg(F.max("hwm_local").alias("hwm_local")))

    def save_marks(self, marks: DataFrame) -> str:
        """Write ``marks`` (queue, hwm_local) as the newest version."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        path = f"{self.marks_folder}/{_VERSION_PREFIX}{stamp}"
        marks.coalesce(1).write.mode("errorifexists").parquet(path)
        derived = self._derived.pop("marks", None)
        if derived is not None:
            derived.unpersist()
        return path


def append_kpis(
    rows: DataFrame,
    table: KpiTable,
    queue: str | None,
    loaded_at: datetime | None = None,
    row_count: int | None = None,
) -> datetime | None:
    """Append one queue's KPI rows in one commit, stamped with ``loaded_at`` (default: now, UTC).

    Rows that bring a ``loaded_at`` of their own keep it.  Stored rows are never touched.  Empty input writes nothing and returns
    None; otherwise returns the load time written.  ``row_count`` (the
    queue's rows, when the caller already counted them) sizes the write: up to
    ``ROWS_PER_FILE`` rows go to one sorted file per month, more are
    range-partitioned on ``hour_local`` into that many tasks, so each file
    covers a narrow span of hours and the file count grows with the data.
    Either way the queue's rows are picked out before they are gathered, so no
    task reads the rows of all queues.  The table's marks are not updated here; :func:`append_per_queue` does.
    """
    folder = queue_key(queue)
    rows = rows.where(F.col("queue").eqNullSafe(F.lit(queue).cast("string")))
    if row_count is None:
        row_count = rows.count()
    if row_count == 0:
        return None
    stamp = loaded_at or datetime.now(timezone.utc)
    own = F.col("loaded_at") if "loaded_at" in rows.columns else F.lit(stamp).cast("timestamp")
    out = rows.select(*S.KPI_ROW_COLUMNS, own.alias("loaded_at"))
    out = out.withColumn(MONTH_PARTITION, F.trunc(F.to_date("hour_local"), "month"))
    files = -(-row_count // ROWS_PER_FILE)
    out = out.repartition(1) if files == 1 else out.repartitionByRange(files, "hour_local")
    out = out.sortWithinPartitions("hour_local")
    out.write.mode("append").partitionBy(MONTH_PARTITION).parquet(f"{table.path}/{QUEUE_PARTITION}={folder}")
    return stamp


def append_per_queue(rows: DataFrame, table: KpiTable, queues, parallelism: int = 8) -> dict[str | None, dict]:
    """Append ``rows`` with one commit per queue; a failing queue does not stop the others.

    ``queues`` lists the queues to commit, or maps each to its row count when
    the caller knows it.  The commits run as concurrent Spark jobs, so a load
    costs about one write, not one per queue.  ``rows`` should be persisted or
    staged, since every commit filters it.  After the commits, a new marks
    version records the newest hour of every queue that committed.  Returns
    ``{queue: {"loaded_at": ..., "error": ...}}``, or raises
    :class:`CommitsFailed` with it when a queue failed; a rerun loads that
    queue again, since its mark has not moved.
    """
    counts = dict(queues) if isinstance(queues, dict) else {q: None for q in queues}
    if not counts:
        return {}

    def commit(q):
        try:
            return q, {"loaded_at": append_kpis(rows, table, q, row_count=counts[q]), "error": None}
        except Exception as exc:  # one queue's failure is reported, the rest load
            return q, {"loaded_at": None, "error": f"{type(exc).__name__}: {exc}"}

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(counts)))) as pool:
        status = dict(pool.map(commit, list(counts)))
    done = [q for q, c in status.items() if c["loaded_at"] is not None]
    if done:
        spark = rows.sparkSession
        done_values = F.array(*[F.lit(q).cast("string") for q in done])
        committed = rows.where(F.array_contains(done_values, F.col("queue")) | (F.col("queue").isNull() & F.lit(None in done)))
        table.write_marks(spark, committed.groupBy("queue").agg(F.max("hour_local").alias("hwm_local")))
    if any(c["error"] for c in status.values()):
        raise CommitsFailed(status)
    return status
