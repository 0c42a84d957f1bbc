"""Small plan helpers shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast.  Sides are counted before
# the decision, so a broadcast never grows with the data beyond this bound.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Larger sides are returned unchanged, so the join falls back to a shuffle
    join (and AQE may still pick a broadcast at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_by(df: DataFrame, *keys: str, rows_per_task: int = 250_000) -> DataFrame:
    """Rows with equal ``keys`` together, in as many partitions as ``df`` has rows for.

    For groupings with about as many groups as rows: combining such rows before the
    shuffle only fills each scanning task's memory with them.
    """
    return df.repartition(max(1, -(-df.count() // rows_per_task)), *keys)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir).
    Raises when neither is set: a load must never fall back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint folder below the work root when it has none.

    ``DataFrame.checkpoint`` writes there; a session that only names
    ``spark.checkpoint.dir`` at run time would otherwise have no folder.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/checkpoints")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below :func:`work_root` for one run's output."""
    return f"{work_root(spark)}/queuelens/{purpose}-{uuid.uuid4().hex[:12]}"


def null_safe_key_condition(left: DataFrame, right: DataFrame, columns) -> "F.Column":
    """Join condition on ``columns`` where NULL matches NULL."""
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below :func:`work_root` and read it back, for results that are read more than once."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
