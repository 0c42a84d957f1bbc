"""Live views of streaming aggregates, exactly once.

An aggregate runs in ``update`` mode; each micro-batch writes its changed rows to a
folder of its own (overwriting it, so a batch replayed after a failure replaces its
own output instead of adding to it).  The view is the newest row per key.  Every
``FOLD_BATCHES`` batches, the view is saved as a snapshot, so reading it costs its
keys and the few batches since, however long the stream has run.  State and
progress live in the checkpoint, so a restart neither loses nor repeats counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.sources.kpi_table import latest_version
from queuelens.sources.tables import path_exists

FOLD_BATCHES = 100
_BATCH = T.StructField("batch", T.LongType())


@dataclass(frozen=True)
class LiveView:
    """The newest row per ``keys`` of an aggregate with ``schema``, kept below ``folder``."""

    folder: str
    schema: T.StructType
    keys: tuple[str, ...]

    def start(self, agg: DataFrame, every: str | None = None):
        """Start writing the changes of the streaming aggregate ``agg``; without ``every`` it stops after what exists."""
        spark = agg.sparkSession

        def write_batch(batch: DataFrame, number: int) -> None:
            span, last = divmod(number, FOLD_BATCHES)
            batch.withColumn("batch", F.lit(number).cast("long")).write.mode("overwrite").parquet(f"{self._changes(span)}/number={number}")
            if last == FOLD_BATCHES - 1:
                self._newest(spark).write.mode("overwrite").parquet(f"{self.folder}/snapshots/version={span + 1:012d}")

        writer = agg.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{self.folder}/checkpoint")
        writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
        return writer.start()

    def read(self, spark: SparkSession) -> DataFrame:
        """The view as of the last batch; empty before the first."""
        return self._newest(spark).select(*self.schema.fieldNames())

    def _changes(self, span: int) -> str:
        return f"{self.folder}/changes/span={span}"

    def _newest(self, spark: SparkSession) -> DataFrame:
        stored = T.StructType([*self.schema.fields, _BATCH])
        snapshot = latest_version(spark, f"{self.folder}/snapshots")
        span = int(snapshot.rsplit("=", 1)[1]) if snapshot else 0
        parts = [snapshot] if snapshot else []
        while path_exists(spark, self._changes(span)):
            parts.append(self._changes(span))
            span += 1
        rows = spark.createDataFrame([], stored)
        for part in parts:
            rows = rows.unionByName(spark.read.schema(stored).parquet(part).select(*stored.fieldNames()))
        values = [c for c in stored.fieldNames() if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
        return newest.select(*self.keys, "newest.*")
