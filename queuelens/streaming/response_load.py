"""Loading saved proxy responses as they arrive, each only once.

Every micro-batch loads the responses that are not on record yet and then puts
them on record, loaded or failed.  The rows it is about to store are written down
first, so a batch that stopped halfway stores the same rows when it runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens import schema as S
from queuelens.operators.filters import filter_queues
from queuelens.operators.keys import new_rows
from queuelens.plans.responses_load import plan_response_load
from queuelens.sources.kpi_table import KpiTable, append_per_queue
from queuelens.sources.tables import path_exists
from queuelens.streaming.monitors import read_file_stream

LOADED_ROW = T.StructType([*S.KPI_ROW.fields, T.StructField("response_id", T.LongType())])
_BATCH = T.StructField("batch", T.LongType())
_FILES_AT_ONCE = 100
RECORD = "response_id long, queue string, status string, reason string, rows_read long, inserted long, skipped long"


def _saved(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def loaded_rows(spark: SparkSession, state: str) -> DataFrame:
    """Every row stored so far, with the response it came from."""
    return _saved(spark, f"{state}/rows", T.StructType([*LOADED_ROW.fields, _BATCH])).drop("batch")


def handled_responses(spark: SparkSession, state: str) -> DataFrame:
    """The record: each handled response with its outcome."""
    return _saved(spark, f"{state}/record", RECORD)


def load_arrived(responses: DataFrame, batch: int, table: KpiTable, queues: DataFrame, zone: str, state: str) -> None:
    """Load the responses that are not on record and put them there."""
    spark = responses.sparkSession
    done = handled_responses(spark, state).select("response_id")
    todo = filter_queues(responses, queues).join(done, "response_id", "left_anti")
    if todo.isEmpty():
        return
    rows, status = plan_response_load(todo, table, queues, zone)
    begun = _saved(spark, f"{state}/rows", T.StructType([*LOADED_ROW.fields, _BATCH])).where(F.col("batch") == batch).drop("batch")
    if begun.isEmpty():
        rows.select(*LOADED_ROW.fieldNames(), F.lit(batch).cast("long").alias("batch")).write.mode("append").parquet(f"{state}/rows")
    else:  # this batch stopped before; what it had stored is in the table already
        inserted = begun.groupBy("response_id").agg(F.count("*").alias("inserted"))
        status = status.drop("inserted", "skipped").join(inserted, "response_id", "left").fillna(0, ["inserted"])
        status = status.withColumn("skipped", F.col("rows_read") - F.col("inserted"))
        rows = new_rows(begun, table.read(spark)).cache()
    counts = {r["queue"]: r["count"] for r in rows.groupBy("queue").count().collect()}
    append_per_queue(rows, table, counts)
    status.write.mode("append").parquet(f"{state}/record")


def start_response_load(spark: SparkSession, path: str, queues: DataFrame, table: KpiTable, zone: str, state: str, every: str | None = None):
    """Start loading the responses that arrive as files at ``path`` into ``table``.

    Files are taken in the order of their arrival, the responses of a batch by
    ``received_at`` and ``response_id``.  ``state`` keeps progress and record between
    runs.  With ``every`` ("10 minutes") it goes on looking for new files, without it
    handles what exists and stops.
    """
    stream = read_file_stream(spark, path, S.QUERY_RESPONSES, _FILES_AT_ONCE)

    def load(responses: DataFrame, batch: int) -> None:
        load_arrived(responses.persist(), batch, table, queues, zone, state)
        responses.unpersist()

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()
