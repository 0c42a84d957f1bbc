"""Live monitors over the interval counters read as a stream.

Both monitors keep every row, however late: there is no watermark, so state
holds one entry per (queue, agent) or per (hour, queue), which grows with
agents and hours, never with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens import schema as S
from queuelens.functions import hour_bucket, utc_to_local
from queuelens.operators.agents import known_agent
from queuelens.operators.filters import total_rows_condition
from queuelens.streaming.changelog import LiveView
from queuelens.util import broadcast_if_small

NEW_AGENTS = T.StructType(
    [
        T.StructField("queue", T.StringType()),
        T.StructField("agent", T.StringType()),
        T.StructField("first_interval_utc", T.TimestampNTZType()),
        T.StructField("first_written_utc", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
    ]
)
QUEUE_HOUR_VOLUME = T.StructType(
    [
        T.StructField("hour_local", T.TimestampNTZType()),
        T.StructField("queue", T.StringType()),
        T.StructField("received", T.LongType()),
        T.StructField("answered", T.LongType()),
        T.StructField("abandoned", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def read_counter_stream(spark: SparkSession, path: str) -> DataFrame:
    """The counter table as a file stream with its declared schema.

    A micro-batch takes all files that have arrived, so a backlog costs one pass
    over its rows and one over the state, however many files it has.
    """
    return read_file_stream(spark, path, S.INTERVAL_STATS)


def read_file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path``, a folder that receives new ones.

    A single-file table is streamed from its folder with a file-name filter.
    ``files_per_trigger`` limits the files of one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _configured(stream: DataFrame, queues: DataFrame) -> DataFrame:
    return stream.where(total_rows_condition()).join(
        broadcast_if_small(queues.select("queue").distinct()), "queue", "left_semi"
    )


def new_agents_view(stream: DataFrame, queues: DataFrame, roster: DataFrame) -> DataFrame:
    """Streaming aggregate of agents not on the roster per configured queue."""
    ids = roster.select("agent").where(F.col("agent").isNotNull()).distinct().withColumn("_on_roster", F.lit(True))
    rows = _configured(stream, queues).where(known_agent().isNotNull())
    unknown = rows.join(broadcast_if_small(ids), "agent", "left").where(F.col("_on_roster").isNull())
    return unknown.groupBy("queue", "agent").agg(
        F.min("interval_start_utc").alias("first_interval_utc"),
        F.min("written_utc").alias("first_written_utc"),
        F.count(F.lit(1)).alias("rows"),
    )


def queue_hour_volume_view(stream: DataFrame, queues: DataFrame, zone: str) -> DataFrame:
    """Streaming aggregate of call volumes per (UTC hour, configured queue)."""
    rows = _configured(stream, queues).withColumn("hour_utc", hour_bucket(F.col("interval_start_utc")))
    agg = rows.groupBy("hour_utc", "queue").agg(
        F.sum("n_answered").alias("answered"), F.sum("n_abandoned").alias("abandoned"), F.count(F.lit(1)).alias("rows")
    )
    return agg.select(
        utc_to_local(F.col("hour_utc"), zone).alias("hour_local"),
        "queue",
        (F.col("abandoned") + F.col("answered")).alias("received"),
        "answered",
        "abandoned",
        "rows",
    )


def run_new_agents_stream(spark: SparkSession, path: str, queues: DataFrame, roster: DataFrame, folder: str) -> DataFrame:
    """Run the new-agent monitor over everything available at ``path`` and return its view."""
    view = LiveView(folder, NEW_AGENTS, ("queue", "agent"))
    view.start(new_agents_view(read_counter_stream(spark, path), queues, roster)).awaitTermination()
    return view.read(spark)


def run_queue_hour_volume_stream(spark: SparkSession, path: str, queues: DataFrame, zone: str, folder: str) -> DataFrame:
    """Run the volume monitor over everything available at ``path`` and return its view."""
    view = LiveView(folder, QUEUE_HOUR_VOLUME, ("hour_local", "queue"))
    view.start(queue_hour_volume_view(read_counter_stream(spark, path), queues, zone)).awaitTermination()
    return view.read(spark)


# Reference SQL (DuckDB) of the volume monitor's final view, zone America/Lima.
STREAM_QUEUE_HOUR_VOLUME_SQL = """\
SELECT CAST(timezone('America/Lima', timezone('UTC', date_trunc('hour', interval_start_utc))) AS TIMESTAMP) AS hour_local,
    queue,
    CAST(sum(n_abandoned) + sum(n_answered) AS BIGINT) AS received,
    CAST(sum(n_answered) AS BIGINT) AS answered,
    CAST(sum(n_abandoned) AS BIGINT) AS abandoned,
    CAST(count(*) AS BIGINT) AS rows
FROM interval_stats
WHERE hkey3 = '*' AND hkey4 = '*' AND queue IN (SELECT queue FROM queues)
GROUP BY date_trunc('hour', interval_start_utc), queue
"""
