"""Exact de-duplication by sorting whole texts.

Texts are equal when identical after lower-casing A-Z.  Sampled splitters
range-partition the normalised texts by their beginning and digest (so that
splitters stay short), each partition is sorted externally, and equal texts, now
neighbours, are compared in full and form one group.

A content whose copies hold more bytes than ``LARGE_GROUP``, and than one partition's
share of the input, would make a single task too long.  Only such contents are
sorted in several runs; their group's size and last id come from a count per digest.
At most one of them exists per partition, so their list is small.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.llm.staging import table

LARGE_GROUP = 64 << 20
_BEGINNING = 64
_ROW_BYTES = 64


def normalised(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_copies(docs: DataFrame, large_group: int = LARGE_GROUP) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), with its group of equal texts.

    ``row`` holds the input row, so its columns can have any names.  ``keep_id``
    is the group's largest ``doc_id``, ``group_size`` its rows, ``kept`` marks the
    row that stays (one of them, where rows repeat that ``doc_id``), and
    ``text_sha256`` is the hex digest of the normalised text.  NULL and empty
    texts are equal.  Copies of one text that hold more than ``large_group`` bytes are
    sorted in several runs.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), normalised(docs["text"]).alias("content"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    share = max(large_group, (docs.agg(F.sum(size)).first()[0] or 0) // partitions)
    counted = rows.withColumn("text", F.col("row.text")).groupBy("text_sha256").agg(F.sum(size).alias("bytes"), F.count("*").alias("all_rows"), F.max("row.doc_id").alias("all_last"))
    large = F.broadcast(counted.where(F.col("bytes") > share))

    runs = F.ceil(F.col("bytes") / share)
    placed = rows.join(large, "text_sha256", "left").withColumn("spread", F.coalesce(F.pmod(F.xxhash64("row.doc_id"), runs), F.lit(0)))
    placed = placed.withColumn("beginning", F.substring("content", 1, _BEGINNING)).repartitionByRange("beginning", "text_sha256", "spread")
    equal = Window.partitionBy("beginning", "text_sha256", "spread", "content").orderBy(F.col("row.doc_id").desc_nulls_last())
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grouped = placed.select(
        "row",
        "text_sha256",
        F.coalesce("all_last", F.first("row.doc_id").over(whole)).alias("keep_id"),
        F.coalesce("all_rows", F.count("*").over(whole)).alias("group_size"),
        F.row_number().over(equal).alias("place"),
    )
    kept = (F.col("place") == 1) & F.col("row.doc_id").eqNullSafe(F.col("keep_id"))
    return grouped.select("row", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one per group of equal texts."""
    return text_copies(docs).where("kept").select("row.*")


def text_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return text_copies(docs).select(F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
