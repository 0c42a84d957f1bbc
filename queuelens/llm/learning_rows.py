"""Which rows a classifier may learn from, and how many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_OF = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all rows that no model learns from: crc32 of the id's text divides by five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_OF == 0, F.lit(False))


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled rows of ``docs`` outside the held-out part, as ``docs`` with ``label``.

    The rows are picked by a hash of ``doc_id``, so reruns agree.  Ids are
    picked first; texts of other rows are never moved.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.dropDuplicates(["doc_id"]).join(docs.select("doc_id"), "doc_id", "left_semi")
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(picked), "doc_id")
