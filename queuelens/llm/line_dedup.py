"""Remove lines that many documents repeat, through a sharded minimal perfect hash.

A line's key is the line without ASCII white space at its ends, A-Z
lower-cased.  Keys of at least ``LEAST_CHARACTERS`` code points that at least
``LEAST_DOCUMENTS`` documents hold are dropped everywhere but in the largest
``doc_id`` that holds them.

Line hashes are counted first.  The repeated ones are split into shards, and one
task per shard builds a minimal perfect hash with compact arrays of fingerprints,
document counts and last documents.  Documents then probe these arrays; their
lines are neither joined nor shuffled.  The arrays reach the tasks in bundles of
bounded size, one pass over the documents for each bundle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm import perfect_hash
from queuelens.llm.staging import staged, table

LEAST_CHARACTERS = 40
LEAST_DOCUMENTS = 5
SHARD_KEYS = 1 << 16
BUNDLE_SHARDS = 16

_LOW = 2**64 - 1
_SPACE = " \t\n\r\x0b\x0c"
_SHARD_SCHEMA = "shard long, bits binary, sizes binary, fingerprints binary, documents binary, last binary"


def _key_hash(line: str) -> int | None:
    """128-bit hash of the line's key; None where the key is too short to count."""
    key = line.strip(_SPACE)
    return xxhash.xxh3_128_intdigest(key.encode().lower()) if len(key) >= LEAST_CHARACTERS else None


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and fingerprint of each distinct long line of each document."""
    for batch in batches:
        owners, hashes = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            keys = {_key_hash(line) for line in (text or "").split("\n")} - {None}
            owners.extend([doc_id] * len(keys))
            hashes.extend(keys)
        high = np.fromiter((h >> 64 for h in hashes), np.uint64, len(hashes)).view(np.int64)
        low = np.fromiter((h & _LOW for h in hashes), np.uint64, len(hashes)).view(np.int64)
        yield pa.RecordBatch.from_pydict({"line": pa.array(high), "fingerprint": pa.array(low), "doc_id": pa.array(owners, pa.int64())})


def _build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    keys = lines["line"].to_numpy().view(np.uint64)
    bits, sizes = perfect_hash.build(keys)
    order = np.empty(len(keys), np.int64)
    order[perfect_hash.lookup(bits, sizes, keys)] = np.arange(len(keys))
    arrays = {
        "bits": bits,
        "sizes": sizes,
        "fingerprints": lines["fingerprint"].to_numpy().astype(np.int64)[order],
        "documents": np.minimum(lines["documents"].to_numpy(), 2**32 - 1).astype(np.uint32)[order],
        "last": lines["last"].to_numpy().astype(np.int64)[order],
    }
    return pd.DataFrame([{"shard": lines["shard"].iloc[0], **{k: v.tobytes() for k, v in arrays.items()}}])


def repeated_line_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """One row per shard of the index over repeated lines, and the number of shards.

    Two distinct keys whose 64-bit hashes agree share one entry, that of the
    key found in more documents.
    """
    seen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_hash_lines, "line long, fingerprint long, doc_id long")
    counted = seen.groupBy("line", "fingerprint").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last"))
    repeated = counted.where(F.col("documents") >= LEAST_DOCUMENTS)
    best = F.max(F.struct("documents", "fingerprint", "last")).alias("best")
    repeated = staged(repeated.groupBy("line").agg(best).select("line", "best.*"), "lines")
    shards = -(-repeated.count() // SHARD_KEYS)
    dealt = repeated.withColumn("shard", F.pmod("line", F.lit(max(1, shards)).cast("long")))
    return staged(dealt.groupBy("shard").applyInPandas(_build_shard, _SHARD_SCHEMA), "line-index"), shards


class _Probe:
    """Reads the arrays of the shards of one bundle, out of ``shards`` in all."""

    def __init__(self, rows: list[dict], shards: int):
        kinds = {"bits": np.uint64, "sizes": np.int64, "fingerprints": np.int64, "documents": np.uint32, "last": np.int64}
        self.arrays = {row["shard"]: {k: np.frombuffer(row[k], kind) for k, kind in kinds.items()} for row in rows}
        self.shards = max(1, shards)

    def dropped(self, hashes: list[int], owners: np.ndarray) -> np.ndarray:
        """Whether each line is a repeated one of this bundle whose last document is another."""
        keys = np.fromiter((h >> 64 for h in hashes), np.uint64, len(hashes))
        prints = np.fromiter((h & _LOW for h in hashes), np.uint64, len(hashes)).view(np.int64)
        home = keys.view(np.int64) % self.shards
        drop = np.zeros(len(hashes), dtype=bool)
        for number, shard in self.arrays.items():
            mine = np.flatnonzero(home == number)
            at = perfect_hash.lookup(shard["bits"], shard["sizes"], keys[mine])
            mine, at = mine[at >= 0], at[at >= 0]
            hit = (shard["fingerprints"][at] == prints[mine]) & (shard["documents"][at] >= LEAST_DOCUMENTS)
            drop[mine] = hit & (shard["last"][at] != owners[mine])
        return drop


def _drop_lines(bundle, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe = _Probe(bundle.value, shards)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            split = [(t or "").split("\n") for t in batch.column(1).to_pylist()]
            hashes = [[_key_hash(line) for line in lines] for lines in split]
            long_ones = [(i, h) for i, found in enumerate(hashes) for h in found if h is not None]
            owners = np.array([-1 if doc_ids[i] is None else doc_ids[i] for i, _ in long_ones], np.int64)
            drop = iter(probe.dropped([h for _, h in long_ones], owners).tolist())
            kept = [[line for line, h in zip(lines, found, strict=True) if h is None or not next(drop)] for lines, found in zip(split, hashes, strict=True)]
            dropped = np.array([len(a) - len(b) for a, b in zip(split, kept, strict=True)], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(["\n".join(k) for k in kept], pa.string()), batch.column(2), pa.array(dropped + batch.column(3).to_numpy())],
                names=["doc_id", "text", "n_lines", "n_dropped"],
            )

    return run


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` before and ``n_dropped`` of each row of ``docs``.

    NULL and empty texts are one empty line.  A line that its last document
    repeats stays there each time.  A document that loses every line has an
    empty text.
    """
    spark = docs.sparkSession
    index, shards = repeated_line_index(docs)
    lines = F.length(F.coalesce("text", F.lit(""))) - F.length(F.replace(F.coalesce("text", F.lit("")), F.lit("\n"), F.lit(""))) + 1
    left = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lines.cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    for first in range(0, max(1, shards), BUNDLE_SHARDS):
        if first:
            left = staged(left, "fewer-lines")
        rows = index.where(F.col("shard").between(first, first + BUNDLE_SHARDS - 1)).collect()
        bundle = spark.sparkContext.broadcast([r.asDict() for r in rows])
        left = left.mapInArrow(_drop_lines(bundle, shards), "doc_id long, text string, n_lines long, n_dropped long")
    return left


def drop_repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of what stays, for every row of ``documents``."""
    left = drop_repeated_lines(table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
