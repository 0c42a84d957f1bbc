"""Exact top-k search by integer inner product, with one KD-tree per shard.

Each component x counts as floor(256 x).  A shard's tree splits its vectors at
the median of the widest dimension and keeps a tight box around each node.  No
vector in a box can score higher with a query than the box's best corner, so a
search opens boxes best first and stops at the first that cannot reach the k-th
result so far.  Queries search their own shard first; the k-th score found there
goes with them to all other shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.staging import staged, table

SCALE = 256
MOST_IN_SHARD = 1 << 18
QUERY_BLOCK = 1 << 13
LEAF = 128
_LONG = 2**63 - 1

_RESULT = "query_id long, vec_id long, score long"


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as whole numbers; those with NULL or non-finite components are left out.

    The first byte says how many bytes a number takes: 4 as a whole number, or 8 as
    a floating-point one where a component is too large for that.
    """
    for batch in batches:
        ids, vectors = [], []
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if vec_id is None or not vector.is_valid or vector.values.null_count:
                continue
            values = vector.values.to_numpy(zero_copy_only=False).astype(float)
            if np.isfinite(values).all():
                whole = np.floor(SCALE * values)
                small = np.abs(whole).max(initial=0) < 2**31
                ids.append(vec_id)
                vectors.append(b"\x04" + whole.astype("<i4").tobytes() if small else b"\x08" + whole.astype("<f8").tobytes())
        yield pa.RecordBatch.from_pydict({"vec_id": pa.array(ids, pa.int64()), "vector": pa.array(vectors, pa.binary())})


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = [np.frombuffer(v, "<i4" if v[0] == 4 else "<f8", offset=1) for v in vectors]
    out = np.zeros((len(rows), max([width, *map(len, rows)])))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _exact_best(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
    """The best ``k`` of all ``vectors`` in unlimited whole numbers; scores beyond 64 bits count as the last one within."""
    whole = [int(q) for q in query]
    scored = ((sum(int(v) * q for v, q in zip(row, whole, strict=True)), i) for i, row in zip(ids.tolist(), vectors.tolist(), strict=True) if i != own_id)
    return [(max(-_LONG, min(score, _LONG)), i) for score, i in heapq.nsmallest(k, scored, key=lambda hit: (-hit[0], hit[1]))]


class KdTree:
    """Median-split tree over vectors with a tight box and the smallest id per node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray] = []
        low, high, first = [], [], []
        todo = [np.arange(len(ids))] if len(ids) else []
        for node, rows in enumerate(todo):
            part = self.vectors[rows]
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            first.append(int(self.ids[rows[0]]))
            widest = int(np.argmax(high[node] - low[node])) if part.shape[1] else 0
            if len(rows) <= LEAF or high[node][widest] == low[node][widest]:
                self.children.append(None)
                self.rows.append(rows)
                continue
            ranked = np.argsort(part[:, widest], kind="stable")
            self.children.append((len(todo), len(todo) + 1))
            self.rows.append(rows[:0])
            todo += [np.sort(rows[ranked[:len(rows) // 2]]), np.sort(rows[ranked[len(rows) // 2:]])]
        self.low, self.high, self.first = np.array(low), np.array(high), first

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest score that each query can have in each node's box."""
        if not len(self.high):
            return np.zeros((len(queries), 0))
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own_id: int, bounds: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """Up to ``k`` pairs of score and id, ties to smaller ids; scores under ``least`` may be left out."""
        scores, found = np.empty(0), np.empty(0, np.int64)
        last = (-least, np.inf)
        heap = [(-bounds[0], self.first[0], 0)] if len(bounds) else []
        while heap and heap[0][:2] <= last:
            node = heapq.heappop(heap)[2]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], self.first[child], child))
                continue
            rows = self.rows[node]
            here = self.vectors[rows] @ query
            near = (here >= -last[0]) & (self.ids[rows] != own_id)
            if near.any():
                scores, found = np.concatenate([scores, here[near]]), np.concatenate([found, self.ids[rows[near]]])
                best = np.lexsort((found, -scores))[:k]
                scores, found = scores[best], found[best]
                if len(found) == k:
                    last = min(last, (-scores[-1], int(found[-1])))
        return list(zip(scores.astype(np.int64).tolist(), found.tolist(), strict=True))


def _search_shard(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int]] = []
        if len(vectors) and len(queries):
            asked = _matrix(queries["vector"])
            stored = _matrix(vectors["vector"], asked.shape[1])
            asked = np.pad(asked, ((0, 0), (0, stored.shape[1] - asked.shape[1])))
            ids = vectors["vec_id"].to_numpy()
            most = (2**53 / max(1, stored.shape[1])) ** 0.5  # products of components up to this add up exactly
            large, large_query = (np.abs(m).max(axis=1, initial=0) > most for m in (stored, asked))
            tree = KdTree(ids[~large], stored[~large])
            for at in range(0, len(asked), 256):
                bounds = tree.bounds(asked[at:at + 256])
                for i in range(len(bounds)):
                    row = queries.iloc[at + i]
                    if large_query[at + i]:
                        hits = _exact_best(ids, stored, asked[at + i], row["vec_id"], k)
                    else:
                        hits = tree.search(asked[at + i], row["vec_id"], bounds[i], k, row["least"])
                        hits += _exact_best(ids[large], stored[large], asked[at + i], row["vec_id"], k)
                    out += [(row["vec_id"], vec_id, score) for score, vec_id in hits]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"], dtype="int64")

    return run


def _numbers(count: int) -> Column:
    """0 to ``count`` - 1 as longs, like the hashed shards and blocks: Spark deals equal ints and longs to different tasks."""
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest scores of each row of ``queries`` among ``vectors`` (both ``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``.  A query's own ``vec_id`` is no candidate.  Vectors that
    are NULL or hold NULL or non-finite components take no part, neither do rows
    without ``vec_id``.  Shorter vectors count as ending in zeros.  Repeated
    queries count once; repeated rows of ``vectors`` count each.  Vectors whose
    components are too large for exact sums in double precision are compared one by
    one; scores beyond 64 bits count as the largest or smallest number within.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, vector binary"
    stored = staged(vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_whole_numbers, schema), "vectors")
    asked = queries.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_whole_numbers, schema).dropDuplicates(["vec_id"])
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored.count() // MOST_IN_SHARD))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    stored = stored.withColumn("shard", shard)
    asked = staged(asked.withColumn("home", shard), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))

    at_home = stored.groupBy("shard").cogroup(asked.withColumn("least", F.lit(float("-inf"))).groupBy("home"))
    first = staged(at_home.applyInPandas(_search_shard(k), _RESULT), "first-results")
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double") - F.abs(F.min("score")) * 2.0**-50).alias("least"))
    elsewhere = asked.join(reached, F.col("vec_id") == F.col("query_id"), "left").withColumn("shard", F.explode(_numbers(shards)))
    elsewhere = elsewhere.where("shard <> home").select("vec_id", "vector", "shard", "block", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    copies = stored.withColumn("block", F.explode(_numbers(blocks)))
    others = copies.groupBy("shard", "block").cogroup(elsewhere.groupBy("shard", "block")).applyInPandas(_search_shard(k), _RESULT)

    hit = F.struct((-F.col("score")).alias("below"), "vec_id")
    ranked = first.unionByName(others).groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(hit)), 1, k).alias("hits"))
    rows = ranked.select("query_id", F.posexplode("hits").alias("rank", "hit"))
    return rows.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score"))


def top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five best matches of every fiftieth vector among all ``embeddings``."""
    vectors = table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
