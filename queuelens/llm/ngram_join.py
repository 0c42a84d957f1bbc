"""Exact n-gram Jaccard self-join of documents through a token-group matrix.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least ``THRESHOLD``.  The join returns each document's
component under those links.

1.  Documents with the same set become one representative.
2.  Every set keeps its rarest shingles only: of ``n`` shingles, the first
    ``n - ceil(0.8 n) + 1`` by corpus frequency.  Two sets that link share at
    least one of these.  Frequencies come from a fixed-size counter array, so
    they order the shingles alike for all documents whatever the input's size.
3.  Representatives that share rare shingles are grouped around the one whose
    shingles are most widely shared, and each is compared with that one only.
4.  The matrix holds the union of each group's rare shingles.  It bounds a
    document's overlap with every member of another group at once; only groups
    whose bound reaches the threshold are opened, and their members compared.
    Bounds are taken where one of the two sides has a common shingle among its
    very rarest, the first ``n - ceil(8/9 n) + 1``: the smaller of two linked sets
    always has.  Pages that share a template but do not link mostly have none.

Comparisons are exact on the whole texts (64-bit shingle hashes).  Copies and
near copies cost a comparison each, not one per pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.components import connected_components
from queuelens.llm.shingles import shingle_sets
from queuelens.llm.staging import staged, table

# Similarity of 0.8 in whole numbers: 5 * intersection >= 4 * union.
THRESHOLD = 0.8
_CELL_BITS = 21
_SLICES = 256

_SET_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, rare array<long>"


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per counter cell of one task, in compressed slices."""
    counts = np.zeros(1 << _CELL_BITS, np.uint32)
    for batch in batches:
        pending = []
        for i, hashes in enumerate(shingle_sets(batch.column(0))):
            pending.append(hashes)
            if i % 512 == 511:
                counts += np.bincount(_cells(np.concatenate(pending)), minlength=len(counts)).astype(np.uint32)
                pending = []
        if pending:
            counts += np.bincount(_cells(np.concatenate(pending)), minlength=len(counts)).astype(np.uint32)
    if counts.any():
        parts = [zlib.compress(p.tobytes(), 1) for p in np.split(counts, _SLICES)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(_SLICES), pa.int32()), "counts": pa.array(parts, pa.binary())})


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the slices that reach one task; each total is kept as a 16-bit logarithm."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts = np.frombuffer(zlib.decompress(packed), np.uint32).astype(np.int64)
            totals[part] = totals[part] + counts if part in totals else counts
    if totals:
        levels = [(np.log2(1.0 + t) * 1000).astype(np.uint16).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(totals), pa.int32()), "levels": pa.array(levels, pa.binary())})


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """Frequency level of each counter cell over all documents (4 MB at every size)."""
    counts = docs.select("text").mapInArrow(_count_cells, "part int, counts binary")
    rows = counts.repartition("part").mapInArrow(_add_slices, "part int, levels binary").collect()
    levels = np.zeros((_SLICES, (1 << _CELL_BITS) // _SLICES), np.uint16)
    for row in rows:
        levels[row["part"]] = np.frombuffer(row["levels"], np.uint16)
    return levels.ravel()


def _describe_sets(levels) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: set size, a 128-bit digest of the set, and its rarest shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = levels.value
        for batch in batches:
            sizes, digests, rare = [], [], []
            for hashes in shingle_sets(batch.column(1)):
                n = len(hashes)
                sizes.append(n)
                digests.append((hashes.sum(dtype=np.uint64), np.bitwise_xor.reduce(hashes * (hashes | np.uint64(1)))) if n else (0, 0))
                order = (level[_cells(hashes)].astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
                rare.append(hashes[np.argsort(order, kind="stable")[:n - (4 * n + 4) // 5 + 1]] if n else hashes)
            digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rare])]).astype(np.int32)
            values = np.concatenate(rare).view(np.int64) if rare else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]), pa.ListArray.from_arrays(bounds, values)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "rare"],
            )

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole texts reach the threshold."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, dtype=bool)
        for i, (x, y) in enumerate(zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)), strict=True)):
            both = np.concatenate([x, y])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep[i] = 5 * shared >= 4 * (len(both) - shared) and shared > 0
        yield batch.select([0, 1]).filter(pa.array(keep))


def _fewest_shared(n: Column, m: Column) -> Column:
    """Rare shingles that sets of ``n`` and ``m`` shingles share at least if they link.

    Linked sets share 4/9 of ``n + m``.  Past the rare ones, a set has only
    ``ceil(0.8 n) - 1`` shingles left to share.
    """
    return F.ceil((n + m) * 4 / 9 - F.lit(1e-6)) - F.ceil(F.greatest(n, m) * 4 / 5 - F.lit(1e-6)) + 1


def _fewest_shared_within(n: Column, lo: Column, hi: Column) -> Column:
    """The least of ``_fewest_shared`` for ``n`` and any size from ``lo`` to ``hi``.

    It rises up to ``n`` and falls by 16/45 a step above, but rounding can put
    the least value one or two steps before ``hi``.
    """
    return F.least(*(_fewest_shared(n, m) for m in (lo, hi, F.greatest(lo, hi - 1), F.greatest(lo, hi - 2))))


def _sizes_fit(n: Column, m: Column) -> Column:
    return (5 * n >= 4 * m) & (5 * m >= 4 * n)


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of documents that link, after reading both texts."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    whole = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return whole.mapInArrow(_compare, "a long, b long")


def _group_around_hubs(shared: DataFrame) -> DataFrame:
    """Pairs of each document and the most widely shared one that holds one of its rare shingles."""
    weight = shared.groupBy("doc_id", "n").agg((F.count("*") / F.col("n")).alias("weight"))
    weighted = shared.join(weight.select("doc_id", "weight"), "doc_id")
    hubs = weighted.groupBy("token").agg(F.max(F.struct("weight", "doc_id", "n")).alias("hub"))
    pairs = shared.join(hubs, "token").where(F.col("doc_id") != F.col("hub.doc_id"))
    counted = pairs.groupBy(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"), "n", F.col("hub.n").alias("m")).count()
    fits = _sizes_fit(F.col("n"), F.col("m")) & (F.col("count") >= _fewest_shared(F.col("n"), F.col("m")))
    return counted.where(fits).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _open_groups(shared: DataFrame, grouped: DataFrame) -> DataFrame:
    """Pairs of each document and the members of other groups that may hold a link to it.

    ``grouped`` has ``node`` and ``component`` of the documents that left their
    own group of one.  Of two groups, only the members of the smaller one look at
    the larger, so a large group costs each outsider one look at its union.
    """
    whole = grouped.select("node", "component").unionByName(grouped.select(F.col("component").alias("node"), "component").distinct())
    whole = whole.join(whole.groupBy("component").agg(F.count("*").alias("members")), "component")
    group = F.struct(F.coalesce("members", F.lit(1)).alias("members"), F.coalesce("component", "doc_id").alias("id"))
    member = shared.join(whole, shared["doc_id"] == whole["node"], "left").select("token", "doc_id", "n", "rarest", group.alias("group"))
    member = staged(member, "members")
    mixed = member.groupBy("token").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo <> hi").select("token")
    rows = staged(member.join(mixed, "token"), "mixed-members")
    people = member.select("doc_id", "n", "group").distinct()
    span = people.groupBy("group").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    matrix = rows.groupBy("token", F.col("group").alias("other")).agg(F.max("rarest").alias("rarest"))
    matrix = staged(matrix, "matrix")
    own = rows.where("rarest").join(matrix.select("token", "other"), "token").where("group < other")
    theirs = rows.join(matrix.where("rarest").select("token", "other"), "token").where("group < other")
    near = own.select("doc_id", "other").unionByName(theirs.select("doc_id", "other")).distinct()
    met = near.join(rows, "doc_id").join(matrix.select("token", "other"), ["token", "other"])
    bounded = met.groupBy("doc_id", "n", "other").count().join(span.withColumnRenamed("group", "other"), "other")
    lo = F.greatest("least", F.ceil(F.col("n") * 4 / 5 - F.lit(1e-6)))
    hi = F.least("most", F.floor(F.col("n") * 5 / 4 + F.lit(1e-6)))
    opened = bounded.where((lo <= hi) & (F.col("count") >= _fewest_shared_within(F.col("n"), lo, hi))).select("doc_id", "n", "other")
    inside = people.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("group").alias("other"))
    pairs = opened.join(inside, "other").where(_sizes_fit(F.col("n"), F.col("m")))
    return pairs.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  NULL, empty and blank texts have no shingles and
    stay alone.  Equal texts link at any length.  Other columns are ignored; an
    empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs))
    sets = staged(docs.mapInArrow(_describe_sets(levels), _SET_SCHEMA), "sets")

    filled = sets.where("n_shingles > 0")
    same = filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("rep"))
    reps = same.select(F.col("rep").alias("doc_id"))
    rare = filled.join(reps, "doc_id", "left_semi").select(F.posexplode("rare").alias("place", "token"), "doc_id", F.col("n_shingles").cast("int").alias("n"))
    rare = rare.withColumn("rarest", F.col("place") <= F.expr("n - (8 * n + 8) div 9")).drop("place")
    several = rare.groupBy("token").count().where("count > 1").select("token")
    shared = staged(rare.join(several, "token"), "shared")

    texts = staged(docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")
    groups = connected_components(_links(_group_around_hubs(shared), texts))
    others = _links(_open_groups(shared, groups), texts)
    joined = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(others))

    classes = same.join(joined, same["rep"] == joined["node"], "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "rep").alias("component_id")
    )
    return sets.drop("rare").join(classes, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest ``doc_id`` of each component stays."""
    kept = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy components of the whole ``documents`` table."""
    return similar_documents(table(spark, folder, "documents"))
