"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.staging import staged


def _hang(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: hang each node's neighbours on the smallest of them.

    ``larger_only`` moves the larger neighbours (the step that shortens long
    chains); otherwise a node and its smaller neighbours move.
    """
    if larger_only:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = seen.join(least, "a")
    if larger_only:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.withColumnRenamed("m", "b"))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for each node of ``links`` (``a``, ``b``) but the smallest of its component.

    ``component`` is the component's smallest node.  The links are rewritten by
    alternating star steps until each component is one star; chains halve in
    length with each round, and no node's neighbours are ever gathered.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges = staged(ordered.distinct(), "links")
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = summary
        edges = staged(_hang(_hang(edges, larger_only=True), larger_only=False), "links")
