"""Mix the sources of a corpus to target weights, in fixed-length word blocks.

Each source's documents lie end to end on a line of words, cut into blocks.
Sources weigh 5, 2, 1, repeating, in code-point order (NULL last) and share
``MIX_SHARE`` times all words.  No source gives more than ``MAX_REPEATS`` times
its own words; what it cannot give goes to the others by weight.

A source fills as many slots of the mix as its target needs.  Its slots fall on
the output shards as one multinomial draw, so every shard has the mix's
proportions.  A pseudorandom permutation of the source's block numbers says
which block each slot takes; when all are used, the next pass starts with
another permutation.  A hash decides each draw, so reruns agree however Spark
spreads the rows, and no step needs more of a source than the rows at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.llm.staging import staged, table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
# A source's line runs through this many stretches, each ordered by a task of its own.
LINE_BUCKETS = 4096
_SHUFFLE_ROUNDS = 24
_SLOT_RUN = 1 << 12


def _sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and word count of each row."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def _place_documents(sizes: DataFrame) -> DataFrame:
    """Each row's place on its source's line of words.

    The line runs through hashed buckets, so no task orders a whole source.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(LINE_BUCKETS))
    sized = staged(sizes.select(F.monotonically_increasing_id().alias("row_no"), "*", bucket.alias("bucket")), "sizes")
    totals = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_start"))
    earlier = Window.partitionBy("source", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    local = sized.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    t = totals.select(F.col("source").alias("s"), F.col("bucket").alias("b"), "bucket_start")
    placed = local.join(t, local["source"].eqNullSafe(t["s"]) & (local["bucket"] == t["b"]))
    return placed.select("row_no", "doc_id", "source", "size", (F.col("start") + F.col("bucket_start")).alias("start"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source gives: ``source``, ``source_no``, ``source_size``, ``target``.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources
    reach their limit in order of size by weight, so running sums find where the
    sharing stops.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (F.col("source_no") % len(WEIGHTS) + 1).cast("int"))
    rows = sizes.withColumn("source_no", number).withColumn("weight", weight)
    rows = rows.withColumn("most", F.col("source_size") * float(MAX_REPEATS))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    onward = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    passed = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * MIX_SHARE - F.coalesce(F.sum("most").over(passed), F.lit(0.0))
    rows = rows.withColumn("place", F.row_number().over(fullest)).withColumn("unit", left / F.sum("weight").over(onward))
    within = F.when(F.col("unit") * F.col("weight") <= F.col("most"), F.struct("place", "unit"))
    rows = rows.withColumn("stop", F.min(within).over(everything))
    target = F.when(F.col("place") < F.col("stop.place"), F.col("most")).otherwise(F.col("stop.unit") * F.col("weight"))
    return rows.select("source", "source_no", "source_size", F.least(F.coalesce(target, "most"), "most").alias("target"))


def _permuted(index: Column, blocks: Column, key: list[Column], backwards: bool = False) -> Column:
    """Pseudorandom permutation of 0 .. ``blocks`` - 1 by rounds that swap hashed pairs or not."""
    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.xxhash64(*key, turn) % blocks - at, blocks)
        swaps = F.xxhash64(*key, turn, F.greatest(at, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(swaps, partner).otherwise(at)

    return F.aggregate(F.reverse(rounds) if backwards else rounds, index.cast("long"), swap)


def mix_slots(targets: DataFrame) -> DataFrame:
    """The mix: ``shard``, ``source_no``, ``slot``, ``pass``, ``block`` and ``words`` taken from the block's start."""
    size, block = F.col("source_size"), F.lit(BLOCK_WORDS)
    rows = targets.where("source_size > 0").withColumn("wanted", F.round("target").cast("long"))
    rows = rows.withColumn("blocks", F.ceil(size / block)).withColumn("full", F.expr("wanted div source_size"))
    rows = rows.withColumn("rest", F.col("wanted") - F.col("full") * size)
    rows = rows.withColumn("tail", size - (F.col("blocks") - 1) * block)
    rows = rows.withColumn("tail_at", _permuted(F.col("blocks") - 1, F.col("blocks"), [F.col("source_no"), F.col("full")], backwards=True))
    partial = F.when(F.col("rest") > 0, F.least("blocks", F.ceil(F.col("rest") / block) + 1)).otherwise(0)
    rows = rows.withColumn("slots", F.col("full") * F.col("blocks") + partial)
    shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_SLOTS)
    rows = rows.withColumn("shards", shards).where("slots > 0")
    runs = rows.withColumn("run", F.explode(F.expr(f"sequence(0L, (slots - 1) div {_SLOT_RUN})")))
    runs = runs.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "run")
    first = F.col("run") * _SLOT_RUN
    slots = runs.withColumn("slot", F.explode(F.sequence(first, F.least(first + _SLOT_RUN, F.col("slots")) - 1)))
    slots = slots.withColumn("pass", F.expr("slot div blocks")).withColumn("at", F.expr("slot % blocks"))
    begun = F.col("at") * block - F.when(F.col("at") > F.col("tail_at"), block - F.col("tail")).otherwise(0)
    number = _permuted(F.col("at"), F.col("blocks"), [F.col("source_no"), F.col("pass")])
    slots = slots.withColumn("block", number).withColumn("begun", begun)
    length = F.when(F.col("block") == F.col("blocks") - 1, F.col("tail")).otherwise(block)
    words = F.when(F.col("pass") < F.col("full"), length).otherwise(F.least(F.col("rest") - F.col("begun"), length))
    shard = F.pmod(F.xxhash64("source_no", "slot"), F.col("shards"))
    return slots.select(shard.alias("shard"), "source_no", "slot", "pass", "block", words.alias("words")).where("words > 0")


def _mixed_parts(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """Each row's parts by block, joined with the slots that take the block.

    ``low`` and ``high`` bound the words taken, counted from the document's
    start.  Rows that the mix leaves out keep one part without ``pass``.
    """
    t = targets.select(F.col("source").alias("s"), "source_no", "source_size", "target")
    rows = placed.join(t, placed["source"].eqNullSafe(t["s"])).drop("s")
    spans = F.when(F.col("size") > 0, F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})"))
    parts = rows.withColumn("block", F.explode_outer(spans))
    slots = mix_slots(targets).select("source_no", "block", "pass", "shard", "words").hint("merge")  # Spark takes the slots for few
    taken = parts.join(slots, ["source_no", "block"], "left")
    origin = F.col("block") * BLOCK_WORDS - F.col("start")
    low = F.greatest(origin, F.lit(0))
    high = F.least(origin + F.coalesce("words", F.lit(0)), F.col("size"))
    return taken.withColumn("low", low).withColumn("high", F.greatest(high, low))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Words the mix takes of each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (repeats
    counted) and ``shards``, the output shards that the words go to.  NULL and empty
    texts have size 0 and give nothing; NULL is a source of its own.  Repeated rows
    count as documents of their own.
    """
    parts = _mixed_parts(*_placed_with_targets(_sizes(docs)))
    whole = parts.groupBy("row_no", "doc_id", "size", "source_size", "target")
    taken = F.coalesce(F.sum(F.col("high") - F.col("low")), F.lit(0)).cast("long")
    shards = F.array_sort(F.collect_set(F.when(F.col("high") > F.col("low"), F.col("shard"))))
    return whole.agg(taken.alias("taken"), shards.alias("shards")).drop("row_no")


def _placed_with_targets(sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    placed = staged(_place_documents(sizes), "places")
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")))
    return placed, staged(targets, "targets")


def _words_between(text: Column, spans: Column) -> Column:
    """The words of ``text`` in each of ``spans`` (``low``, ``high``), with the white space after them.

    Wrapping the words in an array binds them, so the text is split once.
    """
    words = F.regexp_extract_all(text, F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1))
    take = lambda w: F.flatten(F.transform(spans, lambda s: F.slice(w, (s["low"] + 1).cast("int"), (s["high"] - s["low"]).cast("int"))))
    return F.get(F.transform(F.array(words), lambda w: F.array_join(take(w), "")), F.lit(0))


def mixed_texts(docs: DataFrame, shard: str | None = None) -> DataFrame:
    """The mix as documents: one row per document and pass, holding the words taken.

    A pass that takes a whole document leaves its text as it is; otherwise the
    taken blocks' words follow one another in their order.  The result has the
    columns of ``docs``, and one named ``shard`` if given: the output shard of the
    document's first words.  Documents without words stay as they are, in no shard.
    Rows that repeat a ``doc_id`` count once in the targets; each gives its own words.
    """
    size = F.max(F.struct("size", "source")).alias("largest")
    sizes = _sizes(docs).groupBy("doc_id").agg(size).select("doc_id", "largest.source", "largest.size")
    parts = _mixed_parts(*_placed_with_targets(sizes)).where("size = 0 or high > low")
    takes = parts.groupBy(F.col("doc_id").alias("taken_id"), "size", "pass").agg(
        F.sum(F.col("high") - F.col("low")).alias("taken"), F.sort_array(F.collect_list(F.struct("low", "high", "shard"))).alias("spans")
    )
    whole = (takes["size"] == 0) | (takes["taken"] == takes["size"])
    text = F.when(whole, docs["text"]).otherwise(_words_between(docs["text"], takes["spans"]))
    joined = docs.join(takes, docs["doc_id"].eqNullSafe(takes["taken_id"]))
    added = [F.get(takes["spans"], F.lit(0))["shard"].alias(shard)] if shard else []
    mixed = joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns], *added)
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every row of the ``documents`` table."""
    return mix_documents(table(spark, folder, "documents"))
