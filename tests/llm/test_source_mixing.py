"""The source mix against plainly computed targets, under several partition settings."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from queuelens.llm.source_mixing import mix_documents, mixed_texts

_SCHEMA = "doc_id long, text string, source string, n_chars long, shard string, size int"


def _docs() -> list[tuple]:
    draw = random.Random(8)
    sizes = {"b": 900, "a": 4000, "B": 300, "é": 2500, None: 700, "zz": 0}
    rows = []
    for source, most in sizes.items():
        for _ in range(12):
            words = [f"w{draw.randrange(10**6)}" + draw.choice([" ", "\n\t", "  "]) for _ in range(draw.randint(0, most))]
            rows.append((len(rows), "".join(words), source, 0, "x", 1))
    return [*rows, (len(rows), None, "a", 0, "x", 1), (len(rows) + 1, " \n", None, 0, "x", 1)]


def _plain_targets(sizes: dict) -> dict:
    """Share 1.5 times all words by weight; hand on what a source cannot give."""
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ones = {}, 1.5 * sum(sizes.values()), set(order)
    while True:
        unit = left / sum(weight[s] for s in open_ones) if open_ones else 0
        full = {s for s in open_ones if unit * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_ones}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ones -= full


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_docs(), _SCHEMA)


def test_targets_and_words_taken(docs):
    source = {r[0]: r[2] for r in _docs()}
    size = {r[0]: len((r[1] or "").split()) for r in _docs()}
    sizes = defaultdict(int)
    for i, s in source.items():
        sizes[s] += size[i]
    expected = _plain_targets(sizes)
    taken = Counter()
    for r in mix_documents(docs).collect():
        assert r["size"] == size[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(expected[source[r.doc_id]]) and r.taken <= 2 * r["size"]
        assert bool(r.shards) == (r.taken > 0)
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target) <= 1 for s, target in expected.items())


def test_partition_settings_do_not_change_the_mix(spark, docs):
    results = []
    for partitions in ("8", "5"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        texts = sorted((r.doc_id, r.text or "", r.part if r.part is not None else -1) for r in mixed_texts(docs.repartition(int(partitions)), "part").collect())
        results.append((sorted(map(str, mix_documents(docs).collect())), texts))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_texts_hold_the_words_taken(docs):
    texts = {r[0]: r[1] for r in _docs()}
    taken = {r.doc_id: r.taken for r in mix_documents(docs).collect()}
    words = defaultdict(Counter)
    for r in mixed_texts(docs).collect():
        assert r.n_chars == (None if r.text is None else len(r.text))
        words[r.doc_id].update((r.text or "").split())
    for doc_id, text in texts.items():
        held = Counter((text or "").split())
        assert sum(words[doc_id].values()) == taken[doc_id]
        assert all(count <= 2 * held[word] for word, count in words[doc_id].items())


def test_rows_that_repeat_an_id_keep_their_texts(spark):
    rows = [(1, "a b c", "s", 5, "x", 1), (1, "d e f", "s", 5, "x", 1), (None, "g", "s", 1, "x", 1)]
    mixed = mixed_texts(spark.createDataFrame(rows, _SCHEMA)).select(F.explode(F.split("text", " "))).distinct()
    assert {r[0] for r in mixed.collect()} >= set("abcdef")
