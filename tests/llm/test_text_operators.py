"""Text operators against brute force, exact round trips and held-out labels, on small and awkward rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import zlib
from array import array
from collections import defaultdict
from importlib import resources

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from queuelens.llm import perfect_hash
from queuelens.llm.chat_format import conversation_digests
from queuelens.llm.content_sort import distinct_texts, text_copies
from queuelens.llm.licences import known_licences, licence_matches
from queuelens.llm.line_dedup import _build_shard, _Probe, drop_repeated_lines
from queuelens.llm.ngram_join import _open_groups, one_per_group, similar_documents
from queuelens.llm.quality_cotraining import learn_quality, quality_scores
from queuelens.llm.sequence_packing import Capacity, best_fit, default_tokenizer_file, pack_documents
from queuelens.llm.source_mixing import mix_documents, mixed_texts
from queuelens.llm.toxicity import learn_toxicity, toxicity_scores, without_toxic
from queuelens.llm.vector_search import top_k

# Extra columns whose names the operators use themselves.
_EXTRA = "size long, token string, label int, row string, spans string, taken long"
_SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {_EXTRA}"


def _texts() -> list[str | None]:
    draw = random.Random(4)
    word = lambda: "".join(draw.choice(["an", "the", "or", "Ti", "é", "sh"]) for _ in range(draw.randint(1, 4)))
    base = " ".join(word() for _ in range(120)).split(" ")
    near = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in (3, 40, 80, 110)]
    far = " ".join(base[:60] + [word() for _ in range(60)])
    line = "A line of more than forty characters that many documents hold."
    lines = [f"{word()} {i}\n  {line.upper() if i % 2 else line}\t\n{word()}" for i in range(6)]
    huge = " ".join(word() for _ in range(30_000))
    return [None, "", "", " \t\n", "one two", "ONE two", "one  two", " ".join(base), " ".join(base), " ".join(base).upper(), *near, far, *lines, huge, "<|endoftext|> it's (ok). naïve\x1fword 12"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 0, 1, "t", 2, "r", "x", 3) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, _SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], _SCHEMA)


def _low(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_similar_documents(docs, nothing):
    sets = {}
    for i, text in enumerate(_texts()):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))
    assert similar_documents(nothing).count() == 0


def test_groups_open_for_every_size_that_links(spark):
    draw = random.Random(5)
    cases = [(94, [96, 99, 100], 99)]
    for n in range(5, 160):
        sizes = [draw.randint(-(-4 * n // 5), 5 * n // 4) for _ in range(3)]
        cases += [(n, sizes, m) for m in sizes]
    shared, grouped, expected = [], [], set()
    for case, (n, sizes, linked) in enumerate(cases):
        alone, members = 10 * case, [10 * case + 1 + i for i in range(3)]
        partner = members[sizes.index(linked)]
        # The fewest shingles that linked sets share, less those that need not be rare.
        both = next(k for k in range(n + 1) if 5 * k >= 4 * (n + linked - k))
        rare = both - (-(-4 * max(n, linked) // 5) - 1)
        # One of them is among the very rarest of the smaller set.
        sides = ((alone, n, n <= linked), (partner, linked, linked < n))
        shared += [(1000 * case + k, doc, size, smaller and k == 0) for k in range(rare) for doc, size, smaller in sides]
        shared += [(1000 * case + 900 + i, doc, size, False) for i, (doc, size) in enumerate(zip(members, sizes, strict=True))]
        grouped += [(doc, members[0]) for doc in members[1:]]
        expected.add((alone, partner))
    pairs = _open_groups(spark.createDataFrame(shared, "token long, doc_id long, n int, rarest boolean"), spark.createDataFrame(grouped, "node long, component long"))
    assert expected - set(map(tuple, pairs.collect())) == set()


def test_pages_of_one_template(spark):
    """Made-up pages that share most of their text, some just similar enough to link and most not."""
    draw = random.Random(9)
    template = [f"t{i}" for i in range(300)]
    texts = [" ".join(template + [f"own{draw.randrange(10**9)}" for _ in range(own)]) for own in range(4, 94)]
    texts += [" ".join([f"new{k}", *text.split()[:-1]]) for k, text in enumerate(texts[::7])]
    sets = [{tuple(words[k:k + 5]) for k in range(len(words) - 4)} for words in (t.split() for t in texts)]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if group[a] != group[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == dict(enumerate(group)) and 20 < len(set(group)) < len(group)


def test_exact_copies(docs, nothing):
    groups = defaultdict(list)
    for i, text in enumerate(_texts()):
        groups[_low(text)].append(i)
    for r in text_copies(docs).collect():
        same = groups[_low(r["row"]["text"])]
        digest = hashlib.sha256(_low(r["row"]["text"]).encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(same), len(same), r["row"]["doc_id"] == max(same), digest)
    assert distinct_texts(docs).columns == docs.columns
    assert distinct_texts(docs.union(docs)).count() == len(groups)
    assert text_copies(nothing).count() == 0


@pytest.mark.parametrize("large_group", [1, 1 << 30])
def test_many_copies_of_one_text(spark, large_group):
    texts = ["Same text"] * 300 + [None, ""] * 100 + [f"text {i // 2}" for i in range(100)]
    last = {_low(t): i for i, t in enumerate(texts)}
    rows = text_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), large_group).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = _low(r["row"]["text"])
        assert (r.keep_id, r.group_size, r.kept) == (last[text], sum(_low(t) == text for t in texts), r["row"]["doc_id"] == last[text])


def test_packing(docs, nothing):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected, total = set(), 0
    for i, text in enumerate(_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        expected |= {(i, k // 2048, k, len(ids[k:k + 2048]), zlib.crc32(array("I", ids[k:k + 2048]).tobytes())) for k in range(0, len(ids), 2048)}
    rows = pack_documents(docs, default_tokenizer_file()).collect()
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces in filled.values():
        ends = list(itertools.accumulate(length for _, length in sorted(pieces)))
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(filled) <= -(-total // 2048) + 1
    assert pack_documents(nothing, default_tokenizer_file()).count() == 0


@pytest.mark.parametrize("by_dot_product", [False, True])
def test_best_fit_keeps_every_capacity(by_dot_product):
    lengths = np.random.default_rng(1).integers(1, 900, 500)
    room = Capacity(tokens=1000, pieces=4, attention=600_000, by_dot_product=by_dot_product)
    sequence, _ = best_fit(lengths, room)
    for number in np.unique(sequence):
        inside = lengths[sequence == number]
        assert len(inside) == 1 or (inside.sum() <= 1000 and len(inside) <= 4 and (inside**2).sum() <= 600_000)


def test_mixing(docs, nothing):
    rows = mix_documents(docs).collect()
    total = sum(r["size"] for r in rows)
    assert len(rows) == len(_texts()) and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    by_target = defaultdict(int)
    for r in rows:
        by_target[r.target, r.source_size] += r.taken
    assert all(abs(taken - target) <= 1 and target <= 2 * size for (target, size), taken in by_target.items())
    assert abs(sum(target for target, _ in by_target) - 1.5 * total) < 1e-3
    assert sorted(map(tuple, mix_documents(docs).collect())) == sorted(map(tuple, rows))
    texts = mixed_texts(docs)
    assert texts.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in texts.collect()) == sum(r.taken for r in rows)
    assert mix_documents(nothing).count() == 0 and mixed_texts(nothing).count() == 0


def test_repeated_lines(docs, nothing):
    holders = defaultdict(set)
    for i, text in enumerate(_texts()):
        for line in (text or "").split("\n"):
            holders[_low(line.strip(" \t\n\r\x0b\x0c"))].add(i)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    for i, text in enumerate(_texts()):
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = _low(line.strip(" \t\n\r\x0b\x0c"))
            if len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == i:
                kept.append(line)
        assert got[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(n for _, _, n in got.values()) == 5
    assert drop_repeated_lines(nothing).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 20_000, dtype=np.uint64))
    assert sorted(perfect_hash.lookup(*perfect_hash.build(keys), keys)) == list(range(len(keys)))
    assert len(perfect_hash.build(keys[:0])[0]) == 0


def test_chat_round_trip(spark):
    # Made-up turns that try to fake the template's marks.
    rows = [(1, 0, "user", "a\\<|im_end|>\\\\"), (1, 1, "assistant", "<\\|im_start|> <<||>"), (2, 0, None, None), (2, 0, None, None), (3, 1, "assistant", ""), (3, None, "us<|im_role|>er\n", "é\n")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        turns = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        said = "".join(x for *_, r, x in turns if r == "assistant")
        told = "".join(f"{r}\n{x}\n" for *_, r, x in turns)
        expected = (len(turns), hashlib.sha256(told.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest())
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == expected
    assert [got[c].in_order for c in (1, 2, 3)] == [True, False, False]


def test_top_k(spark):
    draw = np.random.default_rng(3)
    stored = [(i, draw.normal(0, 0.3, 8).tolist()) for i in range(300)] + [(i, [0.25] * 8) for i in range(300, 340)]
    left_out = [(400, None), (450, [0.1, None]), (500, [float("nan")] * 8)]
    vectors = spark.createDataFrame(stored + left_out, "vec_id long, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in stored}
    expected = []
    for q in range(0, 340, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_k(vectors, vectors.where("vec_id % 50 = 0")).collect())) == expected
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_top_k_when_every_shard_has_its_own_task(spark):
    stored = [(i, [i / 256, 1.0]) for i in range(200)]
    vectors = spark.createDataFrame(stored, "vec_id long, embedding array<double>")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in top_k(vectors, vectors.where("vec_id in (50, 100)")).collect())
    finally:
        spark.conf.set(merge, before)
    assert got == [(q, rank, 200 - rank, q * (200 - rank) + 256**2) for q in (50, 100) for rank in range(1, 6)]


def test_top_k_of_large_vectors(spark):
    draw = np.random.default_rng(4)
    sizes = [0.5, 20_000.0, 3e6, 1e12]
    stored = [(i, (draw.normal(0, 1, 5) * sizes[i % 4 if i % 3 == 0 else 0]).tolist()) for i in range(120)]
    vectors = spark.createDataFrame(stored, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in stored}
    most = 2**63 - 1
    score = {(q, i): max(-most, min(sum(a * b for a, b in zip(whole[q], v)), most)) for q in range(0, 120, 10) for i, v in whole.items() if i != q}
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(vectors, vectors.where("vec_id % 10 = 0")).collect()}
    assert len(got) == 5 * 12
    for q in range(0, 120, 10):
        best = sorted((-s, i) for (a, i), s in score.items() if a == q)[:5]
        assert [got[q, rank + 1] for rank in range(5)] == [(i, -s) for s, i in best]


def test_line_index_tells_similar_hashes_apart():
    """Hashes made up so that only their upper fingerprint halves differ."""
    known = (7 << 64) | (1 << 40) | 5
    lines = pd.DataFrame({"line": [7], "fingerprint": [known & (2**64 - 1)], "documents": [9], "last": [3], "shard": [1]})
    probe = _Probe(_build_shard(lines).to_dict("records"), 2)
    assert probe.dropped([known, known ^ (1 << 40), known ^ (1 << 64), known], np.array([1, 1, 1, 3])).tolist() == [True, False, False, False]


def test_licences(spark, nothing):
    mit = next(r.text for r in known_licences(spark).collect() if r.text.startswith("MIT License"))
    rows = [(1, mit.replace("<year> <name>", "1999 Someone").upper()), (2, "code\n* Released under the MIT licence!"), (3, None), (4, mit + " not")]
    got = {r.doc_id: (r.license_id, r.line_license_ids) for r in licence_matches(spark.createDataFrame(rows, "doc_id long, text string"), known_licences(spark)).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}
    assert licence_matches(nothing, known_licences(spark)).count() == 0


def test_common_licences_are_known(spark):
    folder = resources.files("queuelens.llm") / "licence_texts"
    text = lambda name: (folder / f"{name}.txt").read_text("utf-8")
    # Line breaks and holders as other copies have them, copyright lines kept apart; the holders are made up for the test.
    rewrapped = lambda name: "\n\n".join(p if "Copyright (C)" in p else " ".join(p.split()) for p in text(name).split("\n\n"))
    long = ["Apache-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "EPL-1.0", "CC-BY-4.0", "CC0-1.0", "Unlicense", "BSL-1.0"]
    cases = [(name, copy(name)) for name in long for copy in (text, rewrapped)] + [("GPL-2.0", text("GPL-2.0")), ("LGPL-2.1", text("LGPL-2.1"))]
    cases += [
        ("Apache-2.0", text("Apache-2.0").replace("[yyyy] [name of copyright owner]", "2019 Some Firm")),
        ("Apache-2.0", text("Apache-2.0").partition("APPENDIX")[0]),
        ("BSD-2-Clause", "BSD 2-Clause License\n\n" + text("BSD-2-Clause").replace("<year> <name>", "2001, Some Firm")),
        ("BSD-3-Clause", text("BSD-3-Clause").replace("the copyright holder nor", "Some Firm nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
        ("GPL-2.0", "GNU General Public License, version 2"),
        ("GPL-2.0", "This program is distributed under the terms of the GNU GPL v2 or later."),
        ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1-or-later"),
        ("MPL-2.0", "License: MPL 2.0"),
        (None, "GNU General Public License"),
        (None, "This program is not licensed under the MIT License."),
    ]
    rows = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.license_id for r in licence_matches(rows, known_licences(spark)).collect()}
    assert [(name, got[i], t[:60]) for i, (name, t) in enumerate(cases) if got[i] != name] == []


def test_classifiers_on_held_out_rows(spark, data_root, docs, nothing):
    folder = os.path.join(data_root, "sf0.1")
    texts, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    network, models = learn_toxicity(texts, labels), learn_quality(texts, labels)
    for scored, label, least in ((toxicity_scores(texts, network), "toxic", 0.95), (quality_scores(texts, models), "quality", 0.95)):
        right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right >= least
    for rows in (docs, nothing):
        assert toxicity_scores(rows, network).where("score between 0 and 1").count() == rows.count()
        assert quality_scores(rows, models).where("score between 0 and 1").count() == rows.count()
        assert without_toxic(rows, network).columns == rows.columns
    assert toxicity_scores(docs, learn_toxicity(nothing, labels)).where("predicted = 1").count() == 0
    assert quality_scores(docs, learn_quality(nothing, labels)).count() == docs.count()
