"""Fill-in-the-middle examples against a plain model that cuts whole texts in memory."""

from __future__ import annotations

import hashlib
import re

from queuelens.llm.middle_filling import example_digests, example_texts, framed_texts, middle_examples

_UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# "form" and "output" are columns of the caller whose names the operator uses itself.
_SCHEMA = "doc_id long, text string, form int, output string"


def _plain_model(doc_id: int, text: str) -> tuple:
    units = _UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts() -> list[str | None]:
    awkward = [None, "", " ", "\t\n ", "one", " one two\n", "é 漢字 x  ", "a <P> b c d", "a<M>", "<S>", "< S > <P <", "\x00 \x1f a", "a\r\nb\x0bc"]
    prose = " ".join(f"word{i} é{i}" for i in range(40_000))  # several frames
    unbroken = "a" * 70_000 + " " + "漢" * 80_000 + " end "  # units longer than a frame
    return [*awkward * 12, *[prose, unbroken, " " * 150_000] * 8]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_equal_plain_model(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], _SCHEMA)
    expected = {i: _plain_model(i, t or "") for i, t in enumerate(texts)}
    assert {form for _, form, *_ in expected.values()} == {"plain", "psm", "spm"}

    examples = middle_examples(docs)
    got = {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) for r in example_digests(examples).collect()}
    assert got == {i: (*e[:4], _digest(e[4]), _digest(texts[i] or "")) for i, e in expected.items()}
    assert {r.doc_id: r.text for r in example_texts(examples).collect()} == {i: e[4] for i, e in expected.items()}


def test_long_texts_have_several_frames(spark):
    docs = spark.createDataFrame([(1, "word " * 100_000)], "doc_id long, text string")
    row = framed_texts(docs).first()
    starts = [f.units_before for f in row.frames]
    assert row.n == 100_001 and row.characters == 500_000
    assert len(starts) > 5 and starts == sorted(starts) and [f.characters_before for f in row.frames][1:] == [5 * s - 1 for s in starts[1:]]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(7, "a b c d e", 0, "x")] * 3 + [(None, "a b", 0, "x")]
    got = example_digests(middle_examples(spark.createDataFrame(rows, _SCHEMA))).collect()
    assert len(got) == 4 and len(set(got)) == 2
    assert example_digests(middle_examples(spark.createDataFrame([], _SCHEMA))).count() == 0
