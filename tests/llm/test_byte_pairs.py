"""Byte-level tokens against the tiktoken library, and back to the text."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
import tiktoken

from queuelens.llm.byte_pairs import PIECE, BytePairs, decode_ids, default_ranks_file, encode_texts


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(Path(default_ranks_file()).read_bytes())


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("plain", pat_str=PIECE, mergeable_ranks=pairs.ranks, special_tokens={})


def _ids(pairs: BytePairs, text: str) -> list[int]:
    data = pairs.encode([text])[0]
    return [int.from_bytes(data[i:i + 4], "little") for i in range(0, len(data), 4)]


def _texts() -> list[str | None]:
    draw = random.Random(12)
    alphabets = ["ab", "aA 1.", "é漢a \n", "abcdefghijklmnop", "'st re", " \t 　x"]
    mixed = ["".join(draw.choice(a) for _ in range(n)) for a in alphabets for n in (1, 2, 7, 60, 900)]
    return [None, "", " ", "<|endoftext|>", "it's 12½ ²x_y\x1f\x85z", "\U0001f600" * 9, "a" * 3000, " " * 3000 + "end", *mixed]


def test_tokens_equal_the_library(spark, pairs, library):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    coded = decode_ids(encode_texts(docs, default_ranks_file()), default_ranks_file()).collect()
    assert {r.doc_id: r.ids for r in coded} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.decoded) for r in coded} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_every_character_splits_like_the_library(pairs, library):
    letters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(letters), 4096):
        text = "".join(f"a{c}1 {c}." for c in letters[start:start + 4096])
        assert _ids(pairs, text) == library.encode_ordinary(text)


def test_pieces_beyond_the_kept_ones(pairs, library, monkeypatch):
    monkeypatch.setattr("queuelens.llm.byte_pairs._MOST_PIECES", 10)
    for text in ("several new words here", "and again several new words", "several new words here"):
        assert _ids(pairs, text) == library.encode_ordinary(text)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(empty, default_ranks_file()), default_ranks_file()).count() == 0
