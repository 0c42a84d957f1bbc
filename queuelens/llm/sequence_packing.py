"""Pack tokenised documents into fixed-length training sequences by vector best fit.

Documents longer than a sequence are cut into whole sequences and a rest.  Every
sequence has three capacities: tokens, pieces, and attention cost (the sum of
squared piece lengths).  Pieces go, longest first, into the open sequence that
keeps all three and has the smallest weighted norm of what is left (or the
largest weighted dot product of the piece with the room there).

Pieces are dealt at random to groups of bounded size, each packed by one task.
A group leaves at most a few sequences partly filled, so the total stays close
to the least possible at any input size.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.staging import staged, table
from queuelens.llm.word_tokens import word_tokens

END_OF_DOCUMENT = 0
GROUP_PIECES = 16_384
_TEXTS_AT_ONCE = 256

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each capacity counts when a sequence is chosen.

    The defaults for pieces and attention cost are the most that a full
    sequence can hold, so they never stop a piece.
    """

    tokens: int = 2048
    pieces: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    by_dot_product: bool = False


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    A single piece that exceeds a capacity by itself has a sequence of its own.
    """
    most = np.array([capacity.tokens, capacity.pieces, capacity.attention], dtype=float)
    weights = np.array(capacity.weights)[:, None]
    lengths = np.asarray(lengths, dtype=np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.zeros((3, 1024))
    numbers, used = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
    open_now = made = 0
    shortest = lengths.min(initial=capacity.tokens)
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2]) / most
        left = room[:, :open_now] - need[:, None]
        fits = (left > -1e-12).all(axis=0)
        if fits.any():
            score = -(weights * room[:, :open_now] * need[:, None]).sum(axis=0) if capacity.by_dot_product else (weights * left * left).sum(axis=0)
            at = int(np.argmin(np.where(fits, score, np.inf)))
        else:
            if open_now == room.shape[1]:
                room, numbers, used = np.hstack([room, np.zeros_like(room)]), np.tile(numbers, 2), np.tile(used, 2)
            at, open_now = open_now, open_now + 1
            room[:, at], numbers[at], used[at] = 1.0, made, 0
            made += 1
        sequence[i], offset[i] = numbers[at], used[at]
        room[:, at] -= need
        used[at] += lengths[i]
        if used[at] + shortest > capacity.tokens or room[1, at] < 0.5 / most[1]:
            open_now -= 1
            room[:, at], numbers[at], used[at] = room[:, open_now], numbers[open_now], used[open_now]
    return sequence, offset


def _cut(definition, tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokenise whole texts and cut them into pieces of at most ``tokens`` ids."""
    size = 4 * tokens
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(definition.value)
        for batch in batches:
            for row in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(row, _TEXTS_AT_ONCE)
                pieces = [
                    (doc_id, at // size, at // 4, len(ids[at:at + size]) // 4, zlib.crc32(ids[at:at + size]))
                    for doc_id, text in zip(part.column(0).to_pylist(), words.encode(part.column(1).cast(pa.binary()).to_pylist()), strict=True)
                    for ids in [text + end]
                    for at in range(0, len(ids), size)
                ]
                columns = list(zip(*pieces, strict=True))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def _pack(capacity: Capacity) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        number, offset = best_fit(pieces["length"].to_numpy(), capacity)
        return pieces.assign(sequence_id=pieces["part"] * 2**32 + number, offset=offset).drop(columns="part")

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text``) in a sequence; one result row per piece.

    ``start`` counts the document's ids before the piece, ``offset`` is the
    piece's place in sequence ``sequence_id``, ``ids_crc32`` the checksum of its
    ids as little-endian 32-bit values.  NULL and empty texts are one end mark.
    Rows that repeat a ``doc_id`` are packed each for itself.  The driver reads
    ``tokenizer_file``, so executors need no copy.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = staged(texts.mapInArrow(_cut(definition, capacity.tokens), _PIECE_SCHEMA), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(_pack(capacity), f"{_PIECE_SCHEMA}, sequence_id long, offset long")


def default_tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), default_tokenizer_file())
