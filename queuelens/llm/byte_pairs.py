"""Byte-level BPE tokens of whole texts: encoding and decoding by a table of ranks.

A pattern splits a text into pieces.  A piece starts as its single bytes; the
leftmost pair of neighbours whose joined bytes have the lowest rank merges, until
no pair has a rank.  New pieces of similar length share a padded matrix, in which
every row merges one pair each round.  Pairs are looked up in a hash table, and
the matrix closes up after each round.  Pieces seen before are kept at hand.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.staging import table

PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_MOST_PIECES = 1_000_000
_MATRIX_CELLS = 1 << 19
_LONGEST_ROW = 512
_TEXTS_AT_ONCE = 256
_NO_RANK = np.int32(2**31 - 1)
_PADDING = _NO_RANK
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairRanks:
    """Rank of the token that two tokens form together, in a hash table with open addresses."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        bits = max(4, int(4 * len(ranks)).bit_length())
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, np.uint64(2**64 - 1))
        self._ranks = np.full(1 << bits, _NO_RANK, np.int32)
        self._probes = 0
        keys = self._pack(left, right)
        slots, waiting = self._slots(keys), np.arange(len(keys))
        while len(waiting):
            self._probes += 1
            free = self._ranks[slots[waiting]] == _NO_RANK
            at, chosen = np.unique(slots[waiting[free]], return_index=True)
            placed = waiting[free][chosen]
            self._keys[at], self._ranks[at] = keys[placed], ranks[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            slots[waiting] = (slots[waiting] + 1) & self._last

    @staticmethod
    def _pack(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MULTIPLIER) >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._pack(left, right)
        slots = self._slots(keys)
        out = np.where(self._keys[slots] == keys, self._ranks[slots], _NO_RANK)
        open_ones = np.flatnonzero((out == _NO_RANK) & (self._ranks[slots] != _NO_RANK))
        for _ in range(self._probes - 1):
            if not len(open_ones):
                break
            slots[open_ones] = (slots[open_ones] + 1) & self._last
            at = slots[open_ones]
            found = self._keys[at] == keys[open_ones]
            out[open_ones[found]] = self._ranks[at[found]]
            open_ones = open_ones[~found & (self._ranks[at] != _NO_RANK)]
        return out


class BytePairs:
    """Encodes and decodes by ranks: one line per token, its bytes in base64 and its rank."""

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        pairs = [
            (a, b, rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if (a := self.ranks.get(token[:i])) is not None and (b := self.ranks.get(token[i:])) is not None
        ]
        self._pair_ranks = PairRanks(*np.array(pairs, np.int32).reshape(-1, 3).T)
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self._split = regex.compile(PIECE).findall
        self._known: dict[str, bytes] = {}

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece; ``pieces`` have similar lengths."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        shape = (len(pieces), int(lengths.max()))
        tokens = np.full(shape, _PADDING, np.int32)
        tokens[np.arange(shape[1]) < lengths[:, None]] = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full(shape, _NO_RANK, np.int32)
        ranks[:, :-1] = self._pair_ranks(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(pieces), -1)
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = np.take_along_axis(ranks, at[:, None], axis=1)[:, 0]
            done = best == _NO_RANK
            if done.any():
                finished = tokens[done]
                filled = finished != _PADDING
                ids, ends = finished[filled].tobytes(), 4 * np.cumsum(filled.sum(axis=1))
                start = 0
                for row, end in zip(rows[done].tolist(), ends.tolist(), strict=True):
                    out[row] = ids[start:end]
                    start = end
                rows, tokens, ranks, at, best = (a[~done] for a in (rows, tokens, ranks, at, best))
                if not len(rows):
                    break
            here = np.arange(len(rows))
            tokens[here, at] = best  # a token's id is its rank
            stays = np.ones(tokens.shape, dtype=bool)
            stays[here, at + 1] = False
            tokens = tokens[stays].reshape(len(rows), -1)
            ranks = ranks[stays].reshape(len(rows), -1)
            after = np.minimum(at + 1, tokens.shape[1] - 1)
            ranks[here, at] = np.where(after > at, self._pair_ranks(best, tokens[here, after]), _NO_RANK)
            inner = np.flatnonzero(at)
            before = at[inner] - 1
            ranks[inner, before] = self._pair_ranks(tokens[inner, before], best[inner])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """Ids of one long piece: the same merges, the next one taken from a heap."""
        tokens = self._bytes[np.frombuffer(piece, np.uint8)].tolist()
        size = len(tokens)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        texts = [piece[i:i + 1] for i in range(size)]
        heap = [(rank, i) for i in range(size - 1) if (rank := self.ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if tokens[i] is None or j >= size or self.ranks.get(texts[i] + texts[j]) != rank:
                continue  # one of the two has merged since
            tokens[i], tokens[j], texts[i] = rank, None, texts[i] + texts[j]
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size and (next_rank := self.ranks.get(texts[a] + texts[b])) is not None:
                    heapq.heappush(heap, (next_rank, a))
        return np.array([t for t in tokens if t is not None], np.int32).tobytes()

    def _learn(self, new: list[str]) -> None:
        """Keep the ids of new pieces: known tokens at once, the others by merging."""
        data = [piece.encode() for piece in new]
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(data):
            if piece in self.ranks:
                self._known[new[i]] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > _LONGEST_ROW:
                self._known[new[i]] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) + 3) // 4, []).append(i)
        for quads, members in buckets.items():
            at_once = _MATRIX_CELLS // (4 * quads)
            for start in range(0, len(members), at_once):
                rows = members[start:start + at_once]
                self._known.update(zip([new[i] for i in rows], self._merge_rows([data[i] for i in rows]), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit values; NULL counts as empty."""
        split = [self._split(text or "") for text in texts]
        pieces = set().union(*split)
        if len(self._known) > _MOST_PIECES:
            self._known.clear()
        self._learn(list(pieces.difference(self._known)))
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def byte_pairs(ranks: bytes) -> BytePairs:
    """The encoder of a rank table; a worker builds it once and keeps the pieces it has seen."""
    return BytePairs(ranks)


def _encode_batches(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = byte_pairs(ranks)
    for batch in batches:
        for row in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            part = batch.slice(row, _TEXTS_AT_ONCE)
            ids = pairs.encode(part.column(1).to_pylist())
            bounds = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(bounds), values)], names=["doc_id", "ids"])


def _decode_batches(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = byte_pairs(ranks)
    for batch in batches:
        for row in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            part = batch.slice(row, _TEXTS_AT_ONCE)
            texts = pa.array([None if ids is None else pairs.decode(ids) for ids in part.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], names=["doc_id", "ids", "decoded"])


def _with_ranks(work: Callable, ranks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    return lambda batches: work(ranks.value, batches)


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of each row of ``docs`` (``doc_id``, ``text``).

    NULL and empty texts have no ids.  Strings of special tokens are ordinary text.
    Repeated rows are encoded each; other columns are ignored.  The driver reads
    ``ranks_file``, so executors need no copy.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_with_ranks(_encode_batches, ranks), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the bytes that the ids stand for, ``decoded``.

    Ids that no text gave may decode to bytes that are no UTF-8.  An unknown id is an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())
    return encoded.select("doc_id", "ids").mapInArrow(_with_ranks(_decode_batches, ranks), "doc_id long, ids array<int>, decoded binary")


def default_ranks_file() -> str:
    """The byte-level rank table in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table, with digests of the ids and of the decoded texts."""
    ranks_file = default_ranks_file()
    coded = decode_ids(encode_texts(table(spark, folder, "documents"), ranks_file), ranks_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
