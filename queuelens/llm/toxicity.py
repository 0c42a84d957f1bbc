"""Toxicity scores from a bidirectional gated recurrent network over word windows.

Each word enters the network as three numbers: how much more often its first
characters (the highest of the short and of the long beginnings) and the word
itself occur in toxic training documents than chance would have it.  Two gated recurrent layers read
a window in both directions, attention pools their states, and a logistic unit
scores the pool.  Windows overlap by half and cover the whole text; a document's
score is its highest window's.

The network is trained with numpy on the driver from at most ``MOST_TRAINING``
labelled documents, outside the held-out fifth; only texts and labels are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.learning_rows import held_out, labelled_rows
from queuelens.llm.shingles import text_chunks, word_spans
from queuelens.llm.staging import table

MOST_TRAINING = 8000
WINDOW = 32
HIDDEN = 6
_INPUTS = 3
_TABLE_BITS = 18
_BEGINNINGS = (4, 5, 6, 7, 8, 9)
_SHORT = 5
_CHANCE = 2.0
_TELLING = 8
_SCORED_AT_ONCE = 1024
_STEPS = 400
_BATCH = 256
_LEARNING_RATE = 0.02

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _beginning_cells(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Kind of input, numbers of the words that have it, and their table cells.

    The kinds are the word's first bytes, by length, and last the whole word.
    """
    total = np.zeros(len(start), np.uint64)
    for j in range(_BEGINNINGS[-1]):
        total = (total + _LOWER[data[np.minimum(start + j, len(data) - 1)]] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
        if j + 1 in _BEGINNINGS:
            has = np.flatnonzero(start + j < end)
            yield _BEGINNINGS.index(j + 1), has, (total[has] >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] + np.uint32(1)).astype(np.uint64) ** 3, out=sums[1:])
    total = (total ^ (sums[end] - sums[start])) * np.uint64(0xD6E8FEB86659FD93)
    yield len(_BEGINNINGS), np.arange(len(start)), (total >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _word_inputs(tables: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Network inputs of each word: its most telling short and long beginnings, and the word."""
    out = np.zeros((len(start), _INPUTS), np.float32)
    if len(start):
        for kind, has, cells in _beginning_cells(data, start, end):
            column = (0 if _BEGINNINGS[kind] <= _SHORT else 1) if kind < len(_BEGINNINGS) else 2
            out[has, column] = np.maximum(out[has, column], tables[kind][cells])
    return out


def _count_documents(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Clean and toxic documents per kind of input and table cell."""
    counts = np.zeros((2, len(_BEGINNINGS) + 1, 1 << _TABLE_BITS), np.int32)
    for text, label in zip(texts, labels, strict=True):
        data = np.frombuffer(text.encode(), np.uint8)
        start, end = word_spans(data, np.array([0, len(data)]))
        if len(start):
            for kind, _, cells in _beginning_cells(data, start, end):
                counts[label, kind, np.unique(cells)] += 1
    return counts


def _telling_tables(counts: np.ndarray, toxic_share: float) -> np.ndarray:
    """Per table cell, how far its toxic documents exceed their expected number.

    In standard deviations beyond ``_CHANCE``, which rare cells reach by chance.
    """
    tables = np.empty(counts.shape[1:], np.float32)
    for kind, (clean, toxic) in enumerate(zip(*counts, strict=True)):  # one at a time, to stay small on the driver
        expected = (clean + toxic) * toxic_share
        tables[kind] = np.clip((toxic - expected) / np.sqrt(expected + 1.0) - _CHANCE, 0.0, 8.0)
    return tables / 4


def _windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and first word of the windows that cover texts of ``lengths`` words.

    Each window begins half a window after the last; a text without words has one.
    """
    number = np.maximum(1, -(-lengths // (WINDOW // 2)) - 1)
    text = np.repeat(np.arange(len(lengths)), number)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    return text, turn * (WINDOW // 2)


def _cut_windows(inputs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs by step, window and feature (missing words are zeros), and each window's text."""
    text, first = _windows(np.diff(bounds))
    at = bounds[text] + first + np.arange(WINDOW)[:, None]
    padded = np.vstack([inputs, np.zeros((1, _INPUTS), np.float32)])
    return padded[np.where(at < bounds[text + 1], at, len(inputs))], text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ToxicityNetwork:
    """Weights of the network and the tables behind its inputs."""

    tables: np.ndarray
    weights: dict[str, np.ndarray]
    calibration: tuple[float, float] = (1.0, 0.0)

    @staticmethod
    def start(tables: np.ndarray, seed: int = 7) -> ToxicityNetwork:
        draw = np.random.default_rng(seed)
        weights = {}
        for way in ("on", "back"):
            weights[f"{way}_in"] = draw.normal(0, 0.5, (_INPUTS, 3 * HIDDEN))
            weights[f"{way}_state"] = draw.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            weights[f"{way}_bias"] = np.zeros(3 * HIDDEN)
        weights |= {"attend": draw.normal(0, 0.3, 2 * HIDDEN), "out": draw.normal(0, 0.3, 2 * HIDDEN), "out_bias": np.full(1, -1.0)}
        return ToxicityNetwork(tables, {k: v.astype(np.float32) for k, v in weights.items()})

    def _run_layer(self, x: np.ndarray, way: str, keep: bool) -> tuple[np.ndarray, list]:
        """States of one layer for inputs in reading order; ``keep`` saves what training needs."""
        into, state, h = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"], self.weights[f"{way}_state"], np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            gates = _sigmoid(into[t, :, :2 * HIDDEN] + h @ state[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(into[t, :, 2 * HIDDEN:] + (reset * h) @ state[:, 2 * HIDDEN:])
            if keep:
                kept.append((h, update, reset, new))
            h = h + update * (new - h)
            states[t] = h
        return states, kept

    def _pool(self, x: np.ndarray, keep: bool = False):
        on, kept_on = self._run_layer(x, "on", keep)
        back, kept_back = self._run_layer(x[::-1], "back", keep)
        states = np.concatenate([on, back[::-1]], axis=2)
        attention = states @ self.weights["attend"]
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", attention, states)
        return _sigmoid(pooled @ self.weights["out"] + self.weights["out_bias"]), (states, attention, pooled, kept_on, kept_back)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a document is toxic whose highest window is this one."""
        parts = [self._pool(x[:, at:at + _SCORED_AT_ONCE])[0] for at in range(0, x.shape[1], _SCORED_AT_ONCE)]
        p = np.clip(np.concatenate(parts).astype(float), 1e-7, 1 - 1e-7)
        return _sigmoid(self.calibration[0] * np.log(p / (1 - p)) + self.calibration[1])

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Mean gradient of the log loss over the windows."""
        w = self.weights
        p, (states, attention, pooled, kept_on, kept_back) = self._pool(x, keep=True)
        error = ((p - y) / len(y)).astype(np.float32)
        g = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["out"]
        d_attention = np.einsum("tbh,bh->tb", states, d_pooled)
        d_scores = attention * (d_attention - (attention * d_attention).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", d_scores, states)
        d_states = attention[..., None] * d_pooled + d_scores[..., None] * w["attend"]
        g |= self._layer_gradients(x, d_states[..., :HIDDEN], kept_on, "on")
        return g | self._layer_gradients(x[::-1], d_states[::-1, :, HIDDEN:], kept_back, "back")

    def _layer_gradients(self, x: np.ndarray, d_states: np.ndarray, kept: list, way: str) -> dict[str, np.ndarray]:
        state = self.weights[f"{way}_state"]
        d_state, d_h, d_into = np.zeros_like(state), np.zeros_like(d_states[0]), np.empty((*x.shape[:2], 3 * HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, update, reset, new = kept[t]
            d_h = d_h + d_states[t]
            d_new = d_h * update * (1 - new * new)
            d_update = d_h * (new - h) * update * (1 - update)
            d_held = d_new @ state[:, 2 * HIDDEN:].T
            d_reset = d_held * h * reset * (1 - reset)
            gates = np.concatenate([d_update, d_reset], axis=1)
            d_state[:, :2 * HIDDEN] += h.T @ gates
            d_state[:, 2 * HIDDEN:] += (reset * h).T @ d_new
            d_into[t] = np.concatenate([gates, d_new], axis=1)
            d_h = d_h * (1 - update) + d_held * reset + gates @ state[:, :2 * HIDDEN].T
        return {f"{way}_state": d_state, f"{way}_in": np.einsum("tbi,tbh->ih", x, d_into), f"{way}_bias": d_into.sum(axis=(0, 1))}


def _fit(network: ToxicityNetwork, x: np.ndarray, y: np.ndarray, seed: int = 11) -> None:
    """Adaptive gradient steps over batches that hold both classes equally."""
    draw = np.random.default_rng(seed)
    classes = [np.flatnonzero(y == c) for c in (0, 1)]
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(1, _STEPS + 1):
        rows = np.concatenate([draw.choice(c, _BATCH // 2) for c in classes])
        for k, g in network.gradients(x[:, rows], y[rows]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            network.weights[k] -= _LEARNING_RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from document score to label, by Newton steps."""
    x = np.clip(scores, 1e-7, 1 - 1e-7)
    x = np.stack([np.log(x / (1 - x)), np.ones(len(x))], axis=1)
    toxic, clean = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (clean + 2))
    w = np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.clip(np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (w - [1.0, 0.0])), -1, 1)
    return max(float(w[0]), 0.05), float(w[1])


def train_toxicity(texts: list[str], labels: np.ndarray) -> ToxicityNetwork:
    """Train on whole labelled texts (1: toxic).

    Each half of the texts is read with the tables that the other half gives, so
    the network learns from inputs as they are for new texts.  A toxic text gives
    its most telling window, a clean one its most telling and another.  Without
    both classes in each half the network is untrained and scores every text 0.

    The scores are calibrated on each text's highest window, so that 0.5 is as
    likely toxic as not.
    """
    halves = [np.arange(len(texts)) % 2 == k for k in (0, 1)]
    if min((labels[half] == c).sum() for half in halves for c in (0, 1)) == 0:
        network = ToxicityNetwork.start(np.zeros((len(_BEGINNINGS) + 1, 1 << _TABLE_BITS), np.float32))
        network.calibration = (0.0, -20.0)
        return network
    counts = [_count_documents([texts[i] for i in np.flatnonzero(half)], labels[half]) for half in halves]
    draw, windows, marks, whole = np.random.default_rng(5), [], [], []
    for half, others in zip(halves, reversed(counts), strict=True):
        tables = _telling_tables(others, labels.mean())
        for i in np.flatnonzero(half):
            data = np.frombuffer(texts[i].encode(), np.uint8)
            start, end = word_spans(data, np.array([0, len(data)]))
            x, _ = _cut_windows(_word_inputs(tables, data, start, end), np.array([0, len(start)]))
            best = int(x.sum(axis=2).max(axis=0).argmax())
            chosen = [best] if labels[i] else [best, int(draw.integers(x.shape[1]))]
            windows.append(x[:, chosen])
            marks += [labels[i]] * len(chosen)
            whole.append((x[:, np.unique(np.argsort(-x.sum(axis=(0, 2)))[:_TELLING])], labels[i]))
    network = ToxicityNetwork.start(_telling_tables(sum(counts), labels.mean()))
    _fit(network, np.concatenate(windows, axis=1), np.array(marks, np.float32))
    owner = np.repeat(np.arange(len(whole)), [x.shape[1] for x, _ in whole])
    highest = np.zeros(len(whole))
    np.maximum.at(highest, owner, network.score(np.concatenate([x for x, _ in whole], axis=1)))
    network.calibration = _calibrate(highest, np.array([label for _, label in whole], float))
    return network


def _score_texts(network) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = network.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, data, offsets in text_chunks(batch.column(batch.num_columns - 1)):
                start, end = word_spans(data, offsets)
                windows, text = _cut_windows(_word_inputs(model.tables, data, start, end), np.searchsorted(start, offsets))
                np.maximum.at(scores, row + text, model.score(windows))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*batch.schema.names[:-1], "score"])

    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING) -> ToxicityNetwork:
    """A network trained on at most ``most`` rows of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks."""
    rows = labelled_rows(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), labels, "toxic", most).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    order = np.random.default_rng(3).permutation(len(rows))
    return train_toxicity([rows[i]["text"] for i in order], np.array([rows[i]["label"] for i in order], np.int64))


def toxicity_scores(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of each row of ``docs``.

    NULL, empty and blank texts are scored as a window without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score_texts(shared), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """The rows of ``docs`` that the network does not call toxic."""
    toxic = toxicity_scores(docs, network).where("predicted = 1").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels``."""
    docs = table(spark, folder, "documents")
    return toxicity_scores(docs, learn_toxicity(docs, table(spark, folder, "labels")))
