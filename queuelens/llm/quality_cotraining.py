"""Document quality from two classifiers that teach each other.

One classifier sees how a text uses words (repeats, vocabulary, word shapes), the
other sees metadata: source, language, size, and how the page is laid out.  Both
begin with the same labelled rows.  In each round, each
scores all unlabelled rows and hands the ones it is surest of to the other.  At the
end, each view's scores are calibrated on labelled rows kept aside, and their mean
on the logit scale scores every document.

Training uses at most ``MOST_LABELLED`` labelled rows, and in each round
``HANDED_OVER`` times their number from each classifier; only features of these
reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.learning_rows import held_out, labelled_rows
from queuelens.llm.shingles import text_chunks, word_hashes, word_spans
from queuelens.llm.staging import staged, table

MOST_LABELLED = 20_000
ROUNDS = 5
HANDED_OVER = 0.1
_BINS = 16
_CELLS = 64

CONTENT = ("repeated_words", "distinct_words", "capital_words", "bare_words", "word_length", "long_words")
METADATA = ("characters", "lines", "blank_lines", "symbols", "digits", "capitals", "packed_size", "source", "lang")
_CATEGORIES = 2

_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SYMBOL = ~_LETTER & ~_DIGIT
_SYMBOL[[32, *range(9, 14), *b".,'-"]] = False


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of flags within each text's bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of both views that come from whole texts, one row per text."""
    size = np.maximum(np.diff(offsets), 1)
    words, bounds = word_hashes(data, offsets)
    start, end = word_spans(data, offsets)
    count = np.maximum(np.diff(bounds), 1)
    first = np.zeros(len(words), dtype=bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    repeats = np.zeros(len(words), dtype=bool)
    repeats[1:] = (words[1:] == words[:-1]) & ~first[1:]
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    letters = np.concatenate([[0], np.cumsum(_LETTER[data], dtype=np.int64)])
    capital = _UPPER[data[np.maximum(end - 1, 0)]] | (_UPPER[data[start]] & _UPPER[data[np.minimum(start + 1, len(data) - 1)]]) if len(start) else first
    length = end - start
    content = [
        _per_text(repeats, bounds) / count,
        distinct / count**0.8,
        _per_text(capital, bounds) / count,
        _per_text(letters[end] - letters[start] == length, bounds) / count,
        np.diff(np.concatenate([[0], np.cumsum(length)])[bounds]) / count,
        _per_text(length > 12, bounds) / count,
    ]
    newline = data == 10
    blank = newline.copy()
    blank[1:] &= newline[:-1]
    layout = [
        np.log1p(np.diff(offsets)),
        _per_text(newline, offsets) / size * 100,
        _per_text(blank, offsets) / size * 100,
        _per_text(_SYMBOL[data], offsets) / size,
        _per_text(_DIGIT[data], offsets) / size,
        _per_text(_UPPER[data], offsets) / size,
        np.array([len(zlib.compress(data[a:b].tobytes(), 1)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]) / (size + 20),
    ]
    return np.stack(content, axis=1), np.stack(layout, axis=1)


def _features(text: pa.Array, source: pa.Array, lang: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of the two views; source and language as hashed categories."""
    parts = [_text_features(data, offsets) for _, data, offsets in text_chunks(text)]
    hashed = [np.array([zlib.crc32((v or "").encode()) % _CELLS for v in c.to_pylist()], float) for c in (source, lang)]
    return np.concatenate([c for c, _ in parts]), np.column_stack([np.concatenate([m for _, m in parts]), *hashed])


@dataclass
class BinnedClassifier:
    """Logistic regression over binned features, so that any shape of effect fits."""

    edges: np.ndarray
    weights: np.ndarray
    categories: int
    calibration: tuple[float, float] = (1.0, 0.0)

    @staticmethod
    def over(rows: np.ndarray, categories: int) -> BinnedClassifier:
        numeric = rows[:, :rows.shape[1] - categories]
        edges = np.quantile(numeric, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0)
        return BinnedClassifier(edges, np.zeros(numeric.shape[1] * _BINS + categories * _CELLS + 1), categories)

    def _cells(self, rows: np.ndarray) -> np.ndarray:
        """Positions of each row's weights, the common one last."""
        numeric = self.edges.shape[1]
        bins = [np.searchsorted(self.edges[:, j], rows[:, j], side="right") + j * _BINS for j in range(numeric)]
        hashed = [rows[:, numeric + j].astype(int) + numeric * _BINS + j * _CELLS for j in range(self.categories)]
        return np.stack([*bins, *hashed, np.full(len(rows), len(self.weights) - 1)], axis=1)

    def fit(self, rows: np.ndarray, labels: np.ndarray, steps: int = 300) -> None:
        cells = self._cells(rows)
        square = np.full(len(self.weights), 1e-8)
        for _ in range(steps):
            error = 1 / (1 + np.exp(-self.weights[cells].sum(axis=1))) - labels
            slope = np.bincount(cells.ravel(), np.repeat(error, cells.shape[1]), len(self.weights)) / len(rows) + 1e-4 * self.weights
            square += slope * slope
            self.weights -= 0.5 * slope / np.sqrt(square)

    def logit(self, rows: np.ndarray) -> np.ndarray:
        return self.calibration[0] * self.weights[self._cells(rows)].sum(axis=1) + self.calibration[1]

    def calibrate(self, rows: np.ndarray, labels: np.ndarray) -> None:
        """Fit slope and offset of the logit to labelled rows not trained on."""
        x, slope, offset = self.logit(rows), 1.0, 0.0
        for _ in range(500):
            error = 1 / (1 + np.exp(-(slope * x + offset))) - labels
            slope -= 0.2 * float(np.mean(error * x)) / (1 + float(np.mean(x * x)) / 4)
            offset -= 0.5 * float(np.mean(error))
        self.calibration = (max(slope, 0.05), offset)


def co_train(views: list[np.ndarray], labels: np.ndarray, surest: Callable) -> list[BinnedClassifier]:
    """Train one classifier per view; ``labels`` are 1 for good rows.

    ``surest(models, poor, good)`` gives, for each model, features of both views and
    labels of the unlabelled rows that it is surest of, at most so many of each kind.
    """
    aside = np.arange(len(labels)) % 4 == 3
    if len(np.unique(labels[~aside])) < 2:
        aside[:] = False
    models = [BinnedClassifier.over(v if len(v) else np.zeros((1, v.shape[1])), c) for v, c in zip(views, (0, _CATEGORIES), strict=True)]
    taught = [(v[~aside], labels[~aside]) for v in views]
    for turn in range(ROUNDS + 1 if len(labels) else 0):
        for model, (rows, marks) in zip(models, taught, strict=True):
            model.fit(rows, marks)
        if turn < ROUNDS:
            good = int(HANDED_OVER * labels.sum())
            for teacher, (rows, marks) in enumerate(surest(models, int(HANDED_OVER * len(labels)) - good, good)):
                other = 1 - teacher
                taught[other] = (np.concatenate([taught[other][0], rows[other]]), np.concatenate([taught[other][1], marks]))
    if aside.any():
        for model, view in zip(models, views, strict=True):
            model.calibrate(view[aside], labels[aside])
    return models


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            content, metadata = _features(*batch.columns[2:5])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(content.tolist()), pa.array(metadata.tolist())], names=["doc_id", "label", "content", "metadata"])


def _judge(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add both models' logits to feature rows that were not handed over before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, handed = shared.value
        for batch in batches:
            batch = batch.filter(pa.array(~np.isin(batch.column(0).to_numpy(), handed)))
            if batch.num_rows:
                views = [column.flatten().to_numpy().reshape(batch.num_rows, -1) for column in batch.columns[1:]]
                logits = [pa.array(m.logit(v)) for m, v in zip(models, views, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *logits], names=["doc_id", "content", "metadata", "logit_0", "logit_1"])

    return run


def _surest_of(unlabelled: DataFrame) -> Callable:
    """What ``co_train`` asks for, from all rows of ``unlabelled`` (``doc_id``, ``content``, ``metadata``)."""
    handed = []

    def surest(models: list[BinnedClassifier], poor: int, good: int) -> list[tuple[list[np.ndarray], np.ndarray]]:
        shared = unlabelled.sparkSession.sparkContext.broadcast((models, np.array(handed, np.int64)))
        judged = unlabelled.mapInArrow(_judge(shared), "doc_id long, content array<double>, metadata array<double>, logit_0 double, logit_1 double")
        out = []
        for teacher in range(len(models)):
            logit = F.col(f"logit_{teacher}")
            ends = [judged.where(logit * sign > 0).orderBy(logit * -sign, F.xxhash64("doc_id"), "doc_id").limit(most) for sign, most in ((-1, poor), (1, good))]
            rows = ends[0].withColumn("mark", F.lit(0.0)).union(ends[1].withColumn("mark", F.lit(1.0))).collect()
            rows.sort(key=lambda r: (r["mark"], r["doc_id"], r["content"], r["metadata"]))
            out.append(([np.array([r[name] for r in rows]).reshape(len(rows), len(width)) for name, width in (("content", CONTENT), ("metadata", METADATA))], np.array([r["mark"] for r in rows])))
            handed.extend(r["doc_id"] for r in rows)
        return out

    return surest


def _score(models) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                logits = [m.logit(v) for m, v in zip(models.value, _features(*batch.columns[1:4]), strict=True)]
                scores = [1 / (1 + np.exp(-x)) for x in (*logits, (logits[0] + logits[1]) / 2)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, scores)], names=["doc_id", "content_score", "metadata_score", "score"])

    return run


def learn_quality(docs: DataFrame, labels: DataFrame) -> list[BinnedClassifier]:
    """Both classifiers, from rows of ``docs`` that ``labels`` (``doc_id``, ``quality``) marks and all others.

    Held-out rows and rows without a ``doc_id`` are not learned from.
    """
    columns = ["doc_id", "label", "text", "source", "lang"]
    schema = "doc_id long, label int, content array<double>, metadata array<double>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang")
    known = labelled_rows(texts, labels, "quality", MOST_LABELLED).select(columns)
    rows = sorted(map(tuple, known.mapInArrow(_describe, schema).collect()), key=lambda r: (zlib.crc32(str(r[0]).encode()), r))
    views = [np.array([r[at] for r in rows]).reshape(len(rows), len(names)) for at, names in ((2, CONTENT), (3, METADATA))]
    others = texts.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).withColumn("label", F.lit(None).cast("int"))
    others = others.select(columns).mapInArrow(_describe, schema).drop("label")
    unlabelled = staged(others.join(labels.where("quality is not null").select("doc_id"), "doc_id", "left_anti"), "unlabelled")
    return co_train(views, np.array([r[1] for r in rows], dtype=float), _surest_of(unlabelled))


def quality_scores(docs: DataFrame, models: list[BinnedClassifier]) -> DataFrame:
    """Quality of each row of ``docs`` (``doc_id``, ``text``, ``source``, ``lang``).

    Returns ``doc_id``, ``held_out``, the two views' scores, the combined
    ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5).  NULL
    texts count as empty, NULL sources and languages as a value of their own.
    Without labels every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang")
    scored = rows.mapInArrow(_score(shared), "doc_id long, content_score double, metadata_score double, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "content_score", "metadata_score", "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from ``labels``."""
    docs = table(spark, folder, "documents")
    return quality_scores(docs, learn_quality(docs, table(spark, folder, "labels")))
