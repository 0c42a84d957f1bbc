"""Fill-in-the-middle training examples, cut from texts kept in seekable compressed frames.

A text is stored as independent zstandard frames that end between units; each
frame knows how many units and characters come before it.  A unit is a word with
the white space before it, or the white space at the end of the text.  To cut a
text, only the frames that hold the cuts are decompressed.  All others move into
the example as they are, so an example is again a list of frames, read one at a
time in its order.

Half of the examples keep their text as it is (``plain``).  The others move the
middle to the end: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle (``psm``), or
``<S>`` suffix ``<P>`` prefix ``<M>`` middle (``spm``).  A hash of the document's id
draws the cuts and the form, so reruns agree.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.shingles import text_chunks, word_spans
from queuelens.llm.staging import table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
MOVED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
FRAME_BYTES = 1 << 16

_FRAME = "struct<units_before: long, characters_before: long, data: binary>"
_FRAMED = f"doc_id long, n long, characters long, marked boolean, frames array<{_FRAME}>"
_EXAMPLE = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
_LATER_BYTES = bytes(range(0x80, 0xC0))  # the bytes of UTF-8 that do not begin a character


def _characters(text: bytes) -> int:
    return len(text.translate(None, _LATER_BYTES))


class Frames:
    """A byte string in independent compressed frames, of which one is open at a time."""

    def __init__(self, frames: list[bytes]):
        self.frames = frames
        self.starts = [0, *accumulate(map(zstandard.frame_content_size, frames))]
        self._decompressor = zstandard.ZstdDecompressor()
        self._open = (-1, b"")

    def frame(self, number: int) -> bytes:
        if self._open[0] != number:
            self._open = (number, self._decompressor.decompress(self.frames[number]))
        return self._open[1]

    def read(self, start: int, stop: int) -> Iterator[bytes]:
        """The bytes from ``start`` to ``stop``, frame by frame."""
        number = bisect_right(self.starts, start) - 1
        while start < stop:
            end = min(stop, self.starts[number + 1])
            yield self.frame(number)[start - self.starts[number]:end - self.starts[number]]
            start, number = end, number + 1

    def find(self, marks: tuple[bytes, ...]) -> list[int]:
        """Where each of ``marks`` (of equal length) first begins."""
        found = dict.fromkeys(marks, -1)
        end = b""
        for number, start in enumerate(self.starts[:-1]):
            part = end + self.frame(number)
            for mark in marks:
                if found[mark] < 0 and (at := part.find(mark)) >= 0:
                    found[mark] = start - len(end) + at
            end = part[1 - len(marks[0]):]
        return list(found.values())


def _unit_ends(text: bytes) -> np.ndarray:
    """The byte after each unit of ``text``."""
    _, ends = word_spans(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    return ends if not len(text) or (len(ends) and ends[-1] == len(text)) else np.append(ends, len(text))


def _frame_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor()
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            columns: dict[str, list] = {"n": [], "characters": [], "marked": [], "frames": []}
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                text = data[a:b].tobytes()
                ends = _unit_ends(text)
                frames, units, characters, start = [], 0, 0, 0
                while start < len(text):
                    last = min(int(np.searchsorted(ends, start + FRAME_BYTES)), len(ends) - 1)
                    part = text[start:ends[last]]
                    frames.append({"units_before": units, "characters_before": characters, "data": compressor.compress(part)})
                    units, characters, start = last + 1, characters + _characters(part), int(ends[last])
                columns["n"].append(units)
                columns["characters"].append(characters)
                columns["marked"].append(any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)))
                columns["frames"].append(frames)
            frame = pa.struct([("units_before", pa.int64()), ("characters_before", pa.int64()), ("data", pa.binary())])
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.list_(frame)]
            arrays = [pa.array(c, k) for c, k in zip(columns.values(), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(arrays[0])), *arrays], names=["doc_id", *columns])


def framed_texts(docs: DataFrame) -> DataFrame:
    """Each text of ``docs`` (``doc_id``, ``text``) as compressed frames, with its units ``n`` and characters.

    ``marked`` says that the text itself holds one of the marks.  NULL and empty
    texts have no frames.  A unit longer than a frame has one of its own.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_frame_texts, _FRAMED)


def _drawn_cuts(framed: DataFrame) -> DataFrame:
    """``framed`` with the ``form`` of the example and the units before its ``first`` and ``second`` cut."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(number: int, below: Column) -> Column:
        return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long") % below

    one, other = draw(1, F.col("n") + 1), draw(2, F.col("n") + 1)
    plain = (F.col("n") == 0) | F.col("marked") | (draw(3, F.lit(100)) >= MOVED_PERCENT)
    form = F.when(plain, "plain").when(draw(4, F.lit(100)) < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    return framed.select("doc_id", "n", form.alias("form"), F.least(one, other).alias("first"), F.greatest(one, other).alias("second"), "characters", "frames")


def _rearranged(text: Frames, units: list[int], form: str, cuts: list[int], compress: Callable[[bytes], bytes]) -> tuple[list[bytes], list[int]]:
    """The example's frames, and the characters of the cut frames before each cut."""
    places, characters = [], []
    for cut in cuts:
        number = bisect_right(units, cut) - 1
        within = 0
        if number < len(text.frames) and cut > units[number]:
            within = int(_unit_ends(text.frame(number))[cut - units[number] - 1])
        places.append((number, within))
        characters.append(_characters(text.frame(number)[:within]) if within else 0)

    def part(begin: tuple[int, int], end: tuple[int, int]) -> Iterator[tuple[bool, bytes]]:
        """Whole frames as they are (True) and the pieces of cut ones."""
        for number in range(begin[0], end[0] + (end[1] > 0)):
            low, high = begin[1] if number == begin[0] else 0, end[1] if number == end[0] else None
            yield (True, text.frames[number]) if not low and high is None else (False, text.frame(number)[low:high])

    prefix, middle, suffix = [(0, 0), places[0]], places, [places[1], (len(text.frames), 0)]
    order = [(PREFIX, prefix), (SUFFIX, suffix)] if form == "psm" else [(SUFFIX, suffix), (PREFIX, prefix)]
    frames, pending = [], []
    for mark, span in [*order, (MIDDLE, middle)]:
        pending.append(mark)
        for whole, piece in part(*span):
            if whole:
                frames += [compress(b"".join(pending))] if pending else []
                frames.append(piece)
                pending = []
            else:
                pending.append(piece)
    return [*frames, compress(b"".join(pending))] if pending else frames, characters


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor()
    for batch in batches:
        outputs, prefixes, middles = [], [], []
        for row in batch.select(["n", "form", "first", "second", "characters", "frames"]).to_pylist():
            frames = [f["data"] for f in row["frames"]]
            if row["form"] == "plain":
                outputs.append(frames)
                prefixes.append(None)
                middles.append(None)
                continue
            units = [*(f["units_before"] for f in row["frames"]), row["n"]]
            before = [*(f["characters_before"] for f in row["frames"]), row["characters"]]
            cuts = [row["first"], row["second"]]
            output, within = _rearranged(Frames(frames), units, row["form"], cuts, compressor.compress)
            first, second = (before[bisect_right(units, cut) - 1] + more for cut, more in zip(cuts, within, strict=True))
            outputs.append(output)
            prefixes.append(first)
            middles.append(second - first)
        arrays = [pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()), pa.array(outputs, pa.list_(pa.binary()))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n", "form")), *arrays], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def middle_examples(docs: DataFrame) -> DataFrame:
    """One example per row of ``docs`` (``doc_id``, ``text``): ``n`` units, its ``form`` and its ``output``.

    ``output`` holds the example's text as zstandard frames in order.
    ``prefix_chars`` and ``middle_chars`` are NULL in plain examples.  NULL counts as
    an empty text; empty texts and those that hold a mark stay plain.  Rows that
    repeat a ``doc_id`` are drawn alike, rows without one as if it were empty.  Other
    columns are ignored.
    """
    return _drawn_cuts(framed_texts(docs)).mapInArrow(_compose, _EXAMPLE)


def restored(form: str, output: Frames) -> Iterator[bytes]:
    """The text that an example was made from, piece by piece."""
    end = output.starts[-1]
    if form == "plain":
        return output.read(0, end)
    prefix, suffix, middle = output.find((PREFIX, SUFFIX, MIDDLE))
    size = len(PREFIX)
    stops = (suffix, middle) if form == "psm" else (middle, prefix)
    spans = [(prefix + size, stops[0]), (middle + size, end), (suffix + size, stops[1])]
    return (piece for span in spans for piece in output.read(*span))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            frames = Frames(batch.column("output")[row].as_py())
            text = b"".join(frames.read(0, frames.starts[-1])).decode()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, 1), pa.array([text])], names=["doc_id", "text"])


def example_texts(examples: DataFrame) -> DataFrame:
    """The examples as plain text: ``doc_id`` and ``text``."""
    return examples.select("doc_id", "output").mapInArrow(_texts, "doc_id long, text string")


def _digest(pieces: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made, back = [], []
        for form, output in zip(batch.column("form").to_pylist(), batch.column("output").to_pylist(), strict=True):
            frames = Frames(output)
            made.append(_digest(frames.read(0, frames.starts[-1])))
            back.append(_digest(restored(form, frames)))
        kept = batch.drop_columns("output")
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(made), pa.array(back)], names=[*kept.schema.names, "output_sha256", "restored_sha256"])


def example_digests(examples: DataFrame) -> DataFrame:
    """Digests of each example's text and of the text restored from it, in place of ``output``."""
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return examples.mapInArrow(_digests, schema)


def middle_filling_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of the whole ``documents`` table, as digests."""
    return example_digests(middle_examples(table(spark, folder, "documents")))
