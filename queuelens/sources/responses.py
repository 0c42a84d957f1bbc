"""Saved statistics-proxy responses: decoding column-major frames into rows.

A response body is JSON of the form
``{"results": {"A": {"frames": [{"schema": {"fields": [{"name": ...}, ...]},
"data": {"values": [[...], ...]}}]}}}``: one array per field.  Only the first
frame is used; positions 0 .. n-1 of the shortest column each give one row.

Parsing runs in Python over Arrow batches because every value must be kept
as written in the body (``1757764800000.0`` stays ``1757764800000.0``), which
Spark's JSON readers do not do: they re-print numbers.  Python only splits a
body into field names and columns of text; exploding positions, building the
per-row maps and everything after run as Spark expressions.
"""

from __future__ import annotations

import json
import re
from datetime import datetime
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens import schema as S
from queuelens.functions.time import ntz_literal

FRAME = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("names", T.ArrayType(T.StringType())),
        T.StructField("columns", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

# Characters of body text split before the result is handed on: split values take many times the memory of their text.
TEXT_AT_ONCE = 1 << 20

# Failure reasons, in the order they are checked.
EMPTY, INVALID_JSON, NO_FRAME, NO_TIME_FIELD = "empty", "invalid_json", "no_frame", "no_time_field"


# Half of a character that JSON wrote as two escapes; no text can hold it alone.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _reject_constant(token: str):
    raise ValueError(f"not JSON: {token}")


def _as_text(value) -> str | None:
    """A decoded value as text; half characters become U+FFFD, as Arrow and Spark have no text with them."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)


def split_frame(body: str | None) -> tuple[str | None, list | None, list | None]:
    """Split one body into (failure reason, field names, columns as text)."""
    if body is None or body.strip() == "":
        return EMPTY, None, None
    try:
        doc = json.loads(body, parse_float=str, parse_int=str, parse_constant=_reject_constant)
    except (ValueError, RecursionError):  # the latter: nested too deeply to read
        return INVALID_JSON, None, None
    try:
        frame = doc["results"]["A"]["frames"][0]
        if not isinstance(frame, dict):
            raise TypeError
    except (KeyError, IndexError, TypeError):
        return NO_FRAME, None, None
    fields = (frame.get("schema") or {}).get("fields") if isinstance(frame.get("schema"), dict) else None
    names = [f.get("name") if isinstance(f, dict) else None for f in fields] if isinstance(fields, list) else []
    if S.RESPONSE_TIME_FIELD not in names:
        return NO_TIME_FIELD, None, None
    data = frame.get("data") if isinstance(frame.get("data"), dict) else {}
    values = data.get("values") if isinstance(data.get("values"), list) else []
    try:
        columns = [[_as_text(v) for v in col] if isinstance(col, list) else [] for col in values]
    except RecursionError:
        return INVALID_JSON, None, None
    return None, [None if n is None else _as_text(str(n)) for n in names], columns


def split_bodies(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The split frames of the bodies, handed on a few bodies at a time."""
    for bodies in batches:
        parts, text = [], 0
        for body in bodies:
            parts.append(split_frame(body))
            text += len(body or "")
            if text >= TEXT_AT_ONCE:
                yield pd.DataFrame(parts, columns=FRAME.names)
                parts, text = [], 0
        if parts:
            yield pd.DataFrame(parts, columns=FRAME.names)


_split_frames = F.pandas_udf(split_bodies, FRAME)


def frames(responses: DataFrame) -> DataFrame:
    """Responses with their split first frame (``frame`` struct) in place of the body, and row count ``n``.

    Field names are paired with columns by position; a field without a
    column counts as an empty column.  ``n`` is the shortest paired column's
    length.
    """
    # Marked as non-deterministic so that filters on its result do not run it a second time.
    split = responses.withColumn("frame", _split_frames.asNondeterministic()(F.col("body"))).drop("body")
    names = F.col("frame.names")
    cols = F.col("frame.columns")
    sizes = F.transform(names, lambda _, i: F.coalesce(F.size(F.get(cols, i)), F.lit(0)))
    n = F.when(F.size(names) > 0, F.array_min(sizes)).otherwise(F.lit(0))
    ragged = F.size(F.array_distinct(F.transform(cols, lambda c: F.size(c)))) > 1
    return split.withColumn("n", F.when(F.col("frame.reason").isNull(), n)).withColumn(
        "ragged", F.when(F.col("frame.reason").isNull(), ragged)
    )


def decode_query_frames(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per position of each response's first frame: (response_id, queue, pos, fields).

    ``carry`` names further response columns to keep on every row (for
    example ``received_at`` for ordering), so callers need no join back.

    ``fields`` maps every field name to that position's value as text
    (strings unquoted, numbers as written, JSON null as NULL).  When a name
    repeats, the later field wins.  Failed bodies and empty frames give no rows.
    """
    return frame_rows(frames(responses), carry)


def frame_rows(split: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """:func:`decode_query_frames` of responses that :func:`frames` has split."""
    split = split.where(F.col("frame.reason").isNull() & (F.col("n") > 0))
    names = F.col("frame.names")
    # Keep a field only if it is the last one with its name (later fields win).
    last = F.filter(
        F.sequence(F.lit(0), F.size(names) - 1),
        lambda i: F.get(names, i).isNotNull()
        & (F.size(names) - F.array_position(F.reverse(names), F.get(names, i)) == i),
    )
    keep = split.withColumn("_keep", last)
    exploded = keep.select(
        "response_id", "queue", *carry, "_keep", "frame", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("pos")
    )
    fields = F.map_from_arrays(
        F.transform("_keep", lambda i: F.get(F.col("frame.names"), i)),
        F.transform("_keep", lambda i: F.get(F.get(F.col("frame.columns"), i), F.col("pos"))),
    )
    return exploded.select("response_id", "queue", F.col("pos").cast("int").alias("pos"), fields.alias("fields"), *carry)


def response_status(responses: DataFrame) -> DataFrame:
    """Per response: 'ok' or 'failed' with the reason, rows it decodes to, and whether it is ragged."""
    return frame_status(frames(responses))


def frame_status(split: DataFrame) -> DataFrame:
    """:func:`response_status` of responses that :func:`frames` has split."""
    reason = F.col("frame.reason")
    return split.select(
        "response_id",
        "queue",
        F.when(reason.isNull(), "ok").otherwise("failed").alias("status"),
        reason.alias("reason"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows"),
        F.col("ragged"),
    )


def response_gaps(responses: DataFrame, queues: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Stretches of ``start`` to ``end`` (UTC) that no usable response of a queue covers.

    ``failed_responses`` counts the queue's failed responses whose range reaches
    into the gap, as a hint where asking again has failed before.
    """
    lo, hi = ntz_literal(start), ntz_literal(end)
    ranges = response_status(responses).join(responses.select("response_id", "range_from_utc", "range_to_utc"), "response_id")
    ranges = ranges.select("queue", "status", F.greatest("range_from_utc", lo).alias("from"), F.least("range_to_utc", hi).alias("to")).where(
        F.col("range_to_utc") > F.col("range_from_utc")
    ).where("to > from")
    # A covered range of no length at either end makes the outer gaps ordinary ones.
    ends = queues.select("queue").distinct().select("queue", F.explode(F.array(lo, hi)).alias("from")).withColumn("to", F.col("from"))
    covered = ranges.where("status = 'ok'").select("queue", "from", "to").join(queues.select("queue"), "queue", "left_semi").distinct().unionByName(ends)
    earlier = Window.partitionBy("queue").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.withColumn("from_utc", F.max("to").over(earlier)).where(F.col("from") > F.col("from_utc"))
    gaps = gaps.select("queue", "from_utc", F.col("from").alias("to_utc"))
    failed = ranges.where("status = 'failed'").select(F.col("queue").alias("q"), "from", "to")
    meets = (F.col("queue") == F.col("q")) & (F.col("from") < F.col("to_utc")) & (F.col("to") > F.col("from_utc"))
    return gaps.join(failed, meets, "left").groupBy("queue", "from_utc", "to_utc").agg(F.count("q").alias("failed_responses"))
