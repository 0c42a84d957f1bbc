"""NULL cleaning of decoded values and of KPI rows before a write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens import schema as S
from queuelens.functions.text import NULL_TOKENS, SQL_BLANK, blank_to_null, clean_key
from queuelens.operators.kpis import HOURLY_KPIS_SQL


def null_tokens(decoded: DataFrame, fields_col: str = "fields", keep: tuple[str, ...] = (S.RESPONSE_TIME_FIELD,)) -> DataFrame:
    """In a ``map<string,string>`` of decoded values, set '', 'NULL' and 'null' to NULL.

    Values of the fields in ``keep`` (the time field) are left alone, as are
    'Null', ' NULL ' and blank text.  Map keys never change.
    """
    kept = F.array(*[F.lit(k) for k in keep])
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    cleaned = F.transform_values(
        fields_col,
        lambda k, v: F.when(F.array_contains(kept, k) | ~F.array_contains(tokens, v) | v.isNull(), v),
    )
    return decoded.withColumn(fields_col, cleaned)


def null_blanks(kpis: DataFrame, text_columns: tuple[str, ...] = ("agent", "queue")) -> DataFrame:
    """Blank text (empty or white space only) in the key columns and NaN in doubles become NULL.

    Other text is kept exactly, not trimmed.  One output row per input row.
    """
    out = kpis
    for c in text_columns:
        out = out.withColumn(c, blank_to_null(F.col(c)))
    for c in S.DOUBLE_KPIS:
        if c in kpis.columns:
            out = out.withColumn(c, F.when(~F.isnan(F.col(c)), F.col(c)))
    return out


def clean_keys(kpis: DataFrame, columns: tuple[str, ...] = ("agent", "queue")) -> DataFrame:
    """Set key text that is '', 'NULL', 'null' or white space only to NULL.

    The text before cleaning is kept as ``<column>_raw`` so that a later
    de-duplication can order the rows that now share a key.
    """
    out = kpis
    for c in columns:
        out = out.withColumn(f"{c}_raw", F.col(c)).withColumn(c, clean_key(F.col(c)))
    return out


# Reference SQL (DuckDB): hourly KPI rows with blank key text set to NULL.  The
# KPI arithmetic is exact, so no double can hold NaN here.
NULL_BLANKS_SQL = f"""\
WITH k AS ({HOURLY_KPIS_SQL})
SELECT * REPLACE (
    CASE WHEN {SQL_BLANK.replace("COL", "agent")} THEN NULL ELSE agent END AS agent,
    CASE WHEN {SQL_BLANK.replace("COL", "queue")} THEN NULL ELSE queue END AS queue)
FROM k
"""
