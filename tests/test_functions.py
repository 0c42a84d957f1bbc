"""Scalar helpers: exact rounding, truncating division, time buckets and text cleaning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from queuelens.functions import clean_key, epoch_ms_to_local, hour_bucket, hours, idiv, local_to_utc, pct, strip_space
from queuelens.functions.text import blank_to_null, null_token_to_null
from queuelens.functions.time import ntz_literal


def test_pct_rounds_exact_halves_away_from_zero(spark):
    df = spark.createDataFrame([(23, 160), (-23, 160), (1, 0), (None, 5), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"))).collect()]
    assert got == [14.38, -14.38, None, None, 33.33]


def test_hours_and_idiv(spark):
    df = spark.createDataFrame([(3618, 7, 2), (-18, -7, 2), (18, 5, 0)], "s long, n long, d long")
    rows = df.select(hours(F.col("s")).alias("h"), idiv(F.col("n"), F.col("d")).alias("q")).collect()
    assert [(r.h, r.q) for r in rows] == [(1.01, 3), (-0.01, -3), (0.01, None)]


def test_hour_bucket_ignores_session_zone(spark):
    # 02:30 on the Madrid spring-forward day does not exist there; the bucket must not move.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        df = spark.range(1).select(hour_bucket(ntz_literal(datetime(2025, 3, 30, 2, 30, 15))).alias("h"))
        assert df.first().h == datetime(2025, 3, 30, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_zone_shifts(spark):
    df = spark.range(1).select(
        epoch_ms_to_local(F.lit(1754024400000), "America/Lima").alias("a"),
        local_to_utc(ntz_literal(datetime(2025, 8, 1, 0, 0)), "America/Lima").alias("b"),
    )
    row = df.first()
    assert row.a == datetime(2025, 8, 1, 0, 0)
    assert row.b == datetime(2025, 8, 1, 5, 0)


def test_cleaning_rules(spark):
    values = ["", "NULL", "null", "  ", "\t", " ", "\x1c", "Null", " NULL ", " a ", "0", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        null_token_to_null(F.col("v")).alias("p1"), blank_to_null(F.col("v")).alias("blank"), clean_key(F.col("v")).alias("key")
    ).collect()
    p1 = [r.p1 for r in rows]
    assert p1 == [None, None, None, "  ", "\t", " ", "\x1c", "Null", " NULL ", " a ", "0", None]
    key = [r.key for r in rows]
    assert key == [None, None, None, None, None, None, None, "Null", " NULL ", " a ", "0", None]
    assert [r.blank for r in rows][:8] == [None, "NULL", "null", None, None, None, None, "Null"]


def test_strip_space_matches_python(spark):
    values = [" A ", "\tb　", " QAAAAPCE", "x y", "\x1fz\x1c", ""]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(strip_space(F.col("v"))).collect()]
    assert got == [v.strip() for v in values]


def test_typed_reader_rejects_missing_or_retyped_columns(spark, tmp_path):
    import pytest

    from queuelens.sources.tables import SchemaMismatch, scan_interval_stats

    df = spark.range(1).select(
        F.lit("2025-08-01 05:00:00").cast("timestamp_ntz").alias("interval_start_utc"),
        F.lit("a").alias("agent"),
    )
    df.write.parquet(str(tmp_path / "missing"))
    with pytest.raises(SchemaMismatch, match="missing"):
        scan_interval_stats(spark, str(tmp_path / "missing"))
    from queuelens import schema as S

    full = spark.createDataFrame([], S.INTERVAL_STATS).withColumn("n_answered", F.lit("x"))
    full.write.parquet(str(tmp_path / "retyped"))
    with pytest.raises(SchemaMismatch, match="n_answered"):
        scan_interval_stats(spark, str(tmp_path / "retyped"))
