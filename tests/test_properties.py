"""Properties: exact rounding on arbitrary integers; results independent of partitioning and zone."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from queuelens import jobs
from queuelens.functions import hours, idiv, pct
from tests.compare import diff_results, spark_rows


def _round2(q: Fraction) -> float | None:
    """q to 2 places, halves away from zero, exactly."""
    scaled = q * 100
    whole = abs(scaled.numerator) * 2 + scaled.denominator
    rounded = whole // (2 * scaled.denominator)
    return float(Fraction(rounded if scaled >= 0 else -rounded, 100))


def _trunc(n: int, d: int) -> int:
    q = abs(n) // abs(d)
    return q if (n >= 0) == (d > 0) else -q


pairs = st.lists(
    st.tuples(st.integers(-10**12, 10**12), st.one_of(st.integers(-10**12, 10**12), st.just(0))),
    min_size=1,
    max_size=200,
)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_pct_hours_idiv_are_exact(spark, values):
    df = spark.createDataFrame(values, "n long, d long")
    rows = df.select(
        "n", "d",
        pct(F.col("n"), F.col("d")).alias("p"),
        hours(F.col("n")).alias("h"),
        idiv(F.col("n"), F.col("d")).alias("q"),
    ).collect()
    for r in rows:
        assert r.p == (None if r.d == 0 else _round2(Fraction(100 * r.n, r.d)))
        assert r.h == _round2(Fraction(r.n, 3600))
        assert r.q == (None if r.d == 0 else _trunc(r.n, r.d))


def test_results_do_not_depend_on_partitioning_or_zone(spark, odd):
    def run():
        df = jobs.first_row_per_key(spark, odd)
        return spark_rows(df)[1]

    base = run()
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        other = run()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        third = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert diff_results(other, base) is None
    assert diff_results(third, base) is None
