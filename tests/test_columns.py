"""Scalar column expressions: digamma, sigmoid, presence flags."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vitalspark.functions.columns import digamma, digamma_scalar, presence_flag, sigmoid


def test_digamma_matches_harmonic_numbers(spark):
    ns = [1, 2, 3, 4, 7, 10, 50, 1000, 123456]
    got = spark.createDataFrame([(n,) for n in ns], "n long").select("n", digamma(F.col("n")).alias("d")).collect()
    for row in got:
        exact = -0.5772156649015329 + sum(1.0 / i for i in range(1, row["n"]))
        assert math.isclose(row["d"], exact, rel_tol=0, abs_tol=1e-11), row
        assert math.isclose(digamma_scalar(row["n"]), exact, abs_tol=1e-11)


def test_sigmoid_saturates_without_error(spark):
    rows = spark.createDataFrame([(-1000.0,), (0.0,), (1000.0,)], "z double").select(sigmoid(F.col("z")).alias("p")).collect()
    assert [r["p"] for r in rows] == [0.0, 0.5, 1.0]


def test_presence_flag_counts_any_text_but_zero(spark):
    # Made-up category cells: spelling variants and white space count as present.
    cells = [("E.coli",), ("0",), (None,), (" ",), ("e. coli",)]
    got = [r[0] for r in spark.createDataFrame(cells, "c string").select(presence_flag(F.col("c"))).collect()]
    assert got == [1, 0, 0, 1, 1]
