"""Exact half-up money arithmetic against Python's decimal rounding."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.money import mean_half_up, ratio_half_up, to_cents

CASES = [
    ("1.005", "1", 2, 1), ("-1.005", "1", 2, 1), ("2.5", "2", 2, 1), ("10", "3", 2, 1), ("-10", "3", 2, 1),
    ("1", "8", 2, 1), ("-1", "8", 2, 1), ("123456789012.34", "7", 2, 1), ("5", "0", 2, 1), ("0", "7", 2, 1),
    ("-0.05", "1", 1, 100), ("1.25", "-1", 1, 1), ("99999999999999.99", "3", 2, 1), ("1", "3", 1, 100),
]


def _expected(num, den, scale, factor):
    if Decimal(den) == 0:
        return None
    q = Decimal(factor) * Decimal(num) / Decimal(den)
    return q.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("num,den,scale,factor", CASES)
def test_ratio_half_up(spark, num, den, scale, factor):
    df = spark.createDataFrame([(Decimal(num), Decimal(den))], "n decimal(28,4), d decimal(28,4)")
    got = df.select(ratio_half_up("n", "d", scale, factor=factor, precision=28).alias("r")).first().r
    assert got == _expected(num, den, scale, factor)


def test_cents_and_means(spark):
    df = spark.createDataFrame([(Decimal("0.0050"),), (Decimal("-0.0050"),), (Decimal("2.3450"),)], "v decimal(18,4)")
    assert [r.c for r in df.select(to_cents("v").alias("c")).collect()] == [
        Decimal("0.01"), Decimal("-0.01"), Decimal("2.35")
    ]
    mean = df.agg(mean_half_up(F.sum("v"), F.count("v")).alias("m")).first().m
    assert mean == (Decimal("2.345") / 3).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
