"""Exact money arithmetic.

Money stays decimal end to end.  Lines are rounded half away from zero to
cents, totals are decimal sums, and every ratio or mean is rounded half-up from
an exact integer quotient, so results do not depend on floating point or on
how Spark sizes the scale of a decimal division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)

# Inputs to ratio_half_up carry at most this many decimals (raw money has 4).
_INPUT_SCALE = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c: Column | str) -> Column:
    """Round to 2 decimals, half away from zero, as ``decimal(18,2)``."""
    return F.round(_col(c), 2).cast(MONEY)


def _units(c: Column) -> Column:
    """Exact integer number of 10^-4 units in ``c``."""
    scaled = c.cast(DecimalType(38, _INPUT_SCALE)) * F.lit(10**_INPUT_SCALE)
    return scaled.cast(DecimalType(38, 0))


def ratio_half_up(
    num: Column | str,
    den: Column | str,
    scale: int,
    factor: int = 1,
    precision: int = 20,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    Exact for decimal or integer inputs with at most four decimals: the quotient
    is formed from integers with an integral division.  NULL when ``den`` is 0
    or NULL, or ``num`` is NULL.
    """
    a = _units(_col(num)) * F.lit(factor * 10**scale)
    b = _units(_col(den))
    q = F.call_function("div", F.abs(a) * 2 + F.abs(b), F.abs(b) * 2)
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    value = (signed.cast(DecimalType(38, 0)) / F.lit(10**scale)).cast(
        DecimalType(precision, scale)
    )
    return F.when(b != 0, value)


def mean_half_up(total: Column | str, count: Column | str, scale: int = 2, precision: int = 28) -> Column:
    """Mean ``total / count`` rounded half-up; NULL when ``count`` is 0."""
    return ratio_half_up(total, count, scale, precision=precision)


# --- the same arithmetic as DuckDB SQL text, for cross-checking in SQL ------


def sql_ratio_half_up(num: str, den: str, scale: int, factor: int = 1, precision: int = 20) -> str:
    """DuckDB SQL for :func:`ratio_half_up` (integer quotient, then scaled)."""
    a = f"(CAST(CAST({num} AS DECIMAL(38,4)) * 10000 AS HUGEINT) * {factor * 10**scale})"
    b = f"CAST(CAST({den} AS DECIMAL(38,4)) * 10000 AS HUGEINT)"
    q = (
        f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -1 ELSE 1 END) * "
        f"((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    )
    return f"(CASE WHEN {b} <> 0 THEN CAST(CAST({q} AS DOUBLE) / {10**scale} AS DECIMAL({precision},{scale})) END)"
