"""Numeric column expressions: rounding and triangle classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Triangle labels, spelt exactly as reported.
NOT_A_TRIANGLE = "Not A Triangle"
EQUILATERAL = "Equilateral"
ISOSCELES = "Isosceles"
SCALENE = "Scalene"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_value(col: Column | str) -> Column:
    """Greatest integer not above the value, as BIGINT; null stays null."""
    return F.floor(_c(col)).cast("bigint")


def ceil_value(col: Column | str) -> Column:
    """Least integer not below the value, as BIGINT (``CEILING`` is the same function)."""
    return F.ceil(_c(col)).cast("bigint")


def triangle_type(a: Column | str, b: Column | str, c: Column | str) -> Column:
    """Label three side lengths; the first true test wins, and with none true the label is null.

    Sides are widened to 64 bits so that sums of 32-bit sides cannot overflow. A comparison
    with a null side is unknown, so ``(5, 5, null)`` is isosceles and ``(3, 4, null)`` null.
    """
    a, b, c = (_c(x).cast("bigint") for x in (a, b, c))
    return (F.when((a + b <= c) | (a + c <= b) | (b + c <= a), F.lit(NOT_A_TRIANGLE))
            .when((a == b) & (b == c), F.lit(EQUILATERAL))
            .when((a == b) | (b == c) | (a == c), F.lit(ISOSCELES))
            .when((a != b) & (b != c) & (a != c), F.lit(SCALENE)))
