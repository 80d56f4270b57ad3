"""Numeric column expressions that stay inside whole-stage codegen.

Spark raises on a division by zero when ANSI mode is on, even for doubles,
so ratios that may legitimately meet a zero divisor are written with
explicit branches that produce the infinities the features need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pos_inf() -> Column:
    return F.lit(float("inf"))


def neg_inf() -> Column:
    return F.lit(float("-inf"))


def nan_to_null(col: Column) -> Column:
    """A NaN double becomes null; every other value is kept."""
    return F.when(~F.isnan(col), col)


def signed_ratio(num: Column, den: Column) -> Column:
    """num / den, with a zero divisor giving +inf or -inf by the sign of num,
    and null for 0/0 or a null operand."""
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / den)
        .when(num > 0, pos_inf())
        .when(num < 0, neg_inf())
    )


def is_finite(col: Column) -> Column:
    """True for a non-null value that is neither infinite nor NaN."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != pos_inf())


def finite_or_null(col: Column) -> Column:
    """The value when it is finite, else null."""
    return F.when(is_finite(col), col)
