"""Structural and date validation of input tables.

All checks of a table run as one aggregation pass; the counts come back as a
small report, and :func:`require_valid` turns them into a failure before any
output is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import parse_day_first
from shopcast.sources.schemas import SALES_COLUMNS


class TableValidationError(ValueError):
    """An input table is empty, lacks a declared column or has an all-null column."""


def _counts(df: DataFrame, columns: list[str], date_column: str | None):
    present = [c for c in columns if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(present)]
    if date_column is not None and date_column in df.columns:
        aggs.append(F.count_if(parse_day_first(F.col(date_column)).isNull()).alias("bad_date"))
    else:
        aggs.append(F.count(F.lit(1)).alias("bad_date"))
    return present, df.agg(*aggs)


def validation_report(df: DataFrame, columns: list[str] | None = None,
                      date_column: str = "date") -> DataFrame:
    """One row per rule with the number of rows or columns breaking it.

    ``empty_table`` is 1 for a table with no rows; ``missing_column`` counts
    absent declared columns; ``all_null_column`` counts present columns that
    are null in every row; ``bad_date`` counts rows whose sale day is not a
    valid ``d.m.yyyy`` day, nulls included.
    """
    columns = columns or SALES_COLUMNS
    present, counts = _counts(df, columns, date_column)
    missing = len(columns) - len(present)
    all_null = sum((F.when(F.col(f"nn_{i}") == 0, 1).otherwise(0) for i in range(len(present))),
                   F.lit(0))
    return counts.select(
        F.when(F.col("rows") == 0, 1).otherwise(0).cast("bigint").alias("empty_table"),
        F.lit(missing).cast("bigint").alias("missing_column"),
        all_null.cast("bigint").alias("all_null_column"),
        F.col("bad_date").cast("bigint").alias("bad_date"),
    ).unpivot([], ["empty_table", "missing_column", "all_null_column", "bad_date"],
              "rule", "violations")


def require_valid(df: DataFrame, name: str, columns: list[str],
                  non_null: list[str] | None = None) -> None:
    """Fail on an empty table, a missing column, or an all-null column.

    ``non_null`` restricts the all-null test to some columns (all by default).
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise TableValidationError(f"table {name} lacks columns {missing}")
    checked = columns if non_null is None else non_null
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count(F.col(c)).alias(c) for c in checked]).first()
    if row["rows"] == 0:
        raise TableValidationError(f"table {name} is empty")
    empty_cols = [c for c in checked if row[c] == 0]
    if empty_cols:
        raise TableValidationError(f"table {name} has all-null columns {empty_cols}")
