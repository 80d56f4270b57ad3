"""Global statistics computed as one-row aggregates.

A whole-table statistic (a mean, a quantile, the earliest year) is computed
by one aggregation job whose partial aggregates combine map-side, so only a
single row reaches the Spark driver.  The values are then used as literals in
the next plan, where Catalyst folds them and pushes range predicates into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row


def global_row(df: DataFrame, *aggs: Column) -> Row:
    """Evaluate whole-table aggregates and return their single result row."""
    return df.agg(*aggs).first()
