"""Operators over a forecast results table (actual and predicted units).

These are the numbers a results dashboard shows: a preview, the split
filter, a shop/item drill-down, error metrics per split, and monthly totals
of actual against predicted units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SPLITS = ("Train", "Test")
ALL_ROWS = "Todos"


def preview(results: DataFrame, n: int = 5, order_by: str = "id") -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, not a full sort)."""
    return results.orderBy(F.asc_nulls_last(order_by)).limit(n)


def filter_split(results: DataFrame, option: str) -> DataFrame:
    """Rows whose flag equals ``option`` exactly; ``Todos`` keeps every row."""
    if option == ALL_ROWS:
        return results
    return results.where(F.col("flag") == F.lit(option))


def series_drilldown(results: DataFrame, option: str, shop_id: int, item_id: int) -> DataFrame:
    """One shop's history of one item in the chosen split; may be empty."""
    return filter_split(results, option).where(
        (F.col("shop_id") == F.lit(shop_id)) & (F.col("item_id") == F.lit(item_id)))


def distinct_keys(results: DataFrame, keys=("shop_id", "item_id", "date_block_num")) -> DataFrame:
    """Each key's distinct non-null values, listed independently."""
    parts = [results.select(F.lit(k).alias("key_name"), F.col(k).cast("bigint").alias("value"))
             .where(F.col("value").isNotNull()) for k in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _metric_columns(actual: str, predicted: str):
    e = F.col(predicted) - F.col(actual)
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    var_y = F.var_pop(F.col(actual))
    return [n.cast("bigint").alias("n"), F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            F.when(var_y > 0, F.lit(1.0) - sse / (var_y * n))
            .when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("r2")]


def regression_metrics(results: DataFrame, actual: str = "item_cnt_month",
                       predicted: str = "y_predict", label: str = "split") -> DataFrame:
    """MAE, RMSE and R² over rows with a prediction, for Train, Test and all
    rows (``Todos``).  R² of a constant actual is 1 for a perfect fit, else 0.

    One pass: ``rollup`` evaluates the per-flag groups and the grand total
    together; groups without used rows are absent.
    """
    used = results.where(F.col(predicted).isNotNull())
    rolled = used.rollup("flag").agg(*_metric_columns(actual, predicted),
                                     F.grouping_id().alias("_gid"))
    keep = (F.col("_gid") == 1) | F.col("flag").isin(*SPLITS)
    return rolled.where(keep).select(
        F.when(F.col("_gid") == 1, F.lit(ALL_ROWS)).otherwise(F.col("flag")).alias(label),
        "n", "mae", "rmse", "r2")


def dashboard_metrics(results: DataFrame) -> DataFrame:
    """The dashboard's metric tiles: MAE, RMSE and R² per option, rounded to
    two decimals with halves to even."""
    m = regression_metrics(results, label="option")
    return m.select("option", "n", *[F.bround(c, 2).alias(c) for c in ("mae", "rmse", "r2")])


def attach_month(results: DataFrame, months: DataFrame) -> DataFrame:
    """Add ``month_year`` from a (date_block_num, month_year) lookup; null
    where the lookup lacks the month."""
    m = months.select("date_block_num", "month_year")
    return results.join(m, "date_block_num", "left").select(*results.columns, "month_year")


def monthly_totals(labelled: DataFrame, actual: str = "item_cnt_month",
                   predicted: str = "y_predict") -> DataFrame:
    """Sum of actual and predicted units per (month_year, flag); rows with no
    month label are left out, and an all-null prediction sum stays null."""
    return (labelled.where(F.col("month_year").isNotNull())
            .groupBy("month_year", "flag")
            .agg(F.sum(actual).alias(actual), F.sum(predicted).alias(predicted)))
