"""Per-series features of the monthly panel.

A series is the panel rows of one (shop_id, item_id), at most one per month,
so a window partitioned by the series is bounded by the number of months
however skewed shops or items are.  All windows here share that partitioning
and Catalyst evaluates them after a single exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.numeric import signed_ratio
from shopcast.operators.monthly import KEY, SERIES



def series_window() -> Window:
    return Window.partitionBy(*SERIES)


def series_ordered() -> Window:
    return Window.partitionBy(*SERIES).orderBy("date_block_num")


LAGS = {"sales_lag_1m": 1, "sales_lag_3m": 3, "sales_lag_6m": 6}


def add_series_stats(panel: DataFrame, target: str = "item_cnt_month") -> DataFrame:
    """total_sales and avg_sales_per_shop_item over the whole series (not
    running), avg_price_per_shop_item over its non-null monthly prices."""
    y = F.col(target)
    return panel.withColumns({
        "total_sales": F.sum(y).over(series_window()),
        "avg_sales_per_shop_item": F.avg(y).over(series_window()),
        "avg_price_per_shop_item": F.avg("item_price").over(series_window()),
    })


def add_sales_lags(panel: DataFrame, target: str = "item_cnt_month") -> DataFrame:
    """Units 1, 3 and 6 rows earlier in the series (months without a row
    are skipped, so a lag can reach further back than its name); 0 if none."""
    y = F.col(target)
    return panel.withColumns({name: F.coalesce(F.lag(y, n).over(series_ordered()), F.lit(0.0))
                              for name, n in LAGS.items()})


def add_price_deviation(panel: DataFrame) -> DataFrame:
    """(price - series mean price) / series mean price, with +/-inf for a zero
    mean and null for 0/0 or a missing value.  Needs avg_price_per_shop_item."""
    return panel.withColumn("price_deviation",
                            signed_ratio(F.col("item_price") - F.col("avg_price_per_shop_item"),
                                         F.col("avg_price_per_shop_item")))


def series_features(panel: DataFrame, target: str = "item_cnt_month") -> DataFrame:
    """Series totals, means, lags and price deviation in one windowed pass."""
    return add_price_deviation(add_sales_lags(add_series_stats(panel, target), target))


__all__ = ["KEY", "LAGS", "add_price_deviation", "add_sales_lags", "add_series_stats",
           "series_features"]
