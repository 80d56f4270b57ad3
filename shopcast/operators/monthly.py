"""Roll-up of daily sales to the shop-item-month panel.

K = (date_block_num, shop_id, item_id).  The daily rows are grouped once by
(year, month, shop_id, item_id), which is the same grouping as K; the month
index (January of the earliest year = 1) is then a literal expression over
the grouped rows.  The daily rows are first summed up per category with plain
numbers only, which partial aggregation does in memory, so a hot item's many
daily rows collapse before the shuffle and only sums are grouped again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import month_index
from shopcast.operators.stats import global_row

KEY = ["date_block_num", "shop_id", "item_id"]
SERIES = ["shop_id", "item_id"]

PANEL_COLUMNS = KEY + ["item_cnt_month", "item_price", "main_category_id", "unique_categories",
                       "category_sales_count"]


def keyed_daily(daily: DataFrame) -> DataFrame:
    """Daily rows usable for the panel: shop and item known."""
    return daily.where(F.col("shop_id").isNotNull() & F.col("item_id").isNotNull())


def earliest_year(daily: DataFrame) -> int | None:
    return global_row(daily, F.min(F.year("date")).alias("y"))["y"]


def monthly_panel(daily: DataFrame, base_year: int | None = None,
                  category_column: str | None = "item_category_id") -> DataFrame:
    """One row per K with units, mean price and the category counts.

    * ``item_cnt_month``: net units (returns subtract), 0 when all are null.
    * ``item_price``: plain mean of non-null prices, unweighted by units.
    * ``main_category_id``: category of the earliest dated row that has one,
      ties to the smallest category; ``unique_categories``: distinct
      categories; ``category_sales_count``: rows with a category.

    With ``category_column=None`` only units and price are rolled up.
    """
    rows = keyed_daily(daily)
    if base_year is None:
        base_year = earliest_year(rows)
    if base_year is None:
        base_year = 0
    month = [F.year("date").alias("_y"), F.month("date").alias("_m"), *SERIES]
    tail = []
    if category_column is None:
        grouped = rows.groupBy(*month).agg(F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("item_cnt_month"),
                                           F.avg("item_price").alias("item_price"))
    else:
        parts = rows.groupBy(*month, F.col(category_column).alias("_c")).agg(
            F.sum("item_cnt_day").alias("_units"), F.sum("item_price").alias("_prices"),
            F.count("item_price").alias("_priced"), F.min("date").alias("_d"), F.count(F.lit(1)).alias("_n"))
        known = F.col("_c").isNotNull()
        grouped = parts.groupBy("_y", "_m", *SERIES).agg(
            F.coalesce(F.sum("_units"), F.lit(0.0)).alias("item_cnt_month"),
            F.try_divide(F.sum("_prices"), F.sum("_priced")).alias("item_price"),
            F.min(F.when(known, F.struct("_d", "_c"))).alias("_first"),
            F.count("_c").cast("bigint").alias("unique_categories"),
            F.coalesce(F.sum(F.when(known, F.col("_n"))), F.lit(0)).cast("bigint").alias("category_sales_count"))
        tail = [F.col("_first._c").cast("bigint").alias("main_category_id"), "unique_categories",
                "category_sales_count"]
    return grouped.select(
        month_index(F.col("_y"), F.col("_m"), F.lit(base_year)).alias("date_block_num"),
        "shop_id", "item_id", F.col("item_cnt_month").cast("double"), "item_price", *tail)
