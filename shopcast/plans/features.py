"""Monthly panel and feature reports over a folder of input tables.

Every function takes (spark, data_dir) and returns a DataFrame.  Unless
noted, the input is the price-filtered enriched daily table less rows with
a null shop or item, and date_block_num counts January of the earliest
year among those rows as 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators.category import add_category_features
from shopcast.operators.labels import modal_names_by_item
from shopcast.operators.monthly import KEY, keyed_daily, monthly_panel
from shopcast.operators.ordering import row_ids as add_row_ids
from shopcast.operators.series import add_price_deviation, add_sales_lags, add_series_stats
from shopcast.plans import staging


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored monthly feature table: one row per K with units, price,
    category counts, series totals and means, row lags, price deviation and
    the category mean, trend and rank grouped by main_category_id."""
    return staging.features(spark, data_dir)


def units_with_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each shop sold of each item per month, and in its 1st, 3rd and
    6th previous active months, from the cleaned (unfiltered) daily sales."""
    clean = keyed_daily(staging.cleaned(spark, data_dir))
    p = monthly_panel(clean, staging.clean_base_year(spark, data_dir), category_column=None)
    p = add_sales_lags(add_series_stats(p))
    return p.select(*KEY, "item_cnt_month", "item_price", "total_sales",
                    "sales_lag_1m", "sales_lag_3m", "sales_lag_6m")


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net units per K, returns included."""
    return staging.panel(spark, data_dir).select(*KEY, "item_cnt_month")


def monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price per K, unweighted by units."""
    return staging.panel(spark, data_dir).select(*KEY, "item_price")


def monthly_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main category, distinct category count and categorised row count per K."""
    return staging.panel(spark, data_dir).select(*KEY, "main_category_id", "unique_categories",
                                                 "category_sales_count")


def monthly_panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, mean price and category counts in one row per K."""
    return staging.panel(spark, data_dir)


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-series totals and means of units and price, on each of its months."""
    return add_series_stats(staging.panel(spark, data_dir)).select(
        *KEY, "total_sales", "avg_sales_per_shop_item", "avg_price_per_shop_item")


def sales_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units one, three and six active months earlier in the same series."""
    return add_sales_lags(staging.panel(spark, data_dir)).select(
        *KEY, "sales_lag_1m", "sales_lag_3m", "sales_lag_6m")


def price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative gap between the month's mean price and the series' mean price."""
    p = add_price_deviation(add_series_stats(staging.panel(spark, data_dir)))
    return p.select(*KEY, "item_price", "avg_price_per_shop_item", "price_deviation")


def _category(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    return add_category_features(staging.panel(spark, data_dir), group)


def category_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly units of the row's main category across months and shops."""
    return _category(spark, data_dir, "main_category_id").select(*KEY, "avg_sales_per_category")


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units against the row three positions earlier in the main category."""
    return _category(spark, data_dir, "main_category_id").select(*KEY, "category_trend_last_3m")


def category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descending rank of units within the main category, ties averaged."""
    return _category(spark, data_dir, "main_category_id").select(*KEY, "category_sales_rank")


def category_features_by_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three category features grouped by the monthly categorised row
    count instead of the category, as the original feature code groups them."""
    return _category(spark, data_dir, "category_sales_count").select(
        *KEY, "category_sales_count", "avg_sales_per_category", "category_trend_last_3m",
        "category_sales_rank")


def row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of each panel row in K order."""
    return add_row_ids(staging.panel(spark, data_dir).select(*KEY)).select(*KEY, "id")


def modal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent Spanish category name and item name per K (ties to the
    smallest text, nulls ignored)."""
    _, items, categories_es = staging.dimensions(spark, data_dir)
    return modal_names_by_item(staging.panel(spark, data_dir), items, categories_es)


# Reference SQL (DuckDB dialect) stating what each report returns.
_K = "date_block_num, shop_id, item_id"

UNITS_WITH_LAGS_SQL = staging.with_ctes(staging.CLEANED_SALES_CTES + r""",
keyed AS (SELECT * FROM clean WHERE shop_id IS NOT NULL AND item_id IS NOT NULL),
base AS (SELECT min(year(date)) AS y0 FROM keyed),
panel AS (
  SELECT CAST((year(k.date) - b.y0) * 12 + month(k.date) AS BIGINT) AS date_block_num,
         k.shop_id, k.item_id,
         CAST(coalesce(sum(k.item_cnt_day), 0) AS DOUBLE) AS item_cnt_month,
         avg(k.item_price) AS item_price
  FROM keyed k, base b GROUP BY 1, 2, 3)""", r"""
SELECT date_block_num, shop_id, item_id, item_cnt_month, item_price,
       sum(item_cnt_month) OVER s AS total_sales,
       coalesce(lag(item_cnt_month, 1) OVER so, 0) AS sales_lag_1m,
       coalesce(lag(item_cnt_month, 3) OVER so, 0) AS sales_lag_3m,
       coalesce(lag(item_cnt_month, 6) OVER so, 0) AS sales_lag_6m
FROM panel
WINDOW s AS (PARTITION BY shop_id, item_id),
       so AS (PARTITION BY shop_id, item_id ORDER BY date_block_num)""")

BUILD_FEATURES_SQL = staging.with_ctes(staging.FEATURE_CTES, "SELECT * FROM features")

MONTHLY_SALES_SQL = staging.with_ctes(staging.PANEL_CTES,
                                      f"SELECT {_K}, item_cnt_month FROM panel")

MONTHLY_PRICE_SQL = staging.with_ctes(staging.PANEL_CTES, f"SELECT {_K}, item_price FROM panel")

MONTHLY_CATEGORY_SQL = staging.with_ctes(
    staging.PANEL_CTES,
    f"SELECT {_K}, main_category_id, unique_categories, category_sales_count FROM panel")

MONTHLY_PANEL_SQL = staging.with_ctes(staging.PANEL_CTES, "SELECT * FROM panel")

SERIES_STATS_SQL = staging.with_ctes(
    staging.FEATURE_CTES,
    f"SELECT {_K}, total_sales, avg_sales_per_shop_item, avg_price_per_shop_item FROM features")

SALES_LAGS_SQL = staging.with_ctes(
    staging.FEATURE_CTES, f"SELECT {_K}, sales_lag_1m, sales_lag_3m, sales_lag_6m FROM features")

PRICE_DEVIATION_SQL = staging.with_ctes(
    staging.FEATURE_CTES,
    f"SELECT {_K}, item_price, avg_price_per_shop_item, price_deviation FROM features")

CATEGORY_MEAN_SQL = staging.with_ctes(staging.FEATURE_CTES,
                                      f"SELECT {_K}, avg_sales_per_category FROM features")

CATEGORY_TREND_SQL = staging.with_ctes(staging.FEATURE_CTES,
                                       f"SELECT {_K}, category_trend_last_3m FROM features")

CATEGORY_RANK_SQL = staging.with_ctes(staging.FEATURE_CTES,
                                      f"SELECT {_K}, category_sales_rank FROM features")

CATEGORY_FEATURES_BY_ROW_COUNT_SQL = staging.with_ctes(staging.PANEL_CTES, r"""
SELECT date_block_num, shop_id, item_id, category_sales_count,
       avg(item_cnt_month) OVER c AS avg_sales_per_category,
       CASE WHEN p3 IS NULL THEN 0.0
            WHEN p3 <> 0 THEN item_cnt_month / p3 - 1
            WHEN item_cnt_month = 0 THEN 0.0
            WHEN item_cnt_month > 0 THEN CAST('inf' AS DOUBLE)
            ELSE CAST('-inf' AS DOUBLE) END AS category_trend_last_3m,
       rank() OVER cr + (count(*) OVER cy - 1) / 2.0 AS category_sales_rank
FROM (SELECT *, lag(item_cnt_month, 3) OVER (PARTITION BY category_sales_count
                ORDER BY date_block_num, shop_id, item_id) AS p3 FROM panel) t
WINDOW c AS (PARTITION BY category_sales_count),
       cr AS (PARTITION BY category_sales_count ORDER BY item_cnt_month DESC),
       cy AS (PARTITION BY category_sales_count, item_cnt_month)""")

ROW_IDS_SQL = staging.with_ctes(
    staging.PANEL_CTES,
    f"SELECT {_K}, CAST(row_number() OVER (ORDER BY {_K}) - 1 AS BIGINT) AS id FROM panel")

MODAL_LABELS_SQL = staging.with_ctes(staging.PANEL_CTES + r""",
labelled AS (
  SELECT CAST((year(k.date) - b.y0) * 12 + month(k.date) AS BIGINT) AS date_block_num,
         k.shop_id, k.item_id, k.item_category_name_es, k.item_name
  FROM keyed k, base b),
cat_counts AS (
  SELECT date_block_num, shop_id, item_id, item_category_name_es AS v, count(*) AS n
  FROM labelled WHERE item_category_name_es IS NOT NULL GROUP BY ALL),
item_counts AS (
  SELECT date_block_num, shop_id, item_id, item_name AS v, count(*) AS n
  FROM labelled WHERE item_name IS NOT NULL GROUP BY ALL),
cat_mode AS (
  SELECT date_block_num, shop_id, item_id, v FROM (
    SELECT *, row_number() OVER (PARTITION BY date_block_num, shop_id, item_id
                                 ORDER BY n DESC, v) AS r FROM cat_counts) WHERE r = 1),
item_mode AS (
  SELECT date_block_num, shop_id, item_id, v FROM (
    SELECT *, row_number() OVER (PARTITION BY date_block_num, shop_id, item_id
                                 ORDER BY n DESC, v) AS r FROM item_counts) WHERE r = 1),
keys AS (SELECT DISTINCT date_block_num, shop_id, item_id FROM labelled)""", r"""
SELECT k.date_block_num, k.shop_id, k.item_id, c.v AS categoria_moda, i.v AS item_moda
FROM keys k
LEFT JOIN cat_mode c USING (date_block_num, shop_id, item_id)
LEFT JOIN item_mode i USING (date_block_num, shop_id, item_id)""")
