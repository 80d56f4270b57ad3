"""Declared schemas of the retail inputs and the results file.

Ids and the month index are BIGINT, prices and unit counts DOUBLE, names and
the raw sale day STRING.  Reading with a declared schema avoids a type
inference pass over the files and pins the types every job relies on.
"""

from __future__ import annotations

from pyspark.sql import types as T

SALES_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]

SALES_TRAIN = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("date_block_num", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_price", T.DoubleType()),
    T.StructField("item_cnt_day", T.DoubleType()),
])

SHOPS = T.StructType([
    T.StructField("shop_name", T.StringType()),
    T.StructField("shop_id", T.LongType()),
])

ITEM_CATALOG = T.StructType([
    T.StructField("item_name", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_category_id", T.LongType()),
])

ITEM_CATEGORIES = T.StructType([
    T.StructField("item_category_name", T.StringType()),
    T.StructField("item_category_id", T.LongType()),
])

FORECAST_PAIRS = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
])

NAME_TRANSLATIONS = T.StructType([
    T.StructField("source_text", T.StringType()),
    T.StructField("source_lang", T.StringType()),
    T.StructField("target_lang", T.StringType()),
    T.StructField("translated_text", T.StringType()),
])

FORECAST_RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_block_num", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("categoria_moda", T.StringType()),
    T.StructField("item_moda", T.StringType()),
    T.StructField("item_cnt_month", T.DoubleType()),
    T.StructField("y_predict", T.DoubleType()),
    T.StructField("flag", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sales_train": SALES_TRAIN,
    "shops": SHOPS,
    "item_catalog": ITEM_CATALOG,
    "item_categories": ITEM_CATEGORIES,
    "forecast_pairs": FORECAST_PAIRS,
    "name_translations": NAME_TRANSLATIONS,
    "forecast_results": FORECAST_RESULTS,
}

# The five raw inputs of a forecasting run, in load order.
RAW_INPUTS = ["sales_train", "shops", "item_catalog", "item_categories", "forecast_pairs"]

# Every retail table, in the order profiles list them.
RETAIL_TABLES = RAW_INPUTS + ["name_translations", "forecast_results"]


def sql_type_name(data_type: T.DataType) -> str:
    """The SQL name used in reports: STRING, BIGINT, DOUBLE, ..."""
    return data_type.simpleString().upper()
