"""Modal names of a shop-item-month, the labels carried into results files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import month_index
from shopcast.operators.monthly import KEY


def most_frequent_names(rows: DataFrame, keys: list, category_name: str = "item_category_name_es",
                        item_name: str = "item_name") -> DataFrame:
    """Per group of ``keys``: the category name and item name found in most rows.

    Nulls are ignored, ties go to the smallest text in code-point order, and
    an all-null group gives null.  ``mode`` keeps a count map per group and
    merges partial maps, so a busy group is pre-aggregated map-side.
    """
    return rows.groupBy(*keys).agg(
        F.mode(category_name, deterministic=True).alias("categoria_moda"),
        F.mode(item_name, deterministic=True).alias("item_moda"))


def modal_names(daily: DataFrame, base_year: int,
                category_name: str = "item_category_name_es",
                item_name: str = "item_name") -> DataFrame:
    """Per K: the category name and item name found in most daily rows."""
    month = month_index(F.year("date"), F.month("date"), F.lit(base_year)).alias("date_block_num")
    return most_frequent_names(daily, [month, "shop_id", "item_id"], category_name, item_name)


def modal_names_by_item(panel: DataFrame, items: DataFrame, categories_es: DataFrame) -> DataFrame:
    """:func:`modal_names` of each K in ``panel``, for daily rows that got their names from the catalog.

    The daily rows of a K are sales of one item, so each of them joins the same catalog rows and
    adds the same names.  Whatever their number, the most frequent name is the one most
    frequent among the item's catalog rows, which are far fewer than its sales.
    """
    named = items.select("item_id", "item_name", "item_category_id") \
        .join(categories_es.select("item_category_id", "item_category_name_es"), "item_category_id", "left")
    return panel.select(*KEY).join(most_frequent_names(named, ["item_id"]), "item_id", "left") \
        .select(*KEY, "categoria_moda", "item_moda")
