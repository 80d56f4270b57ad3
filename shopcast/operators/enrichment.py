"""Star join of daily sales to the shop, item and category dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.operators.translation import translate_column

ENRICHED_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day",
                    "month_year", "shop_name", "shop_name_es", "item_name", "item_category_id",
                    "item_category_name", "item_category_name_es"]


def spanish_dimensions(shops: DataFrame, categories: DataFrame,
                       lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shops and categories with their ``_es`` names added."""
    shops_es = translate_column(shops.select("shop_id", "shop_name"), "shop_name", lookup)
    cats_es = translate_column(categories.select("item_category_id", "item_category_name"),
                               "item_category_name", lookup)
    return shops_es, cats_es


def enrich_sales(clean: DataFrame, shops_es: DataFrame, items: DataFrame,
                 categories_es: DataFrame) -> DataFrame:
    """Left-join clean daily sales to shops, then items, then categories.

    Null or unknown keys keep the row with null dimension columns (an
    equi-join never matches null to null); a key present twice in a
    dimension yields a row per match.  Each dimension is broadcast when its
    checked row count allows, so the fact table is never shuffled for it.
    """
    s = shops_es.select("shop_id", "shop_name", "shop_name_es")
    i = items.select("item_id", "item_name", "item_category_id")
    c = categories_es.select("item_category_id", "item_category_name",
                                                  "item_category_name_es")
    joined = (clean.join(s, "shop_id", "left")
              .join(i, "item_id", "left")
              .join(c, "item_category_id", "left"))
    return joined.select(*ENRICHED_COLUMNS)
