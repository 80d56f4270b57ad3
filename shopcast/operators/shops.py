"""Shops listed under several ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def name_key(name: str) -> str:
    """A shop's name without case and without anything but letters and digits."""
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).casefold())
    return "".join(c for c in folded if unicodedata.category(c)[0] in "LN")


def kept_shop_ids(shops: DataFrame, sales: DataFrame) -> DataFrame:
    """(original_shop_id, shop_id): for each id of ``shops``, the id kept for its shop.

    Ids whose names have the same key are one shop; a name without letters and digits matches no
    other.  The id with the latest sale is kept, so forecasts go on under an id in use;
    ties and shops without sales go to the smallest id.
    """
    key = F.pandas_udf(lambda names: pd.Series([name_key(n) if n else "" for n in names]), "string")
    last = sales.where(F.col("shop_id").isNotNull()).groupBy("shop_id").agg(F.max("date").alias("last_sale"))
    keyed = shops.groupBy("shop_id").agg(F.min("shop_name").alias("shop_name")) \
        .select("shop_id", key("shop_name").alias("key")).join(last, "shop_id", "left")
    same = F.when(F.col("key") == "", F.col("shop_id").cast("string")).otherwise(F.concat(F.lit("="), "key"))
    first = Window.partitionBy(same).orderBy(F.desc_nulls_last("last_sale"), "shop_id")
    return keyed.select(F.col("shop_id").alias("original_shop_id"), F.first("shop_id").over(first).alias("shop_id"))


def restate_shops(sales: DataFrame, kept: DataFrame) -> DataFrame:
    """The daily sales under the kept shop ids, with the stored one in ``original_shop_id``.

    Ids that ``kept`` does not list, null among them, stay as they are.
    """
    stored = sales.withColumnRenamed("shop_id", "original_shop_id")
    return stored.join(kept, "original_shop_id", "left") \
        .select(*[F.coalesce("shop_id", "original_shop_id").alias(c) if c == "shop_id" else c for c in sales.columns],
                "original_shop_id")
