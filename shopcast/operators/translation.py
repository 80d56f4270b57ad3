"""Name translation as a dictionary join.

A lookup table maps an exact source text (case, white space and Unicode
form all matter) to its translation in a target language.  A column is
translated by a left join to that lookup; a missing, null or blank
translation passes the original text through, and a null name stays null.

When no lookup exists yet, :func:`build_lookup` creates one by applying a
caller-supplied vectorised function to the *distinct* values only, in Arrow
batches on the executors, so a costly translation runs once per name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = r"^\s*$"


def translation_lookup(translations: DataFrame, target_lang: str = "es",
                       source_lang: str | None = None) -> DataFrame:
    """(source_text, translated_text) for usable translations into ``target_lang``.

    Null or blank translations are dropped.  Should a source text carry
    several translations, the smallest one is kept so the join never
    multiplies rows.
    """
    t = translations.where((F.col("target_lang") == target_lang)
                           & F.col("translated_text").isNotNull()
                           & ~F.col("translated_text").rlike(BLANK)
                           & F.col("source_text").isNotNull())
    if source_lang is not None:
        t = t.where(F.col("source_lang") == source_lang)
    return t.groupBy("source_text").agg(F.min("translated_text").alias("translated_text"))


def translate_column(df: DataFrame, column: str, lookup: DataFrame,
                     output: str | None = None) -> DataFrame:
    """Add ``output`` (default ``<column>_es``): the translation of ``column``
    or the original text when there is none."""
    output = output or f"{column}_es"
    lk = lookup.select(F.col("source_text").alias("_src"), F.col("translated_text").alias("_tr"))
    joined = df.join(lk, df[column] == lk["_src"], "left")
    return joined.withColumn(output, F.coalesce(F.col("_tr"), F.col(column))).drop("_src", "_tr")


def build_lookup(values: DataFrame, column: str,
                 translate: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """Translate the distinct non-blank values of ``column`` with ``translate``.

    ``translate`` receives a pandas Series of texts and returns a Series of
    translations (None where it failed).  It runs on the executors through
    ``mapInPandas``; the result is a lookup usable by :func:`translate_column`.
    """
    distinct = (values.select(F.col(column).alias("source_text"))
                .where(F.col("source_text").isNotNull() & ~F.col("source_text").rlike(BLANK))
                .distinct())

    def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = translate(pdf["source_text"])
            yield pd.DataFrame({"source_text": pdf["source_text"],
                                "translated_text": pd.Series(out, index=pdf.index, dtype=object)})

    built = distinct.mapInPandas(_apply, "source_text string, translated_text string")
    return built.where(F.col("translated_text").isNotNull()
                       & ~F.col("translated_text").rlike(BLANK))


def translated_names(shops: DataFrame, categories: DataFrame, lookup: DataFrame) -> DataFrame:
    """Shops and categories in one list: (kind, id, name, name_es)."""
    s = shops.select(F.lit("shop").alias("kind"), F.col("shop_id").alias("id"),
                     F.col("shop_name").alias("name"))
    c = categories.select(F.lit("category").alias("kind"), F.col("item_category_id").alias("id"),
                          F.col("item_category_name").alias("name"))
    return translate_column(s.unionByName(c), "name", lookup, "name_es")
