"""Cleaning of the daily sales log and the calendar reports built on it.

The daily log is the fact table and grows with the data, so every operator
here is a narrow map over it or an aggregation whose partial results are
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import (
    invalid_date_reason,
    month_index,
    month_label,
    parse_day_first,
    weekday_monday0,
)
from shopcast.operators.stats import global_row
from shopcast.operators.validation import require_valid

CLEAN_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price",
                 "item_cnt_day", "month_year"]


def split_by_date_validity(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): rows with a valid sale day, parsed and labelled,
    and the other rows unchanged with a ``reason``.  Together they hold every
    input row exactly once."""
    parsed = sales.withColumn("_day", parse_day_first(F.col("date")))
    clean = parsed.where(F.col("_day").isNotNull()).select(
        F.col("_day").alias("date"), "date_block_num", "shop_id", "item_id",
        "item_price", "item_cnt_day", month_label(F.col("_day")).alias("month_year"))
    quarantine = parsed.where(F.col("_day").isNull()).select(
        *[c for c in sales.columns], invalid_date_reason(F.col("date")).alias("reason"))
    return clean, quarantine


def clean_sales(sales: DataFrame, validate: bool = True) -> tuple[DataFrame, DataFrame]:
    """Validate the daily sales, then split them into clean and quarantined rows.

    Fails when the table is empty or ``date`` is missing or entirely null.
    """
    if validate:
        require_valid(sales, "sales_train", ["date"], non_null=["date"])
    return split_by_date_validity(sales)


def parse_date_texts(sales: DataFrame) -> DataFrame:
    """One row per distinct stored sale-day text (null included) with the
    parsed day, its validity and the number of rows carrying it.

    Rows are grouped first, so each distinct text is parsed once.
    """
    counts = sales.groupBy(F.col("date").alias("date_text")).agg(F.count(F.lit(1)).alias("rows"))
    day = parse_day_first(F.col("date_text"))
    return counts.select("date_text", day.alias("date"), day.isNotNull().alias("valid"),
                         F.col("rows").cast("bigint"))


def valid_days(sales: DataFrame) -> DataFrame:
    """Distinct valid sale days."""
    day = parse_day_first(F.col("date"))
    return sales.select(day.alias("date")).where(F.col("date").isNotNull()).distinct()


def month_labels(sales: DataFrame) -> DataFrame:
    """Each distinct valid sale day with its 'yyyy-MM' label."""
    return valid_days(sales).select("date", month_label(F.col("date")).alias("month_year"))


def calendar_features(sales: DataFrame) -> DataFrame:
    """Month, year, quarter, weekday (Monday 0) and weekend flag per valid day."""
    d = F.col("date")
    dow = weekday_monday0(d)
    return valid_days(sales).select(
        "date", F.month(d).cast("int").alias("month"), F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"), dow.alias("day_of_week"),
        F.when(dow >= 5, 1).otherwise(0).cast("int").alias("is_weekend"))


def _valid_year_month(sales: DataFrame) -> DataFrame:
    day = parse_day_first(F.col("date"))
    return (sales.select(day.alias("d"), "date_block_num").where(F.col("d").isNotNull())
            .select(F.year("d").alias("y"), F.month("d").alias("m"), "date_block_num"))


def month_index_report(sales: DataFrame, base_year: int | None = None) -> DataFrame:
    """Recomputed month index per calendar month, with the rows whose stored
    (0-based) index disagrees with it.

    The earliest valid year is a one-row aggregate read first; the report is
    then a single aggregation with the base year as a literal.
    """
    ym = _valid_year_month(sales)
    if base_year is None:
        base_year = global_row(ym, F.min("y").alias("y"))["y"]
    if base_year is None:
        return ym.sparkSession.createDataFrame(
            [], "month_year string, date_block_num bigint, rows bigint, mismatched_rows bigint")
    idx = month_index(F.col("y"), F.col("m"), F.lit(base_year))
    return (ym.groupBy("y", "m")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("date_block_num").isNull()
                            | (F.col("date_block_num") != idx - 1)).alias("mismatched_rows"))
            .select(F.format_string("%04d-%02d", "y", "m").alias("month_year"),
                    idx.alias("date_block_num"), F.col("rows").cast("bigint"),
                    F.col("mismatched_rows").cast("bigint")))


def month_lookup(sales: DataFrame) -> DataFrame:
    """Month index (January of the earliest valid year = 1) to 'yyyy-MM'."""
    ym = _valid_year_month(sales)
    base_year = global_row(ym, F.min("y").alias("y"))["y"]
    if base_year is None:
        return sales.sparkSession.createDataFrame([], "date_block_num bigint, month_year string")
    return (ym.select("y", "m").distinct()
            .select(month_index(F.col("y"), F.col("m"), F.lit(base_year)).alias("date_block_num"),
                    F.format_string("%04d-%02d", "y", "m").alias("month_year")))


def clip_values(df: DataFrame, column: str, lower: float | None, upper: float | None) -> DataFrame:
    """Clamp ``column`` into [lower, upper]; only when both bounds are given.

    Nulls stay null (``greatest``/``least`` would not be wrong here, but the
    explicit branches make the null rule visible).
    """
    if lower is None or upper is None:
        return df
    c = F.col(column)
    clipped = F.when(c < lower, F.lit(float(lower))).when(c > upper, F.lit(float(upper))).otherwise(c)
    return df.withColumn(column, clipped.cast(df.schema[column].dataType))


def zero_returns(df: DataFrame, column: str = "item_cnt_day") -> DataFrame:
    """Set negative unit counts (returns) to zero; nulls stay null."""
    c = F.col(column)
    return df.withColumn(column, F.when(c < 0, F.lit(0.0)).otherwise(c))
