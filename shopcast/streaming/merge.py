"""Monthly units kept current while batches of daily sales arrive.

Each batch leaves partial sums per (month, shop, item) in a partition of its own: units,
price sum and count, and rows.  The monthly table is their sum.  A batch that comes again
replaces its own partition, so it counts once however often it is replayed, and rows with
old dates count like any others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.functions.dates import month_index, parse_day_first
from shopcast.functions.numeric import nan_to_null

KEY = ["date_block_num", "shop_id", "item_id"]
SUMS = ["units_sum", "price_sum", "price_n", "daily_rows"]
STORED = ("date_block_num bigint, shop_id bigint, item_id bigint, units_sum double, price_sum double, "
          "price_n bigint, daily_rows bigint")
# January of this year is month 1.
STREAM_BASE_YEAR = 2013


def valid_sales(batch: DataFrame, base_year: int = STREAM_BASE_YEAR) -> DataFrame:
    """Rows with a valid day and a known shop and item: key, ``day``, price and units."""
    day = parse_day_first(F.col("date"))
    return batch.where(day.isNotNull() & F.col("shop_id").isNotNull() & F.col("item_id").isNotNull()) \
        .select(month_index(F.year(day), F.month(day), F.lit(base_year)).cast("bigint").alias("date_block_num"),
                "shop_id", "item_id", day.alias("day"), nan_to_null(F.col("item_price")).alias("item_price"),
                nan_to_null(F.col("item_cnt_day")).alias("item_cnt_day"))


def partial_sums(sales: DataFrame) -> DataFrame:
    """The sums per key that a batch leaves behind."""
    return sales.groupBy(*KEY).agg(
        F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("units_sum"),
        F.coalesce(F.sum("item_price"), F.lit(0.0)).alias("price_sum"),
        F.count("item_price").alias("price_n"), F.count(F.lit(1)).alias("daily_rows"))


def single_sums(sales: DataFrame) -> DataFrame:
    """Each row as the sums of a key with this row only, and its ``day``."""
    return sales.select(
        *KEY, F.coalesce("item_cnt_day", F.lit(0.0)).alias("units_sum"),
        F.coalesce("item_price", F.lit(0.0)).alias("price_sum"),
        F.col("item_price").isNotNull().cast("bigint").alias("price_n"), F.lit(1).cast("bigint").alias("daily_rows"), "day")


def write_part(rows: DataFrame, path: str, batch_id: str | int) -> None:
    """Write the rows as the partition of one batch, in place of what it held."""
    rows.withColumn("batch", F.lit(str(batch_id))).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All partitions written so far, with their ``batch``; empty before the first."""
    try:
        return spark.read.schema(f"{schema}, batch string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch string")


def merge_batch(batch: DataFrame, path: str, batch_id: str | int) -> None:
    """Merge one batch of daily sales into the monthly table at ``path``."""
    write_part(partial_sums(valid_sales(batch)), path, batch_id)


def monthly_table(spark: SparkSession, path: str) -> DataFrame:
    """Units, mean price and rows merged per key, as of the last batch."""
    return read_parts(spark, path, STORED).groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in SUMS]).select(
        *KEY, F.col("units_sum").alias("item_cnt_month"),
        F.when(F.col("price_n") > 0, F.col("price_sum") / F.col("price_n")).alias("item_price"), "daily_rows")
