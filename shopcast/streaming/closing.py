"""Monthly units from a stream with bounded state: months close after a stated lateness.

After each batch, every month closes whose last day is more than the lateness before the
newest sale day received so far.  Its sums move to the table of closed months, and only open
months are carried on to the next batch.  Rows that come later for a closed month go to a table
of late rows.

All tables have one partition per batch.  A batch reads only what earlier batches wrote, so one
that is replayed after a stop writes the same again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopcast.streaming.merge import (KEY, STORED, STREAM_BASE_YEAR, SUMS, read_parts, single_sums, valid_sales,
                                      write_part)
from shopcast.streaming.sales_stream import read_sales_stream

LATENESS_DAYS = 31
LATE = "date_block_num bigint, shop_id bigint, item_id bigint, day date, item_price double, item_cnt_day double"


def _closed(newest: datetime.date | None, lateness: int) -> Column:
    """Whether a row's month has closed once ``newest`` was received."""
    if newest is None:
        return F.lit(False)
    month = F.col("date_block_num") - 1
    last_day = F.last_day(F.make_date((F.lit(STREAM_BASE_YEAR) + F.floor(month / 12)).cast("int"),
                                      (F.pmod(month, F.lit(12)) + 1).cast("int"), F.lit(1)))
    return last_day < F.lit(newest - datetime.timedelta(days=lateness))


def add_batch(batch: DataFrame, root: str, batch_id: int, lateness: int = LATENESS_DAYS) -> None:
    """Count one batch of daily sales; batches are numbered from 0 without gaps."""
    spark = batch.sparkSession
    sales = valid_sales(batch)
    number = F.col("batch").cast("long")
    before = read_parts(spark, f"{root}/newest", "day date").where(number < batch_id).agg(F.max("day")).first()[0]
    late = _closed(before, lateness)
    write_part(sales.where(late), f"{root}/late", batch_id)
    carried = read_parts(spark, f"{root}/open", STORED).where(number == batch_id - 1) \
        .select(*KEY, *SUMS, F.lit(before).cast("date").alias("day"))
    # Open and closed months are written from the same sums, so the batch is read and added up once.
    running = carried.unionByName(single_sums(sales.where(~late))).groupBy(*KEY) \
        .agg(*[F.sum(c).alias(c) for c in SUMS], F.max("day").alias("day")).persist()
    try:
        # Late rows are older than what came before them, so they cannot hold the newest day.
        came = running.agg(F.max("day")).first()[0]
        newest = max((d for d in (before, came) if d is not None), default=None)
        closes = _closed(newest, lateness)
        write_part(running.where(closes).drop("day"), f"{root}/closed", batch_id)
        write_part(running.where(~closes).drop("day"), f"{root}/open", batch_id)
    finally:
        running.unpersist()
    # Written last: it also tells which batch was finished last.
    write_part(spark.createDataFrame([(newest,)], "day date"), f"{root}/newest", batch_id)


def start_closing_stream(spark: SparkSession, source_dir: str, root: str, checkpoint: str, files_per_batch: int = 1,
                         lateness: int = LATENESS_DAYS, available_now: bool = True) -> StreamingQuery:
    """Count arriving daily sales by month in the tables below ``root``, which belong to one checkpoint."""
    writer = read_sales_stream(spark, source_dir, files_per_batch).writeStream \
        .foreachBatch(lambda batch, batch_id: add_batch(batch, root, batch_id, lateness)) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def closing_monthly_units(spark: SparkSession, root: str) -> DataFrame:
    """Units and rows counted, and late rows, per month, shop and item as of the last finished batch."""
    last = read_parts(spark, f"{root}/newest", "day date").agg(F.max(F.col("batch").cast("long"))).first()[0]
    number = F.col("batch").cast("long")
    done = F.lit(False) if last is None else number <= last
    counted = read_parts(spark, f"{root}/closed", STORED).where(done) \
        .unionByName(read_parts(spark, f"{root}/open", STORED).where(number == last if last is not None else done)) \
        .select(*KEY, "units_sum", "daily_rows", F.lit(0).cast("long").alias("late_rows"))
    late = read_parts(spark, f"{root}/late", LATE).where(done) \
        .select(*KEY, F.lit(0.0).alias("units_sum"), F.lit(0).cast("long").alias("daily_rows"),
                F.lit(1).cast("long").alias("late_rows"))
    return counted.unionByName(late).groupBy(*KEY).agg(
        F.sum("units_sum").alias("item_cnt_month"), F.sum("daily_rows").alias("daily_rows"),
        F.sum("late_rows").alias("late_rows"))
