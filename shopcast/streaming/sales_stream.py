"""Structured Streaming jobs over daily sales arriving as files.

* :func:`start_clean_stream` cleans each micro-batch and appends valid rows
  to a cleaned table and invalid ones, with a reason, to a quarantine table.
* :func:`start_monthly_stream` merges each micro-batch into a monthly table,
  which is current after every batch.

Both write through ``foreachBatch``.  A batch replayed after a failure
replaces its own output, so together with the checkpointed offsets every input row lands exactly once.  Late rows (old dates
arriving last) count fully: the totals are in the monthly table and not in
streaming state, so no watermark has to drop them and no state grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopcast.operators.cleaning import split_by_date_validity
from shopcast.sources.readers import normalise
from shopcast.sources.schemas import SALES_TRAIN
from shopcast.streaming.merge import merge_batch, monthly_table


def read_sales_stream(spark: SparkSession, source_dir: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Daily sales files landing in ``source_dir``, read in arrival order."""
    raw = (spark.readStream.schema(SALES_TRAIN).option("maxFilesPerTrigger", files_per_batch)
           .parquet(source_dir))
    return normalise(raw, SALES_TRAIN)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_clean_stream(spark: SparkSession, source_dir: str, clean_path: str,
                       quarantine_path: str, checkpoint: str, files_per_batch: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Clean arriving daily sales into ``clean_path`` and ``quarantine_path``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        clean, quarantine = split_by_date_validity(batch)
        _write_batch(clean, clean_path, batch_id)
        _write_batch(quarantine, quarantine_path, batch_id)
        batch.unpersist()

    writer = (read_sales_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(process).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batch folders of a stream output, without the batch id."""
    df = spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    return df.drop("batch_id")


def start_monthly_stream(spark: SparkSession, source_dir: str, table_path: str,
                         checkpoint: str, files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the monthly table at ``table_path`` current while daily sales arrive.

    A table belongs to one checkpoint, whose batch numbers name its partitions.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, table_path, batch_id)

    writer = (read_sales_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(process).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_monthly_units(spark: SparkSession, table_path: str) -> DataFrame:
    """Units and daily rows per (month, shop, item) as of the last finished batch."""
    return monthly_table(spark, table_path).drop("item_price")
