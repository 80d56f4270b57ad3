"""Sinks: parquet tables and headed CSV folders in the run folder.

Writing a table and reading it back cuts the lineage of a long plan, so a
lost executor recomputes from the stored table instead of from raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.sources.readers import CSV_OPTIONS

_WRITE_CSV_OPTIONS = {k: v for k, v in CSV_OPTIONS.items()
                      if k in ("header", "quote", "escape", "encoding", "nullValue", "emptyValue",
                               "ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace")}
_WRITE_CSV_OPTIONS["emptyValue"] = '""'


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a parquet table at ``path`` (a path this run owns)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_table(spark: SparkSession, df: DataFrame, path: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table, read back."""
    write_parquet(df, path, partition_by)
    stored = spark.read.parquet(path)
    return stored.select(*df.columns)


# A file with line breaks in its values is read by one task, so files stay small.
ROWS_PER_CSV_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder with no index column.

    Quotes are doubled inside quoted values, so commas, tabs, line breaks
    and quotes in names survive; nulls are written as a control character that
    no name holds, so they read back as nulls and empty texts as empty texts.
    """
    df.write.mode("overwrite").options(**_WRITE_CSV_OPTIONS) \
        .option("quoteAll", "false").option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(path)
