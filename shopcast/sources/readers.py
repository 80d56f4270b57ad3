"""Readers for the retail tables.

Every reader applies the declared schema, keeps the declared column order
and turns NaN doubles into nulls, the one normalisation every job expects.
A table is ``<name>.parquet`` or, where there is none, a headed ``<name>.csv``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.numeric import nan_to_null
from shopcast.sources.schemas import SCHEMAS


def normalise(df: DataFrame, schema: T.StructType, nan_as_null: bool = True) -> DataFrame:
    """Select the declared columns in order, cast them and, unless told otherwise, turn NaN into null.

    A date where text is declared becomes the day-first text that raw tables hold.
    """
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, T.StringType) and \
                isinstance(df.schema[field.name].dataType, (T.DateType, T.TimestampType)):
            col = F.date_format(col, "dd.MM.yyyy")
        col = col.cast(field.dataType)
        if nan_as_null and isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            col = nan_to_null(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str,
               nan_as_null: bool = True, complete: bool = True) -> DataFrame:
    """Read one retail table from ``data_dir`` with its declared schema.

    ``complete=False`` reads the table as it is, for reports on what is wrong with it.
    """
    schema = SCHEMAS[name]
    try:
        df = spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        texts = spark.read.options(**CSV_OPTIONS).csv(table_path(data_dir, name, "csv"))
        df = texts.withColumns({f.name: F.col(f.name).cast(f.dataType)
                                for f in schema.fields if f.name in texts.columns})
    if not complete:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    return normalise(df, schema, nan_as_null)


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


# CSV dialect shared by the writer and the reader: a header row, RFC 4180
# quoting with doubled quotes, UTF-8, a marker for null distinct from the
# empty string, and multi-line values allowed.
NULL_MARKER = "\x01"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV file or folder written by :func:`write_csv`."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
