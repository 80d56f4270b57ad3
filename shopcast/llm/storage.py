"""Intermediate tables in the cluster's shared folder.

A stored table cuts the lineage: when an executor is lost, later steps read
the table again instead of recomputing everything before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shopcast.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = run_dir(spark, "corpus", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
