"""Column profiles and distribution summaries.

Each profile is one aggregation pass that computes every column's figures
together (partial aggregates combine map-side), followed by an unpivot of
the single result row into one row per column.  Quantiles are exact, with
linear interpolation, and are found by a few more scans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.operators.quantiles import exact_quantiles
from shopcast.operators.stats import global_row
from shopcast.sources.schemas import sql_type_name

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)


def _unpivot_structs(row_df: DataFrame, structs: list) -> DataFrame:
    return row_df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def completeness(df: DataFrame) -> DataFrame:
    """Per column: null count and percent completeness, most nulls first."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    counted = df.agg(*aggs)
    rows = F.col("_rows")
    structs = [F.struct(F.lit(c).alias("variable"), F.col(f"_n{i}").cast("bigint").alias("num_nulos"),
                        (F.lit(100.0) * (F.lit(1.0) - F.col(f"_n{i}") / rows)).alias("completitud"))
               for i, c in enumerate(df.columns)]
    return _unpivot_structs(counted, structs).orderBy(F.desc("num_nulos"), "variable")


def table_info(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, SQL type, row count and non-null count."""
    parts = []
    for name, df in tables.items():
        counted = df.agg(F.count(F.lit(1)).alias("_rows"),
                         *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        structs = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                            F.lit(i + 1).cast("bigint").alias("position"),
                            F.lit(sql_type_name(f.dataType)).alias("data_type"),
                            F.col("_rows").cast("bigint").alias("row_count"),
                            F.col(f"_n{i}").cast("bigint").alias("non_null"))
                   for i, f in enumerate(df.schema.fields)]
        parts.append(_unpivot_structs(counted, structs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _quartiles(df: DataFrame, columns: list[str]) -> dict[str, list]:
    """The three quartiles of each column, as literals."""
    found = exact_quantiles(df, {c: F.col(c) for c in columns}, [0.25, 0.5, 0.75]) if columns else {}
    return {c: [F.lit(q).cast("double") for q in quartiles] for c, quartiles in found.items()}


def _numeric_aggs(c: str, i: int) -> list:
    x = F.col(c).cast("double")
    return [F.count(x).alias(f"_c{i}"), F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"), F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}")]


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std (null below two values), min, quartiles, max
    of each numeric column, over its non-null values."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    aggs = [a for i, c in enumerate(columns) for a in _numeric_aggs(c, i)]
    counted = df.agg(*aggs)
    quartiles = _quartiles(df, columns)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").cast("bigint").alias("count"),
                        F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("std"),
                        F.col(f"_lo{i}").alias("min"), quartiles[c][0].alias("q25"),
                        quartiles[c][1].alias("q50"), quartiles[c][2].alias("q75"),
                        F.col(f"_hi{i}").alias("max"))
               for i, c in enumerate(columns)]
    return _unpivot_structs(counted, structs)


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column of one table: type, rows, nulls, completeness and, for
    numeric columns, mean, sample std, min, quartiles and max."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    structs_src = []
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_z{i}"))
        numeric = isinstance(f.dataType, NUMERIC_TYPES)
        if numeric:
            aggs += _numeric_aggs(f.name, i)
        structs_src.append((i, f, numeric))
    counted = df.agg(*aggs)
    quartiles = _quartiles(df, [f.name for _, f, numeric in structs_src if numeric])
    null_d = F.lit(None).cast("double")
    structs = []
    for i, f, numeric in structs_src:
        nulls = F.col(f"_z{i}")
        structs.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.lit(sql_type_name(f.dataType)).alias("data_type"),
            F.col("_rows").cast("bigint").alias("row_count"),
            nulls.cast("bigint").alias("num_nulos"),
            (F.lit(100.0) * (F.lit(1.0) - nulls / F.col("_rows"))).alias("completitud"),
            (F.col(f"_m{i}") if numeric else null_d).alias("mean"),
            (F.col(f"_s{i}") if numeric else null_d).alias("std"),
            (F.col(f"_lo{i}") if numeric else null_d).alias("min"),
            (quartiles[f.name][0] if numeric else null_d).alias("q25"),
            (quartiles[f.name][1] if numeric else null_d).alias("median"),
            (quartiles[f.name][2] if numeric else null_d).alias("q75"),
            (F.col(f"_hi{i}") if numeric else null_d).alias("max")))
    return _unpivot_structs(counted, structs)


def box_stats(df: DataFrame, column: str = "item_price") -> DataFrame:
    """Mean, quartiles, whiskers at the furthest values within 1.5 IQR of the
    quartiles, and the count of values beyond the whiskers."""
    c = F.col(column)
    q1, med, q3 = exact_quantiles(df, {column: c}, [0.25, 0.5, 0.75])[column]
    if q1 is None:
        return df.sparkSession.createDataFrame(
            [], "n bigint, mean double, q1 double, median double, q3 double, "
                "whisker_low double, whisker_high double, n_beyond bigint")
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return df.agg(
        F.count(c).cast("bigint").alias("n"), F.avg(c).alias("mean"),
        F.lit(q1).cast("double").alias("q1"), F.lit(med).cast("double").alias("median"),
        F.lit(q3).cast("double").alias("q3"),
        F.min(F.when(c >= F.lit(lo), c)).alias("whisker_low"),
        F.max(F.when(c <= F.lit(hi), c)).alias("whisker_high"),
        F.count_if((c < F.lit(lo)) | (c > F.lit(hi))).cast("bigint").alias("n_beyond"))


def histogram(df: DataFrame, column: str = "item_price", bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum.

    The maximum falls in the last bin; a constant column uses bins spanning
    value +/- 0.5 with every value in the middle bin.  Empty bins are listed
    with count 0.
    """
    c = F.col(column)
    st = global_row(df, F.min(c).alias("a"), F.max(c).alias("b"))
    spark = df.sparkSession
    if st["a"] is None:
        return spark.createDataFrame([], "bin bigint, lower double, upper double, count bigint")
    a, b = float(st["a"]), float(st["b"])
    if a == b:
        lo, width = a - 0.5, 1.0 / bins
        bin_expr = F.lit(bins // 2 + 1).cast("bigint")
    else:
        lo, width = a, (b - a) / bins
        bin_expr = F.least(F.floor((c - F.lit(a)) / F.lit(width)) + 1, F.lit(bins)).cast("bigint")
    counts = (df.where(c.isNotNull()).groupBy(bin_expr.alias("bin"))
              .agg(F.count(F.lit(1)).alias("_n")))
    grid = spark.range(1, bins + 1).withColumnRenamed("id", "bin")
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("count")))


def density(df: DataFrame, column: str = "item_price", points: int = 200,
            bins: int = 50) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced values from the
    minimum to the maximum, with bandwidth sample std * n^(-1/5), and the
    density scaled to the counts of a ``bins``-bin histogram.

    Values are collapsed to buckets a quarter of the bandwidth wide, each with its
    first ``MOMENTS`` moments.  A bucket's kernel sum at a point is a series in those
    moments, so the cost depends on the number of buckets with values and not on how many
    distinct values there are.  The series are cut off below 1e-12 of the kernel's height.
    """
    c = F.col(column).cast("double")
    st = global_row(df, F.count(c).alias("n"), F.min(c).alias("a"), F.max(c).alias("b"),
                    F.stddev_samp(c).alias("s"))
    n, a, b, s = st["n"], st["a"], st["b"], st["s"]
    if not n or s is None or s == 0:
        raise ValueError("density needs at least two distinct values (bandwidth > 0)")
    h = s * n ** (-0.2)
    xs = [a + j * ((b - a) / (points - 1)) for j in range(points)]
    bucket = F.floor((c - F.lit(a)) / F.lit(h / 4))
    offset = (c - F.lit(a)) / F.lit(h) - (F.col("bucket") + 0.5) / 4
    buckets = df.where(c.isNotNull()).select(bucket.alias("bucket"), c.alias(column)).select("bucket", offset.alias("offset")) \
        .groupBy("bucket").agg(*[F.sum(F.pow("offset", F.lit(k))).alias(f"m{k}") for k in range(MOMENTS)])

    def kernel_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centres = (batch["bucket"].to_numpy() + 0.5) / 4
            moments = batch[[f"m{k}" for k in range(MOMENTS)]].to_numpy()
            yield pd.DataFrame({"point": range(points),
                                "total": [_kernel_sum((x - a) / h - centres, moments) for x in xs]})

    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    grid = df.sparkSession.createDataFrame(list(enumerate(xs)), "point bigint, x double")
    sums = buckets.mapInPandas(kernel_sums, "point bigint, total double").groupBy("point") \
        .agg((F.sum("total") * F.lit(norm)).alias("density"))
    return grid.join(sums, "point").select("point", "x", "density",
                                           (F.col("density") * F.lit(n * (b - a) / bins)).alias("count"))


MOMENTS = 20


def _kernel_sum(distance: np.ndarray, moments: np.ndarray) -> float:
    """Sum of exp(-(u - d)^2 / 2) over the values of all buckets, from the moments of their offsets d.

    ``distance`` has u, from each bucket's centre to the point in bandwidths.  The series is that of
    the Hermite polynomials: exp(u d - d^2 / 2) = sum of He_k(u) d^k / k!.
    """
    before, term = np.zeros_like(distance), np.ones_like(distance)
    total = term * moments[:, 0]
    for k in range(1, MOMENTS):
        before, term = term, (distance * term - before) / k
        total += term * moments[:, k]
    return float((np.exp(-distance ** 2 / 2) * total).sum())


def top_groups(df: DataFrame, dimensions: dict[str, str], measure: str = "item_cnt_day",
               n: int = 10) -> DataFrame:
    """The ``n`` largest groups by summed measure for each dimension.

    ``dimensions`` maps a dimension label to its grouping column; null names
    are left out; ties break by name.  The per-dimension limit is applied
    with a ranking window that Spark evaluates as a group limit before the
    final sort.
    """
    from pyspark.sql import Window
    parts = []
    for label, col in dimensions.items():
        parts.append(df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("name"))
                     .agg(F.coalesce(F.sum(measure), F.lit(0.0)).alias("total"))
                     .withColumn("dimension", F.lit(label)))
    grouped = parts[0]
    for p in parts[1:]:
        grouped = grouped.unionByName(p)
    w = Window.partitionBy("dimension").orderBy(F.desc("total"), F.asc("name"))
    return (grouped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("dimension", F.col("rank").cast("bigint"), "name",
                    F.col("total").cast("double")))
