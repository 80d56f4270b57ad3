"""Numeric profile of a growing table from stored summaries of its deliveries.

Each delivery leaves one small row per column: count, mean, squared deviations, extremes and
a mergeable quantile sketch.  The profile of the whole table merges those rows, so old
deliveries are never read again.  It is stored too, since merging sketches involves chance.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A sketch of this size keeps the rank error well below a hundredth, also after many merges.
SKETCH_SIZE = 4000
QUANTILES = {"p01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "p99": 0.99}
_SUMMARY = ("column_name string, count bigint, mean double, squares double, min double, max double, sketch binary, "
            "delivery string")


def delivery_summary(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column, over its values other than null and NaN."""
    value = F.nanvl(F.col("value"), F.lit(None).cast("double"))
    long = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                                           for c in columns])).alias("s")).select("s.column_name", "s.value")
    return long.withColumn("value", value).groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("squares"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries of all deliveries taken so far; empty before the first."""
    try:
        return spark.read.schema(_SUMMARY).parquet(f"{path}/summaries")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _SUMMARY)


def take_delivery(rows: DataFrame, columns: list[str], path: str, delivery: str) -> bool:
    """Add a delivery to the profile at ``path``; False, and nothing changes, if its name was taken before.

    Summary and profile are written to places of their own, so a job that was cut off can simply run again.
    """
    spark = rows.sparkSession
    new = stored_summaries(spark, path).where(F.col("delivery") == delivery).isEmpty()
    if new:
        delivery_summary(rows, columns).withColumn("delivery", F.lit(delivery)).coalesce(1).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(f"{path}/summaries")
    merged = stored_summaries(spark, path)
    merged_profile(merged).coalesce(1).write.mode("ignore").parquet(_profile_path(merged, path))
    return new


def _profile_path(summaries: DataFrame, path: str) -> str:
    return f"{path}/profiles/{summaries.select('delivery').distinct().count()}-deliveries"


def running_profile(spark: SparkSession, path: str) -> DataFrame:
    """The stored profile over all deliveries taken so far."""
    return spark.read.parquet(_profile_path(stored_summaries(spark, path), path))


def merged_profile(parts: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes, approximate quantiles and 1.5-IQR limits per column."""
    whole = parts.groupBy("column_name").agg(F.sum(F.col("count") * F.col("mean")).alias("sum"),
                                             F.sum("count").alias("n"))
    # Deviations of the parts from the common mean, instead of a difference of large sums.
    centred = parts.join(whole, "column_name").withColumn("centre", F.try_divide("sum", "n"))
    shift = F.col("count") * F.pow(F.col("mean") - F.col("centre"), 2)
    merged = centred.groupBy("column_name").agg(
        F.sum("count").alias("count"), F.first("centre").alias("mean"),
        F.sum(F.col("squares") + shift).alias("squares"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double(F.when(F.col("count") > 0, F.col("sketch")), F.lit(SKETCH_SIZE)).alias("sketch"))
    quantiles = {name: F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
                 for name, q in QUANTILES.items()}
    spread = F.col("q75") - F.col("q25")
    return merged.withColumns(quantiles).select(
        "column_name", "count", "mean",
        F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1))).alias("std"), "min",
        *QUANTILES, "max", (F.col("q25") - 1.5 * spread).alias("lower_limit"),
        (F.col("q75") + 1.5 * spread).alias("upper_limit"))
