"""Price outlier rules: interquartile range, z-score and percentiles.

Each rule is two jobs: a one-row aggregate for its bounds, then a narrow
filter with the bounds as literals (so Parquet scans can skip row groups).
Rows with a null price are always kept.  Exact quantiles interpolate at
0-based position (n - 1) * q; the approximate variants bound the rank error
and need a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shopcast.operators.quantiles import exact_quantiles
from shopcast.operators.stats import global_row

# Rank accuracy of percentile_approx: relative rank error is 1 / accuracy.
APPROX_ACCURACY = 10_000


def _keep_within(df: DataFrame, column: str, lower, upper) -> DataFrame:
    c = F.col(column)
    if lower is None or upper is None:
        return df
    return df.where(c.isNull() | ((c >= F.lit(lower)) & (c <= F.lit(upper))))


def quantile_bounds(df: DataFrame, column: str, probabilities: list[float],
                    approximate: bool = False) -> list[float | None]:
    c = F.col(column)
    if not approximate:
        return exact_quantiles(df, {column: c}, probabilities)[column]
    values = global_row(df, F.percentile_approx(c, [float(p) for p in probabilities], APPROX_ACCURACY))[0]
    return list(values) if values is not None else [None] * len(probabilities)


def iqr_bounds(df: DataFrame, column: str, factor: float = 1.5,
               approximate: bool = False) -> tuple[float | None, float | None]:
    q1, q3 = quantile_bounds(df, column, [0.25, 0.75], approximate)
    if q1 is None:
        return None, None
    iqr = q3 - q1
    return q1 - factor * iqr, q3 + factor * iqr


def remove_outliers_iqr(df: DataFrame, column: str = "item_price", factor: float = 1.5) -> DataFrame:
    """Drop rows whose value lies strictly outside [q1 - f*IQR, q3 + f*IQR]."""
    lo, hi = iqr_bounds(df, column, factor)
    return _keep_within(df, column, lo, hi)


def zscore_moments(df: DataFrame, column: str):
    c = F.col(column)
    return global_row(df, F.count(c).alias("n"), F.avg(c).alias("mean"),
                      F.stddev_pop(c).alias("std_pop"), F.stddev_samp(c).alias("std_samp"))


def remove_outliers_zscore(df: DataFrame, column: str = "item_price",
                           threshold: float = 3.0, moments: Row | None = None) -> DataFrame:
    """Drop rows with |value - mean| > threshold * population std.

    A zero deviation removes nothing.  ``moments`` are those of the column, if
    they are known already.
    """
    m = moments or zscore_moments(df, column)
    if m["mean"] is None or not m["std_pop"]:
        return df
    mean, s = m["mean"], m["std_pop"]
    c = F.col(column)
    return df.where(c.isNull() | (F.abs(c - F.lit(mean)) <= F.lit(threshold * s)))


def remove_outliers_percentile(df: DataFrame, column: str = "item_price", lower: float = 0.01,
                               upper: float = 0.99) -> DataFrame:
    """Drop rows whose value is below the lower or above the upper quantile."""
    lo, hi = quantile_bounds(df, column, [lower, upper])
    return _keep_within(df, column, lo, hi)


SUMMARY_SCHEMA = ("method string, lower_bound double, upper_bound double, n_outliers bigint, "
                  "n_remaining bigint, pct_outliers double")


def outlier_summary(df: DataFrame, column: str = "item_price", iqr_factor: float = 1.5,
                    z_threshold: float = 3.0, lower_pct: float = 0.01, upper_pct: float = 0.99,
                    approximate: bool = False) -> DataFrame:
    """One row per rule: bounds, outliers, remaining values and outlier share.

    Counts are over non-null values.  The z-score row reports mean +/- t *
    sample std as its bounds but counts outliers with the population std, so
    its counts need not match its bounds.
    """
    c = F.col(column)
    st = global_row(df, F.count(c).alias("n"), F.avg(c).alias("mean"),
                    F.stddev_pop(c).alias("std_pop"), F.stddev_samp(c).alias("std_samp"))
    spark = df.sparkSession
    n = st["n"]
    if not n:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    q1, q3, plo, phi = quantile_bounds(df, column, [0.25, 0.75, lower_pct, upper_pct], approximate)
    iqr = q3 - q1
    iqr_lo, iqr_hi = q1 - iqr_factor * iqr, q3 + iqr_factor * iqr
    mean, s_pop, s_samp = st["mean"], st["std_pop"], st["std_samp"]
    z_lo = mean - z_threshold * s_samp if s_samp is not None else None
    z_hi = mean + z_threshold * s_samp if s_samp is not None else None
    z_out = (F.abs(c - F.lit(mean)) > F.lit(z_threshold * s_pop)) if s_pop else F.lit(False)
    counts = df.agg(
        F.count_if((c < F.lit(iqr_lo)) | (c > F.lit(iqr_hi))).alias("iqr"),
        F.count_if(c.isNotNull() & z_out).alias("z"),
        F.count_if((c < F.lit(plo)) | (c > F.lit(phi))).alias("pct"))
    rows = [("IQR", iqr_lo, iqr_hi, "iqr"), ("Z-Score", z_lo, z_hi, "z"),
            ("Percentiles", plo, phi, "pct")]
    parts = [counts.select(F.lit(name).alias("method"), F.lit(lo).cast("double").alias("lower_bound"),
                           F.lit(hi).cast("double").alias("upper_bound"),
                           F.col(k).cast("bigint").alias("n_outliers"))
             for name, lo, hi, k in rows]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("method", "lower_bound", "upper_bound", "n_outliers",
                      (F.lit(n) - F.col("n_outliers")).cast("bigint").alias("n_remaining"),
                      (F.col("n_outliers") * 100.0 / F.lit(n)).alias("pct_outliers"))


def approx_quantiles(df: DataFrame, column: str = "item_price",
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """n (exact) and approximate p01, q1, median, q3, p99 of the non-null values.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, so memory does not grow with the table; its rank error is at most
    n / accuracy.
    """
    c = F.col(column)
    q = F.percentile_approx(c, [0.01, 0.25, 0.5, 0.75, 0.99], accuracy)
    return df.agg(F.count(c).cast("bigint").alias("n"), q.alias("q")).select(
        "n", *[F.col("q")[i].cast("double").alias(name)
               for i, name in enumerate(["p01", "q1", "median", "q3", "p99"])])
