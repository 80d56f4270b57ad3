"""Exploratory profiles, distribution summaries and outlier reports.

Every function takes (spark, data_dir) and returns a DataFrame.  Prices are
the non-null ``item_price`` values of the daily sales (NaN read as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import outliers, profiling
from shopcast.operators.quantiles import exact_quantiles
from shopcast.plans import staging
from shopcast.sources.readers import read_table
from shopcast.sources.schemas import RAW_INPUTS, RETAIL_TABLES, SCHEMAS, sql_type_name


def eda_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, nulls, completeness and numeric summary of every column
    of the five raw inputs."""
    parts = [profiling.column_profile(t, read_table(spark, data_dir, t)) for t in RAW_INPUTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percent completeness of every daily sales column."""
    return profiling.completeness(staging.sales(spark, data_dir))


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the seven retail tables with type, rows and non-null count."""
    return profiling.table_info({t: read_table(spark, data_dir, t) for t in RETAIL_TABLES})


SALES_NUMERIC = ["date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and quartiles of the numeric sales columns."""
    return profiling.describe_numeric(staging.sales(spark, data_dir), SALES_NUMERIC)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the unit price."""
    return profiling.box_stats(staging.sales(spark, data_dir), "item_price")


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit prices in 50 equal-width bins."""
    return profiling.histogram(staging.sales(spark, data_dir), "item_price", 50)


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of unit prices at 200 points, in histogram counts."""
    return profiling.density(staging.sales(spark, data_dir), "item_price", 200, 50)


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales without prices outside the 1.5-IQR fences."""
    return outliers.remove_outliers_iqr(staging.sales(spark, data_dir), "item_price", 1.5)


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales without prices more than 3 population std from the mean."""
    return outliers.remove_outliers_zscore(staging.sales(spark, data_dir), "item_price", 3.0)


def outliers_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales without prices below the 1st or above the 99th percentile."""
    return outliers.remove_outliers_percentile(staging.sales(spark, data_dir), "item_price")


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three price-outlier rules compared: bounds, counts and share."""
    return outliers.outlier_summary(staging.sales(spark, data_dir), "item_price")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price percentiles with a bounded rank error."""
    return outliers.approx_quantiles(staging.sales(spark, data_dir), "item_price")


def approx_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlier comparison with approximate quantile bounds, which need fewer scans."""
    return outliers.outlier_summary(staging.sales(spark, data_dir), "item_price",
                                    approximate=True)


def exact_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of prices and their exact quantiles, however many distinct prices there are."""
    prices = staging.sales(spark, data_dir).select("item_price")
    names = {"p01": 0.01, "q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
    found = exact_quantiles(prices, {"item_price": F.col("item_price")}, list(names.values()))["item_price"]
    return prices.agg(F.count("item_price").alias("n"), *[F.lit(q).cast("double").alias(c) for c, q in zip(names, found)])


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-selling shops and categories by units, by Spanish name."""
    return profiling.top_groups(staging.filtered(spark, data_dir),
                                {"shop": "shop_name_es", "category": "item_category_name_es"})


# Reference SQL (DuckDB dialect).
def _num(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _eda_sql() -> str:
    parts = []
    for t in RAW_INPUTS:
        for f in SCHEMAS[t].fields:
            typ = sql_type_name(f.dataType)
            is_num = typ in ("BIGINT", "DOUBLE")
            x = _num(f.name) if is_num else f.name
            nulls = (f"count(*) FILTER (WHERE {x} IS NULL)")
            if is_num:
                stats = (f"avg({x}), stddev_samp({x}), min({x}), quantile_cont({x}, 0.25), "
                         f"quantile_cont({x}, 0.5), quantile_cont({x}, 0.75), max({x})")
            else:
                stats = ", ".join(["CAST(NULL AS DOUBLE)"] * 7)
            parts.append(f"SELECT '{t}', '{f.name}', '{typ}', CAST(count(*) AS BIGINT), "
                         f"CAST({nulls} AS BIGINT), 100.0 * (1 - {nulls} / count(*)), {stats} "
                         f"FROM {t}")
    return ("SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") t(table_name, column_name, "
            "data_type, row_count, num_nulos, completitud, mean, std, min, q25, median, q75, max)")


EDA_PROFILE_SQL = _eda_sql()

COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS variable, CAST(count(*) FILTER (WHERE {_num(c) if c != 'date' else c} "
    f"IS NULL) AS BIGINT) AS num_nulos, 100.0 * (1 - count(*) FILTER (WHERE "
    f"{_num(c) if c != 'date' else c} IS NULL) / count(*)) AS completitud FROM sales_train"
    for c in SCHEMAS["sales_train"].fieldNames())


def _table_info_sql() -> str:
    parts = []
    for t in RETAIL_TABLES:
        for i, f in enumerate(SCHEMAS[t].fields):
            typ = sql_type_name(f.dataType)
            x = _num(f.name) if typ == "DOUBLE" else f.name
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"CAST({i + 1} AS BIGINT) AS position, '{typ}' AS data_type, "
                         f"CAST(count(*) AS BIGINT) AS row_count, "
                         f"CAST(count({x}) AS BIGINT) AS non_null FROM {t}")
    return "\nUNION ALL\n".join(parts)


TABLE_INFO_SQL = _table_info_sql()

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({_num(c)}) AS BIGINT) AS count, avg({_num(c)}) AS mean, "
    f"stddev_samp({_num(c)}) AS std, min({_num(c)}) AS min, "
    f"quantile_cont({_num(c)}, 0.25) AS q25, quantile_cont({_num(c)}, 0.5) AS q50, "
    f"quantile_cont({_num(c)}, 0.75) AS q75, max({_num(c)}) AS max FROM sales_train"
    for c in SALES_NUMERIC)

_PRICES = f"prices AS (SELECT {_num('item_price')} AS p FROM sales_train)"

BOX_STATS_SQL = f"""
WITH {_PRICES},
q AS (SELECT count(p) AS n, avg(p) AS mean, quantile_cont(p, 0.25) AS q1,
             quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3 FROM prices),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT CAST(f.n AS BIGINT) AS n, f.mean, f.q1, f.median, f.q3,
       (SELECT min(p) FROM prices WHERE p >= f.lo) AS whisker_low,
       (SELECT max(p) FROM prices WHERE p <= f.hi) AS whisker_high,
       CAST((SELECT count(*) FROM prices WHERE p < f.lo OR p > f.hi) AS BIGINT) AS n_beyond
FROM f"""

PRICE_HISTOGRAM_SQL = f"""
WITH {_PRICES},
st AS (SELECT min(p) AS a, max(p) AS b FROM prices),
g AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo,
             CASE WHEN a = b THEN 1.0 / 50 ELSE (b - a) / 50 END AS w, a = b AS flat FROM st),
binned AS (
  SELECT CASE WHEN g.flat THEN 26 ELSE least(floor((p - g.lo) / g.w) + 1, 50) END AS bin,
         count(*) AS n
  FROM prices, g WHERE p IS NOT NULL GROUP BY 1),
bins AS (SELECT range AS bin FROM range(1, 51))
SELECT CAST(bins.bin AS BIGINT) AS bin, g.lo + (bins.bin - 1) * g.w AS lower,
       g.lo + bins.bin * g.w AS upper, CAST(coalesce(binned.n, 0) AS BIGINT) AS count
FROM bins CROSS JOIN g LEFT JOIN binned ON binned.bin = bins.bin"""

PRICE_DENSITY_SQL = f"""
WITH {_PRICES},
st AS (SELECT count(p) AS n, min(p) AS a, max(p) AS b,
              stddev_samp(p) * pow(count(p), -0.2) AS h FROM prices),
vals AS (SELECT p AS v, count(*) AS k FROM prices WHERE p IS NOT NULL GROUP BY p),
grid AS (SELECT range AS j, st.a + range * (st.b - st.a) / 199 AS x FROM range(0, 200), st)
SELECT CAST(grid.j AS BIGINT) AS point, grid.x,
       sum(vals.k * exp(-pow((grid.x - vals.v) / st.h, 2) / 2)) / (st.n * st.h * sqrt(2 * pi()))
         AS density,
       sum(vals.k * exp(-pow((grid.x - vals.v) / st.h, 2) / 2)) / (st.n * st.h * sqrt(2 * pi()))
         * st.n * (st.b - st.a) / 50 AS count
FROM grid, vals, st GROUP BY grid.j, grid.x, st.n, st.h, st.a, st.b"""

_RAW_SALES = ("SELECT date, date_block_num, shop_id, item_id, " + _num("item_price")
              + " AS item_price, " + _num("item_cnt_day") + " AS item_cnt_day FROM sales_train")

EXACT_PRICE_QUANTILES_SQL = f"""
WITH p AS (SELECT {_num("item_price")} AS v FROM sales_train)
SELECT count(v) AS n, quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, quantile_cont(v, 0.99) AS p99
FROM p"""

OUTLIERS_IQR_SQL = f"""
WITH s AS ({_RAW_SALES}),
q AS (SELECT quantile_cont(item_price, 0.25) AS q1, quantile_cont(item_price, 0.75) AS q3 FROM s)
SELECT s.* FROM s, q
WHERE s.item_price IS NULL OR (s.item_price >= q1 - 1.5 * (q3 - q1)
                               AND s.item_price <= q3 + 1.5 * (q3 - q1))"""

OUTLIERS_ZSCORE_SQL = f"""
WITH s AS ({_RAW_SALES}),
z AS (SELECT avg(item_price) AS m, stddev_pop(item_price) AS sd FROM s)
SELECT s.* FROM s, z
WHERE s.item_price IS NULL OR z.sd = 0 OR abs(s.item_price - z.m) <= 3 * z.sd"""

OUTLIERS_PERCENTILE_SQL = f"""
WITH s AS ({_RAW_SALES}),
q AS (SELECT quantile_cont(item_price, 0.01) AS lo, quantile_cont(item_price, 0.99) AS hi FROM s)
SELECT s.* FROM s, q
WHERE s.item_price IS NULL OR (s.item_price >= lo AND s.item_price <= hi)"""

OUTLIER_SUMMARY_SQL = f"""
WITH {_PRICES},
st AS (SELECT count(p) AS n, avg(p) AS m, stddev_pop(p) AS sp, stddev_samp(p) AS ss,
              quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.75) AS q3,
              quantile_cont(p, 0.01) AS plo, quantile_cont(p, 0.99) AS phi FROM prices),
b AS (
  SELECT 'IQR' AS method, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
         (SELECT count(*) FROM prices WHERE p < q1 - 1.5 * (q3 - q1) OR p > q3 + 1.5 * (q3 - q1))
           AS k, n FROM st
  UNION ALL
  SELECT 'Z-Score', m - 3 * ss, m + 3 * ss,
         (SELECT count(*) FROM prices WHERE sp > 0 AND abs(p - m) > 3 * sp), n FROM st
  UNION ALL
  SELECT 'Percentiles', plo, phi, (SELECT count(*) FROM prices WHERE p < plo OR p > phi), n
  FROM st)
SELECT method, lower_bound, upper_bound, CAST(k AS BIGINT) AS n_outliers,
       CAST(n - k AS BIGINT) AS n_remaining, 100.0 * k / n AS pct_outliers FROM b"""

TOP_SELLERS_SQL = staging.with_ctes(staging.FILTERED_SALES_CTES + r""",
g AS (
  SELECT 'shop' AS dimension, shop_name_es AS name, coalesce(sum(item_cnt_day), 0) AS total
  FROM filtered WHERE shop_name_es IS NOT NULL GROUP BY shop_name_es
  UNION ALL
  SELECT 'category', item_category_name_es, coalesce(sum(item_cnt_day), 0)
  FROM filtered WHERE item_category_name_es IS NOT NULL GROUP BY item_category_name_es),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY total DESC, name) AS rank
      FROM g)""", r"""
SELECT dimension, CAST(rank AS BIGINT) AS rank, name, CAST(total AS DOUBLE) AS total
FROM r WHERE rank <= 10""")
