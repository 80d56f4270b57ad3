"""Loading, validation, cleaning, translation and enrichment jobs.

Every function takes (spark, data_dir) and returns a DataFrame; jobs that
store tables write them in the run folder under the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.functions.dates import parse_day_first
from shopcast.operators import cleaning
from shopcast.operators.shops import kept_shop_ids, restate_shops
from shopcast.operators.translation import translate_column, translated_names
from shopcast.operators.validation import TableValidationError, validation_report
from shopcast.plans import staging
from shopcast.session import dataset_tag, run_dir
from shopcast.sources.readers import read_table
from shopcast.sources.schemas import RAW_INPUTS, SCHEMAS, sql_type_name
from shopcast.sources.sinks import write_parquet

INGEST_REPORT_SCHEMA = ("table_name string, column_name string, row_count bigint, "
                        "null_count bigint, bad_count bigint")


def _column_counts(df: DataFrame, table: str) -> DataFrame:
    """One row of counts for a table: rows, nulls per column, bad dates."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{i}"))
    if table == "sales_train":
        d = F.col("date")
        aggs.append(F.count_if(d.isNotNull() & parse_day_first(d).isNull()).alias("bad"))
    else:
        aggs.append(F.lit(0).cast("bigint").alias("bad"))
    return df.agg(*aggs)


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five raw inputs with declared types, validate them, store each
    as a table, and report rows, nulls and bad values per column.

    Fails, writing nothing, when a table is empty, lacks a declared column
    or has an entirely null column.  A NaN double is stored and counted as
    null.  The per-table counts are one aggregation pass, kept cached (one
    row per table) for both the validation and the report.
    """
    tables = {name: read_table(spark, data_dir, name) for name in RAW_INPUTS}
    counts = {}
    for name, df in tables.items():
        c = _column_counts(df, name).cache()
        row = c.first()
        if row["rows"] == 0:
            raise TableValidationError(f"table {name} is empty")
        empty = [col for i, col in enumerate(df.columns) if row[f"null_{i}"] == row["rows"]]
        if empty:
            raise TableValidationError(f"table {name} has all-null columns {empty}")
        counts[name] = c
    out_root = run_dir(spark, "raw", dataset_tag(spark, data_dir))
    for name, df in tables.items():
        write_parquet(df, f"{out_root}/{name}")
    parts = []
    for name, c in counts.items():
        cols = SCHEMAS[name].fieldNames()
        stacked = c.select(*[F.struct(F.lit(col).alias("column_name"),
                                      F.col(f"null_{i}").cast("bigint").alias("null_count"),
                                      (F.col("bad") if col == "date" else F.lit(0))
                                      .cast("bigint").alias("bad_count")).alias(f"s{i}")
                             for i, col in enumerate(cols)], "rows")
        parts.append(stacked.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[F.col(f"s{i}") for i in range(len(cols))])).alias("s"), "rows")
            .select("table_name", "s.column_name", F.col("rows").cast("bigint").alias("row_count"),
                    "s.null_count", "s.bad_count"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def clean_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-dated daily sales with the parsed day and its month label; the
    other rows are stored in a quarantine table with a reason."""
    return staging.cleaned(spark, data_dir).select(*cleaning.CLEAN_COLUMNS)


def translate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops and categories with Spanish names from the lookup; untranslated
    names pass through unchanged."""
    return translated_names(read_table(spark, data_dir, "shops"),
                            read_table(spark, data_dir, "item_categories"),
                            staging.lookup(spark, data_dir))


def translate_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog item with its Spanish name, falling back to the original.

    The lookup is joined on the exact name, so items sharing a name share
    the translation and each name is resolved by one hash-table probe.
    """
    items = read_table(spark, data_dir, "item_catalog").select("item_id", "item_name")
    return translate_column(items, "item_name", staging.lookup(spark, data_dir), "item_name_es")


def enrich_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily sales joined to shop, item and category with Spanish names."""
    return staging.enriched(spark, data_dir)


def filter_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched daily sales without z-score price outliers (|z| > 3)."""
    return staging.filtered(spark, data_dir)


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows or columns of the daily sales breaking each validation rule."""
    return validation_report(read_table(spark, data_dir, "sales_train", complete=False))


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored sale-day text with its parsed day, validity and rows."""
    return cleaning.parse_date_texts(staging.sales(spark, data_dir))


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid sale day with its year-month label."""
    return cleaning.month_labels(staging.sales(spark, data_dir))


def month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed month index per calendar month and rows whose stored index disagrees."""
    return cleaning.month_index_report(staging.sales(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, year, quarter, weekday (Monday 0) and weekend flag per valid day."""
    return cleaning.calendar_features(staging.sales(spark, data_dir))


def month_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month index (January of the first valid year = 1) to year-month label."""
    return cleaning.month_lookup(staging.sales(spark, data_dir))


def clip_prices(spark: SparkSession, data_dir: str, lower: float = 0.0,
                upper: float = 50000.0) -> DataFrame:
    """Daily sales with unit prices clamped into [lower, upper]."""
    return cleaning.clip_values(staging.sales(spark, data_dir), "item_price", lower, upper)


def zero_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with negative unit counts (returns) set to zero."""
    return cleaning.zero_returns(staging.sales(spark, data_dir))


def merge_duplicate_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily sales in which a shop listed under several ids counts as one.

    Stores the ids kept for each shop (stage ``kept_shop_ids``) and the restated sales."""
    sales = staging.cleaned(spark, data_dir)
    kept = staging.materialize(spark, data_dir, "kept_shop_ids",
                               lambda: kept_shop_ids(read_table(spark, data_dir, "shops"), sales))
    columns = ["date", "date_block_num", "shop_id", "original_shop_id", "item_id", "item_price", "item_cnt_day",
               "month_year"]
    return staging.materialize(spark, data_dir, "restated_sales", lambda: restate_shops(sales, kept).select(columns))


# Reference SQL (DuckDB dialect).
MERGE_DUPLICATE_SHOPS_SQL = staging.with_ctes(staging.CLEANED_SALES_CTES + r""",
ids AS (SELECT shop_id, min(shop_name) AS shop_name FROM shops GROUP BY shop_id),
keyed AS (
  SELECT shop_id, regexp_replace(lower(nfc_normalize(shop_name)), '[^\p{L}\p{N}]', '', 'g') AS name_key,
         (SELECT max(date) FROM clean c WHERE c.shop_id = ids.shop_id) AS last_sale
  FROM ids),
kept AS (
  SELECT shop_id AS original_shop_id,
         first_value(shop_id) OVER (PARTITION BY name_key, CASE WHEN name_key = '' THEN shop_id END
                                    ORDER BY last_sale DESC NULLS LAST, shop_id) AS kept_id
  FROM keyed)""", r"""
SELECT date, date_block_num, coalesce(k.kept_id, c.shop_id) AS shop_id, c.shop_id AS original_shop_id, item_id,
       item_price, item_cnt_day, month_year
FROM clean c LEFT JOIN kept k ON k.original_shop_id = c.shop_id""")

_VALID = r"regexp_full_match({c}, '[0-9]{{1,2}}\.[0-9]{{1,2}}\.[0-9]{{4}}')"
_PARSE = ("CAST(CASE WHEN " + _VALID + " THEN try_strptime({c}, '%d.%m.%Y') END AS DATE)")


def _null_count(col: str, is_double: bool) -> str:
    cond = f"{col} IS NULL" + (f" OR isnan({col})" if is_double else "")
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


def _raw_ingest_sql() -> str:
    parts = []
    for t in RAW_INPUTS:
        for f in SCHEMAS[t].fields:
            dbl = sql_type_name(f.dataType) == "DOUBLE"
            bad = ("CAST(count(*) FILTER (WHERE date IS NOT NULL AND "
                   + _PARSE.format(c="date") + " IS NULL) AS BIGINT)"
                   if (t == "sales_train" and f.name == "date") else "CAST(0 AS BIGINT)")
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"CAST(count(*) AS BIGINT) AS row_count, "
                         f"{_null_count(f.name, dbl)} AS null_count, {bad} AS bad_count "
                         f"FROM {t}")
    return "\nUNION ALL\n".join(parts)


RAW_INGEST_SQL = _raw_ingest_sql()

CLEAN_SALES_SQL = staging.with_ctes(staging.CLEANED_SALES_CTES, "SELECT * FROM clean")

TRANSLATE_NAMES_SQL = staging.with_ctes(staging.FILTERED_SALES_CTES, r"""
SELECT 'shop' AS kind, shop_id AS id, shop_name AS name, shop_name_es AS name_es FROM shops_es
UNION ALL
SELECT 'category', item_category_id, item_category_name, item_category_name_es FROM cats_es""")

TRANSLATE_ITEM_NAMES_SQL = staging.with_ctes(staging.FILTERED_SALES_CTES, r"""
SELECT i.item_id, i.item_name, coalesce(l.translated_text, i.item_name) AS item_name_es
FROM item_catalog i LEFT JOIN lookup l ON i.item_name = l.source_text""")

ENRICH_SALES_SQL = staging.with_ctes(staging.FILTERED_SALES_CTES, "SELECT * FROM enriched")

PRICE_OUTLIER_FILTER_SQL = staging.with_ctes(staging.FILTERED_SALES_CTES,
                                             "SELECT * FROM filtered")

VALIDATE_TABLE_SQL = staging.with_ctes(staging.CLEANED_SALES_CTES, r"""
SELECT 'empty_table' AS rule, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT)
  AS violations FROM sales
UNION ALL SELECT 'missing_column', CAST(0 AS BIGINT)
UNION ALL SELECT 'all_null_column', CAST(
  (count(date) = 0)::INT + (count(date_block_num) = 0)::INT + (count(shop_id) = 0)::INT
  + (count(item_id) = 0)::INT + (count(item_price) = 0)::INT + (count(item_cnt_day) = 0)::INT
  AS BIGINT) FROM sales
UNION ALL SELECT 'bad_date', CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) FROM parsed""")

PARSE_DATES_SQL = (
    "SELECT date AS date_text, " + _PARSE.format(c="date") + " AS date, "
    + _PARSE.format(c="date") + " IS NOT NULL AS valid, CAST(count(*) AS BIGINT) AS rows "
    "FROM sales_train GROUP BY date")

MONTH_LABEL_SQL = staging.with_ctes(staging.CLEANED_SALES_CTES,
                                    "SELECT DISTINCT date, month_year FROM clean")

MONTH_INDEX_SQL = staging.with_ctes(staging.CLEANED_SALES_CTES + r""",
base AS (SELECT min(year(date)) AS y0 FROM clean),
indexed AS (
  SELECT c.*, CAST((year(c.date) - b.y0) * 12 + month(c.date) AS BIGINT) AS idx
  FROM clean c, base b)""", r"""
SELECT month_year, idx AS date_block_num, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_block_num IS NULL OR date_block_num <> idx - 1)
            AS BIGINT) AS mismatched_rows
FROM indexed GROUP BY month_year, idx""")

CALENDAR_FEATURES_SQL = staging.with_ctes(staging.CLEANED_SALES_CTES, r"""
SELECT DISTINCT date, CAST(month(date) AS INT) AS month, CAST(year(date) AS INT) AS year,
       CAST(quarter(date) AS INT) AS quarter, CAST(isodow(date) - 1 AS INT) AS day_of_week,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend
FROM clean""")

MONTH_LOOKUP_SQL = staging.with_ctes(staging.CLEANED_SALES_CTES + r""",
base AS (SELECT min(year(date)) AS y0 FROM clean)""", r"""
SELECT DISTINCT CAST((year(c.date) - b.y0) * 12 + month(c.date) AS BIGINT) AS date_block_num,
       c.month_year
FROM clean c, base b""")

CLIP_VALUES_SQL = staging.with_ctes(staging.CLEANED_SALES_CTES, r"""
SELECT date, date_block_num, shop_id, item_id,
       CASE WHEN item_price < 0 THEN 0.0 WHEN item_price > 50000 THEN 50000.0
            ELSE item_price END AS item_price, item_cnt_day
FROM sales""")

ZERO_RETURNS_SQL = staging.with_ctes(staging.CLEANED_SALES_CTES, r"""
SELECT date, date_block_num, shop_id, item_id, item_price,
       CASE WHEN item_cnt_day < 0 THEN 0.0 ELSE item_cnt_day END AS item_cnt_day
FROM sales""")
