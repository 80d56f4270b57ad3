"""Results-dashboard jobs over an uploaded forecast results table.

Every function takes (spark, data_dir) and reads ``forecast_results`` (and,
for month labels, the sales calendar) from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators import results
from shopcast.operators.cleaning import month_lookup
from shopcast.operators.profiling import describe_numeric
from shopcast.plans import staging
from shopcast.session import fresh_dir
from shopcast.sources.readers import read_csv, read_table
from shopcast.sources.schemas import FORECAST_RESULTS
from shopcast.sources.sinks import write_csv, write_parquet

# Settings of the dashboard's split selector and drill-down widgets.
FILTER_OPTION = "Test"
DRILLDOWN_OPTION = "Todos"
DRILLDOWN_SHOP = 25
DRILLDOWN_ITEM = 0


def uploaded_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_results")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five uploaded result rows by id."""
    return results.preview(uploaded_results(spark, data_dir), 5)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shops, items and months of the uploaded results."""
    return results.distinct_keys(uploaded_results(spark, data_dir))


def filter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded result rows of the selected split."""
    return results.filter_split(uploaded_results(spark, data_dir), FILTER_OPTION)


def series_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted history of the selected shop and item."""
    return results.series_drilldown(uploaded_results(spark, data_dir), DRILLDOWN_OPTION,
                                    DRILLDOWN_SHOP, DRILLDOWN_ITEM)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R² of the uploaded predictions per split and overall."""
    return results.regression_metrics(uploaded_results(spark, data_dir))


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard: stores the preview and the numeric summary of the
    unfiltered table, and returns the rounded metric tiles per option."""
    res = uploaded_results(spark, data_dir)
    out = fresh_dir(spark, "dashboard")
    write_parquet(results.preview(res, 5), f"{out}/preview")
    write_parquet(describe_numeric(res), f"{out}/summary")
    return results.dashboard_metrics(res)


def attach_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded results with the year-month label of their month index."""
    return results.attach_month(uploaded_results(spark, data_dir),
                                month_lookup(staging.sales(spark, data_dir)))


def monthly_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted units per month and split of the uploaded results."""
    labelled = results.attach_month(uploaded_results(spark, data_dir),
                                    month_lookup(staging.sales(spark, data_dir)))
    return results.monthly_totals(labelled)


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results as a headed CSV folder and read it back with the
    declared schema; the rows equal the input exactly."""
    path = fresh_dir(spark, "forecast-results-csv")
    write_csv(uploaded_results(spark, data_dir), path)
    return read_csv(spark, path, FORECAST_RESULTS)


# Reference SQL (DuckDB dialect).
_RESULTS = ("SELECT id, date_block_num, shop_id, item_id, categoria_moda, item_moda, "
            "CASE WHEN isnan(item_cnt_month) THEN NULL ELSE item_cnt_month END AS item_cnt_month, "
            "CASE WHEN isnan(y_predict) THEN NULL ELSE y_predict END AS y_predict, flag "
            "FROM forecast_results")

PREVIEW_SQL = f"SELECT * FROM ({_RESULTS}) ORDER BY id LIMIT 5"

DISTINCT_KEYS_SQL = f"""
WITH r AS ({_RESULTS})
SELECT DISTINCT 'shop_id' AS key_name, shop_id AS value FROM r WHERE shop_id IS NOT NULL
UNION SELECT DISTINCT 'item_id', item_id FROM r WHERE item_id IS NOT NULL
UNION SELECT DISTINCT 'date_block_num', date_block_num FROM r WHERE date_block_num IS NOT NULL"""

FILTER_SPLIT_SQL = f"SELECT * FROM ({_RESULTS}) WHERE flag = 'Test'"

SERIES_DRILLDOWN_SQL = f"SELECT * FROM ({_RESULTS}) WHERE shop_id = 25 AND item_id = 0"

_METRICS = """
  SELECT {label}, CAST(count(*) AS BIGINT) AS n, avg(abs(y_predict - item_cnt_month)) AS mae,
         sqrt(avg(pow(y_predict - item_cnt_month, 2))) AS rmse,
         CASE WHEN var_pop(item_cnt_month) > 0
              THEN 1 - sum(pow(y_predict - item_cnt_month, 2))
                       / (var_pop(item_cnt_month) * count(*))
              WHEN sum(pow(y_predict - item_cnt_month, 2)) = 0 THEN 1.0 ELSE 0.0 END AS r2
  FROM u {where} {group}"""

REGRESSION_METRICS_SQL = (f"WITH u AS (SELECT * FROM ({_RESULTS}) WHERE y_predict IS NOT NULL)\n"
                          + _METRICS.format(label="flag AS split",
                                            where="WHERE flag IN ('Train', 'Test')",
                                            group="GROUP BY flag")
                          + "\nUNION ALL\n"
                          + _METRICS.format(label="'Todos'", where="", group="HAVING count(*) > 0"))

DASHBOARD_METRICS_SQL = f"""
SELECT split AS option, n, round_even(mae, 2) AS mae, round_even(rmse, 2) AS rmse,
       round_even(r2, 2) AS r2
FROM ({REGRESSION_METRICS_SQL})"""

_MONTHS = staging.CLEANED_SALES_CTES + r""",
base AS (SELECT min(year(date)) AS y0 FROM clean),
months AS (
  SELECT DISTINCT CAST((year(c.date) - b.y0) * 12 + month(c.date) AS BIGINT) AS date_block_num,
         c.month_year
  FROM clean c, base b)"""

ATTACH_MONTH_SQL = staging.with_ctes(_MONTHS + f""",
r AS ({_RESULTS})""", """
SELECT r.*, m.month_year FROM r LEFT JOIN months m USING (date_block_num)""")

MONTHLY_ACTUAL_VS_PREDICTED_SQL = staging.with_ctes(_MONTHS + f""",
r AS ({_RESULTS})""", """
SELECT m.month_year, r.flag, sum(r.item_cnt_month) AS item_cnt_month,
       sum(r.y_predict) AS y_predict
FROM r JOIN months m USING (date_block_num)
GROUP BY m.month_year, r.flag""")

EXPORT_RESULTS_CSV_SQL = _RESULTS
