"""Report stage: labelled, scored results and the whole forecasting run.

Every function takes (spark, data_dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators.monthly import KEY
from shopcast.operators.ordering import row_ids
from shopcast.operators.preparation import train_month_cutoff
from shopcast.operators.series import add_sales_lags
from shopcast.plans import features, staging, training
from shopcast.session import fresh_dir
from shopcast.sources.sinks import write_csv, write_parquet

RESULT_COLUMNS = ["id", "date_block_num", "shop_id", "item_id", "categoria_moda", "item_moda",
                  "item_cnt_month", "y_predict", "flag"]


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation rows stacked with their flag, with the row's
    previous active month's units as a stand-in prediction."""
    panel = staging.panel(spark, data_dir)
    cutoff, _ = train_month_cutoff(panel)
    panel = add_sales_lags(panel.select(*KEY, "item_cnt_month"))
    train = panel.where(F.col("date_block_num") <= F.lit(cutoff)) if cutoff is not None \
        else panel.limit(0)
    valid = panel.where(F.col("date_block_num") > F.lit(cutoff)) if cutoff is not None else panel
    cols = [*KEY, "item_cnt_month", F.col("sales_lag_1m").alias("y_predict")]
    stacked = train.select(*cols).withColumn("flag", F.lit("Train")).unionByName(
        valid.select(*cols).withColumn("flag", F.lit("Test")), allowMissingColumns=True)
    return stacked.select(*KEY, "flag", "item_cnt_month", "y_predict")


def _label(scored: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    labels = features.modal_labels(spark, data_dir)
    ids = row_ids(staging.panel(spark, data_dir).select(*KEY))
    return (scored.join(labels, KEY, "inner").join(ids, KEY, "inner")
            .select(*RESULT_COLUMNS))


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scored rows matched to modal names and row ids: the final
    results layout."""
    return _label(union_splits(spark, data_dir), spark, data_dir)


def score_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions, row ids and modal names for every panel row,
    written as the final results CSV folder."""
    training.ensure_forest(spark, data_dir)
    scored = training.batch_predict(spark, data_dir)
    results = _label(scored, spark, data_dir)
    out = fresh_dir(spark, "results")
    write_parquet(results, f"{out}/results")
    stored = spark.read.parquet(f"{out}/results").select(*RESULT_COLUMNS)
    write_csv(stored, f"{out}/results_csv")
    return stored


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run: clean (with quarantine), enrich, filter, build features,
    prepare, train and save the forest, score and write results, then the
    monthly totals of actual against predicted units per split."""
    staging.quarantined(spark, data_dir)
    results = score_results(spark, data_dir)
    months = staging.month_calendar(spark, data_dir)
    report = (results.join(months, "date_block_num", "left")
              .groupBy("month_year", "flag")
              .agg(F.sum("item_cnt_month").alias("item_cnt_month"),
                   F.sum("y_predict").alias("y_predict")))
    out = fresh_dir(spark, "monthly-report")
    write_parquet(report, out)
    return spark.read.parquet(out).select("month_year", "flag", "item_cnt_month", "y_predict")


# Reference SQL (DuckDB dialect).
_SPLIT_CTES = staging.FEATURE_CTES + r""",
months AS (
  SELECT date_block_num, row_number() OVER (ORDER BY date_block_num) AS rn,
         count(*) OVER () AS n
  FROM (SELECT DISTINCT date_block_num FROM features)),
stacked AS (
  SELECT f.date_block_num, f.shop_id, f.item_id,
         CASE WHEN m.rn <= (m.n * 4) // 5 THEN 'Train' ELSE 'Test' END AS flag,
         f.item_cnt_month, f.sales_lag_1m AS y_predict
  FROM features f JOIN months m USING (date_block_num))"""

UNION_SPLITS_SQL = staging.with_ctes(_SPLIT_CTES, "SELECT * FROM stacked")

LABEL_PREDICTIONS_SQL = staging.with_ctes(_SPLIT_CTES, r"""
SELECT CAST(row_number() OVER (ORDER BY date_block_num, shop_id, item_id) - 1 AS BIGINT) AS id,
       s.date_block_num, s.shop_id, s.item_id, l.categoria_moda, l.item_moda,
       s.item_cnt_month, s.y_predict, s.flag
FROM stacked s JOIN (""" + features.MODAL_LABELS_SQL + r""") l
  USING (date_block_num, shop_id, item_id)""")
