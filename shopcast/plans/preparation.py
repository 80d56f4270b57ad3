"""Preparation reports over the stored monthly feature table.

Every function takes (spark, data_dir).  Statistics are fitted on the
training months (the first 80% of distinct months) only.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import preparation as prep
from shopcast.operators.monthly import KEY
from shopcast.operators.ordering import contiguous_folds, ordered_position
from shopcast.plans import staging
from shopcast.session import dataset_tag, fresh_dir, run_dir
from shopcast.sources.sinks import write_parquet

_LOCK = threading.Lock()
_STATES: dict[str, prep.PreparationState] = {}


def fitted_state(spark: SparkSession, data_dir: str) -> prep.PreparationState:
    """The preparation fitted on the stored feature table, once per run; the
    fitted state is stored as JSON beside the prepared table."""
    path = run_dir(spark, "prepared", dataset_tag(spark, data_dir))
    with _LOCK:
        if path not in _STATES:
            state = prep.fit_preparation(staging.features(spark, data_dir))
            spark.createDataFrame([(state.to_json(),)], "state string") \
                .coalesce(1).write.mode("overwrite").text(f"{path}/state")
            _STATES[path] = state
        return _STATES[path]


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct month with its split and panel row count."""
    panel = staging.panel(spark, data_dir)
    cutoff, _ = prep.train_month_cutoff(panel)
    return (panel.groupBy("date_block_num").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select("date_block_num", prep.split_flag(cutoff, "train", "validation").alias("split"),
                    "rows"))


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: the fitted null fill and how many panel nulls it fills."""
    state = fitted_state(spark, data_dir)
    panel = staging.features(spark, data_dir)
    counts = panel.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in prep.FILLED])
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(state.null_fills[c]).cast("double").alias("fill_value"),
                        F.col(c).cast("bigint").alias("nulls_filled")) for c in prep.FILLED]
    return counts.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def replace_infinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: the fitted infinity fill and how many infinities it replaces."""
    state = fitted_state(spark, data_dir)
    panel = staging.features(spark, data_dir)
    inf = F.lit(float("inf"))
    counts = panel.agg(*[F.count_if(F.abs(state.filled(c)) == inf).alias(c) for c in prep.FILLED])
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(state.inf_fills[c]).cast("double").alias("fill_value"),
                        F.col(c).cast("bigint").alias("infinities_replaced"))
               for c in prep.FILLED]
    return counts.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """|Pearson r| for every ordered pair of the panel's numeric candidates."""
    return prep.correlation_pairs(staging.features(spark, data_dir), prep.CANDIDATES)


def prune_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: its position, largest |r| with an earlier candidate, and
    whether it is dropped."""
    state = fitted_state(spark, data_dir)
    rows = [(c, i + 1, state.max_abs_corr[c], c not in state.kept)
            for i, c in enumerate(prep.CANDIDATES)]
    return spark.createDataFrame(
        rows, "column_name string, position bigint, max_abs_corr double, dropped boolean")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept, scaled feature: training mean, population std and scale."""
    state = fitted_state(spark, data_dir)
    rows = [(c, state.means[c], state.stds[c], state.scale(c)) for c in state.scaled]
    return spark.createDataFrame(rows, "column_name string, mean double, std double, scale double")


def prepared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared wide table (key, flag, label, scaled kept features),
    stored once per run."""
    state = fitted_state(spark, data_dir)
    return staging.materialize(spark, data_dir, "prepared_wide",
                               lambda: prep.prepare(staging.features(spark, data_dir), state))


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows in long form (K, flag, feature, value, unscaled label),
    written as a table; the fitted state is stored beside it."""
    state = fitted_state(spark, data_dir)
    long = prep.prepared_long(prepared_table(spark, data_dir), state)
    path = fresh_dir(spark, "prepared-long")
    write_parquet(long, path)
    return spark.read.parquet(path)


def model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, label and the nine columns a model may use, values unchanged."""
    return staging.features(spark, data_dir).select(*KEY, prep.TARGET, *prep.MODEL_COLUMNS)


def cv_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Training rows in K order split into k contiguous, unshuffled folds."""
    return training_folds(spark, data_dir, k).select(*KEY, "fold")


def training_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    state = fitted_state(spark, data_dir)
    train = prepared_table(spark, data_dir).where(F.col("flag") == "Train")
    n = train.count()
    placed = ordered_position(train, [], KEY)
    return contiguous_folds(placed, n, k).drop("_pos")


# Reference SQL (DuckDB dialect).
_TRAIN_CTES = staging.FEATURE_CTES + r""",
months AS (
  SELECT date_block_num, row_number() OVER (ORDER BY date_block_num) AS rn,
         count(*) OVER () AS n
  FROM (SELECT DISTINCT date_block_num FROM features)),
train AS (
  SELECT f.* FROM features f JOIN months m USING (date_block_num) WHERE m.rn <= (m.n * 4) // 5)"""

CHRONOLOGICAL_SPLIT_SQL = staging.with_ctes(_TRAIN_CTES, r"""
SELECT m.date_block_num, CASE WHEN m.rn <= (m.n * 4) // 5 THEN 'train' ELSE 'validation' END
       AS split, CAST(count(*) AS BIGINT) AS rows
FROM features f JOIN months m USING (date_block_num)
GROUP BY m.date_block_num, m.rn, m.n""")


def _null_fill_sql(c: str) -> str:
    if c in prep.LAG_COLUMNS:
        return "0.0"
    return f"(SELECT quantile_cont({c}, 0.5) FROM train)"


IMPUTE_MISSING_SQL = staging.with_ctes(_TRAIN_CTES, "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({_null_fill_sql(c)} AS DOUBLE) AS fill_value, "
    f"CAST((SELECT count(*) FROM features WHERE {c} IS NULL) AS BIGINT) AS nulls_filled"
    for c in prep.FILLED))

_FILLED_CTES = (
    _TRAIN_CTES + ",\nfills AS (SELECT "
    + ", ".join(f"CAST({_null_fill_sql(c)} AS DOUBLE) AS {c}" for c in prep.FILLED) + "),\n"
    + "train_filled AS (SELECT t.date_block_num, t.item_cnt_month, "
    + ", ".join(f"coalesce(t.{c}, fills.{c}) AS {c}" for c in prep.FILLED)
    + " FROM train t, fills),\n"
    + "all_filled AS (SELECT "
    + ", ".join(f"coalesce(t.{c}, fills.{c}) AS {c}" for c in prep.FILLED)
    + " FROM features t, fills)")

REPLACE_INFINITE_SQL = staging.with_ctes(_FILLED_CTES, "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST((SELECT quantile_cont(CASE WHEN isfinite({c}) THEN {c} END, "
    f"0.5) FROM train_filled) AS DOUBLE) AS fill_value, CAST((SELECT count(*) FROM all_filled "
    f"WHERE isinf({c})) AS BIGINT) AS infinities_replaced" for c in prep.FILLED))


def _abs_corr_sql(a: str, b: str) -> str:
    both = f"isfinite(CAST({a} AS DOUBLE)) AND isfinite(CAST({b} AS DOUBLE))"
    xa = f"CASE WHEN {both} THEN CAST({a} AS DOUBLE) END"
    xb = f"CASE WHEN {both} THEN CAST({b} AS DOUBLE) END"
    sxx, syy, sxy = f"regr_sxx({xb}, {xa})", f"regr_syy({xb}, {xa})", f"regr_sxy({xb}, {xa})"
    return f"CASE WHEN {sxx} > 0 AND {syy} > 0 THEN abs({sxy} / sqrt({sxx} * {syy})) END"


CORRELATION_MATRIX_SQL = staging.with_ctes(staging.FEATURE_CTES, "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_abs_corr_sql(a, b)} AS abs_corr FROM features"
    for a in prep.CANDIDATES for b in prep.CANDIDATES))

_INF_FILL = (
    ",\ninf_fills AS (SELECT "
    + ", ".join(f"quantile_cont(CASE WHEN isfinite({c}) THEN {c} END, 0.5) AS {c}"
                for c in prep.FILLED)
    + " FROM train_filled),\nprepared_train AS (SELECT f.date_block_num, f.item_cnt_month, "
    + ", ".join(f"CASE WHEN isinf(f.{c}) THEN i.{c} ELSE f.{c} END AS {c}" for c in prep.FILLED)
    + " FROM train_filled f, inf_fills i)")

_PAIRS = [(i, j) for j in range(len(prep.CANDIDATES)) for i in range(j)]

PRUNE_CORRELATED_SQL = staging.with_ctes(
    _FILLED_CTES + _INF_FILL
    + ",\nr AS (SELECT " + ", ".join(
        f"{_abs_corr_sql(prep.CANDIDATES[i], prep.CANDIDATES[j])} AS r{i}_{j}" for i, j in _PAIRS)
    + " FROM prepared_train),\nm AS (" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({j + 1} AS BIGINT) AS position, "
        + ("CAST(NULL AS DOUBLE)" if j == 0 else
           "(SELECT max(v) FROM (VALUES " + ", ".join(f"(r{i}_{j})" for i in range(j)) + ") t(v))")
        + " AS max_abs_corr FROM r" for j, c in enumerate(prep.CANDIDATES)) + ")",
    "SELECT column_name, position, max_abs_corr, coalesce(max_abs_corr > 0.8, false) "
    "AND column_name <> 'item_cnt_month' AS dropped FROM m")

MODEL_COLUMNS_SQL = staging.with_ctes(
    staging.FEATURE_CTES,
    "SELECT date_block_num, shop_id, item_id, item_cnt_month, " + ", ".join(prep.MODEL_COLUMNS)
    + " FROM features")

CV_FOLDS_SQL = staging.with_ctes(_TRAIN_CTES + r""",
ordered AS (
  SELECT date_block_num, shop_id, item_id,
         row_number() OVER (ORDER BY date_block_num, shop_id, item_id) - 1 AS pos,
         count(*) OVER () AS n
  FROM train)""", r"""
SELECT date_block_num, shop_id, item_id,
       CAST(CASE WHEN pos < n // 3 + (CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END) THEN 0
                 WHEN pos < 2 * (n // 3) + (CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END)
                                         + (CASE WHEN n % 3 > 1 THEN 1 ELSE 0 END) THEN 1
                 ELSE 2 END AS INT) AS fold
FROM ordered""")

