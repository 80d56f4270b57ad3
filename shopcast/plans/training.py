"""Model training, selection, tuning and scoring over the feature table.

Every function takes (spark, data_dir).  Models are fitted on the training
months with the preparation fitted there, saved as MLlib pipelines in the
run folder, and loaded again for scoring.
"""

from __future__ import annotations

import random
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import models
from shopcast.operators.forecast import (ar_forecasts, horizon_errors, next_month_rows, one_month_errors,
                                         seasonal_forecasts, unusual_months)
from shopcast.operators.monthly import KEY
from shopcast.operators.preparation import TARGET, train_month_cutoff
from shopcast.plans import preparation, staging
from shopcast.session import dataset_tag, fresh_dir, shared_dir
from shopcast.sources.readers import read_table

_LOCK = threading.RLock()

FOLDS = 3
SEARCH_THREADS = 12
FOREST = models.ForestSettings()
BOOSTING = models.BoostingSettings()


def _register(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder that lists the models saved under a name for this input."""
    return shared_dir(spark, "models", dataset_tag(spark, data_dir), name)


def _save(spark: SparkSession, data_dir: str, name: str, model) -> None:
    """Save a model in a new folder and list it, so this and later jobs find it."""
    path = fresh_dir(spark, "models", name)
    model.write().save(path)
    spark.createDataFrame([(path,)], "path string").withColumn("saved", F.current_timestamp()) \
        .coalesce(1).write.mode("append").json(_register(spark, data_dir, name))


def load_saved(spark: SparkSession, data_dir: str, name: str) -> PipelineModel:
    """The model last saved under a name for this input, by this or an earlier job.

    Raises FileNotFoundError when there is none.
    """
    try:
        newest = spark.read.schema("path string, saved timestamp").json(_register(spark, data_dir, name)) \
            .orderBy(F.desc("saved")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    if newest is None:
        raise FileNotFoundError(f"no trained model {name!r} for {data_dir}")
    return models.load_model(newest.path)


def _fit_and_report(spark, data_dir, regressor, name: str) -> DataFrame:
    state = preparation.fitted_state(spark, data_dir)
    panel = staging.features(spark, data_dir)
    fitted = models.fit(panel, state, regressor)
    _save(spark, data_dir, name, fitted)
    return models.rmse_by_flag(models.predict(fitted, panel, state))


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 100-tree random forest (seed 42) on the training months, save
    it with its feature list and preparation, and report RMSE per flag.

    These errors are optimistic: some features use the row's own label."""
    return _fit_and_report(spark, data_dir, models.forest(FOREST), "forest")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees (100 rounds, rate 0.1, depth 3, seed 42)
    and report RMSE per flag."""
    return _fit_and_report(spark, data_dir, models.boosted_trees(BOOSTING), "boosted_trees")


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row scored by the saved forest, beside key, flag and units.

    Fails when no forest was trained on this input."""
    model = load_saved(spark, data_dir, "forest")
    return models.predict(model, staging.features(spark, data_dir), preparation.fitted_state(spark, data_dir))


def ensure_forest(spark: SparkSession, data_dir: str) -> None:
    """Train and save the forest unless one was saved for this input."""
    with _LOCK:
        try:
            load_saved(spark, data_dir, "forest")
        except FileNotFoundError:
            train_forest_model(spark, data_dir)


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest and the boosted trees, keep the lower validation RMSE
    (the forest wins a tie) and save the chosen model."""
    state = preparation.fitted_state(spark, data_dir)
    panel = staging.features(spark, data_dir)
    candidates = [("random_forest", models.forest(FOREST)),
                  ("boosted_trees", models.boosted_trees(BOOSTING))]
    fitted, scores = [], []
    for name, reg in candidates:
        m = models.fit(panel, state, reg)
        tr, va = models.rmse_pair(models.predict(m, panel, state))
        fitted.append(m)
        scores.append((name, tr, va))
    best = models.select_best(scores)
    _save(spark, data_dir, "selected", fitted[best])
    rows = [(n, tr, va, i == best) for i, (n, tr, va) in enumerate(scores)]
    return spark.createDataFrame(
        rows, "model string, train_rmse double, val_rmse double, chosen boolean")


def _search_rows(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The fitted preparation, and the training rows with features and fold, stored once."""
    preparing = models.preparation_pipeline(preparation.fitted_state(spark, data_dir))
    panel = staging.features(spark, data_dir).withColumn("flag", F.lit("Train"))
    prepare = preparing.fit(panel)

    def build() -> DataFrame:
        folds = preparation.training_folds(spark, data_dir).select(*KEY, "fold")
        return prepare.transform(panel).join(folds, KEY).select(*KEY, TARGET, "features", "fold")
    return prepare, staging.materialize(spark, data_dir, "search_rows", build)


def _regressor(name: str, setting: tuple):
    if name == "random_forest":
        return models.forest(replace(FOREST, num_trees=setting[0], max_depth=setting[1]))
    return models.boosted_trees(replace(BOOSTING, max_iter=setting[0], max_depth=setting[1], step_size=setting[2]))


def _search(spark: SparkSession, data_dir: str, saved_as: str, name: str, settings: list[tuple]) -> list[tuple]:
    """(setting..., mean RMSE over the folds, best) of each setting of a model.

    The best setting, the earlier one of equals, is refitted on all training rows and saved.
    Boosted trees of fewer rounds are the beginning of those of more, so settings that differ
    in the rounds only share their fits.
    """
    prepare, rows = _search_rows(spark, data_dir)
    boosted = name == "boosted_trees"
    kinds = sorted({(max(s[0] for s in settings), *s[1:]) for s in settings}) if boosted else settings

    def errors(job: tuple[tuple, int]) -> list[float]:
        """The error on a fold, for boosted trees after each round."""
        kind, fold = job
        held = rows.where(F.col("fold") == fold)
        fitted = _regressor(name, kind).fit(models.laid_out(rows.where(F.col("fold") != fold)))
        if boosted:
            return [e ** 0.5 for e in fitted.evaluateEachIteration(held, "squared")]
        return [models.rmse(fitted.transform(held))]

    jobs = [(kind, fold) for kind in kinds for fold in range(FOLDS)]
    with ThreadPoolExecutor(SEARCH_THREADS) as pool:
        scored = dict(zip(jobs, pool.map(errors, jobs)))
    kind_of = {s: next(k for k in kinds if k[1:] == s[1:]) if boosted else s for s in settings}
    means = [sum(scored[kind_of[s], fold][s[0] - 1 if boosted else 0] for fold in range(FOLDS)) / FOLDS for s in settings]
    best = min(range(len(settings)), key=lambda i: (means[i], i))
    _save(spark, data_dir, saved_as,
          PipelineModel([*prepare.stages, _regressor(name, settings[best]).fit(models.laid_out(rows))]))
    return [(*s, mean, i == best) for i, (s, mean) in enumerate(zip(settings, means))]


def grid_search(spark: SparkSession, data_dir: str, trees: tuple[int, ...] = (100, 200),
                depths: tuple[int, ...] = (10, 20)) -> DataFrame:
    """Three-fold cross-validated RMSE of the forest over numbers of trees x
    depths; the best setting is refitted on all training rows and saved."""
    return spark.createDataFrame(
        _search(spark, data_dir, "grid_search", "random_forest", list(product(trees, depths))),
        "num_trees bigint, max_depth bigint, mean_cv_rmse double, best boolean")


def random_search(spark: SparkSession, data_dir: str, n_iter: int = 10,
                  rounds: tuple[int, ...] = (100, 200), depths: tuple[int, ...] = (3, 6),
                  rates: tuple[float, ...] = (0.01, 0.1)) -> DataFrame:
    """Three-fold cross-validated RMSE of boosted trees over a seeded sample of
    at most ``n_iter`` settings of rounds x depth x rate; the best is refitted
    on all training rows and saved."""
    space = list(product(rounds, depths, rates))
    sampled = sorted(random.Random(42).sample(space, min(n_iter, len(space))))
    return spark.createDataFrame(
        _search(spark, data_dir, "random_search", "boosted_trees", sampled),
        "max_iter bigint, max_depth bigint, step_size double, mean_cv_rmse double, best boolean")


# Search spaces by model name; the last-named value varies fastest.
SEARCH_SPACES = {
    "random_forest": {"num_trees": [100, 200], "max_depth": [10, 20]},
    "boosted_trees": {"num_trees": [100, 200], "max_depth": [3, 6], "step_size": [0.01, 0.1]},
}


def tune_selected_model(spark: SparkSession, data_dir: str,
                        spaces: dict[str, dict[str, list]] | None = None) -> DataFrame:
    """Choose the better of the forest and the boosted trees, then tune it over its own search space.

    One row per setting with its cross-validated RMSE; the best one is refitted on all
    training rows, saved, and scored on the validation months.  A model without a search
    space keeps its own settings.
    """
    name = select_model(spark, data_dir).where("chosen").first()["model"]
    own = {"num_trees": FOREST.num_trees, "max_depth": FOREST.max_depth} if name == "random_forest" else \
        {"num_trees": BOOSTING.max_iter, "max_depth": BOOSTING.max_depth, "step_size": BOOSTING.step_size}
    space = {k: [v] for k, v in own.items()} | (SEARCH_SPACES if spaces is None else spaces).get(name, {})
    settings = list(product(*[space[k] for k in own]))
    found = _search(spark, data_dir, "tuned", name, settings)
    _, error = models.rmse_pair(models.predict(load_saved(spark, data_dir, "tuned"), staging.features(spark, data_dir),
                                               preparation.fitted_state(spark, data_dir)))
    rows = [(name, i, s[0], s[1], s[2] if len(s) > 2 else None, cv, best, error if best else None)
            for i, (*s, cv, best) in enumerate(found, 1)]
    return spark.createDataFrame(rows, "model string, setting bigint, num_trees bigint, max_depth bigint, "
                                       "step_size double, mean_cv_rmse double, best boolean, val_rmse double")


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted units for every forecast pair in the month after the history.

    Each pair gets the feature row its series would have next month: lags
    from its last active months, whole-history totals, its last mean price,
    and its main category's mean; pairs that never sold get the training
    fills.  The saved forest scores the rows.
    """
    pairs = read_table(spark, data_dir, "forecast_pairs")
    series = pairs.select("shop_id", "item_id").distinct()
    rows = next_month_rows(staging.features(spark, data_dir), series)
    ensure_forest(spark, data_dir)
    scored = load_saved(spark, data_dir, "forest").transform(
        rows.withColumn("flag", F.lit("Forecast")).withColumn(TARGET, F.lit(None).cast("double")))
    return pairs.select("ID", "shop_id", "item_id").join(scored, ["shop_id", "item_id"]) \
        .select("ID", "shop_id", "item_id", "date_block_num",
                F.col(models.PREDICTION).cast("double").alias("item_cnt_month"))


def seasonal_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's units for every shop-item series by additive seasonal
    exponential smoothing (period 12, no trend), tuned per series."""
    return seasonal_forecasts(staging.panel(spark, data_dir))


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's units for every shop-item series by an AR(5) model on
    month-to-month differences, fitted per series by least squares."""
    return ar_forecasts(staging.panel(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of both per-series models for each of the last three months."""
    return one_month_errors(staging.panel(spark, data_dir))


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str, months: int | None = None) -> DataFrame:
    """Error of both per-series models by months ahead, with the last ``months`` hidden.

    By default those are the months after the training months."""
    panel = staging.panel(spark, data_dir)
    last = panel.agg(F.max("date_block_num")).first()[0] or 0
    if months is None:
        months = last - (train_month_cutoff(panel)[0] or 0)
    return horizon_errors(panel, last - months, months)


def flag_unusual_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a shop's units of a category break the pattern that both time-series models
    expected; the other months are listed too, with ``unusual`` false."""
    units = staging.panel(spark, data_dir).where(F.col("main_category_id").isNotNull()) \
        .groupBy("date_block_num", "shop_id", F.col("main_category_id").alias("item_id")).agg(F.sum(TARGET).alias(TARGET))
    return unusual_months(units).withColumnRenamed("item_id", "main_category_id")
