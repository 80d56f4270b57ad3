"""Training, scoring, searches and reports with small models on the smallest tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from shopcast.plans import preparation, training

KEY = ["date_block_num", "shop_id", "item_id"]


def test_the_model_with_the_lower_validation_error_is_chosen(spark, small_dir):
    rows = training.select_model(spark, small_dir).collect()
    assert {r["model"] for r in rows} == {"random_forest", "boosted_trees"}
    assert [r["val_rmse"] for r in rows if r["chosen"]] == [min(r["val_rmse"] for r in rows)]
    boosted = {r["flag"]: r["rmse"] for r in training.boosted_trees(spark, small_dir).collect()}
    assert boosted["Test"] == pytest.approx(next(r["val_rmse"] for r in rows if r["model"] == "boosted_trees"))


@pytest.mark.parametrize("search,settings", [
    (lambda *args: training.grid_search(*args, trees=(1, 3), depths=(1, 4)), 4),
    (lambda *args: training.random_search(*args, rounds=(1, 3), depths=(1, 2), rates=(0.001, 0.3)), 8),
])
def test_searches_mark_the_setting_with_the_lowest_error(spark, small_dir, search, settings):
    rows = search(spark, small_dir).collect()
    assert len(rows) == settings
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["mean_cv_rmse"] == min(r["mean_cv_rmse"] for r in rows)
    if "step_size" in best[0]:
        assert best[0]["step_size"] == 0.3


def test_scaled_training_columns_have_mean_zero_and_deviation_one(spark, small_dir):
    scales = {r["column_name"]: r for r in preparation.standard_scale(spark, small_dir).collect()}
    long = preparation.prepare_training_data(spark, small_dir).where("flag = 'Train'")
    found = long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")).collect()
    assert {r["feature"] for r in found} == set(scales)
    for r in found:
        assert r["mean"] == pytest.approx(0, abs=1e-6)
        assert r["std"] == pytest.approx(1 if scales[r["feature"]]["std"] else 0, abs=1e-6)
