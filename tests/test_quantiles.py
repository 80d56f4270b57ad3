"""Exact quantiles against numpy, and the fills that rest on them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcast.operators import preparation as prep
from shopcast.operators.quantiles import exact_quantiles

PROBABILITIES = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("most_sorted", [1, 10, 20_000])
def test_quantiles_match_numpy(spark, most_sorted):
    draw = random.Random(3)
    columns = {
        "spread": [draw.gauss(0, 100) for _ in range(1000)],
        "tied": [float(draw.choice([1, 1, 1, 1, 5, 9])) for _ in range(1000)],
        "odd.name": [draw.random() if i < 7 else None for i in range(1000)],
        "not_a_number": [float(i) if i % 2 else float("nan") for i in range(1000)],
        "absent": [None] * 1000,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` double" for c in columns))
    found = exact_quantiles(df, {c: F.col(f"`{c}`") for c in columns}, PROBABILITIES, most_sorted)
    assert found.pop("absent") == [None] * len(PROBABILITIES)
    for column, quantiles in found.items():
        values = [v for v in columns[column] if v is not None and v == v]
        assert quantiles == pytest.approx(np.quantile(values, PROBABILITIES).tolist()), column


def test_infinities_are_values(spark):
    df = spark.createDataFrame([(float("-inf"),), (1.0,), (2.0,), (float("inf"),), (float("inf"),)], "x double")
    for most_sorted in (1, 100):
        assert exact_quantiles(df, {"x": F.col("x")}, [0.0, 0.25, 0.5, 1.0], most_sorted)["x"] == \
            [float("-inf"), 1.0, 2.0, float("inf")]


def test_no_rows(spark):
    df = spark.createDataFrame([], "x double")
    assert exact_quantiles(df, {"x": F.col("x")}, [0.5]) == {"x": [None]}


def test_null_fill_comes_before_infinity_fill(spark):
    values = [1.0, 2.0, 3.0, float("inf"), None]
    train = spark.createDataFrame([(v,) * len(prep.FILLED) for v in values],
                                  ", ".join(f"{c} double" for c in prep.FILLED))
    state = prep.PreparationState(cutoff=1, null_fills=prep.fit_null_fills(train))
    assert state.null_fills["item_price"] == 2.5
    assert state.null_fills["sales_lag_1m"] == 0.0
    fills = prep.fit_inf_fills(train, state)
    assert fills["item_price"] == 2.25
    assert fills["sales_lag_1m"] == 1.5
