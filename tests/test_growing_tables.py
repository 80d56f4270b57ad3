"""Shops under several ids, and profiles that grow by deliveries."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcast.operators import profiling
from shopcast.operators.running_profile import running_profile, take_delivery
from shopcast.operators.shops import kept_shop_ids, restate_shops


def test_one_shop_under_several_ids(spark):
    shops = spark.createDataFrame(
        [(1, "Café «Nord», 12"), (2, "!CAFÉ Nord 12 "), (3, "café nord 13"), (4, "--"), (5, " - "), (6, "Idle"),
         (7, "idle!"), (8, None)], "shop_id long, shop_name string")
    day = datetime.date
    sales = spark.createDataFrame(
        [(day(2020, 1, 5), 1, 1.0), (day(2020, 1, 6), 2, 2.0), (day(2020, 1, 6), 2, 2.0), (day(2020, 1, 1), 3, 4.0),
         (day(2020, 1, 1), 5, 8.0), (day(2020, 1, 1), None, 16.0), (day(2020, 1, 1), 99, None)],
        "date date, shop_id long, item_cnt_day double")
    kept = kept_shop_ids(shops, sales)
    assert {tuple(r) for r in kept.collect()} == {(1, 2), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 6), (8, 8)}
    restated = restate_shops(sales, kept)
    assert sorted(((r.original_shop_id, r.shop_id) for r in restated.collect()), key=str) == \
        sorted([(1, 2), (2, 2), (2, 2), (3, 3), (5, 5), (None, None), (99, 99)], key=str)
    again = restate_shops(restated.drop("original_shop_id"), kept_shop_ids(shops, restated))
    assert again.where("shop_id <> original_shop_id").isEmpty()
    assert again.agg(F.sum("item_cnt_day")).first()[0] == sales.agg(F.sum("item_cnt_day")).first()[0]


def test_a_profile_grows_without_reading_old_rows(spark, tmp_path):
    rng = random.Random(2)
    rows = [(rng.choice([None, float("nan"), rng.lognormvariate(3, 2), 7.0]), None) for _ in range(30_000)]
    table, path = spark.createDataFrame(rows, "a double, b double"), str(tmp_path / "profile")
    parts = table.randomSplit([1.0, 5.0, 3.0, 0.0001], 1)
    for k, part in enumerate(parts):
        assert take_delivery(part, ["a", "b"], path, f"day {k}")
    before = {r.column_name: r for r in running_profile(spark, path).collect()}
    assert not take_delivery(parts[0], ["a", "b"], path, "day 0")
    assert {r.column_name: r for r in running_profile(spark, path).collect()} == before
    exact = {r.column_name: r for r in profiling.describe_numeric(
        table.withColumn("a", F.nanvl("a", F.lit(None))), ["a", "b"]).collect()}
    values = np.sort([a for a, _ in rows if a is not None and a == a])
    for c in ("a", "b"):
        for stat in ("count", "mean", "std", "min", "max"):
            assert before[c][stat] == (pytest.approx(exact[c][stat], rel=1e-12) if exact[c][stat] is not None else None)
    for name, q in {"p01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "p99": 0.99}.items():
        value, wanted = before["a"][name], q * len(values)
        low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
        assert value in values and low - 0.01 * len(values) - 1 <= wanted <= high + 0.01 * len(values) + 1
        assert before["b"][name] is None
    spread = before["a"].q75 - before["a"].q25
    assert before["a"].upper_limit == pytest.approx(before["a"].q75 + 1.5 * spread)


def test_density_of_many_distinct_values(spark):
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.normal(10, 2, 3000), rng.normal(40, 1, 500), [400.0]])
    rows = profiling.density(spark.createDataFrame([(float(v),) for v in values], "item_price double")).collect()
    h = values.std(ddof=1) * len(values) ** -0.2
    for r in rows:
        want = np.exp(-((r.x - values) / h) ** 2 / 2).sum() / (len(values) * h * np.sqrt(2 * np.pi))
        assert r.density == pytest.approx(want, rel=1e-9, abs=1e-15)
