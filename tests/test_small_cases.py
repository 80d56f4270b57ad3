"""Small exact cases built in the tests, including awkward rows."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from shopcast.functions.dates import month_label, parse_day_first
from shopcast.operators import category, outliers, preparation as prep, profiling, results
from shopcast.operators.category import add_category_features
from shopcast.operators.monthly import monthly_panel
from shopcast.operators.ordering import contiguous_folds, ordered_position
from shopcast.operators.series import series_features
from shopcast.operators.translation import translate_column, translation_lookup

SALES = [  # (date, block, shop, item, price, units); items 10, 11 in category 7, item 20 in 8
    ("02.01.2013", 0, 1, 10, 100.0, 2.0), ("05.01.2013", 0, 1, 10, 120.0, 1.0),
    ("15.01.2013", 0, 1, 11, 50.0, 1.0), ("16.01.2013", 0, 1, 11, 50.0, -1.0),
    ("20.01.2013", 0, 2, 10, 100.0, 3.0), ("03.02.2013", 1, 1, 10, 110.0, 5.0),
    ("10.04.2013", 3, 1, 10, 90.0, 4.0), ("07.01.2014", 12, 1, 10, 90.0, 6.0),
    ("08.01.2014", 12, 2, 20, 1000.0, 1.0),
]
CATEGORY = {10: 7, 11: 7, 20: 8}


@pytest.fixture(scope="module")
def panel(spark):
    rows = [(d, b, s, i, p, u, CATEGORY[i]) for d, b, s, i, p, u in SALES]
    daily = spark.createDataFrame(
        rows, "date string, date_block_num bigint, shop_id bigint, item_id bigint, "
              "item_price double, item_cnt_day double, item_category_id bigint") \
        .withColumn("date", parse_day_first(F.col("date")))
    return series_features(monthly_panel(daily))


def _by_key(df):
    return {(r["date_block_num"], r["shop_id"], r["item_id"]): r for r in df.collect()}


def test_rollup_and_category_features(panel):
    got = _by_key(add_category_features(panel, "main_category_id"))
    # block, shop, item: units, W1, W2, lag1, lag3, W5, W6, W7, W8
    expected = {
        (1, 1, 10): (3, 18, 4.5, 0, 0, 0.1, 3.5, 0, 4.5),
        (1, 1, 11): (0, 0, 0, 0, 0, 0, 3.5, 0, 6),
        (1, 2, 10): (3, 3, 3, 0, 0, 0, 3.5, 0, 4.5),
        (2, 1, 10): (5, 18, 4.5, 3, 0, 0.1, 3.5, 2 / 3, 2),
        (4, 1, 10): (4, 18, 4.5, 5, 0, -0.1, 3.5, math.inf, 3),
        (13, 1, 10): (6, 18, 4.5, 4, 3, -0.1, 3.5, 1, 1),
        (13, 2, 20): (1, 1, 1, 0, 0, 0, 1, 0, 1),
    }
    assert set(got) == set(expected)
    for k, e in expected.items():
        r = got[k]
        actual = (r["item_cnt_month"], r["total_sales"], r["avg_sales_per_shop_item"],
                  r["sales_lag_1m"], r["sales_lag_3m"], r["price_deviation"],
                  r["avg_sales_per_category"], r["category_trend_last_3m"],
                  r["category_sales_rank"])
        assert actual == pytest.approx(e), k


def test_category_features_grouped_by_row_count(panel):
    got = _by_key(add_category_features(panel, "category_sales_count"))
    expected = {(1, 1, 10): (1.5, 0, 1), (1, 1, 11): (1.5, 0, 2), (1, 2, 10): (3.8, 0, 4),
                (2, 1, 10): (3.8, 0, 2), (4, 1, 10): (3.8, 0, 3), (13, 1, 10): (3.8, 1, 1),
                (13, 2, 20): (3.8, -0.8, 5)}
    for k, e in expected.items():
        r = got[k]
        assert (r["avg_sales_per_category"], r["category_trend_last_3m"],
                r["category_sales_rank"]) == pytest.approx(e), k


def test_trend_reaches_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(category, "BLOCK_ROWS", 5)
    rows = [(m, s, i, 1, float(1 + m * s + i)) for m in range(1, 5) for s in (1, 2) for i in range(3)]
    panel = spark.createDataFrame(rows, "date_block_num long, shop_id long, item_id long, g long, item_cnt_month double")
    found = {k: r["category_trend_last_3m"] for k, r in _by_key(category.with_category_trend(panel, "g")).items()}
    units = [r[4] for r in sorted(rows)]
    assert len(found) == len(rows)
    assert [found[k] for k in sorted(found)] == pytest.approx(
        [0.0] * 3 + [y / back - 1 for back, y in zip(units, units[3:])])


def test_daily_rows_are_summed_up_before_their_categories_are_compared(spark):
    day = datetime.date(2013, 1, 5)
    rows = [(day, 1, 1, 2.0, 1.0, 7), (day, 1, 1, None, 2.0, 5), (day, 1, 1, 4.0, None, None), (day, 1, 2, None, None, None)]
    daily = spark.createDataFrame(
        rows, "date date, shop_id long, item_id long, item_price double, item_cnt_day double, item_category_id long")
    found = monthly_panel(daily)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1, 3.0, 3.0, 5, 2, 2), (1, 1, 2, 0.0, None, None, 0, 0)]
    assert "collect_set" not in found._jdf.queryExecution().toString()


def test_positions_do_not_depend_on_bucket_width(spark):
    rows = [(g, b, s, i) for g in (1, 2) for b in (1, 2, 3) for s in (1, 2) for i in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "g bigint, date_block_num bigint, shop_id bigint, item_id bigint")
    key = ["date_block_num", "shop_id", "item_id"]
    wide = {tuple(r[:4]): r[4] for r in ordered_position(df, ["g"], key).collect()}
    narrow = {tuple(r[:4]): r[4] for r in ordered_position(df, ["g"], key, bucket_width=4).collect()}
    assert wide == narrow
    for g in (1, 2):
        ordered = sorted(k for k in wide if k[0] == g)
        assert [wide[k] for k in ordered] == list(range(len(ordered)))


def test_contiguous_folds(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "_pos bigint")
    folds = [r["fold"] for r in contiguous_folds(df, 7, 3).orderBy("_pos").collect()]
    assert folds == [0, 0, 0, 1, 1, 2, 2]


@pytest.fixture(scope="module")
def prices(spark):
    # 1 to 10, one extreme price, and a missing one
    return spark.createDataFrame([(float(v),) for v in range(1, 11)] + [(100.0,), (None,)],
                                 "item_price double")


def test_outlier_rules(spark, prices):
    summary = {r["method"]: r for r in outliers.outlier_summary(prices).collect()}
    assert (summary["IQR"]["lower_bound"], summary["IQR"]["upper_bound"]) == (-4.0, 16.0)
    assert summary["IQR"]["n_outliers"] == 1 and summary["IQR"]["n_remaining"] == 10
    assert summary["Z-Score"]["n_outliers"] == 1
    assert summary["Z-Score"]["upper_bound"] == pytest.approx(100.0026, abs=1e-3)
    assert summary["Percentiles"]["lower_bound"] == pytest.approx(1.1)
    assert summary["Percentiles"]["upper_bound"] == pytest.approx(91.0)
    assert summary["Percentiles"]["n_outliers"] == 2
    kept = outliers.remove_outliers_iqr(prices)
    assert kept.count() == 11 and kept.where(F.col("item_price").isNull()).count() == 1


def test_completeness(prices):
    row = profiling.completeness(prices).first()
    assert row["num_nulos"] == 1 and row["completitud"] == pytest.approx(91.666667)


def test_modal_name_ties_go_to_smallest(spark):
    from shopcast.operators.labels import modal_names
    df = spark.createDataFrame(
        [("2013-01-01", 1, 1, v, "x") for v in ("b", "a", "c", None, None)],
        "date string, shop_id bigint, item_id bigint, item_category_name_es string, "
        "item_name string").withColumn("date", F.to_date("date"))
    assert modal_names(df, 2013).first()["categoria_moda"] == "a"


def test_pruning_keeps_first_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 7.0), (2.0, 1.0, 1.0, 7.0), (3.0, 3.0, 2.0, 7.0),
                                (4.0, 4.0, 4.0, 7.0), (5.0, 5.0, 5.0, 7.0)], "a double, b double, "
                               "c double, k double")
    r = {(x["col_a"], x["col_b"]): x["abs_corr"]
         for x in prep.correlation_pairs(df, ["a", "b", "c", "k"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.9) and r[("b", "c")] == pytest.approx(0.9)
    assert r[("a", "c")] == pytest.approx(0.7) and r[("a", "k")] is None


def test_population_scaling(spark):
    state = prep.PreparationState(cutoff=None, means={"x": 2.5}, stds={"x": math.sqrt(1.25)})
    df = spark.createDataFrame([(4.0,), (5.0,)], "x double")
    got = [r[0] for r in df.select(state.prepared("x")).collect()]
    assert got == pytest.approx([1.341641, 2.236068], abs=1e-6)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(3.0, 2.0, "Train"), (0.0, 1.0, "Train"), (5.0, 5.0, "Train"),
                                (4.0, 6.0, "Train")], "item_cnt_month double, y_predict double, "
                               "flag string")
    m = {r["split"]: r for r in results.regression_metrics(df).collect()}
    assert m["Todos"]["mae"] == pytest.approx(1.0)
    assert m["Todos"]["rmse"] == pytest.approx(1.224745, abs=1e-6)
    assert m["Todos"]["r2"] == pytest.approx(0.571429, abs=1e-6)


def test_dates_and_calendar(spark):
    df = spark.createDataFrame([("02.01.2013",), ("2.1.2013",), ("31.02.2013",), ("2013-01-02",),
                                (" 02.01.2013 ",), (None,), ("05.01.2013",)], "d string")
    got = [r[0] for r in df.select(parse_day_first(F.col("d"))).collect()]
    assert [str(g) if g else None for g in got] == ["2013-01-02", "2013-01-02", None, None, None,
                                                     None, "2013-01-05"]
    row = df.select(F.weekday(parse_day_first(F.col("d")))).collect()[-1][0]
    assert row == 5


def test_translation_passes_untranslated_through(spark):
    # Names and translations are made up for the test.
    names = spark.createDataFrame([("Игры",), ("Книги",), ("",), (None,)], "n string")
    lookup = translation_lookup(spark.createDataFrame(
        [("Игры", "ru", "es", "Juegos"), ("Книги", "ru", "es", "  "), ("Игры", "ru", "en", "Games")],
        "source_text string, source_lang string, target_lang string, translated_text string"))
    got = sorted(translate_column(names, "n", lookup, "n_es").collect(),
                 key=lambda r: (r[0] is not None, r[0] or ""))
    assert [(r[0], r[1]) for r in got] == [(None, None), ("", ""), ("Игры", "Juegos"),
                                           ("Книги", "Книги")]


def test_sale_days_need_no_date_pattern(spark):
    texts = ["02.01.2013", "2.1.2013", "29.02.2012", "29.02.2013", "31.02.2014", "2.1.2013\n", " 2.1.2013", "2013-01-02",
             None]
    days = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day_first(F.col("t")).alias("day"))
    found = days.select(F.col("day").cast("string"), month_label(F.col("day")))
    assert [tuple(r) for r in found.collect()] == [
        ("2013-01-02", "2013-01"), ("2013-01-02", "2013-01"), ("2012-02-29", "2012-02"), *[(None, None)] * 6]
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "d.M.yyyy" not in plan and "yyyy-MM" not in plan


def test_known_price_moments_decide_the_outliers(spark):
    prices = spark.createDataFrame([(float(p),) for p in range(1, 11)] + [(None,)], "item_price double")
    known = outliers.zscore_moments(prices.where("item_price < 4"), "item_price")
    kept = outliers.remove_outliers_zscore(prices, "item_price", 3.0, known)
    assert sorted(r[0] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4]
