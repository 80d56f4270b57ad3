"""CSV inputs, sale days that are already dates, and held-out forecast errors."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F
from shopcast.plans import features, ingest
from shopcast.sources.readers import read_table
from shopcast.sources.sinks import write_csv

INPUTS = ["sales_train", "shops", "item_catalog", "item_categories", "name_translations"]


def test_csv_inputs_give_the_same_features(spark, small_dir, tmp_path):
    for name in INPUTS:
        table = read_table(spark, small_dir, name)
        write_csv(table.select(*reversed(table.columns)), str(tmp_path / f"{name}.csv"))
    from_csv, known = features.build_features(spark, str(tmp_path)), features.build_features(spark, small_dir)
    key = ["date_block_num", "shop_id", "item_id"]
    assert from_csv.count() == known.count()
    assert from_csv.select(*key, "item_cnt_month").exceptAll(known.select(*key, "item_cnt_month")).isEmpty()
    prices = known.join(from_csv.select(*key, F.col("item_price").alias("p")), key)
    assert prices.where("abs(item_price - p) > 1e-6").isEmpty()


def test_sale_days_that_are_dates_are_valid(spark, small_dir, tmp_path):
    sales = read_table(spark, small_dir, "sales_train").limit(5).withColumn("date", F.lit(datetime.date(2014, 2, 3)))
    sales.write.parquet(os.path.join(tmp_path, "sales_train.parquet"))
    cleaned = ingest.clean_daily_sales(spark, str(tmp_path))
    assert cleaned.count() == 5
    assert {str(r["date"])[:10] for r in cleaned.select("date").collect()} == {"2014-02-03"}
