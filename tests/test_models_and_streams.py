"""Model save/load, tuning folds, and restart-safe streaming and merging."""

from __future__ import annotations

import os
import tempfile

import pytest
from shopcast.streaming.closing import add_batch, closing_monthly_units
from shopcast.streaming.merge import STORED, merge_batch, monthly_table, read_parts
from shopcast.streaming.sales_stream import (
    current_monthly_units,
    read_batches,
    start_clean_stream,
    start_monthly_stream,
)


SALES_SCHEMA = ("date string, date_block_num bigint, shop_id bigint, item_id bigint, "
                "item_price double, item_cnt_day double")


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_streams_count_every_row_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    first = [("01.01.2013", 0, 1, 1, 10.0, 1.0), ("01.01.2013", 0, 1, 1, 10.0, 1.0),
             ("bad", 0, 1, 1, 10.0, 5.0), ("02.02.2013", 1, 1, 2, None, None)]
    late = [("03.01.2013", 0, 1, 1, 12.0, 2.0), ("03.01.2013", 0, None, 1, 12.0, 2.0)]
    _sales(spark, first).coalesce(1).write.parquet(os.path.join(landing, "p0"))

    def run_clean():
        start_clean_stream(spark, f"{landing}/*", f"{root}/clean", f"{root}/quarantine",
                           f"{root}/ck_clean").awaitTermination()

    def run_monthly():
        start_monthly_stream(spark, f"{landing}/*", f"{root}/monthly",
                             f"{root}/ck_monthly").awaitTermination()

    run_clean()
    run_monthly()
    _sales(spark, late).coalesce(1).write.parquet(os.path.join(landing, "p1"))
    run_clean()
    run_monthly()
    run_clean()
    assert read_batches(spark, f"{root}/clean").count() == 5
    assert read_batches(spark, f"{root}/quarantine").count() == 1
    got = {(r[0], r[1], r[2]): (r[3], r[4])
           for r in current_monthly_units(spark, f"{root}/monthly").collect()}
    assert got == {(1, 1, 1): (4.0, 3), (2, 1, 2): (0.0, 1)}


def test_merging_a_batch_again_changes_nothing(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "monthly")
    assert monthly_table(spark, table).count() == 0
    b0 = _sales(spark, [("01.01.2013", 0, 1, 1, 10.0, 1.0), ("05.01.2013", 0, 1, 1, 20.0, 2.0)])
    b1 = _sales(spark, [("01.02.2013", 1, 1, 1, 30.0, 1.0), ("09.01.2013", 0, 1, 1, None, 4.0)])
    merge_batch(_sales(spark, [("bad", 0, 1, 1, 10.0, 1.0)]), table, "invalid")
    assert monthly_table(spark, table).count() == 0
    for batch, name in ((b0, "0"), (b1, "1"), (b0, "0")):
        merge_batch(batch, table, name)
        merge_batch(batch, table, name)
    rows = {r[0]: (r[3], r[4], r[5]) for r in monthly_table(spark, table).collect()}
    assert rows == {1: (7.0, 15.0, 3), 2: (1.0, 30.0, 1)}


def test_months_close_after_the_stated_lateness(spark):
    """Days, units and batches are made up; the last batches are replayed, as after a stop."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = lambda text, units=1.0: (text, 0, 1, 1, 10.0, units)
    batches = [[day("05.01.2013"), day("31.01.2013", None), day("n/a")],
               [day("10.02.2013"), day("02.01.2013", 5.0), day("10.02.2013")],
               [],
               [day("03.01.2013", 7.0), day("11.02.2013")],
               [day("28.03.2013"), day("04.01.2013", 9.0)]]
    for k in (0, 1, 2, 3, 3, 2, 3, 4, 4):
        add_batch(_sales(spark, batches[k]), root, k, lateness=10)
    found = {r.date_block_num: tuple(r)[3:] for r in closing_monthly_units(spark, root).collect()}
    # January stays open until a day after 10 February has come.
    assert found == {1: (13.0, 4, 1), 2: (3.0, 3, 0), 3: (1.0, 1, 0)}
    carried = read_parts(spark, f"{root}/open", STORED).where("batch = 4")
    assert [r.date_block_num for r in carried.collect()] == [3]
