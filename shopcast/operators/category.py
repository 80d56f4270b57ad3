"""Category features of the monthly panel.

A category groups panel rows across all months and shops, and a handful of
categories can hold a large share of the panel, so no window here is
partitioned by the category alone:

* the category mean is an aggregate joined back (broadcast after a row-count
  check, since it has one row per category);
* the tie-averaged rank is computed on counts per (category, value) and
  joined back on (category, value);
* the three-rows-back trend uses distributed positions
  (:mod:`shopcast.operators.ordering`) and a window over blocks of
  consecutive positions; the last three rows of a block also go to the next.

The group column is a parameter: ``main_category_id`` by default, or
``category_sales_count`` to reproduce grouping by the monthly row count.
Rows whose group is null get null features (null is not a group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.numeric import neg_inf, pos_inf
from shopcast.operators.monthly import KEY
from shopcast.operators.ordering import ordered_position

CATEGORY_FEATURES = ["avg_sales_per_category", "category_trend_last_3m", "category_sales_rank"]
# Consecutive rows of a category in one window.
BLOCK_ROWS = 4096


def category_means(panel: DataFrame, group: str, target: str = "item_cnt_month") -> DataFrame:
    return panel.groupBy(group).agg(F.avg(target).alias("avg_sales_per_category"))


def category_ranks(panel: DataFrame, group: str, target: str = "item_cnt_month") -> DataFrame:
    """(group, value, rank): descending rank, ties sharing their mean position."""
    counts = panel.groupBy(group, F.col(target).alias("_y")).agg(F.count(F.lit(1)).alias("_n"))
    above = (Window.partitionBy(group).orderBy(F.desc("_y"))
             .rowsBetween(Window.unboundedPreceding, -1))
    return counts.select(group, "_y", (F.coalesce(F.sum("_n").over(above), F.lit(0))
                                       + (F.col("_n") + 1) / 2.0).alias("category_sales_rank"))


def trend_vs_three_back(y, p):
    """y / p - 1 against the value three rows back; 0 without one or for
    0 against 0; +/-inf against a zero by the sign of y."""
    return (F.when(p.isNull(), F.lit(0.0))
            .when(p != 0, y / p - 1)
            .when(y == 0, F.lit(0.0))
            .when(y > 0, pos_inf())
            .otherwise(neg_inf()))


def with_category_trend(panel: DataFrame, group: str, target: str = "item_cnt_month") -> DataFrame:
    """Add category_trend_last_3m to rows with a non-null group, keeping all
    their columns."""
    placed = ordered_position(panel, [group], KEY)
    block = F.floor(F.col("_pos") / BLOCK_ROWS)
    ends_block = F.col("_pos") % BLOCK_ROWS >= BLOCK_ROWS - 3
    copies = placed.withColumn("_block", F.explode(F.when(ends_block, F.array(block, block + 1)).otherwise(F.array(block))))
    earlier = F.lag(target, 3).over(Window.partitionBy(group, "_block").orderBy("_pos"))
    return copies.withColumn("_p", earlier).where(F.col("_block") == block) \
        .withColumn("category_trend_last_3m", trend_vs_three_back(F.col(target), F.col("_p"))).drop("_pos", "_block", "_p")


def add_category_features(panel: DataFrame, group: str = "main_category_id",
                          target: str = "item_cnt_month") -> DataFrame:
    """Add avg_sales_per_category, category_trend_last_3m, category_sales_rank."""
    keyed = panel.where(F.col(group).isNotNull())
    means = category_means(keyed, group, target)
    ranks = category_ranks(keyed, group, target).withColumnRenamed(group, "_g")
    trended = with_category_trend(keyed, group, target)
    feats = (trended.join(means, group, "left")
             .join(ranks, (F.col(group) == F.col("_g")) & (F.col(target) == F.col("_y")), "left")
             .drop("_g", "_y"))
    missing = panel.where(F.col(group).isNull()).withColumns(
        {c: F.lit(None).cast("double") for c in CATEGORY_FEATURES})
    return feats.unionByName(missing)
