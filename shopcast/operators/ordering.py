"""Positions of rows in a total order, computed without a single-task sort.

``row_number()`` over a window with no (or a coarse) partition puts every row
of a group into one task.  Here the position of a row is instead the sum of
two prefix counts plus its rank inside a small sub-group:

1. rows per (group, first order column) -> running offset per group;
2. rows per (group, order columns but the last, bucket of the last column)
   -> running offset inside each first-level value;
3. ``row_number()`` inside each sub-group, whose size is capped by the
   bucket width.

Steps 1 and 2 run on aggregated tables that are far smaller than the input,
and the final window shares its hash partitioning with the join that
attaches the offsets, so the input is shuffled once, evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Widest sub-group: rows sharing every order column but the last and the
# same bucket of the last column.  Bounds the rows one window task sorts.
BUCKET_WIDTH = 4096


def ordered_position(df: DataFrame, group_cols: list[str], order_cols: list[str],
                     output: str = "_pos", bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``output``: the 0-based position of each row among the rows of its
    group, ordered ascending by ``order_cols`` (which must be non-null
    integers and unique within a group)."""
    if len(order_cols) < 2:
        raise ValueError("ordered_position needs at least two order columns")
    first, last = order_cols[0], order_cols[-1]
    bucket = F.floor(F.col(last) / F.lit(bucket_width)).cast("bigint").alias("_bucket")
    lvl1 = group_cols + [first]
    lvl2 = group_cols + order_cols[:-1] + ["_bucket"]

    with_bucket = df.withColumn("_bucket", bucket)

    c1 = with_bucket.groupBy(*lvl1).agg(F.count(F.lit(1)).alias("_n1"))
    w1 = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy())
    w1 = w1.orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    off1 = c1.select(*lvl1, F.coalesce(F.sum("_n1").over(w1), F.lit(0)).alias("_off1"))

    c2 = with_bucket.groupBy(*lvl2).agg(F.count(F.lit(1)).alias("_n2"))
    w2 = (Window.partitionBy(*lvl1).orderBy(*order_cols[1:-1], "_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    off2 = c2.select(*lvl2, F.coalesce(F.sum("_n2").over(w2), F.lit(0)).alias("_off2"))

    offsets = off2.join(off1, lvl1, "inner").select(
        *lvl2, (F.col("_off1") + F.col("_off2")).alias("_off"))

    w3 = Window.partitionBy(*lvl2).orderBy(last)
    placed = with_bucket.join(offsets, lvl2, "inner")
    return placed.withColumn(output, (F.col("_off") + F.row_number().over(w3) - 1).cast("bigint")) \
        .drop("_bucket", "_off")


def row_ids(panel: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Add ``id``: the number of rows whose key sorts before this row's."""
    key = key or ["date_block_num", "shop_id", "item_id"]
    return ordered_position(panel, [], key, output="id")


def contiguous_folds(df: DataFrame, n_rows: int, k: int = 3, position: str = "_pos",
                     output: str = "fold") -> DataFrame:
    """Fold number of contiguous, unshuffled folds over 0-based positions.

    The first (n mod k) folds hold floor(n / k) + 1 rows, the others
    floor(n / k).  Later rows may then help predict earlier ones.
    """
    q, r = divmod(n_rows, k)
    bounds, acc = [], 0
    for f in range(k):
        acc += q + (1 if f < r else 0)
        bounds.append(acc)
    pos = F.col(position)
    expr = F.lit(k - 1)
    for f in reversed(range(k - 1)):
        expr = F.when(pos < F.lit(bounds[f]), F.lit(f)).otherwise(expr)
    return df.withColumn(output, expr.cast("int"))
