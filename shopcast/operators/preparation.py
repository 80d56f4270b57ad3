"""Preparation of the monthly feature panel for model training.

Fitting happens on the training months only: the split is chronological,
then null fills (0 for lags, training medians elsewhere), infinity fills
(median of the finite training values after the null fill), correlation
pruning (drop a column whose |r| with any earlier candidate exceeds 0.8,
never the target) and standardisation (population std, 1 when constant).

Every statistic is a one-row aggregate over the training rows, so only
numbers reach the Spark driver.  The fitted state renders as one SQL
projection (``SQLTransformer``), which lets a saved MLlib ``PipelineModel``
own the feature list and the preparation together with the model.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.numeric import finite_or_null, is_finite
from shopcast.operators.monthly import KEY
from shopcast.operators.quantiles import exact_quantiles
from shopcast.operators.stats import global_row

TARGET = "item_cnt_month"

# Numeric panel columns in the order correlation pruning examines them.
CANDIDATES = ["date_block_num", "item_cnt_month", "item_price", "total_sales",
              "avg_sales_per_shop_item", "sales_lag_1m", "sales_lag_3m", "sales_lag_6m",
              "avg_price_per_shop_item", "price_deviation", "avg_sales_per_category",
              "category_trend_last_3m", "category_sales_rank"]

LAG_COLUMNS = ["sales_lag_1m", "sales_lag_3m", "sales_lag_6m"]

# Columns that receive null and infinity fills.
FILLED = [c for c in CANDIDATES if c not in ("date_block_num", TARGET)]

# Never scaled: the month index stays a key and the target stays in units.
UNSCALED = ("date_block_num", TARGET)

# Candidates the model never uses as inputs.
NOT_MODEL_INPUTS = ("avg_price_per_shop_item", "avg_sales_per_shop_item")

# The nine panel columns a model may use, in order.
MODEL_COLUMNS = ["item_price", "total_sales", "sales_lag_1m", "sales_lag_3m", "sales_lag_6m",
                 "price_deviation", "avg_sales_per_category", "category_trend_last_3m",
                 "category_sales_rank"]

CORRELATION_THRESHOLD = 0.8


def train_month_cutoff(panel: DataFrame, test_size: float = 0.2) -> tuple[int | None, int]:
    """(last training month, number of distinct months).

    The first floor(n * (1 - test_size)) of the n distinct months, sorted,
    train.  Months are few (one per calendar month), so their list is the
    only thing brought to the Spark driver.
    """
    months = sorted(r[0] for r in panel.select("date_block_num").distinct().collect())
    n = len(months)
    n_train = (n * round((1 - test_size) * 1000)) // 1000
    if n_train == 0:
        return None, n
    return months[n_train - 1], n


def split_flag(cutoff: int | None, train: str = "Train", test: str = "Test") -> Column:
    if cutoff is None:
        return F.lit(test)
    return F.when(F.col("date_block_num") <= F.lit(cutoff), F.lit(train)).otherwise(F.lit(test))


def abs_corr(x: Column, y: Column) -> Column:
    """|Pearson r| over rows where both are finite; null with fewer than two
    such rows or a constant side (no division by zero under ANSI)."""
    both = is_finite(x) & is_finite(y)
    xs, ys = F.when(both, x), F.when(both, y)
    sxy, sxx, syy = F.regr_sxy(ys, xs), F.regr_sxx(ys, xs), F.regr_syy(ys, xs)
    return F.when((sxx > 0) & (syy > 0), F.abs(sxy / F.sqrt(sxx * syy)))


def correlation_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long table (col_a, col_b, abs_corr) over all ordered pairs, diagonal
    included, from one aggregation pass (each unordered pair once)."""
    aggs, index = [], {}
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            b = columns[j]
            index[(a, b)] = f"_r{i}_{j}"
            aggs.append(abs_corr(F.col(a).cast("double"), F.col(b).cast("double"))
                        .alias(f"_r{i}_{j}"))
    row = df.agg(*aggs)
    structs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            name = index[(a, b)] if i <= j else index[(b, a)]
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    F.col(name).alias("abs_corr")))
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


@dataclass
class PreparationState:
    """Fitted preparation: split cutoff, fills, kept columns and scaling."""

    cutoff: int | None
    null_fills: dict[str, float | None] = field(default_factory=dict)
    inf_fills: dict[str, float | None] = field(default_factory=dict)
    max_abs_corr: dict[str, float | None] = field(default_factory=dict)
    kept: list[str] = field(default_factory=list)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)

    @property
    def scaled(self) -> list[str]:
        return [c for c in self.kept if c not in UNSCALED]

    @property
    def model_inputs(self) -> list[str]:
        return [c for c in self.scaled if c not in NOT_MODEL_INPUTS]

    def scale(self, column: str) -> float:
        s = self.stds.get(column)
        return s if s else 1.0

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> PreparationState:
        return cls(**json.loads(text))

    # -- column expressions -------------------------------------------------
    def filled(self, column: str) -> Column:
        x = F.col(column).cast("double")
        if column in self.null_fills:
            x = F.coalesce(x, _lit(self.null_fills[column]))
        return x

    def finite_filled(self, column: str) -> Column:
        x = self.filled(column)
        if column in self.inf_fills:
            x = F.when(F.abs(x) == F.lit(float("inf")), _lit(self.inf_fills[column])).otherwise(x)
        return x

    def prepared(self, column: str) -> Column:
        x = self.finite_filled(column)
        if column in self.means:
            x = (x - _lit(self.means[column])) / F.lit(self.scale(column))
        return x

    def sql(self, keep: list[str]) -> str:
        """The preparation as a Spark SQL projection over ``__THIS__``."""
        parts = [*keep]
        for c in self.scaled:
            parts.append(f"{_sql_prepared(self, c)} AS {c}")
        return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def _lit(value: float | None) -> Column:
    return F.lit(value).cast("double")


def _sql_num(value: float | None) -> str:
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def _sql_prepared(state: PreparationState, c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    if c in state.null_fills:
        x = f"coalesce({x}, {_sql_num(state.null_fills[c])})"
    if c in state.inf_fills:
        x = f"(CASE WHEN abs({x}) = CAST('Infinity' AS DOUBLE) THEN {_sql_num(state.inf_fills[c])} ELSE {x} END)"
    if c in state.means:
        x = f"(({x} - {_sql_num(state.means[c])}) / {_sql_num(state.scale(c))})"
    return x


def fit_null_fills(train: DataFrame) -> dict[str, float | None]:
    """0 for the lags; the median of non-null training values (infinities
    counted as values) for the other filled columns."""
    medians = [c for c in FILLED if c not in LAG_COLUMNS]
    found = exact_quantiles(train, {c: F.col(c) for c in medians}, [0.5])
    return {c: found[c][0] if c in found else 0.0 for c in FILLED}


def fit_inf_fills(train: DataFrame, state: PreparationState) -> dict[str, float | None]:
    """Median of the finite training values after the null fill."""
    found = exact_quantiles(train, {c: finite_or_null(state.filled(c)) for c in FILLED}, [0.5])
    return {c: found[c][0] for c in FILLED}


def fit_pruning(train: DataFrame, state: PreparationState,
                threshold: float = CORRELATION_THRESHOLD) -> tuple[dict, list[str]]:
    """Largest |r| of each candidate with any earlier candidate, and the kept
    candidates (a dropped column still counts against later ones; the target
    is never dropped)."""
    filled = train.select(*[state.finite_filled(c).alias(c) if c in FILLED
                            else F.col(c).cast("double").alias(c) for c in CANDIDATES])
    # Every value is finite after the fills, so sums of products of centred values do for all pairs at once.
    known = global_row(filled, *[f(c).alias(f"{f.__name__}_{c}") for c in CANDIDATES for f in (F.min, F.max, F.avg)])
    varying = [c for c in CANDIDATES if known[f"min_{c}"] is not None and known[f"min_{c}"] < known[f"max_{c}"]]
    centred = filled.select(*[(F.col(c) - F.lit(known[f"avg_{c}"])).alias(c) for c in varying])
    sums = global_row(centred, *[F.sum(F.col(a) * F.col(b)).alias(f"{a} {b}")
                                                               for k, b in enumerate(varying) for a in varying[:k + 1]])
    max_corr: dict[str, float | None] = {}
    kept = []
    for j, c in enumerate(CANDIDATES):
        values = [abs(sums[f"{a} {c}"]) / (sums[f"{a} {a}"] * sums[f"{c} {c}"]) ** 0.5
                  for a in CANDIDATES[:j] if a in varying and c in varying]
        max_corr[c] = max(values) if values else None
        dropped = max_corr[c] is not None and max_corr[c] > threshold and c != TARGET
        if not dropped:
            kept.append(c)
    return max_corr, kept


def fit_scaling(train: DataFrame, state: PreparationState) -> tuple[dict, dict]:
    """Mean and population std of each kept, scaled column after the fills."""
    cols = state.scaled
    row = global_row(train, *[a for c in cols for a in (
        F.avg(state.finite_filled(c)).alias(f"m_{c}"),
        F.stddev_pop(state.finite_filled(c)).alias(f"s_{c}"))])
    return ({c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols})


def fit_preparation(panel: DataFrame, test_size: float = 0.2) -> PreparationState:
    """Fit the whole preparation on the training months of ``panel``."""
    cutoff, _ = train_month_cutoff(panel, test_size)
    train = panel.where(F.col("date_block_num") <= F.lit(cutoff)) if cutoff is not None \
        else panel.limit(0)
    state = PreparationState(cutoff=cutoff)
    state.null_fills = fit_null_fills(train)
    state.inf_fills = fit_inf_fills(train, state)
    state.max_abs_corr, state.kept = fit_pruning(train, state)
    state.means, state.stds = fit_scaling(train, state)
    return state


def prepare(panel: DataFrame, state: PreparationState, extra: list[str] | None = None) -> DataFrame:
    """Key, flag, unscaled label and the prepared (scaled) kept features."""
    return panel.select(*KEY, split_flag(state.cutoff).alias("flag"), *(extra or []),
                        F.col(TARGET), *[state.prepared(c).alias(c) for c in state.scaled])


def prepared_long(prepared: DataFrame, state: PreparationState) -> DataFrame:
    """One row per panel row and prepared feature: (K, flag, feature, value,
    item_cnt_month)."""
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in state.scaled]
    return prepared.select(*KEY, "flag", F.col(TARGET), F.explode(F.array(*structs)).alias("s")) \
        .select(*KEY, "flag", "s.feature", "s.value", F.col(TARGET))
