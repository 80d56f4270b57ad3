"""Exact quantiles of whole columns in bounded memory.

``percentile`` keeps every distinct value of a column in one buffer.  Here the
values at the wanted ranks are searched for instead: approximate quantiles
close to a rank serve as pivots, one aggregate counts the values below and at
them, and the search goes on between the two pivots that enclose the rank.
A round leaves about one value in 2,500, so a few scans suffice at any size.
Rows are never shuffled, and the result does not depend on the pivots.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.numeric import nan_to_null
from shopcast.operators.stats import global_row

# Relative rank error of the pivots is 1 / PIVOT_ACCURACY.
PIVOT_ACCURACY = 10_000
# Most values that one task sorts once a search has narrowed to them.
MOST_SORTED = 20_000


@dataclass
class _Search:
    """The search for the value at a 0-based rank among a column's non-null values."""

    column: str
    rank: int
    inside: int
    below: int = 0
    low: float | None = None
    high: float | None = None
    found: float | None = None

    def values(self) -> Column:
        """The column's values strictly between the bounds; null elsewhere."""
        value = F.col(self.column)
        if self.low is not None:
            value = F.when(F.col(self.column) > F.lit(self.low), value)
        if self.high is not None:
            value = F.when(F.col(self.column) < F.lit(self.high), value)
        return value

    def shares(self) -> list[float]:
        """Probabilities, among those values, a little below and above the rank."""
        share, margin = (self.rank - self.below) / self.inside, 2 / PIVOT_ACCURACY
        return [max(share - margin, 0.0), min(share + margin, 1.0)]

    def narrow(self, pivots: list[float], counts: list[tuple[int, int]]) -> None:
        """Go on between two pivots, given how many values are below and how many up to each."""
        start, end = self.below, self.below + self.inside
        for pivot, (less, up_to) in zip(pivots, counts):
            if self.rank < start + less:
                self.high, end = pivot, start + less
                break
            if self.rank < start + up_to:
                self.found = pivot
                return
            self.low, self.below = pivot, start + up_to
        self.inside = end - self.below


def _narrow_all(values: DataFrame, searches: list[_Search]) -> None:
    # Searches among the same values share a sketch.
    alike: dict[tuple, list[_Search]] = {}
    for s in searches:
        alike.setdefault((s.column, s.low, s.high), []).append(s)
    row = global_row(values, *[F.percentile_approx(group[0].values(), [q for s in group for q in s.shares()],
                                                   PIVOT_ACCURACY).alias(f"p{i}")
                               for i, group in enumerate(alike.values())])
    searches = [s for group in alike.values() for s in group]
    pivots = [found[k:k + 2] for found in row for k in range(0, len(found), 2)]
    counts = global_row(values, *[
        F.struct(F.count_if(s.values() < F.lit(pivot)), F.count_if(s.values() <= F.lit(pivot))).alias(f"c{i}_{j}")
        for i, s in enumerate(searches) for j, pivot in enumerate(pivots[i])])
    for i, s in enumerate(searches):
        s.narrow(pivots[i], [tuple(counts[f"c{i}_{j}"]) for j in range(len(pivots[i]))])


def exact_quantiles(df: DataFrame, columns: dict[str, Column], probabilities: list[float],
                    most_sorted: int = MOST_SORTED) -> dict[str, list[float | None]]:
    """Linear-interpolation quantiles of each named column, in the given order.

    A quantile lies at 0-based position (n - 1) * q of the n sorted values.
    Nulls and NaN are left out, infinities count as values, and a column
    without values has None for each quantile.  ``df`` is scanned several
    times, so it should be a stored table or a cheap plan over one.
    """
    names = {name: f"v{i}" for i, name in enumerate(columns)}
    values = df.select(*[nan_to_null(c.cast("double")).alias(names[name]) for name, c in columns.items()])
    sizes = global_row(values, *[F.count(v).alias(v) for v in names.values()])
    searches = {(v, rank): _Search(v, rank, sizes[v])
                for v in names.values() if sizes[v] for q in probabilities
                for rank in (math.floor((sizes[v] - 1) * q), math.ceil((sizes[v] - 1) * q))}
    while large := [s for s in searches.values() if s.found is None and s.inside > most_sorted]:
        _narrow_all(values, large)
    small = [s for s in searches.values() if s.found is None]
    if small:
        row = global_row(values, *[F.sort_array(F.collect_list(s.values()))[s.rank - s.below].alias(f"x{i}")
                                   for i, s in enumerate(small)])
        for s, value in zip(small, row):
            s.found = value

    def quantile(v: str, q: float) -> float | None:
        if not sizes[v]:
            return None
        position = (sizes[v] - 1) * q
        lower, upper = searches[v, math.floor(position)].found, searches[v, math.ceil(position)].found
        part = position - math.floor(position)
        return lower if lower == upper else (1 - part) * lower + part * upper
    return {name: [quantile(v, q) for q in probabilities] for name, v in names.items()}
