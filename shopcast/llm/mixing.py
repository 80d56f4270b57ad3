"""Mixing sources to target shares by balanced sampling (the cube method).

Every source gets a target number of words.  A document is taken once for
every whole time that its source's target covers the source, and the rest is a
probability between 0 and 1 of taking it once more.  Those probabilities are
rounded to yes or no so that the words and the documents taken keep their
expected totals:

1. Documents are dealt to groups of bounded size by a hash of their id.  In each
   group, three undecided probabilities at a time move along the one direction
   that changes neither the sum of probabilities nor the expected words,
   until one of them reaches 0 or 1.  At most two documents stay undecided.
2. The undecided documents of all groups form new, fewer groups, until one group
   a source is left.
3. Its last two documents are the landing problem: the choice that comes
   closest to the target wins, so a source misses its target by at most half of
   its longest document.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_COPIES = 2
GROUP_ROWS = 2_000
SEED = 42
_NEAR = 1e-9


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_copies: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``max_copies`` times its size.

    What a full source can't take goes to the others by weight, again and again.
    """
    caps = [float(max_copies * size) for size in sizes]
    shares, open_ = caps[:], set(range(len(sizes)))
    while open_:
        level = (total - sum(caps[i] for i in range(len(caps)) if i not in open_)) / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * level > caps[i]}
        if not full:
            for i in open_:
                shares[i] = weights[i] * level
            break
        open_ -= full
    return shares


def flight(chances: Sequence[float], sizes: Sequence[int], draw: random.Random) -> list[float]:
    """Move chances to 0 or 1, all but two at most, keeping their sum and the expected size."""
    out, block = list(chances), []
    for i in range(len(out)):
        if not _NEAR < out[i] < 1 - _NEAR:
            out[i] = float(round(out[i]))
            continue
        block.append(i)
        if len(block) < 3:
            continue
        a, b, c = (sizes[k] for k in block)
        way = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        up = min((1 - out[k] if w > 0 else out[k]) / abs(w) for k, w in zip(block, way) if w)
        down = min((out[k] if w > 0 else 1 - out[k]) / abs(w) for k, w in zip(block, way) if w)
        step = up if draw.random() * (up + down) < down else -down
        for k, w in zip(block, way):
            out[k] += step * w
            if not _NEAR < out[k] < 1 - _NEAR:
                out[k] = float(round(out[k]))
        block = [k for k in block if 0 < out[k] < 1]
    return out


def land(chances: Sequence[float], sizes: Sequence[int]) -> list[float]:
    """Decide the last few chances: the choice whose size comes closest to the expected one."""
    left = [i for i, p in enumerate(chances) if 0 < p < 1]
    wanted = sum(chances[i] * sizes[i] for i in left)
    best = min(product((0.0, 1.0), repeat=len(left)),
               key=lambda picks: abs(sum(p * sizes[i] for p, i in zip(picks, left)) - wanted))
    out = list(chances)
    for i, p in zip(left, best):
        out[i] = p
    return out


def balanced_choice(rows: DataFrame, group_rows: int = GROUP_ROWS, seed: int = SEED) -> DataFrame:
    """Round the column ``chance`` of ``rows`` to 0 or 1 within each ``stratum``.

    ``rows`` has the integer columns ``stratum`` and ``size``, a ``key`` that
    orders rows the same way in every run, and any others.  Rows that agree in
    key and size are alike, whichever of them is chosen.
    """
    schema = rows.schema
    done, left, level = [], rows, 0
    while True:
        counts = {r.stratum: r.n for r in left.groupBy("stratum").agg(F.count("*").alias("n")).collect()}
        last = max(counts.values(), default=0) <= group_rows
        groups = F.lit(1)
        for stratum, n in counts.items():
            if n > group_rows:
                groups = F.when(F.col("stratum") == stratum, 1 + n // group_rows).otherwise(groups)

        def settle(group: pa.Table) -> pa.Table:
            group = group.sort_by([("size", "descending"), ("key", "descending")])
            draw = random.Random(f"{seed} {level} {group['stratum'][0]} {group['group'][0]}")
            sizes = group["size"].to_pylist()
            chances = flight(group["chance"].to_pylist(), sizes, draw)
            at = group.column_names.index("chance")
            return group.set_column(at, "chance", pa.array(land(chances, sizes) if last else chances)).drop(["group"])

        group = F.pmod(F.xxhash64("key", F.lit(level)), groups).alias("group")
        settled = stored(left.select("*", group).groupBy("stratum", "group").applyInArrow(settle, schema),
                         "balanced-choice")
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(settled.where(~open_))
        if last:
            break
        left, level = settled.where(open_), level + 1
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_copies: int = MAX_COPIES, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                group_rows: int = GROUP_ROWS, seed: int = SEED) -> DataFrame:
    """How often the mix takes every document.

    Sources in code point order, null last, get the ``weights`` in turn and
    together ``share`` times all words; none gets more than ``max_copies``
    times its own words.  Sources are few: one row of each is brought to the
    Spark driver.

    Returns the id, source, ``size`` (words of the text), ``source_size``,
    ``target`` (words wanted of the source), ``copies`` and ``taken`` (copies
    times size).  Null and blank texts have size 0.  Every row counts as a
    document of its own, also when it repeats an id.  Other columns are
    ignored.  The same rows give the same mix, however they are stored.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col(doc_id).alias("key"), F.col(source).alias("source"), words.alias("size")), "sizes")
    found = sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = share_targets([r.n for r in found], [weights[i % len(weights)] for i in range(len(found))],
                            share * sum(r.n for r in found), max_copies)
    table = spark.createDataFrame(
        [(r.source, i, r.n, t, *divmod(t / r.n if r.n else 0.0, 1.0)) for i, (r, t) in enumerate(zip(found, targets))],
        "name string, stratum int, source_size long, target double, whole double, chance double")
    rows = sizes.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    copies = (F.col("whole") + F.col("chance")).cast("int")
    return balanced_choice(rows, group_rows, seed) \
        .select(F.col("key").alias(doc_id), F.col("source").alias(source), "size", "source_size", "target",
                copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all documents."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")) \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
