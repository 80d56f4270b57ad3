"""Quality rules learned from labelled documents, as one Spark expression.

Every document gets text statistics from built-in functions.  Sequential
covering then learns an ordered list of rules for documents to drop.  A rule
is a conjunction of thresholds, such as ``symbol_share > 0.1 AND mean_word >
5.2``.  It grows on two thirds of the labelled rows, by the condition with
the highest information gain, and is pruned on the rest to the prefix that
separates best; the rows it covers are set aside before the next rule.

Only counts per statistic and threshold reach the Spark driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.storage import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LABELLED_ROWS = 20_000
THRESHOLDS = 32
STATISTICS = ["n_words", "mean_word", "symbol_share", "dup_line_share", "repeat_share", "capital_share",
              "mark_share", "distinct_share"]
_SPACE = r"[ \t-\r]+"


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Documents that meet all conditions are dropped."""

    conditions: tuple[Condition, ...]
    precision: float

    def holds(self) -> Column:
        out = self.conditions[0].holds()
        for condition in self.conditions[1:]:
            out = out & condition.holds()
        return out


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts of each whole text.

    ``n_words``, ``word_chars``, ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier one) and ``n_repeat_words``
    (words in three-word runs that the text has more than once).  A null text
    counts as empty.

    Repeated runs are found by sorting one number per run, its hash above its
    position, so equal runs become neighbours; those few are compared as
    text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    docs = docs.withColumn("_words", F.array_remove(F.split(whole, _SPACE, -1), "")) \
        .withColumn("_lines", lines) \
        .withColumn("n_words", F.size("_words").cast("bigint")) \
        .withColumn("_bits", F.length(F.bin("n_words")))
    run = F.expr("""CASE WHEN n_words > 3 THEN sort_array(transform(sequence(0, int(n_words) - 3), i ->
                    shiftleft(xxhash64(_words[i], _words[i + 1], _words[i + 2]), _bits) | i)) END""")
    docs = docs.withColumn("_runs", run)
    likely = F.expr("""CASE WHEN n_words > 3 THEN filter(_runs, (r, i) ->
                       (i > 0 AND shiftright(r, _bits) = shiftright(_runs[i - 1], _bits))
                       OR (i < n_words - 3 AND shiftright(r, _bits) = shiftright(_runs[i + 1], _bits))) END""")
    docs = docs.withColumn("_likely", likely)
    named = F.expr("""array_sort(transform(_likely, r -> struct(
                      concat_ws(' ', slice(_words, int(r & (shiftleft(1L, _bits) - 1)) + 1, 3)) AS run,
                      int(r & (shiftleft(1L, _bits) - 1)) AS at)))""")
    docs = docs.withColumn("_named", F.when(F.size("_likely") > 0, named))
    starts = F.expr("""sort_array(transform(filter(_named, (r, i) ->
                       (i > 0 AND r.run = _named[i - 1].run)
                       OR (i < size(_named) - 1 AND r.run = _named[i + 1].run)), r -> r.at))""")
    docs = docs.withColumn("_starts", F.when(F.size("_named") > 0, starts))
    covered = F.expr("""aggregate(_starts, struct(0L AS n, -3 AS last),
                        (s, at) -> struct(s.n + least(3, at - s.last) AS n, at AS last), s -> s.n)""")
    return docs.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("bigint")) \
        .withColumn("n_symbols", F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("bigint")) \
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint")) \
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")) \
        .withColumn("_capitals", F.length(F.regexp_replace(whole, r"[^\p{Lu}]+", ""))) \
        .withColumn("_marks", F.length(F.regexp_replace(whole, r"[^!?.,;:]+", ""))) \
        .withColumn("_distinct", F.size(F.array_distinct("_words"))) \
        .withColumn("_n_lines", F.size("_lines"))


def _shares(counts: DataFrame) -> DataFrame:
    """Turn counts into the statistics that rules use, comparable between long and short texts."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counts.withColumn("mean_word", F.col("word_chars") / words) \
        .withColumn("symbol_share", F.col("n_symbols") / chars) \
        .withColumn("dup_line_share", F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))) \
        .withColumn("repeat_share", F.col("n_repeat_words") / words) \
        .withColumn("capital_share", F.col("_capitals") / chars) \
        .withColumn("mark_share", F.col("_marks") / words) \
        .withColumn("distinct_share", F.col("_distinct") / words)


def _separation(bad: float, good: float) -> float:
    return (bad - good) / (bad + good) if bad + good else -1.0


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition with the highest information gain on the rows (``bad`` is 1 or 0)."""
    bins = F.array(*[F.struct(F.lit(name).alias("statistic"), _bin(name, cuts[name]).alias("bin")) for name in cuts])
    counts: dict[str, dict[int, tuple[int, int]]] = {name: {} for name in cuts}
    for r in rows.select("bad", F.explode(bins).alias("b")).groupBy("b.statistic", "b.bin") \
            .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect():
        counts[r.statistic][r.bin] = (r.bad, r.good)
    best, best_gain = None, 1e-9
    for name, by_bin in counts.items():
        all_bad, all_good = (sum(c[k] for c in by_bin.values()) for k in (0, 1))
        if not all_bad or not all_good:
            return None
        low_bad = low_good = 0
        for k, threshold in enumerate(cuts[name]):
            b, g = by_bin.get(k, (0, 0))
            low_bad, low_good = low_bad + b, low_good + g
            for above, bad, good in ((False, low_bad, low_good), (True, all_bad - low_bad, all_good - low_good)):
                if bad:
                    gain = bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))
                    if gain > best_gain:
                        best, best_gain = Condition(name, above, threshold), gain
    return best


def _midpoints(values: list[float]) -> list[float]:
    """Thresholds halfway between neighbouring values."""
    values = sorted({float(v) for v in values})
    return [(a + b) / 2 for a, b in zip(values, values[1:])]


def _bin(name: str, cuts: list[float]) -> Column:
    """Number of the first cut that the statistic does not exceed."""
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: F.col(name) > c)) if cuts else F.lit(0)


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.9, thresholds: int = THRESHOLDS) -> list[Rule]:
    """Ordered rules for rows with ``bad`` 1, from rows with ``bad``, ``pick`` and the statistics.

    ``pick`` is any evenly spread whole number; it decides which third of the
    rows prunes.  Learning stops when a rule covers bad rows with less than
    ``min_precision`` on the pruning rows.  No labelled bad row, no rules.
    """
    steps = [k / thresholds for k in range(thresholds + 1)]
    quantiles = labelled.agg(*[F.percentile_approx(name, steps, 1000).alias(name) for name in STATISTICS]).first()
    cuts = {name: _midpoints(quantiles[name] or []) for name in STATISTICS}
    growing, pruning = labelled.where("pick % 3 <> 0"), labelled.where("pick % 3 = 0")
    rules: list[Rule] = []
    while len(rules) < max_rules:
        conditions: list[Condition] = []
        covered = growing
        while len(conditions) < max_conditions:
            condition = _best_condition(covered, cuts)
            if condition is None:
                break
            conditions.append(condition)
            covered = covered.where(condition.holds())
        if not conditions:
            break
        prefixes = [Rule(tuple(conditions[:k + 1]), 0.0) for k in range(len(conditions))]
        totals = pruning.agg(*[F.coalesce(F.sum(F.when(rule.holds(), value)), F.lit(0)).alias(f"{kind}{k}")
                               for k, rule in enumerate(prefixes)
                               for kind, value in (("bad", F.col("bad")), ("good", 1 - F.col("bad")))]).first()
        scores = [(_separation(totals[f"bad{k}"], totals[f"good{k}"]), -k) for k in range(len(prefixes))]
        k = -max(scores)[1]
        bad, good = totals[f"bad{k}"], totals[f"good{k}"]
        if not bad or bad / (bad + good) < min_precision:
            break
        rule = Rule(prefixes[k].conditions, bad / (bad + good))
        rules.append(rule)
        growing, pruning = growing.where(~rule.holds()), pruning.where(~rule.holds())
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that holds, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(rule.holds(), number).otherwise(out)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  quality: str = "quality", labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Statistics and verdict of every document.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 50 words, or
    over half of them in repeated runs), ``kept`` (false if ``base_failed`` or
    if a learned rule holds) and ``dropped_by`` (that rule's number).

    About ``labelled_rows`` of the rows whose ``quality`` is 0 or 1 teach the
    rules; null labels are left out, and without labels only the fixed limits
    count.  An id listed twice is judged twice.
    """
    counts = text_statistics(docs.select(doc_id, F.col(text).alias("text")))
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    extras = ["_n_lines", "_capitals", "_marks", "_distinct"]
    statistics = _shares(stored(counts.select(doc_id, *numbers, *extras), "text-statistics"))

    known = labels.where(F.col(quality).isNotNull()).select(doc_id, (F.col(quality) == 0).cast("int").alias("bad"),
                                                            F.pmod(F.xxhash64(doc_id), F.lit(1_000_003)).alias("pick"))
    share = min(1.0, labelled_rows / max(1, known.count()))
    sample = known.where(F.col("pick") < int(1_000_003 * share) + 1)
    labelled = stored(statistics.join(sample, doc_id).select("bad", "pick", *STATISTICS).repartition(4), "labelled")
    rules = learn_rules(labelled)

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return statistics.withColumn("dropped_by", first_rule(rules)).withColumn("base_failed", failed) \
        .select(doc_id, *numbers, "base_failed", (~F.col("base_failed") & F.col("dropped_by").isNull()).alias("kept"),
                "dropped_by")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and keep-or-drop verdict of every document, learned from ``labels``."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"))
