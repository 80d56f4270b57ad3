"""Mixing sources to target shares, on small made-up document tables."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopcast.llm.mixing import flight, mix_sources, share_targets

SCHEMA = "doc_id long, text string, source string, size string, target string"


def documents(rng: random.Random, n: int) -> list[tuple]:
    """Made-up texts of very different lengths; one source holds most of them."""
    sizes = [rng.choice([0, 1, 5, 40, 41, 300]) for _ in range(n)]
    return [(i, " ".join(["w"] * k) if k else rng.choice([None, "", " \t\n"]),
             rng.choice(["a", "a", "a", "a", "b", "c", "d", None]), "x", "y") for i, k in enumerate(sizes)]


def test_targets_reshare_what_full_sources_cannot_take():
    assert share_targets([100, 100, 100], [5, 2, 1], 450, 2) == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert share_targets([10, 1000], [5, 2], 1515, 2) == [20, 1495]
    assert share_targets([0, 0], [5, 2], 0, 2) == [0, 0]
    assert share_targets([], [], 0, 2) == []


def test_flight_keeps_both_totals():
    rng = random.Random(3)
    sizes = [rng.randint(0, 500) for _ in range(999)]
    chances = [rng.random() for _ in sizes]
    out = flight(chances, sizes, rng)
    assert sum(0 < p < 1 for p in out) <= 2
    assert sum(out) == pytest.approx(sum(chances))
    assert sum(p * s for p, s in zip(out, sizes)) == pytest.approx(sum(p * s for p, s in zip(chances, sizes)))


def test_flight_is_fair():
    """Each document is taken about as often as its chance says."""
    sizes, chances = [1, 7, 7, 30, 2, 9], [0.3, 0.5, 0.5, 0.2, 0.8, 0.7]
    runs = [flight(chances, sizes, random.Random(i)) for i in range(4000)]
    for i, p in enumerate(chances):
        assert sum(r[i] for r in runs) / len(runs) == pytest.approx(p, abs=0.03)


@pytest.mark.parametrize("group_rows", [50, 20_000])
def test_every_source_meets_its_target(spark, group_rows):
    rows = documents(random.Random(1), 1500)
    mix = mix_sources(spark.createDataFrame(rows, SCHEMA), group_rows=group_rows)
    assert mix.columns == ["doc_id", "source", "size", "source_size", "target", "copies", "taken"]
    found = {r.doc_id: r for r in mix.collect()}
    assert len(found) == len(rows)
    size, taken, copies, n = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(int)
    for doc_id, text, source, *_ in rows:
        r = found[doc_id]
        assert (r.size, r.source) == (len((text or "").split()), source) and r.taken == r.copies * r.size <= 2 * r.size
        size[source] += r.size
        taken[source] += r.taken
        copies[source] += r.copies
        n[source] += 1
    order = ["a", "b", "c", "d", None]
    targets = share_targets([size[s] for s in order], [5, 2, 1, 5, 2], 1.5 * sum(size.values()), 2)
    for source, target in zip(order, targets):
        assert abs(taken[source] - target) <= 300 / 2  # half of the longest document, for the landing
        assert abs(copies[source] - n[source] * target / size[source]) <= 2
    assert all(found[i].source_size == size[found[i].source] for i in found)


def test_layout_does_not_matter_and_odd_tables_work(spark):
    rows = documents(random.Random(2), 400)
    rows += rows[:40] + [(None, "one two", "a", "x", "y"), (2 ** 60 + 1, "one", "e", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (mix_sources(d, group_rows=30).collect() for d in (docs.repartition(7), docs.orderBy(F.rand(1))))
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(first, key=key) == sorted(again, key=key) and len(first) == len(rows)
    assert any(r.doc_id == 2 ** 60 + 1 for r in first)
    assert mix_sources(docs.limit(0)).collect() == []
    blank = mix_sources(spark.createDataFrame([(1, None, None, None, None), (1, " ", "a", None, None)], SCHEMA))
    assert [(r.size, r.target, r.taken) for r in blank.collect()] == [(0, 0.0, 0)] * 2
