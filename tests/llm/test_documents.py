"""Operators on document tables, compared with brute force on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopcast.llm.components import connected_components
from shopcast.llm.decontamination import find_contaminated, remove_contaminated
from shopcast.llm.hashing import hash_words, locate_words, shingle_hashes
from shopcast.llm.language import identify_languages, train_language_model
from shopcast.llm.licenses import scan, scan_licenses
from shopcast.llm.packing import VOCABULARY, TokenCounter, pack_documents, plan_packing, read_ranks
from shopcast.llm.quality import judge_quality, text_statistics
from shopcast.llm.simhash import fingerprint_links, keep_one_per_group, near_duplicate_groups, simhash
from shopcast.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, item_id string, score string"


def words(rng: random.Random, n: int, letters: str = "aeionrstlmk") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def table(spark, texts, lang="en"):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, lang, "x", "y") for i, t in texts], SCHEMA)


def test_word_hashes_follow_the_words():
    texts = ["One two  one", None, "", "\ttwo\n", "é ONE"]
    hashes, bounds = hash_words(texts)
    flat = [w for t in texts for w in (t or "").lower().split()]
    assert np.diff(bounds).tolist() == [3, 0, 0, 1, 2]
    assert all((a == b) == (x == y) for (a, x), (b, y) in itertools.combinations(zip(hashes.tolist(), flat), 2))
    _, bounds, starts = locate_words(texts)
    assert starts[bounds[0]:bounds[1] + 1].tolist() == [0, 4, 9, 12]
    assert len(shingle_hashes(hashes, bounds, 3)[0]) == 1


def test_words_longer_than_a_segment(monkeypatch):
    monkeypatch.setattr("shopcast.llm.hashing.SEGMENT_BYTES", 64)
    long = "x" * 1000
    hashes, bounds = hash_words([f"a {long} b", f"{long} a", "y" * 1000])
    assert np.diff(bounds).tolist() == [3, 2, 1]
    assert hashes[1] == hashes[3] and hashes[0] == hashes[4] and hashes[1] != hashes[5]


def test_contained_items_are_found(spark):
    rng = random.Random(1)
    items = [words(rng, n) for n in (5, 12, 40, 90)]
    near = items[3].split()
    near[10] = "changed"
    docs = [(1, words(rng, 3000) + " " + items[2] + " " + words(rng, 50)), (2, " ".join(near)), (3, items[0].upper()),
            (4, items[1][:len(items[1]) // 2]), (5, None), (6, ""), (7, words(rng, 400)), (1, items[1])]
    bench = spark.createDataFrame([*enumerate(items), (1, items[1]), (9, None), (10, "too short")], "item_id long, text string")
    found = find_contaminated(table(spark, docs), bench, block_chars=200)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (1, 2), (2, 3), (3, 0)]
    clean = remove_contaminated(table(spark, docs), bench)
    assert sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 7] and clean.columns[-1] == "score"
    assert find_contaminated(table(spark, docs), bench.limit(0)).count() == 0


def test_languages_on_held_out_texts(spark):
    rng = random.Random(2)
    alphabets = {"aa": "abcdef", "bb": "defghi", "cc": "ghijkl"}
    rows = [(i, words(rng, 30, alphabets[name]), name, "x", "y")
            for i, name in enumerate(list(alphabets) * 60)] + [(900, None, "aa", "", ""), (901, "text", None, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = train_language_model(docs.where("doc_id % 5 <> 0 OR doc_id >= 900"))
    found = identify_languages(docs.where("doc_id % 5 = 0"), model).where("text IS NOT NULL").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = identify_languages(table(spark, [(1, None), (2, "123 !"), (3, "abc " * 400_000)]), model)
    assert [(r.lang_pred, r.score > 0) for r in odd.orderBy("doc_id").collect()] == [("und", False), ("und", False), ("aa", True)]
    untrained = train_language_model(docs.limit(0))
    assert identify_languages(table(spark, [(1, "abc")]), untrained).first().lang_pred == "und"


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(3)
    line = words(rng, 6)
    texts = [None, "", "one", "a b c a b c", "a a a a a", f"{line}\n{line}\n \n{words(rng, 9)}\n{line} # $", "x | y < z\t\v&",
             words(rng, 3000), " ".join([words(rng, 40)] * 9)]
    rows = text_statistics(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(found, found[1:], found[2:]))
        repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_learned_rules_drop_labelled_junk(spark):
    rng = random.Random(4)
    docs = [(i, words(rng, 80) if i % 3 else words(rng, 80).replace(" ", "## ")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0) if i % 7 else None) for i in range(300)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_quality(table(spark, docs), labels).collect()}
    assert np.mean([kept[i] == (i % 3 > 0) for i in range(300)]) > 0.98
    unlabelled = judge_quality(table(spark, docs), labels.limit(0))
    assert unlabelled.where("kept").count() == 300
    assert judge_quality(table(spark, []), labels).count() == 0


def test_license_phrases_and_rules(spark):
    assert scan("Under the MIT\nLicense; under the mit license!") == (8, 2, 0, 4, "mit", "mit", 1.0)
    assert scan("Apache License, Version 2.0, not under the mit licenses")[1:5] == (1, 0, 0, "apache-2")
    assert scan("released under the GNU General Public License v3.0")[5] == "gpl-3"
    assert scan("text under CC BY-NC-SA 4.0")[4:6] == ("cc-by-nc", "cc-by-nc,cc-by-nc-sa")
    rows = scan_licenses(table(spark, [(1, None), (2, "word " * 100_000)])).orderBy("doc_id").collect()
    assert tuple(rows[0])[1:] == (0, 0, None, None, "", "", 0.0) and rows[1].n_words == 100_000


@pytest.mark.parametrize("text, labels", [
    ("GPLv3", "gpl-3"), ("licensed under the GPL", "gpl"), ("GNU GPL version 3", "gpl-3"), ("the LGPL", "lgpl"),
    ("MPL 2.0", "mpl-2"), ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2"), ("LGPL-2.1-or-later", "lgpl-2.1"),
    ("EPL-2.0", "epl-2"), ("SPDX-License-Identifier: ISC", "isc"), ("License: Zlib", "zlib"), ("uses zlib and bsd tools", ""),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy", "boost-1"),
    ("Redistribution and use in source and binary forms, with or without modification", "bsd"),
    ("Creative Commons Attribution 4.0 International License", "cc-by"), ("photo, CC BY 4.0", "cc-by"),
    ("under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "cc-by-sa"),
    ("Creative Commons Attribution-NonCommercial-NoDerivs 2.0", "cc-by-nc-nd"), ("released under CC BY", "cc-by"),
    ("License: Apache-2.0", "apache-2"), ("Apache 2.0 licensed", "apache-2"), ("the PHP 3.01 license", "php-3"),
    ("served by Apache 2.4 on Linux", ""), ("Apache 2.0 was the server", ""), ("it runs under PHP 3.0", ""),
    ("PHP 3.0 was released in 1998", ""), ("please cc by Friday", ""), ("released under Apache 2.4.1", ""),
])
def test_short_license_names_and_texts(text, labels):
    assert scan(text)[5] == labels


def shared_share(one: str, other: str) -> float:
    left, right = ({tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in (one, other))
    return len(left & right) / len(left | right)


def test_short_items_count_as_one_shingle(spark):
    bench = spark.createDataFrame([(1, "Blue Moon"), (2, "blue"), (3, "moon blue"), (4, " ")], "item_id long, text string")
    docs = table(spark, [(1, "a once in a blue\nmoon day"), (2, "bluemoon"), (3, "blue"), (4, None)])
    assert {(r.doc_id, r.item_id) for r in find_contaminated(docs, bench).collect()} == {(1, 1), (1, 2), (3, 2)}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_ids_equal_those_of_the_tokenizer_file(vocabulary):
    reference = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    counter = TokenCounter(read_ranks(vocabulary))
    for text in ["Hello world, it's fine.", "a  b", "a \n b\n\nc", "x\t y ", " lead", "é ß 漢字 12 3", "\n \n ", "a\u00a0 b",
                 "a <|endoftext|> b<|endoftext|>"]:
        assert counter.ids(text).tolist() == [*reference.encode(text, add_special_tokens=False).ids, 0]


def test_packing_is_gapless_and_tight(spark, vocabulary):
    rng = random.Random(6)
    texts = [(i, words(rng, rng.choice([3, 40, 90, 300]))) for i in range(200)] + [(500, None), (501, ""), (500, "again")]
    rows = pack_documents(table(spark, texts), vocabulary, size=256).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256
    assert len(by_sequence) <= sum(r.length for r in rows) / 256 + 2
    ids = TokenCounter(read_ranks(vocabulary)).ids(texts[7][1])
    for r in (r for r in rows if r.doc_id == 7):
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) and (r.piece == 0 or r.length == 256)
    assert pack_documents(table(spark, []), vocabulary).count() == 0


def test_exact_fills_come_first():
    patterns = plan_packing({10: 2, 6: 2, 4: 1, 3: 1, 1: 1}, 10)
    assert sorted((n, sorted(p)) for n, p in patterns) == [(1, [1, 3, 6]), (1, [4, 6]), (2, [10])]


def test_fingerprint_links_match_brute_force(spark):
    rng = random.Random(7)
    centers = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centers for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).distinct()
    expected = {(min(a, b), max(a, b)) for a, b in itertools.combinations(signed, 2)
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {tuple(r) for r in links.collect()} == expected


def test_fingerprint_lookups_are_not_broadcast(spark):
    prints = stored(spark.range(50_000).select(F.xxhash64("id").alias("fingerprint")), "test-fingerprints")
    plan = fingerprint_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{k: 100 for k in range(100, 160)}}


def test_near_duplicates_share_a_group(spark):
    rng = random.Random(8)
    text = words(rng, 2000)
    docs = table(spark, [(5, text), (3, text + " end"), (9, None), (8, " "), (2, words(rng, 50)), (5, text)])
    groups = {r.doc_id: (r.component_id, r.fingerprint) for r in near_duplicate_groups(docs).collect()}
    assert {k: v[0] for k, v in groups.items()} == {5: 3, 3: 3, 9: 8, 8: 8, 2: 2}
    assert groups[9][1] == "0" * 16 and groups[5][1] == f"{simhash(text):016x}"
    assert sorted(r.doc_id for r in keep_one_per_group(docs).collect()) == [2, 3, 8]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
