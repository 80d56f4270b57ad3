"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits.  Two fingerprints within three bits of each other
differ by at most one bit in their upper or in their lower half.  So each
half is indexed as it is, and looked up under every value at most one bit
away; the matches are then checked on all 64 bits.  This finds every link and
keeps the number of lookups proportional to the number of fingerprints.

Equal fingerprints are merged first, so copies cost one lookup together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.llm.batches import slices
from shopcast.llm.components import connected_components
from shopcast.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
SEGMENTS = 2
_SLICE = 1 << 16


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a whole text: each bit is set if it is in over half the shingle hashes.

    A-Z are lower-cased and words are runs of other characters than ASCII
    white space.  A text shorter than a shingle has one, its words; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    n, counts = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, n, _SLICE):
        part = words[at:at + _SLICE + size - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED)
                           for s in zip(*(part[k:] for k in range(size)))], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(document id, fingerprint as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([simhash(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=[doc_id, "fingerprint"])

    schema = T.StructType([docs.schema[doc_id], T.StructField("fingerprint", T.LongType())])
    return docs.select(doc_id, text).mapInArrow(run, schema)


def _ball(bits: int, radius: int) -> list[int]:
    """Masks that flip at most ``radius`` of ``bits`` bits."""
    return [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(range(bits), r)]


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct longs in ``fingerprint`` within ``max_distance`` bits.

    Of ``segments`` equal parts, one differs by at most ``max_distance //
    segments`` bits.  A pair that several parts find appears more than once.
    The lookups are many times the stored table whose size Spark knows, so the
    join must not broadcast them.
    """
    width = 64 // segments
    masks = F.array(*[F.lit(m) for m in _ball(width, max_distance // segments)])
    part = F.posexplode(F.array(*[F.shiftrightunsigned("fingerprint", width * s).bitwiseAND((1 << width) - 1)
                                  for s in range(segments)])).alias("segment", "value")
    index = prints.select(F.col("fingerprint").alias("b"), part)
    probe = prints.select(F.col("fingerprint").alias("a"), part) \
        .select("a", "segment", F.explode(masks).alias("mask"), "value") \
        .select("a", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
    return probe.join(index.hint("merge"), ["segment", "value"]) \
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)) \
        .select("a", "b")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Document id, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id reachable over
    links, the document's own included.  Null and blank texts share
    fingerprint 0 and are linked like any other.  Ids must be whole numbers;
    a row with a null id is returned but never names a group of others.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")), "distinct-fingerprints")
    links = fingerprint_links(distinct.select("fingerprint"), max_distance).distinct()
    groups = connected_components(links)
    labelled = distinct.join(groups.hint("merge"), distinct["fingerprint"] == groups["node"], "left") \
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = stored(labelled.join(smallest.hint("merge"), "component").select("fingerprint", "component_id"),
                      "groups")
    return prints.join(by_print.hint("merge"), "fingerprint") \
        .select(doc_id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents, all columns kept, without those that repeat one with a smaller id.

    Rows with a null id stay, as do repeated rows of a kept id.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle_words, max_distance)
    repeats = groups.where(F.col(doc_id) > F.col("component_id")).select(doc_id).distinct()
    return docs.join(repeats, doc_id, "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
