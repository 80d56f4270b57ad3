"""Benchmark decontamination: find test items inside training documents.

A test item is short and a document may be long, so their Jaccard similarity
is tiny even when the document holds the whole item.  The search therefore
asks for containment: the share of the item's distinct word shingles that
occur in the document.

Items are partitioned by size.  Each partition keeps, per item, the shingles
with the smallest hashes (a MinHash sketch of the item) and sizes the sketch
by the largest item of the partition: a document that misses at most
``1 - threshold`` of an item's shingles cannot miss a whole sketch.  So the
candidates are complete, and each one is verified on the words themselves.

The items go to the tasks in blocks of bounded size, and the documents are
scanned where they lie: nothing is shuffled, so popular passages cannot
overload a task.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from shopcast.llm.batches import slices
from shopcast.llm.hashing import hash_words, mix, shingle_hashes, text_groups

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_CHARS = 8_000_000
_FILTER_BITS = 22


def _shingles(text: str, size: int) -> set[bytes]:
    words = text.encode("utf-8", "replace").lower().split()
    return set(map(b" ".join, zip(*(words[k:] for k in range(size)))))


def sketch_length(n_shingles: int, threshold: float) -> int:
    """Sketch size of the partition (powers of two) an item of this size falls in."""
    largest = 1 << max(0, math.ceil(math.log2(max(1, n_shingles))))
    return min(n_shingles, math.floor((1 - threshold) * largest + 1e-9) + 1)


class ItemIndex:
    """Size-partitioned sketches of one block of items, for looking up texts."""

    def __init__(self, items: list[tuple[object, str]], size: int, threshold: float):
        self.size, self.threshold = size, threshold
        self.items = []
        postings: dict[int, list[int]] = defaultdict(list)
        for item_id, text in items:
            shingles = _shingles(text, size)
            if not shingles:
                continue
            hashes = np.unique(shingle_hashes(*hash_words([text]), size)[0])
            order = np.argsort(mix(hashes, 11))[:sketch_length(len(hashes), threshold)]
            for h in hashes[order].tolist():
                postings[h].append(len(self.items))
            self.items.append((item_id, shingles))
        self.keys = np.array(sorted(postings), np.uint64)
        self.postings = [postings[k] for k in self.keys.tolist()]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, object, int, float]]:
        """(text position, item id, item's shingles, containment) at or over the threshold."""
        if not len(self.keys):
            return
        for begin, end in text_groups(texts):
            hashes, bounds = shingle_hashes(*hash_words(texts[begin:end]), self.size)
            at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
            where = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
            hit = self.keys[where] == hashes[at]
            candidates: dict[int, set[int]] = defaultdict(set)
            for row, key in zip(np.searchsorted(bounds, at[hit], "right") - 1, where[hit]):
                candidates[int(row)].update(self.postings[key])
            for row, found in sorted(candidates.items()):
                own = _shingles(texts[begin + row], self.size)
                for k in sorted(found):
                    item_id, shingles = self.items[k]
                    share = len(shingles & own) / len(shingles)
                    if share >= self.threshold:
                        yield begin + row, item_id, len(shingles), share


class ItemIndexes:
    """The items of one block by shingle length: shorter than a shingle, an item is a shingle of its own."""

    def __init__(self, items: list[tuple[object, str]], size: int, threshold: float):
        by_length = defaultdict(list)
        for item_id, text in items:
            by_length[min(size, len(text.encode("utf-8", "replace").split()))].append((item_id, text))
        self.parts = [ItemIndex(found, length, threshold) for length, found in sorted(by_length.items()) if length]

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, object, int, float]]:
        """As ``ItemIndex.matches``, for items of any length."""
        for part in self.parts:
            yield from part.matches(texts)


@dataclass(frozen=True)
class ItemBlock:
    """A broadcast block of items; each Python worker builds its index once."""

    name: str
    items: Broadcast

    def index(self, size: int, threshold: float) -> ItemIndexes:
        if self.name not in _INDEXES:
            _INDEXES.clear()
            _INDEXES[self.name] = ItemIndexes(self.items.value, size, threshold)
        return _INDEXES[self.name]


_INDEXES: dict[str, ItemIndexes] = {}


def _item_blocks(items: DataFrame, item_id: str, item_text: str, block_chars: int) -> Iterator[ItemBlock]:
    """The items in broadcast blocks of about ``block_chars`` characters each."""
    spark = items.sparkSession
    rows = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")) \
        .where("text IS NOT NULL").distinct()
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / block_chars))
    for k in range(n_blocks):
        block = rows.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == k).collect()
        if block:
            yield ItemBlock(uuid.uuid4().hex, spark.sparkContext.broadcast([(r.item_id, r.text) for r in block]))


def find_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", threshold: float = THRESHOLD,
                      shingle_words: int = SHINGLE_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and test item that the document contains.

    Columns: the document's id, ``item_id``, ``n_shingles`` (the item's) and
    ``containment`` (share of them found in the document).  Items listed
    twice count once.  An item of fewer than ``shingle_words`` words counts as one
    shingle, so all its words must follow each other.  Null and blank texts match nothing; a document with a null id is reported under null.
    Other columns of either table are ignored.
    """
    schema = T.StructType([T.StructField(doc_id, docs.schema[doc_id].dataType),
                           T.StructField("item_id", items.schema[item_id].dataType),
                           T.StructField("n_shingles", T.LongType()),
                           T.StructField("containment", T.DoubleType())])
    found = docs.sparkSession.createDataFrame([], schema)
    narrow = docs.select(doc_id, text)
    id_type = to_arrow_type(schema["item_id"].dataType)

    def search(block: ItemBlock) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = block.index(shingle_words, threshold)
            for batch in slices(batches):
                hits = list(index.matches(batch.column(1).to_pylist()))
                if hits:
                    rows, ids, sizes, shares = map(list, zip(*hits))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(ids, id_type), pa.array(sizes, pa.int64()),
                         pa.array(shares, pa.float64())], names=schema.names)
        return run

    for block in _item_blocks(items, item_id, item_text, block_chars):
        found = found.union(narrow.mapInArrow(search(block), schema))
    return found


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", threshold: float = THRESHOLD,
                        shingle_words: int = SHINGLE_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents, all columns kept, that contain none of the test items."""
    position = docs.columns.index(text)

    def clean(block: ItemBlock) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = block.index(shingle_words, threshold)
            for batch in slices(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in index.matches(batch.column(position).to_pylist())]] = False
                yield batch.filter(pa.array(keep))
        return run

    for block in _item_blocks(items, item_id, item_text, block_chars):
        docs = docs.mapInArrow(clean(block), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document contains the item."""
    return find_contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))
