"""Packing documents into training sequences of a fixed number of tokens.

A document's tokens end with a separator.  Documents longer than a sequence
are cut into full sequences and one remainder, which comes first; nothing
else is cut.  The pieces are then packed by their lengths alone:

1. Pieces are counted by length, at most one count per possible length.
2. ``plan_packing`` turns those counts into patterns, such as 1500 + 500 +
   48, each with the number of sequences that use it.  It looks for single
   lengths, pairs and triples that fill the gap beside the longest piece
   exactly, and fills what is left by best fit.
3. Every piece gets a number among the pieces of its length, and the pattern
   that covers that number gives its sequence and place.

The plan's size depends on the sequence length, not on the corpus, and the
pieces are numbered in small groups, so no task or driver sees them all.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.llm.batches import slices
from shopcast.llm.storage import stored

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
GROUP_ROWS = 20_000
# The vocabulary's one added token, which is recognised wherever a text spells it out.
_ADDED_TOKENS = {"<|endoftext|>": 50256}
# The pre-tokenisation pattern that belongs to the byte-level vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenCounter:
    """Token ids of whole texts for one vocabulary of merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("corpus", pat_str=_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=_ADDED_TOKENS)

    def ids(self, text: str | None) -> np.ndarray:
        """The ids, the separator at the end; a null text counts as empty."""
        return np.append(self.encoding.encode_to_numpy(text or "", allowed_special="all"), np.uint32(SEPARATOR))


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file with one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def piece_bounds(length: int, size: int) -> list[int]:
    """Starts of a document's pieces, and its end: the remainder first, then full pieces."""
    return [0, *range(length % size or size, length + 1, size)]


def token_pieces(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Id, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every document's pieces."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(ranks.value)
        for batch in slices(batches):
            rows = []
            for i, value in enumerate(batch.column(1)):
                ids = counter.ids(value.as_py())
                bounds = piece_bounds(len(ids), size)
                rows += [(i, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            if rows:
                at, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())], names=schema.names)

    schema = T.StructType([docs.schema[doc_id], T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())])
    return docs.select(doc_id, text).mapInArrow(run, schema)


def plan_packing(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Patterns (sequences that use it, piece lengths) that together use up ``counts``.

    The longest length left always comes first in its pattern.  Its gap is
    filled exactly if one, two or three of the lengths left can do so, larger
    ones first; otherwise by the longest piece that fits, again and again.
    Each pattern is repeated until one of its lengths runs out.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n

    def pair(gap: int) -> list[int] | None:
        big = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = np.flatnonzero((left[big] > 0) & (left[gap - big] > (big == gap - big)))
        return [int(big[fits[0]]), int(gap - big[fits[0]])] if len(fits) else None

    def exact(gap: int) -> list[int] | None:
        if gap == 0 or left[gap]:
            return [gap] if gap else []
        if found := pair(gap):
            return found
        for big in np.flatnonzero(left[:gap])[::-1].tolist():
            if 3 * big < gap:
                return None
            left[big] -= 1
            rest = pair(gap - big)
            left[big] += 1
            if rest:
                return [big, *rest]
        return None

    patterns = []
    longest = size
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return patterns
        pattern = [longest]
        left[longest] -= 1
        gap = size - longest
        while True:
            found = exact(gap)
            if found is None:
                fitting = np.flatnonzero(left[1:gap + 1])
                found = [int(fitting[-1]) + 1] if len(fitting) else []
            for length in found:
                left[length] -= 1
            pattern += found
            gap -= sum(found)
            if not found or not gap:
                break
        lengths, uses = np.unique(pattern, return_counts=True)
        more = int((left[lengths] // uses).min())
        left[lengths] -= more * uses
        patterns.append((1 + more, pattern))


def _slots(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first number, end number, first sequence, offset) of each place in each pattern."""
    slots, used, sequence = [], {}, 0
    for n, pattern in patterns:
        offset = 0
        for length in pattern:
            first = used.get(length, 0)
            slots.append((length, first, first + n, sequence, offset))
            used[length] = first + n
            offset += length
        sequence += n
    return slots


def pack_pieces(pieces: DataFrame, doc_id: str = "doc_id", size: int = SEQUENCE_TOKENS,
                group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length``.

    Pieces of one length are numbered in groups of about ``group_rows``.
    """
    spark = pieces.sparkSession
    groups = max(1, pieces.count() // group_rows)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(F.col(doc_id), "piece"), F.lit(groups)))
    sizes = stored(pieces.groupBy("length", "_group").agg(F.count("*").alias("n")), "length-counts")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_group").orderBy(doc_id, "piece")
    numbered = pieces.withColumn("_number", F.row_number().over(within) - 1).join(firsts, ["length", "_group"]) \
        .withColumn("_number", F.col("_number") + F.col("_first"))
    slots = spark.createDataFrame(_slots(plan_packing(counts, size)) or [],
                                  "length long, _from long, _to long, _sequence long, offset long")
    fits = (numbered["length"] == slots["length"]) & (F.col("_number") >= F.col("_from")) \
        & (F.col("_number") < F.col("_to"))
    return numbered.join(F.broadcast(slots), fits) \
        .select(*[numbered[c] for c in pieces.columns if c != "_group"],
                (F.col("_sequence") + F.col("_number") - F.col("_from")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document goes: id, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.

    Null and empty texts are a single separator.  Rows that repeat an id are
    packed as documents of their own.  Other columns are ignored.
    """
    return pack_pieces(stored(token_pieces(docs, vocabulary, doc_id, text, size), "pieces"), doc_id, size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences, with the vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
