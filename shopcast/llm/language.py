"""Language identification with a sparse linear model.

Texts become TF-IDF vectors of hashed character 1- to 3-grams.  A multinomial
logistic regression is trained on them with follow-the-regularised-leader
updates and an elastic-net penalty, which leaves most weights at zero, and
its probabilities are calibrated with one temperature on rows it did not see.

Document frequencies come from all labelled texts.  The weights are fitted
on a bounded sample of ``rows_per_language`` labelled texts for each language,
in one task; only the finished weights reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.llm.batches import slices
from shopcast.llm.hashing import text_groups

UNDETERMINED = "und"
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
ROWS_PER_LANGUAGE = 1000
SLICE_CHARS = 1 << 20


@dataclass(frozen=True)
class FollowTheLeader:
    """Settings of the regularised-leader updates."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.002
    l2: float = 0.001
    passes: int = 3


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most likely language of each whole text and its calibrated probability."""
        names, scores = [], np.zeros(len(texts))
        for i, counts in enumerate(gram_counts(texts)):
            if counts is None or not self.languages:
                names.append(UNDETERMINED)
                continue
            vector = counts * self.idf
            norm = math.sqrt(float(vector @ vector)) or 1.0
            p = _softmax(((vector @ self.weights) / norm + self.bias) / self.temperature)
            names.append(self.languages[int(p.argmax())])
            scores[i] = float(p.max())
        return names, scores


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@cache
def _letters() -> np.ndarray:
    """Each code point's own value if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, str]]:
    """(text number, slice) with slices of bounded length, overlapping by two characters."""
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), SLICE_CHARS):
            yield i, text[max(0, at - 2):at + SLICE_CHARS]


def gram_counts(texts: list[str | None]) -> Iterator[np.ndarray | None]:
    """Counts of each text's hashed character n-grams; None where it has no letter.

    Letters are lower-cased, and every run of other characters counts as one
    space.
    """
    for begin, end in text_groups(texts, SLICE_CHARS):
        totals: list[np.ndarray | None] = [None] * (end - begin)
        for i, part in _slices(texts[begin:end]):
            codes = _letters()[np.frombuffer(part.lower().encode("utf-32-le", "replace"), np.uint32)]
            keep = codes > 0
            if not keep.any():
                continue
            codes = np.concatenate([[0], codes[keep | np.append(True, keep[:-1])], [0]]).astype(np.uint32)
            one = codes * np.uint32(2654435761)
            two = one[:-1] * np.uint32(31) + codes[1:] * np.uint32(2246822519) + np.uint32(1)
            three = two[:-1] * np.uint32(31) + codes[2:] * np.uint32(3266489917) + np.uint32(2)
            grams = np.concatenate([one, two, three])
            grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(32 - BUCKET_BITS)
            counts = np.bincount(grams, minlength=BUCKETS)
            totals[i] = counts if totals[i] is None else totals[i] + counts
        yield from totals


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts with a letter, and how many of them hold each n-gram bucket.

    ``texts`` has one text column.  Each task sends one count per bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS + 1, np.int64)
        for batch in slices(batches):
            for counts in gram_counts(batch.column(0).to_pylist()):
                if counts is not None:
                    totals[:-1] += counts > 0
                    totals[-1] += 1
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used])], names=["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(BUCKETS + 1, np.int64)
    for row in rows:
        totals[row.bucket] = row.n
    return int(totals[-1]), totals[:-1]


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_classes: int,
                settings: FollowTheLeader) -> tuple[np.ndarray, np.ndarray]:
    """Weights (bucket x class) and biases from sparse rows of (buckets, values).

    Every coordinate keeps a linear term and a sum of squared gradients; its
    weight is the minimiser of the regularised sum so far, zero while the
    linear term is within the L1 penalty.
    """
    shape = (BUCKETS + 1, n_classes)
    linear, squares = np.zeros(shape), np.zeros(shape)

    def weights(at) -> np.ndarray:
        z = linear[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(squares[at])) / settings.alpha + settings.l2)

    for _ in range(settings.passes):
        for (buckets, values), label in zip(rows, labels):
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            before = squares[at]
            after = before + gradient ** 2
            linear[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / settings.alpha * w
            squares[at] = after
    final = weights(slice(None))
    return final[:-1], final[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, found on a fine geometric grid."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 10, 107)
    rows = np.arange(len(labels))
    losses = [-np.log(_softmax(logits / t)[rows, labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def train_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                         rows_per_language: int = ROWS_PER_LANGUAGE,
                         settings: FollowTheLeader = FollowTheLeader()) -> LanguageModel:
    """Fit a model on the rows that have a text with a letter and a language.

    About ``rows_per_language`` rows of each language, chosen by a hash of
    ``key``, fit the weights; a fifth of them only fit the temperature.  With
    no usable row the model answers ``und`` for every text.
    """
    rows = labelled.select(F.xxhash64(F.col(key).cast("string"), F.col(text)).alias("pick"), F.col(text).alias("text"),
                           F.col(language).alias("language")).where("text IS NOT NULL AND language IS NOT NULL")
    sizes = {r.language: r["count"] for r in rows.groupBy("language").count().collect()}
    languages = sorted(sizes)
    n_texts, frequencies = document_frequencies(rows.select("text"))
    idf = np.log((1 + n_texts) / (1 + frequencies)) + 1
    empty = LanguageModel([], idf, np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    if not languages or not n_texts:
        return empty

    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, rows_per_language / sizes[name]))])
    sample = rows.where(F.pmod("pick", F.lit(1_000_003)) < F.lit(1_000_003) * share[F.col("language")])

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for pick, name, counts in zip(batch["pick"], batch["language"], gram_counts(batch["text"].tolist())):
                if counts is not None:
                    at = np.flatnonzero(counts)
                    values = counts[at] * idf[at]
                    out.append((pick, languages.index(name), at.astype(np.int32),
                                (values / np.linalg.norm(values)).astype(np.float32)))
            yield pd.DataFrame(out, columns=["pick", "label", "buckets", "vals"])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = pd.concat(batches, ignore_index=True)
        if data.empty:
            return
        data = data.sort_values(["pick", "label"]).reset_index(drop=True)
        calibrate = (data.index % 5 == 4) if len(data) >= 10 else np.zeros(len(data), bool)
        sparse = list(zip(data["buckets"], data["vals"]))
        labels = data["label"].to_numpy()
        train = np.flatnonzero(~calibrate)
        weights, bias = fit_weights([sparse[i] for i in train], labels[train], len(languages), settings)
        held = np.flatnonzero(calibrate)
        logits = np.array([sparse[i][1] @ weights[sparse[i][0]] + bias for i in held])
        yield pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()], "bias": [bias.tolist()],
                            "temperature": [fit_temperature(logits, labels[held])]})

    sparse_rows = T.StructType([T.StructField("pick", T.LongType()), T.StructField("label", T.IntegerType()),
                                T.StructField("buckets", T.ArrayType(T.IntegerType())),
                                T.StructField("vals", T.ArrayType(T.FloatType()))])
    fitted = sample.mapInPandas(vectors, sparse_rows).repartition(1) \
        .mapInPandas(fit, "weights binary, bias array<double>, temperature double").collect()
    if not fitted:
        return empty
    weights = np.frombuffer(bytes(fitted[0].weights), np.float32).reshape(BUCKETS, len(languages))
    return LanguageModel(languages, idf, weights.astype(np.float64), np.array(fitted[0].bias), fitted[0].temperature)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred",
                       score: str = "score") -> DataFrame:
    """Add the columns ``language`` and ``score`` (0 to 1), from the text alone.

    A null text, or one without a letter, gets ``und`` and score 0.  Other
    columns pass through; existing ones of those two names are replaced.
    """
    docs = docs.drop(language, score)
    position = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(language, T.StringType()),
                           T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = shared.value.predict(batch.column(position).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             names=schema.names)

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
