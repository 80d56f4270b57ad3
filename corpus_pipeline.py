"""Prepare a document table for language-model training.

Each stage reads what the stage before it kept, and its result is stored, so
a lost executor never repeats more than one stage:

language -> near-duplicate documents -> repeated passages -> test items -> packing
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.decontamination import remove_contaminated
from shopcast.llm.language import UNDETERMINED, identify_languages, train_language_model
from shopcast.llm.packing import VOCABULARY, pack_documents
from shopcast.llm.passages import remove_repeated_passages
from shopcast.llm.simhash import keep_one_per_group
from shopcast.llm.storage import stored, unused_name

MIN_LANGUAGE_SCORE = 0.5
BATCH_BYTES = "4m"


def small_batches(spark: SparkSession) -> None:
    """Send whole texts to Python workers in small batches, which take memory in the JVM and in the worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language the model recognises with a probability of at least a half."""
    small_batches(spark)
    language, score = unused_name(docs, "lang_pred"), unused_name(docs, "score")
    found = identify_languages(docs, train_language_model(docs), language=language, score=score)
    return found.where((F.col(language) != UNDETERMINED) & (F.col(score) >= MIN_LANGUAGE_SCORE)).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    small_batches(spark)
    return keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document already has."""
    small_batches(spark)
    kept = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    small_batches(spark)
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    small_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_near_duplicate),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_items", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the last stage's table is returned."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
