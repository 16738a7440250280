"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, works on all documents the stage
before it kept, and is written as Parquet before the next one reads it. All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.decontaminate import find_benchmark_items
from cinelake.llm.jaccard import near_duplicates
from cinelake.llm.language import NO_LANGUAGE, identify_languages, train_language_model
from cinelake.llm.packing import pack_documents
from cinelake.llm.queries import tokenizer_definition
from cinelake.llm.repeats import remove_repeats
from cinelake.operators.joins import sized_broadcast
from cinelake.session import new_run_dir, reliable_checkpoint


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(sized_broadcast(reliable_checkpoint(ids.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in a language of the corpus; those without letters or in none of them go."""
    found = identify_languages(docs, train_language_model(docs))
    return _without(docs, found.where((F.col("lang_pred") == NO_LANGUAGE) | (F.col("fit") < 0)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 20 words and more that occur earlier."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = remove_repeats(docs, carry=others)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return _without(docs, find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_definition(), end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the result is the last stage's."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
