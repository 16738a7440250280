"""The operators of this package applied to the tables of a folder, each as a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.decontaminate import find_benchmark_items
from cinelake.llm.id_store import read_ids, write_ids
from cinelake.llm.jaccard import near_duplicates
from cinelake.llm.language import identify_languages, train_language_model
from cinelake.llm.neighbours import nearest_neighbours
from cinelake.llm.packing import pack_documents
from cinelake.llm.quality import score_quality, train_quality_model
from cinelake.llm.repeats import remove_repeats
from cinelake.llm.spelling import count_words, group_spellings
from cinelake.llm.suffix_model import score_texts
from cinelake.llm.tokens import read_definition
from cinelake.llm.url_rules import judge_urls
from cinelake.llm.whitening import whiten_embeddings
from cinelake.session import new_run_dir

LEAST_QUALITY = 0.3
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> F.Column:
    """A document's part of ``parts``, by the checksum of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_definition() -> str:
    """The tokenizer of the packing and id-file jobs, from the folder that ``TOKENIZER_DIR`` names."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones; the other third is held out."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(3) == 1
    found = identify_languages(docs.select("doc_id", "text"), train_language_model(docs.where(~held_out).select("text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "fit")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them, and under word counts alone."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_fold(7) != 2).alias("training"))
    return score_texts(docs).withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces of training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_definition(), end_id=1)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the url rules on every page."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token ids and reads each back by its key: place, length and checksum."""
    docs = _table(spark, folder, "documents")
    store = write_ids(docs, new_run_dir(spark, "ids"), tokenizer_definition(), end_id=2)
    found = read_ids(spark, store, docs)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document keeps once passages of 20 words seen earlier are removed."""
    kept = remove_repeats(_table(spark, folder, "documents"), 20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"), words=5, percent=80)


def spelling_groups(documents: DataFrame) -> DataFrame:
    """Spelling variants among the words of ``documents``, each with its usual form."""
    return group_spellings(count_words(documents))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in its four strongest directions, each scaled to variance 1."""
    white = whiten_embeddings(_table(spark, folder, "embeddings"), 4)
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels; the other fifth is held out."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(5) == 0
    scored = score_quality(docs, train_quality_model(docs, _table(spark, folder, "labels").where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))
