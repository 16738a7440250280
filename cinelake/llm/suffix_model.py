"""A probabilistic suffix tree that scores texts.

A tree of characters predicts each byte of a word from up to ``DEPTH`` bytes
before it, the word's start among them.

A text is its words, A-Z folded, and one end, which is a word without
characters. Without a context, a word seen in training is either taken whole, as
often as it was seen, or spelt out by the tree; a new word is spelt out. A second
tree, of words, predicts each word from the words before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.suffix_tree import Sequences, count_symbols, grow_tree, sum_values
from cinelake.llm.words import hash_words, mix, signed, slices, split_words
from cinelake.session import reliable_checkpoint

DEPTH = 5
CONTEXT_WORDS = 2
_START = 256


def _symbol_keys(values: np.ndarray) -> np.ndarray:
    return mix(values.astype(np.uint64) + np.uint64(1))


def _read_spelling(part: pa.RecordBatch) -> Sequences:
    """A start, the bytes of each word, and the space that ends it."""
    sizes = np.asarray(pc.binary_length(part.column("word")), dtype=np.int64) + 1
    data = np.frombuffer(b"".join(w.encode() + b" " for w in part.column("word").to_pylist()), np.uint8)
    symbols = np.insert(data.astype(np.int64), np.cumsum(sizes) - sizes, _START)
    return Sequences(_symbol_keys(symbols), np.repeat(np.arange(len(part)), sizes + 1), np.asarray(part.column("known"), dtype=np.float64))


def spell_words(words: DataFrame) -> DataFrame:
    """``row, score``: log10-probability of each word of ``words`` (``word, known``: how often it occurs in training) with the space that ends it."""
    seen = {r["hash"]: r["n"] for r in count_symbols(words.where("known > 0"), _read_spelling, "word").collect()}
    keys = signed(_symbol_keys(np.arange(_START + 1))).tolist()
    starts = seen.get(keys[_START], 0)
    total = sum(seen.values()) - starts + _START
    # Every word has a start, so that costs nothing.
    lows = [(k, seen.get(k, 0), float(np.log((seen.get(k, 0) + 1) / total))) for k in keys[:_START]] + [(keys[_START], starts, 0.0)]
    symbols = words.sparkSession.createDataFrame(lows, "hash long, n long, low double")
    runs = grow_tree(words.where("known > 0"), _read_spelling, "word", symbols, DEPTH + 1)
    values = symbols.withColumnRenamed("low", "value").union(runs)
    return sum_values(words.withColumn("row", F.col("word")), _read_spelling, "word", _as_chances(values), DEPTH + 1).select("row", "score")


def _as_chances(values: DataFrame) -> DataFrame:
    """Values of runs in the columns of scored words."""
    return values.select("hash", "n", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), (F.col("value") / float(np.log(10))).alias("chance"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        split = split_words(part.column("text"), lower=True)
        known = np.repeat(np.asarray(part.column("training").cast(pa.int8())), np.diff(split.starts))
        n, own = np.bincount(split.codes, minlength=len(split.distinct)), np.bincount(split.codes, weights=known, minlength=len(split.distinct))
        used = pa.array(n > 0)
        yield pa.record_batch([split.distinct.filter(used), pa.array(n[n > 0]), pa.array(own[n > 0].astype(np.int64))], ["word", "n", "known"])
        ends = int(pc.sum(part.column("training").cast(pa.int64())).as_py())
        yield pa.record_batch([pa.array([""]), pa.array([len(part)]), pa.array([ends])], ["word", "n", "known"])


def _score_words(tokens: int, unseen: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "word"):
            known = np.asarray(part.column("known"), dtype=np.float64)
            with np.errstate(divide="ignore"):
                whole = np.log((1 - unseen) * known / max(1, tokens))
            spelt = np.log(unseen) + np.log(10) * np.asarray(part.column("score"))
            chance = np.logaddexp(whole, spelt) / np.log(10)
            yield pa.record_batch([pa.array(signed(hash_words(part.column("word")))), part.column("n"), part.column("known"), pa.array(chance)], ["hash", "n", "known", "chance"])

    return run


def _read_texts(part: pa.RecordBatch) -> Sequences:
    """The words of each text and its end."""
    split = split_words(part.column("text"), lower=True)
    symbols = np.insert(split.hashes(), split.starts[1:], hash_words(pa.array([""])))
    return Sequences(symbols, np.repeat(np.arange(len(part)), np.diff(split.starts) + 1), np.asarray(part.column("training").cast(pa.int8())))


def score_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, training, n_tokens, n_known, train_tokens, base_score, score`` for every text of ``documents``.

    ``documents`` has ``doc_id, text, training``; the model learns from rows whose ``training`` is true. Tokens are
    words with A-Z folded and one end for each text, so a null or empty text has
    one. ``base_score`` sums log10((c + 1) / (N + V + 1)) over them, with ``c`` the
    token's count, ``N`` all (``train_tokens``) and ``V`` the distinct tokens in training;
    ``n_known`` counts tokens with ``c > 0``. ``score`` is the suffix tree's log10-probability
    of the text. Rows that share an id must hold the same text and come out once.
    An empty table gives no rows; without training rows every character is equally likely.

    Contexts are up to ``CONTEXT_WORDS`` words before a word, in the same text.
    """
    docs = documents.select("doc_id", F.col("text").cast("string"), F.coalesce("training", F.lit(False)).alias("training"))
    words = docs.select("text", "training").mapInArrow(_word_counts, "word string, n long, known long")
    words = reliable_checkpoint(words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("known").alias("known")))
    known = F.col("known")
    tokens, distinct, once = words.agg(F.coalesce(F.sum(known), F.lit(0)), F.count_if(known > 0), F.count_if(known == 1)).first()
    # As large a part of new text as of the training text that occurs once is taken to be new words.
    unseen = min(1.0, (once + 1) / (tokens + 1))
    scored = reliable_checkpoint(words.join(spell_words(words), F.col("word") == F.col("row")).mapInArrow(_score_words(tokens, unseen), "hash long, n long, known long, chance double"))
    scored = scored.withColumn("base", F.log10((F.col("known") + 1) / F.lit(float(tokens + distinct + 1))))

    symbols = scored.select("hash", F.col("known").alias("n"), (F.col("chance") * float(np.log(10))).alias("low"))
    runs = _as_chances(grow_tree(docs.where("training"), _read_texts, "text", symbols, CONTEXT_WORDS + 1))
    sums = sum_values(docs.withColumnRenamed("doc_id", "row"), _read_texts, "text", scored.select(*runs.columns).union(runs), CONTEXT_WORDS + 1)
    flags = docs.select("doc_id", "training").distinct()
    return flags.join(sums, F.col("doc_id").eqNullSafe(F.col("row"))).select("doc_id", "training", F.col("size").alias("n_tokens"), "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"), "base_score", "score")
