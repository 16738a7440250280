"""Language identification for texts that may mix languages.

A text is taken as a mixture: each word comes from one language, drawn by the
text's own language proportions, and is as likely as its character n-grams are
in that language. Expectation-maximisation finds the proportions. A further
language joins a text's set only if it raises the likelihood by more than its
penalty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import Words, mix, slices, split_words

NO_LANGUAGE = "und"
ORDER = 3
BUCKETS = 1 << 16
ROUNDS = 12


@dataclass
class LanguageModel:
    """``log_p[bucket, language]``: log-probability of an n-gram bucket in each language."""

    languages: list[str]
    log_p: np.ndarray


def _ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of the letters of each distinct word: the word's index and the n-gram's bucket."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    letters = pc.if_else(pc.match_substring_regex(letters, r"\pL"), letters, "")
    data = np.frombuffer(("\n" + "\n".join(letters.to_pylist()) + "\n").encode(), np.uint8)
    n = len(data) - ORDER + 1
    gram, inner = np.zeros(n, np.uint64), np.zeros(n, bool)
    for j in range(ORDER):
        gram = (gram << np.uint64(8)) | data[j : j + n]
        if 0 < j < ORDER - 1:
            inner |= data[j : j + n] == 10
    word = np.cumsum(data == 10)[:n] - 1
    # A word's first n-gram starts at the line break before it.
    at = np.flatnonzero(~inner)
    return word[at], (mix(gram[at]) >> np.uint64(48)).astype(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for part in slices(batches):
        split = split_words(part.column("text"))
        word, bucket = _ngrams(split.distinct)
        langs = part.column("lang").dictionary_encode()
        of_word = np.repeat(np.asarray(langs.indices), np.diff(split.starts))
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            times = np.bincount(split.codes[of_word == i], minlength=len(split.distinct))
            found = np.bincount(bucket, weights=times[word], minlength=BUCKETS)
            totals[lang] = totals[lang] + found if lang in totals else found
    for lang, found in totals.items():
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(found[at].astype(np.int64))], ["lang", "bucket", "n"])


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Count the n-grams of every labelled row of ``documents`` (``text, lang``).

    Rows with a null text or language are passed over. The model holds
    ``BUCKETS`` figures for each language, whatever the size of the corpus.
    """
    rows = documents.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = rows.mapInArrow(_count_ngrams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], np.searchsorted(np.array(languages, dtype=object), counts["lang"])] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _proportions(like: np.ndarray, text: np.ndarray, first: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of each text after ``ROUNDS`` rounds from ``share``."""
    size = np.diff(np.append(first, len(text)))[:, None]
    for _ in range(ROUNDS):
        part = like * share[text]
        part /= np.maximum(part.sum(axis=1, keepdims=True), 1e-30)
        share = np.add.reduceat(part, first) / size
    total = np.log(np.maximum((like * share[text]).sum(axis=1), 1e-30))
    return share, np.add.reduceat(total, first, dtype=np.float64)


def _mixtures(split: Words, model: LanguageModel, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its language proportions, its words with letters, and its log-likelihood per n-gram above chance."""
    word, bucket = _ngrams(split.distinct)
    kinds = len(model.languages)
    per_word = np.stack([np.bincount(word, weights=model.log_p[bucket, i], minlength=len(split.distinct)) for i in range(kinds)], axis=1)
    grams = np.bincount(word, minlength=len(split.distinct))
    texts = len(split.starts) - 1
    text = np.repeat(np.arange(texts), np.diff(split.starts))
    real = grams[split.codes] > 0
    codes, text = split.codes[real], text[real]
    size = np.bincount(text, minlength=texts)
    shares, fit = np.zeros((texts, kinds)), np.zeros(texts)
    some = np.flatnonzero(size)
    if not len(some):
        return shares, size, fit
    text = np.searchsorted(some, text)
    first = np.concatenate(([0], np.cumsum(size[some])[:-1]))
    peak = per_word.max(axis=1, keepdims=True)
    like = np.exp(per_word - peak).astype(np.float32)[codes]
    base = np.add.reduceat(peak[codes, 0], first)

    alone = np.add.reduceat(np.log(np.maximum(like, 1e-30)), first, dtype=np.float64)
    best, score = np.eye(kinds)[alone.argmax(axis=1)], alone.max(axis=1)
    likelihood = score.copy()
    whole = _proportions(like, text, first, np.full((len(some), kinds), 1 / kinds, np.float32))[0]
    # Only texts with a word or more outside their main language can be mixed.
    mixed = np.flatnonzero((1 - whole.max(axis=1)) * size[some] > 1)
    if len(mixed):
        words = np.isin(text, mixed)
        part, part_text = like[words], np.searchsorted(mixed, text[words])
        part_size = size[some][mixed]
        part_first = np.concatenate(([0], np.cumsum(part_size)[:-1]))
        ranks = np.argsort(-whole[mixed], axis=1)
    for k in range(2, min(most, kinds) + 1 if len(mixed) else 0):
        start = np.zeros((len(mixed), kinds), np.float32)
        np.put_along_axis(start, ranks[:, :k], 1 / k, axis=1)
        share, total = _proportions(part, part_text, part_first, start)
        # The Bayesian information criterion: half the log of the word count for each free proportion.
        penalised = total - (k - 1) * (0.5 * np.log(part_size) + 2)
        better = np.flatnonzero(penalised > score[mixed])
        at = mixed[better]
        best[at], score[at], likelihood[at] = share[better], penalised[better], total[better]
    shares[some] = best
    fit[some] = (likelihood + base) / np.add.reduceat(grams[codes], first) + np.log(BUCKETS)
    return shares, size, fit


def _identify(model: LanguageModel, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # Working arrays hold a figure for each word and language.
    limit = max(1 << 18, (8 << 20) // max(4, len(model.languages)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=limit):
            shares, size, fit = _mixtures(split_words(part.column("text")), model, most)
            top = shares.argmax(axis=1)
            named = [model.languages[i] if n else NO_LANGUAGE for i, n in zip(top, size)]
            mixed = [[{"lang": model.languages[i], "share": float(row[i])} for i in np.argsort(-row) if row[i] > 0] for row in shares]
            kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
            score = np.clip(shares[np.arange(len(top)), top], 0, 1)
            yield pa.record_batch([part.column("doc_id"), pa.array(named, pa.string()), pa.array(score), pa.array(mixed, kind), pa.array(fit)], ["doc_id", "lang_pred", "score", "languages", "fit"])

    return run


def identify_languages(documents: DataFrame, model: LanguageModel, most: int = 3) -> DataFrame:
    """``doc_id, lang_pred, score, languages, fit`` for every row of ``documents`` (``doc_id, text``).

    ``languages`` lists up to ``most`` languages with their shares, largest first;
    ``lang_pred`` and ``score`` are the first of them. ``fit`` is the mean
    log-likelihood of an n-gram above that of random letters: text in none of the
    model's languages falls below 0. Null texts, texts without a letter, and all
    texts under a model without languages are ``und`` with score 0 and no languages.
    Words in other scripts than the model's are judged like any others.
    """
    docs = documents.select("doc_id", F.col("text").cast("string"))
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, languages array<struct<lang:string,share:double>>, fit double"
    if not model.languages:
        return docs.selectExpr("doc_id", f"'{NO_LANGUAGE}' lang_pred", "0D score", "cast(array() as array<struct<lang:string,share:double>>) languages", "0D fit")
    return docs.mapInArrow(_identify(model, most), kind)
