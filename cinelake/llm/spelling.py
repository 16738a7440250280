"""Spelling variants: words one letter apart, grouped under their most common form.

Two words that differ in one letter share their first or their second half, so
only words that share a half are compared. Each such bucket gets a bit-sliced
index: for every position and letter, a bitset over the bucket's words that
have that letter there. A query word then meets all of them at once, 64 words
to a machine word: as its letters are read, one bitset holds the words that
agree so far, and three hold those with one letter replaced, added or missing,
which look up the same letter at the same, the next or the previous position.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import slices, split_words
from cinelake.operators.joins import sized_broadcast
from cinelake.session import reliable_checkpoint

LETTERS = "A-Za-zÀ-ÿ"
BUCKET_WORDS = 4096
_QUERIES = 512


def _word_counts(least_length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            split = split_words(pc.replace_substring_regex(part.column("text"), f"[^{LETTERS}]+", " "), lower=True)
            times = np.bincount(split.codes, minlength=len(split.distinct))
            kept = pc.and_(pc.greater_equal(pc.utf8_length(split.distinct), least_length), pa.array(times > 0))
            yield pa.record_batch([split.distinct, pa.array(times)], ["word", "n"]).filter(kept)

    return run


def count_words(documents: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: how often each run of Latin letters stands in the texts of ``documents`` (``text``).

    Only A-Z are put in lower case. Runs of fewer than ``least_length``
    characters, and those found fewer than ``least_count`` times in all texts
    together, are left out. Null texts have no words.
    """
    texts = documents.select(F.col("text").cast("string")).where("text is not null")
    counts = texts.mapInArrow(_word_counts(least_length), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _halves(words: DataFrame) -> DataFrame:
    """``band, half, word, n``: each word under its halves, once for every length a shorter or equal partner can have.

    A band holds words of ``band`` and ``band + 1`` letters. The first half has
    ``band // 2`` letters and the second the others, whatever the word's own length.
    """
    size = F.length("word")
    banded = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("band")).where("band > 0")
    first = F.expr("concat('<', substring(word, 1, band div 2))")
    second = F.expr("concat('>', substring(word, length(word) - (band - band div 2) + 1))")
    return banded.select("band", F.explode(F.array(first, second)).alias("half"), "word", "n")


def _buckets(halves: DataFrame, total: int) -> DataFrame:
    """``halves`` dealt to buckets of about ``BUCKET_WORDS`` rows, with ``indexed`` telling which rows a bucket's index holds.

    A half that too many words share is cut: each word is indexed in one of its
    buckets and looked up in all of them.
    """
    sizes = halves.groupBy("band", "half").count().where(F.col("count") > BUCKET_WORDS)
    parts = sizes.select("band", "half", F.ceil(F.col("count") / BUCKET_WORDS).cast("int").alias("parts"))
    cut = halves.join(sized_broadcast(reliable_checkpoint(parts)), ["band", "half"], "left")
    cut = cut.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    own = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1)))
    count = max(1, -(-total // BUCKET_WORDS))
    bucket = F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("band", "half"), F.lit(count))).otherwise(-1 - F.pmod(F.xxhash64("band", "half", "part"), F.lit(1 << 40)))
    return cut.select(bucket.alias("bucket"), "band", "half", "word", "n", (F.col("part") == own).alias("indexed"))


class PositionIndex:
    """Bitsets over ``words`` (rows of letter codes, 0 past a word's end), one for each position and letter."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.count, width = words.shape
        bits = 64 * -(-self.count // 64)
        row, place = np.nonzero(words)
        self._keys, which = np.unique(place.astype(np.int64) << 32 | words[row, place], return_inverse=True)
        # The last row, of no word, stands for letters that no word has there.
        table = np.zeros((len(self._keys) + 1, bits), bool)
        table[which, row] = True
        self._table = np.packbits(table, axis=1, bitorder="little").view(np.uint64)
        self._of_size = {}
        for size in np.unique(sizes):
            mask = np.zeros(bits, bool)
            mask[: self.count] = sizes == size
            self._of_size[int(size)] = np.packbits(mask, bitorder="little").view(np.uint64)

    def _having(self, place: int, letters: np.ndarray) -> np.ndarray:
        """For each of ``letters`` the words with it at ``place``."""
        keys = np.int64(place) << 32 | letters.astype(np.int64)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._table[np.where(self._keys[at] == keys, at, len(self._keys))]

    def one_letter_apart(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``query, word`` indices of all pairs that one replaced, added or missing letter separates; ``queries`` are of one length."""
        none = np.zeros((len(queries), self._table.shape[1]), np.uint64)
        agree, replaced, added, missing = ~none, none, none, none
        size = queries.shape[1]
        before, same = none, self._having(0, queries[:, 0])
        for i in range(size):
            letters = queries[:, i]
            after = self._having(i + 1, letters)
            if i:
                before, same = self._having(i - 1, letters), self._having(i, letters)
            # A word may have a letter more from here on, or lack this one.
            added = (added | agree) & after
            missing = (missing & before) | agree
            replaced = (replaced & same) | (agree & ~same)
            agree = agree & same
        added = added | agree
        nothing = np.zeros(self._table.shape[1], np.uint64)
        masks = (self._of_size.get(size + d, nothing) for d in (0, 1, -1))
        found = np.zeros_like(none)
        for errors, mask in zip((replaced, added, missing), masks):
            found |= errors & mask
        query, block = np.nonzero(found)
        bits = np.unpackbits(found[query, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        pair, bit = np.nonzero(bits)
        return query[pair], block[pair] * 64 + bit


def _letter_codes(words: np.ndarray, width: int) -> np.ndarray:
    return words.astype(f"<U{width}").view(np.uint32).reshape(len(words), width)


def _compare(rows: pa.Table) -> pa.Table:
    """Near words that share a half within one bucket; over all buckets each ordered pair comes up once."""
    words, halves = (rows[c].to_numpy() for c in ("word", "half"))
    bands, counts, indexed = (rows[c].to_numpy() for c in ("band", "n", "indexed"))
    sizes, found = pc.utf8_length(rows["word"]).to_numpy(), []
    for band in np.unique(bands):
        held = np.flatnonzero((bands == band) & indexed)
        if not len(held):
            continue
        letters = _letter_codes(words[held], band + 1)
        index = PositionIndex(letters, sizes[held])
        for size in (band, band + 1):
            asked = np.flatnonzero((bands == band) & (sizes == size))
            for low in range(0, len(asked), _QUERIES):
                part = asked[low : low + _QUERIES]
                codes = _letter_codes(words[part], size)
                query, near = index.one_letter_apart(codes)
                # Pairs that share both halves are taken from the first; two words of the longer length belong to the next band.
                begin = band // 2
                alike = (codes[query, :begin] == letters[near, :begin]).all(axis=1)
                query, near = part[query], held[near]
                first = np.array([half[0] == "<" for half in halves[query]], bool)
                own = (halves[query] == halves[near]) & (first | ~alike) & (np.minimum(sizes[query], sizes[near]) == band)
                found.append((query[own], near[own]))
    query, near = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    return pa.table({"word": rows["word"].take(pa.array(query)), "near": rows["word"].take(pa.array(near)), "near_n": counts[near]})


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every ordered pair of words of ``words`` (``word, n``, each word once) one letter apart."""
    buckets = _buckets(_halves(words), 4 * words.count())
    return buckets.groupBy("bucket").applyInArrow(_compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (``word, form, n``): the end of each chain of forms.

    Each step at least doubles the count, so chains have at most log2 of the
    largest count steps, and each round here doubles the distance covered.
    """
    known = forms.select("word", F.col("form").alias("root"))
    largest = forms.agg(F.max("form_n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(2.0, math.log2(largest) + 1)))):
        onward = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        known = reliable_checkpoint(known.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return known


def group_spellings(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``, each word once).

    Near words differ in exactly one added, missing or replaced character. A
    word's ``form`` is its near word with the largest ``n`` (of equal ones the first
    in code-point order) if that is at least ``ratio`` times its own, else null with
    ``form_n``. ``root`` follows forms to the last. ``n_near`` counts near words, 0 if
    there are none. No words give no rows.
    """
    words = reliable_checkpoint(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    chosen = F.col("n") * ratio <= -F.col("best.order")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(chosen, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("best.order")).alias("form_n"),
    )
    forms = reliable_checkpoint(forms)
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
