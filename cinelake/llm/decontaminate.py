"""Finding benchmark items, also reworded ones, inside a corpus.

Passages of the corpus are weighted by TF-IDF over the benchmark's vocabulary
and reduced to a few latent dimensions by a randomised singular value
decomposition, taken over the whole corpus in one pass. Passages near an item in
that space are candidates; the longest common subsequence of words, and the
words of the item's ending, decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import Words, hash_words, slices, split_words

PASSAGE = 32
LATENT = 64
COMMON = 0.05
KEEP = 4
ITEMS_AT_ONCE = 5_000
HALVES_AT_ONCE = 1_024
_MARKS = ".,;:!?\"'()|"


@dataclass
class Vocabulary:
    """Benchmark words by hash, their weights, and their latent vectors (none before the decomposition)."""

    hashes: np.ndarray
    weight: np.ndarray
    latent: np.ndarray | None = None


def terms_of(words: pa.Array) -> np.ndarray:
    """Hashes of words without the marks around them."""
    return hash_words(pc.ascii_trim(words, characters=_MARKS))


def term_codes(split: Words, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's place in the vocabulary, or -1."""
    terms = terms_of(split.distinct)
    place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    return np.where(vocabulary[place] == terms, place, -1)[split.codes]


def _count_documents(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(len(vocabulary), np.int64), 0
        for part in slices(batches):
            split = split_words(part.column("text"), lower=True)
            codes = term_codes(split, vocabulary)
            text = np.repeat(np.arange(len(part)), np.diff(split.starts))
            pairs = np.unique(text[codes >= 0] * len(vocabulary) + codes[codes >= 0])
            found += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            rows += len(part)
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array(np.append(at, -1)), pa.array(np.append(found[at], rows))], ["term", "n"])

    return run


def document_counts(documents: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many texts each term of a sorted vocabulary occurs, and how many texts there are (1 at least)."""
    counts = documents.select("text").mapInArrow(_count_documents(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in counts.collect()}
    total = max(1, found.pop(-1, 0))
    return np.array([found.get(i, 0) for i in range(len(vocabulary))]), total


def _passage_sketch(vocabulary: Vocabulary, probe: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of ``a' (a probe)`` over the passages ``a`` of a task, one row for each term and column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(probe)
        for part in slices(batches):
            split = split_words(part.column("text"), lower=True)
            codes = term_codes(split, vocabulary.hashes)
            at = np.flatnonzero((codes >= 0) & (vocabulary.weight[codes] > 0))
            if not len(at):
                continue
            text = np.searchsorted(split.starts, at, "right") - 1
            passage = (at - split.starts[text]) // PASSAGE
            new = np.flatnonzero(np.concatenate(([True], (np.diff(text) != 0) | (np.diff(passage) != 0))))
            term, size = codes[at], np.diff(np.append(new, len(at)))
            weight = vocabulary.weight[term]
            scaled = weight / np.repeat(np.add.reduceat(weight**2, new), size)
            # One column at a time keeps a task's memory at a few numbers for each word.
            for j, column in enumerate(probe.T.copy()):
                total[:, j] += np.bincount(term, weights=scaled * np.repeat(np.add.reduceat(weight * column[term], new), size), minlength=len(total))
        term, column = np.nonzero(total)
        yield pa.record_batch([pa.array(term), pa.array(column), pa.array(total[term, column])], ["term", "column", "value"])

    return run


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a bit of a whole number for each entry of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & places.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


@dataclass
class _Item:
    item_id: int
    words: list[int]
    ending: set[int]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _search(vocabulary: Vocabulary, items: list[_Item], near: float, share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # No passage holds much of a long item, so each of its own passages is searched as well.
    known, item_of = [], []
    for i, item in enumerate(items):
        codes = np.searchsorted(vocabulary.hashes, np.array(item.words, np.uint64))
        parts = [codes[a : a + PASSAGE] for a in range(0, len(codes), PASSAGE)] if len(codes) > PASSAGE else []
        for part in [codes, *parts]:
            if vocabulary.weight[part].any():
                known.append(part)
                item_of.append(i)
    targets = _unit(np.stack([(vocabulary.weight[k][:, None] * vocabulary.latent[k]).sum(axis=0) for k in known])).astype(np.float32)
    mass = np.array([(vocabulary.weight[np.unique(k)] ** 2).sum() for k in known])
    weighted = (vocabulary.weight[:, None] * vocabulary.latent).astype(np.float32)
    half = PASSAGE // 2

    def candidates(starts: np.ndarray, codes: np.ndarray) -> dict[tuple[int, int], set[int]]:
        """Texts and items near some passage of them, each with the first words of those passages."""
        at = np.flatnonzero((codes >= 0) & (vocabulary.weight[codes] > 0))
        found: dict[tuple[int, int], set[int]] = {}
        if not len(at):
            return found
        text = np.searchsorted(starts, at, "right") - 1
        # Passages overlap by half: each is a pair of neighbouring halves. A number is left out between texts.
        sizes = np.diff(starts) // half + 2
        before = np.cumsum(sizes) - sizes
        number = before[text] + (at - starts[text]) // half
        new = np.flatnonzero(np.diff(number, prepend=-1))
        halves, text, term = number[new], text[new], codes[at]
        first = (halves - before[text]) * half
        follows = np.append(np.diff(halves) == 1, False)
        heavy = np.add.reduceat(vocabulary.weight[term] ** 2, new)
        heavy[follows] += heavy[1:][follows[:-1]]
        ends = np.append(new, len(at))
        for a in range(0, len(halves), HALVES_AT_ONCE):
            b = min(a + HALVES_AT_ONCE, len(halves))
            rows = a + np.flatnonzero(heavy[a:b] >= 0.2 * mass.min())
            if not len(rows):
                continue
            # The half after the last one belongs to its passage.
            last = min(b + 1, len(halves))
            vectors = np.add.reduceat(weighted[term[ends[a] : ends[last]]], new[a:last] - new[a])
            passages = vectors[rows - a]
            passages[follows[rows]] += vectors[rows[follows[rows]] - a + 1]
            passages = _unit(passages)
            for t in range(0, len(targets), ITEMS_AT_ONCE):
                near_by = (passages @ targets[t : t + ITEMS_AT_ONCE].T >= near) & (heavy[rows][:, None] >= 0.2 * mass[t : t + ITEMS_AT_ONCE])
                for row, target in np.argwhere(near_by).tolist():
                    found.setdefault((int(text[rows[row]]), item_of[t + target]), set()).add(int(first[rows[row]]))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            split = split_words(part.column("text"), lower=True)
            near_by, rows = candidates(split.starts, term_codes(split, vocabulary.hashes)), []
            terms = terms_of(split.distinct) if near_by else None
            for (i, k), firsts in near_by.items():
                a, b = split.starts[i], split.starts[i + 1]
                item, best = items[k], (0.0, 0)
                for first in firsts:
                    low = max(0, first - len(item.words))
                    text = terms[split.codes[a + low : min(b, a + first + PASSAGE + len(item.words))]].tolist()
                    if len(item.ending.intersection(text)) * 2 >= len(item.ending):
                        best = max(best, (common_subsequence(item.words, text) / len(item.words), -low))
                if best[0] >= share:
                    rows.append((part.column("doc_id")[i].as_py(), item.item_id, best[0], -best[1]))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (part.schema.field("doc_id").type, pa.int64(), pa.float64(), pa.int64())
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, kinds)], ["doc_id", "item_id", "shared", "first_word"])

    return run


def _decompose(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Latent vectors of the terms: the leading right singular directions of the corpus's passages."""
    width = min(LATENT + 8, len(vocabulary.hashes))
    probe = np.random.default_rng(7).standard_normal((len(vocabulary.hashes), width))
    sums = docs.mapInArrow(_passage_sketch(vocabulary, probe), "term long, column long, value double").groupBy("term", "column").agg(F.sum("value").alias("value")).toPandas()
    image = np.zeros_like(probe)
    image[sums["term"], sums["column"]] = sums["value"]
    # From one pass: the passages' Gram matrix is close to image (probe' image)^-1 image'.
    core = probe.T @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-9 * max(values.max(initial=0), 1e-300)
    left, size, _ = np.linalg.svd(image @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return left[:, :LATENT][:, size[:LATENT] > 0]


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, near: float = 0.3, share: float = 0.6) -> DataFrame:
    """``doc_id, item_id, shared, first_word``: every text of ``documents`` that holds an item of ``benchmark``.

    ``documents`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. A text holds an
    item if, near some passage of it, a subsequence of at least ``share`` of the
    item's words occurs in order, with half the words of the item's ending (its last
    fifth, where the answer stands). ``shared`` is that part of its words and
    ``first_word`` a word of the text from where to look. Case of A-Z and punctuation
    around words don't count.

    Null and empty texts hold nothing, and items without a word are in nothing.
    Repeated rows each give their own. An empty corpus or benchmark gives no rows.
    The benchmark is searched in blocks of ``ITEMS_AT_ONCE`` items, which bounds
    what each task holds; each block reads the corpus three times.
    """
    docs = documents.select("doc_id", F.col("text").cast("string")).where("text is not null")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    blocks = 1 + items.count() // ITEMS_AT_ONCE
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _find_block(docs, sorted((r["item_id"], r["text"]) for r in rows if r["item_id"] is not None), near, share)
        found = part if found is None else found.union(part)
    return found


def _find_block(docs: DataFrame, rows: list[tuple[int, str]], near: float, share: float) -> DataFrame:
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, shared double, first_word long"
    items = []
    for item_id, text in rows:
        split = split_words(pa.array([text]), lower=True)
        words = terms_of(split.distinct)[split.codes].tolist() if len(split.codes) else []
        if words:
            items.append(_Item(item_id, words, set(words[-max(1, len(words) // 5) :])))
    if not items:
        return docs.sparkSession.createDataFrame([], kind)
    hashes = np.unique(np.array([w for x in items for w in x.words], np.uint64))
    seen, total = document_counts(docs, hashes)
    # Words of many texts say little; an item keeps its rarest ones in any case.
    rare = seen <= COMMON * total
    for item in items:
        own = np.unique(np.searchsorted(hashes, np.array(item.words, np.uint64)))
        rare[own[np.argsort(seen[own], kind="stable")[:KEEP]]] = True
    vocabulary = Vocabulary(hashes, np.where(rare, np.log((1 + total) / (1 + seen)) + 1e-3, 0))
    vocabulary.latent = _decompose(docs, vocabulary)
    if not vocabulary.latent.shape[1]:
        return docs.sparkSession.createDataFrame([], kind)
    return docs.mapInArrow(_search(vocabulary, items, near, share), kind)
