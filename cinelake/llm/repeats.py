"""Removal of long passages that already occur earlier in the corpus.

A passage repeats when two suffixes of the corpus share their first ``length``
words, that is, when both hang below one node of the corpus's suffix tree at
that depth. The tree is built in parts. Each part holds the suffixes that begin
with certain words: one word where that is rare enough, else two, four and so
on, until a part fits in a task's memory. A passage of full length that is still
too common is a single node of the tree; its first place is found while
counting, and no part has to hold it. In each part, suffixes are sorted by their
path, so that the leaves below a deep node lie side by side.

Most suffixes are unique and are set aside before that. Every window of
``length`` words is represented by the smallest of its short word groups; equal
windows have equal representatives, so a window whose representative occurs
once in the corpus has no twin.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.words import Words, hash_words, mix, runs_hash, signed, slices, split_words

GROUP = 5
PART_SUFFIXES = 1 << 21
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LEAF = ("<u8", "<u4", "<i8", "<i4")
_SPAN = ("<i8", "<i4", "<i4")


@dataclass
class Parts:
    """How suffixes are dealt out: prefixes too common for one part by their number of words, and the number of parts.

    Each list holds at most one prefix for every ``PART_SUFFIXES`` suffixes of the corpus.
    ``nodes`` are passages of full length that are too common, with the text and place of the first of each.
    """

    common: dict[int, np.ndarray] = field(default_factory=dict)
    count: int = 1
    nodes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    first_doc: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    first_start: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def _pack(*columns: np.ndarray) -> bytes:
    return b"".join(c.tobytes() for c in columns)


def _unpack(blobs: Sequence[bytes], kinds: Sequence[str]) -> list[np.ndarray]:
    """The columns of all ``blobs``, each written by ``_pack`` with columns of ``kinds``."""
    width = sum(np.dtype(k).itemsize for k in kinds)
    found: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds]
    for blob in blobs:
        n, at = len(blob) // width, 0
        for column, kind in zip(found, kinds):
            column.append(np.frombuffer(blob, kind, n, at))
            at += n * np.dtype(kind).itemsize
    return [np.concatenate(column) for column in found]


def _sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every run of ``width`` entries."""
    size = 1
    while 2 * size <= width:
        x = pick(x[: len(x) - size], x[size:])
        size *= 2
    return pick(x[: len(x) - (width - size)], x[width - size :]) if size < width else x


def _starts(split: Words, length: int) -> np.ndarray:
    """Places of all windows that lie inside one text."""
    change = np.zeros(len(split.codes) + 1, np.int32)
    np.add.at(change, split.starts[:-1], 1)
    np.add.at(change, np.maximum(split.starts[1:] - length + 1, split.starts[:-1]), -1)
    return np.flatnonzero(np.cumsum(change) > 0)


def _representatives(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = length - GROUP + 1
        for part in slices(batches):
            split = split_words(part.column("text"))
            starts = _starts(split, length)
            if not len(starts):
                continue
            groups = runs_hash(split.hashes(), GROUP)
            lowest = np.zeros(len(groups) - width + 1, np.uint64)
            lowest[starts] = _sliding(np.minimum, groups, width)[starts]
            at = np.flatnonzero(_sliding(np.maximum, np.pad(lowest, width - 1), width) == groups)
            doc = np.asarray(part.column("doc_id"), dtype=np.int64)[np.searchsorted(split.starts, at, "right") - 1]
            # 1 or 2: the first of a slice, alone or with others. The others are known to repeat and are spread by their text.
            _, first, n = np.unique(groups[at], return_index=True, return_counts=True)
            spread = 3 + doc % 1024
            spread[first] = np.minimum(n, 2)
            yield pa.record_batch([pa.array(signed(groups[at])), pa.array(doc), pa.array(spread)], ["key", "doc_id", "spread"])

    return run


def _prefix_counts(length: int, common: dict[int, np.ndarray], size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the first ``size`` words of every suffix whose shorter prefixes are all too common, with the first place of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            split = split_words(part.column("text"))
            at = _starts(split, length)
            if size == 1:
                # Words are numbered already, so counting needs no sort.
                n = np.bincount(split.codes[at], minlength=len(split.distinct))
                prefix, n = runs_hash(hash_words(split.distinct), 1)[n > 0], n[n > 0]
                yield pa.record_batch([pa.array(signed(prefix)), pa.array(n), *[pa.nulls(len(n), pa.int64())] * 2], ["prefix", "n", "doc_id", "start"])
                continue
            hashes = split.hashes()
            for shorter, prefixes in common.items():
                at = at[np.isin(runs_hash(hashes, shorter)[at], prefixes)]
            text = np.searchsorted(split.starts, at, "right") - 1
            doc, start, prefix = np.asarray(part.column("doc_id"), dtype=np.int64)[text], at - split.starts[text], runs_hash(hashes, size)[at]
            if size == length:
                order = np.lexsort((start, doc, prefix))
                doc, start, prefix = doc[order], start[order], prefix[order]
            prefix, first, n = np.unique(prefix, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(signed(prefix)), pa.array(n), pa.array(doc[first]), pa.array(start[first])], ["prefix", "n", "doc_id", "start"])

    return run


def deal_out(texts: DataFrame, length: int, part_suffixes: int = PART_SUFFIXES) -> Parts:
    """Parts of about ``part_suffixes`` suffixes of ``texts`` (``doc_id, text``), by prefixes of as many words as that takes.

    Each step doubles the words of the prefixes that are still too common, and reads the texts once.
    """
    parts = Parts()
    for size in [*(1 << i for i in range((length - 1).bit_length())), length]:
        found = texts.mapInArrow(_prefix_counts(length, parts.common, size), "prefix long, n long, doc_id long, start long")
        first = [F.min(F.struct("doc_id", "start")).alias("first")] if size == length else []
        counts = found.groupBy("prefix").agg(F.sum("n").alias("n"), *first)
        # One row for each common prefix, and one without prefix for all others together.
        named = counts.groupBy(F.when(F.col("n") > part_suffixes, F.col("prefix")).alias("prefix"))
        rows = named.agg(F.sum("n").alias("n"), *(F.max(c).alias(c) for c in counts.columns[2:])).collect()
        if size == 1:
            parts.count = sum(r["n"] for r in rows) // part_suffixes + 1
        rows = sorted((r for r in rows if r["prefix"] is not None), key=lambda r: r["prefix"] % 2**64)
        if not rows:
            break
        prefixes = np.array([r["prefix"] for r in rows], np.int64).view(np.uint64)
        if size < length:
            parts.common[size] = prefixes
        else:
            parts.nodes = prefixes
            parts.first_doc, parts.first_start = (np.array([r["first"][c] for r in rows], np.int64) for c in ("doc_id", "start"))
    return parts


def _part_of(hashes: np.ndarray, at: np.ndarray, length: int, parts: Parts) -> np.ndarray:
    """The part of each suffix, by its shortest prefix that is not too common."""
    prefix, left = np.zeros(len(at), np.uint64), np.arange(len(at))
    for size in [*(1 << i for i in range((length - 1).bit_length())), length]:
        prefix[left] = runs_hash(hashes, size)[at[left]]
        if size not in parts.common:
            break
        left = left[np.isin(prefix[left], parts.common[size])]
    return (mix(prefix) % np.uint64(parts.count)).astype(np.int32)


def _suffixes(length: int, parts: Parts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each part, the slice's suffixes that may have an earlier twin elsewhere; and spans already known to be repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            split = split_words(batch.column("text"))
            hashes, at = split.hashes(), _starts(split, length)
            repeated = np.unique(np.asarray(batch.column("keys").flatten(), dtype=np.int64)).view(np.uint64)
            at = at[np.isin(_sliding(np.minimum, runs_hash(hashes, GROUP), length - GROUP + 1)[at], repeated)]
            if not len(at):
                continue
            text = np.searchsorted(split.starts, at, "right") - 1
            doc, start = np.asarray(batch.column("doc_id"), dtype=np.int64)[text], at - split.starts[text]
            path = runs_hash(hashes, length)[at]
            more = (runs_hash(hashes, length // 2)[at] >> np.uint64(32)).astype("<u4")
            later = _later(path, more, doc, start)
            node = np.minimum(np.searchsorted(parts.nodes, path), max(0, len(parts.nodes) - 1))
            common = parts.nodes[node] == path if len(parts.nodes) else np.zeros(len(at), bool)
            if common.any():
                later[common] = (doc[common] != parts.first_doc[node[common]]) | (start[common] != parts.first_start[node[common]])
            # Only the first of equal suffixes of this slice needs the others of the corpus.
            first = np.flatnonzero(~later & ~common)
            part = _part_of(hashes, at[first], length, parts)
            order = np.argsort(part, kind="stable")
            first, part = first[order], part[order]
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)])) if len(part) else np.zeros(1, int)
            rows = [first[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            leaves = [_pack(path[r], more[r], doc[r], start[r].astype("<i4")) for r in rows]
            gone = np.flatnonzero(later)
            cut = np.flatnonzero((np.diff(at[gone]) != 1) | (np.diff(text[gone]) != 0))
            a, b = (gone[np.concatenate(([0], cut + 1))], gone[np.concatenate((cut, [len(gone) - 1]))]) if len(gone) else (gone, gone)
            spans = _pack(doc[a], start[a].astype("<i4"), start[b].astype("<i4"))
            yield pa.record_batch(
                [pa.array([*part[cuts[:-1]].tolist(), int(doc[0] % parts.count)], pa.int32()), pa.array([*leaves, None], pa.binary()), pa.array([None] * len(leaves) + [spans], pa.binary())],
                ["part", "leaves", "spans"],
            )

    return run


def _later(path: np.ndarray, more: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether a suffix hangs below the same node as an earlier one; ``path`` and ``more`` name the node."""
    step = np.diff(doc)
    # Texts of one slice mostly come in order; then a stable sort by path keeps the earliest first.
    in_order = bool(np.all((step > 0) | ((step == 0) & (np.diff(start) >= 0))))
    order = np.lexsort((more, path) if in_order else (start, doc, more, path))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(path[order]) != 0) | (np.diff(more[order]) != 0)
    lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[lead]) | (start[order] != start[lead])
    return later


def _repeats_of_part(ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Repeated windows of one part of the tree, packed for each of ``ranges`` ranges of texts: a text has some in many parts."""

    def run(table: pa.Table) -> pa.Table:
        path, more, doc, start = _unpack([x for x in table.column("leaves").to_pylist() if x], _LEAF)
        later = _later(path, more, doc, start)
        known = _unpack([x for x in table.column("spans").to_pylist() if x], _SPAN)
        doc, first, last = (np.concatenate(x) for x in zip((doc[later], start[later], start[later]), known))
        place = (mix(doc.view(np.uint64)) % np.uint64(ranges)).astype(np.int32)
        order = np.argsort(place, kind="stable")
        rows = np.split(order, np.flatnonzero(np.diff(place[order])) + 1) if len(doc) else []
        packed = [_pack(doc[r], first[r], last[r]) for r in rows]
        return pa.table({"range": pa.array([place[r[0]] for r in rows], pa.int32()), "spans": pa.array(packed, pa.binary())})

    return run


def _spans_of_texts(table: pa.Table) -> pa.Table:
    """``doc_id, spans`` of one range of texts: first and last start of repeated windows, packed for each text."""
    doc, first, last = _unpack(table.column("spans").to_pylist(), _SPAN)
    order = np.argsort(doc, kind="stable")
    doc, spans = doc[order], np.stack((first[order], last[order]), axis=1).astype("<i4")
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(doc)) + 1))
    ends = np.concatenate((cuts, [len(doc)])).astype(np.int32) * 8
    packed = pa.BinaryArray.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(spans.tobytes())])
    return pa.table({"doc_id": pa.array(doc[cuts], pa.int64()), "spans": packed})


def _without_spans(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            split = split_words(part.column("text"))
            texts, counts, removed = part.column("text").to_pylist(), np.diff(split.starts), np.zeros(len(part), np.int64)
            for i in np.flatnonzero(np.asarray(part.column("spans").is_valid())):
                first, last = np.frombuffer(part.column("spans")[int(i)].as_py(), "<i4").reshape(-1, 2).T
                change = np.bincount(first, minlength=counts[i] + 1) - np.bincount(last + length, minlength=counts[i] + 1)
                gone = np.cumsum(change)[:-1] > 0
                removed[i] = gone.sum()
                texts[i] = _cut(texts[i].encode(), gone).decode() if removed[i] < counts[i] else ""
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed), part.column("carried")],
                ["doc_id", "text", "n_words", "n_removed", "carried"],
            )

    return run


def _cut(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words marked in ``gone`` and without the white space that followed them."""
    begin = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])))).tolist()
    return (text[: begin[0]] if not gone[0] else b"") + b"".join(text[begin[a] : begin[b]] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(documents: DataFrame, length: int = 20, carry: Sequence[str] = (), part_suffixes: int = PART_SUFFIXES) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` and the columns of ``carry``: ``documents`` without words of passages seen earlier.

    A word goes when some run of ``length`` consecutive words of its text covers
    it whose word sequence also starts earlier in the corpus: in a text with a
    smaller ``doc_id``, or further up in the same text. Runs are judged on the
    input. Words are runs of characters other than ASCII white space, compared
    as they are; white space between kept words stays. ``length`` is at least 10.
    A task holds about ``part_suffixes`` suffixes of the corpus at once.

    A null text stays null with no words; texts shorter than ``length`` stay
    whole. Ids name texts: rows that share one must hold the same text, and none
    of them counts as earlier than another. Rows without an id never take part
    and keep their text. An empty table gives no rows.
    """
    # A cast to the type a column has already would make the two shuffles of texts look different to Spark.
    kinds = dict(documents.dtypes)
    named = [F.col(c) if kinds[c] == kind else F.col(c).cast(kind) for c, kind in (("doc_id", "bigint"), ("text", "string"))]
    docs = documents.select(*named, F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    known = docs.where("doc_id is not null and text is not null")
    parts = deal_out(known.select("doc_id", "text"), length, part_suffixes)
    keys = known.select("doc_id", "text").mapInArrow(_representatives(length), "key long, doc_id long, spread long")
    same = Window.partitionBy("key", F.greatest("spread", F.lit(2)))
    again = keys.withColumn("n", F.sum(F.least("spread", F.lit(2))).over(same)).where("n > 1")
    again = again.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    # Both joins take the same columns of the same rows, so that Spark moves the texts once for the two.
    leaves = known.join(again, "doc_id").mapInArrow(_suffixes(length, parts), "part int, leaves binary, spans binary")
    spans = leaves.groupBy("part").applyInArrow(_repeats_of_part(parts.count), "range int, spans binary")
    spans = spans.groupBy("range").applyInArrow(_spans_of_texts, "doc_id long, spans binary")
    rest = docs.where("doc_id is null or text is null").withColumn("spans", F.lit(None).cast("binary"))
    marked = known.join(spans, "doc_id", "left").unionByName(rest)
    carried = docs.schema["carried"].dataType.simpleString()
    kind = f"doc_id long, text string, n_words long, n_removed long, carried {carried}"
    kept = marked.mapInArrow(_without_spans(length), kind)
    return kept.select("doc_id", "text", "n_words", "n_removed", *(F.col("carried")[c].alias(c) for c in carry))
