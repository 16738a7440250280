"""Near-duplicate texts: an exact Jaccard join over word shingles.

Each text's shingle set is folded into a parity sketch: a set of segments, each
holding the XOR of the hashes of the shingles that fall into it. A shingle that
only one of two texts has changes one segment at most, so the number of
segments that differ never exceeds the size of the symmetric difference. Two
sets of similarity ``t`` with ``a`` and ``b`` members differ in at most
``(1 - t) / (1 + t) * (a + b)`` members; with more segments than that, some are
equal. Texts are sketched per band of set sizes and grouped by equal segments.
Pairs whose sizes or whose 512-bit sketches are too far apart are never formed, and
each other pair is formed once, however many segments it shares. Sketches that grow with
the text then rule out most pairs, and the real sets of the others decide.

Segments are moved packed: each slice of texts sends one row of sorted keys to
every range of keys, which takes a third of what a row for each key does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.words import from_planes, mix, runs_hash, signed, slices, sorted_distinct, split_words, to_planes
from cinelake.operators.joins import sized_broadcast
from cinelake.session import reliable_checkpoint


PARITIES = [f"p{i}" for i in range(8)]
PLACES = 64 * len(PARITIES)
PART_SHINGLES = 1 << 21
# Of 64 bits; keys that are equal by chance only cost a comparison.
KEY_BITS = 44
PIVOT_PARTNERS = 1000
EARLY_MEETINGS = 16


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words has one shingle, an empty one none."""
    split = split_words(texts, lower=True)
    hashes = split.hashes()
    runs = runs_hash(hashes, words)
    for a, b in zip(split.starts[:-1], split.starts[1:]):
        if b - a >= words:
            yield sorted_distinct(runs[a : b - words + 1])
        else:
            yield runs_hash(hashes[a:b], b - a) if b > a else runs[:0]


def _fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    return int(signed(np.bitwise_xor.reduce(mix(shingles), keepdims=True))[0]), int(signed(shingles.sum(keepdims=True, dtype=np.uint64))[0])


def _parities(shingles: np.ndarray) -> list[int]:
    """Whether an odd number of shingles falls on each of ``PLACES`` places: two sets differ in as many members at least."""
    places = np.bincount((shingles & np.uint64(PLACES - 1)).astype(np.int64), minlength=PLACES) & 1
    return np.packbits(places.astype(np.uint8)).view(np.int64).tolist()


def _places(shingles: np.ndarray) -> bytes:
    """Like ``_parities``, on at least two places for each shingle: a power of two, so that longer ones fold into shorter ones."""
    count = max(256, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else 256
    places = np.bincount((shingles & np.uint64(count - 1)).astype(np.int64), minlength=count) & 1
    return np.packbits(places.astype(np.uint8)).tobytes()


def _least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """The places in which two results of ``_places`` differ, which is no more than the members in which their sets do."""
    size = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, size)) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def _set_rows(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows, places = [], []
            for s in shingle_sets(part.column("text"), words):
                rows.append((len(s), *(_fingerprint(s) if len(s) else (None, None)), *_parities(s)))
                places.append(_places(s))
            columns = [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in zip(*rows)), pa.array(places, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_xor", "set_sum", *PARITIES, "set_places"])

    return run


def _bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """``(band, most differing members)`` of every size band in which a set of ``size`` can have a partner.

    Band ``low`` holds pairs whose smaller set has ``low`` to ``low * 100 / percent`` members.
    """
    low = 1
    while low <= size:
        high = low * 100 // percent
        largest = high * 100 // percent
        if size <= largest:
            yield low, (high + largest) * (100 - percent) // (100 + percent)
        low = high + 1


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a sorted shingle set: sets of at least ``percent`` similarity that are not equal share one.

    A few segments more than the pigeonhole needs are kept, so that a pair still
    shares a filled segment when some are empty. Two sets with more empty segments
    than that might share only those; such sets also offer their lowest shingles,
    so many that similar sets have one of them in common.
    """
    keys = []
    for band, most in _bands(len(shingles), percent):
        if most == 0:
            continue
        spare = most // 12 + 2
        count = most + 1 + spare
        segment = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        first = np.concatenate(([0], np.flatnonzero(np.diff(segment)) + 1))
        place = np.uint64(band << 32)
        keys.append(mix(np.bitwise_xor.reduceat(shingles, first) ^ mix(place + segment[first])))
        if count - len(first) > spare:
            keys.append(mix(shingles[: len(shingles) * (100 - percent) // 100 + 1] ^ mix(np.array([band << 32 | count], np.uint64))))
    return np.concatenate(keys) if keys else shingles[:0]


def _key_rows(words: int, percent: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each range of keys, those of a slice as sorted steps, and the text of each as a distance from the lowest id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys, ids, seen = [], [], set()
            for doc_id, shingles in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), words)):
                # Equal sets are tied by their fingerprint; one of each slice stands for the others here.
                if len(shingles) and (mark := _fingerprint(shingles)) not in seen:
                    seen.add(mark)
                    keys.append(sketch_keys(shingles, percent))
                    ids.append(np.full(len(keys[-1]), doc_id, np.int64))
            if not sum(map(len, keys)):
                continue
            key, doc = np.concatenate(keys) >> np.uint64(64 - KEY_BITS), np.concatenate(ids)
            order = np.argsort(key)
            key, doc, lowest = key[order], doc[order], int(doc.min())
            at = ((key >> np.uint64(KEY_BITS - 32)) * np.uint64(parts)) >> np.uint64(32)
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1, [len(at)]))
            rows = list(zip(cuts[:-1], cuts[1:]))
            steps = [to_planes(np.diff(key[a:b], prepend=np.uint64(0))) for a, b in rows]
            docs = [to_planes((doc[a:b] - lowest).view(np.uint64)) for a, b in rows]
            yield pa.record_batch(
                [pa.array(at[cuts[:-1]].astype(np.int32)), pa.array([lowest] * len(rows), pa.int64()), pa.array(steps, pa.binary()), pa.array(docs, pa.binary())],
                ["part", "lowest", "steps", "docs"],
            )

    return run


def _meetings(table: pa.Table) -> pa.Table:
    """``meeting, doc_id``: texts that share a key of this part. Keys with the same texts are one meeting, which is named by them."""
    rows = list(zip(*(table.column(c).to_pylist() for c in ("lowest", "steps", "docs"))))
    key = np.concatenate([np.cumsum(from_planes(steps)) for _, steps, _ in rows])
    doc = np.concatenate([from_planes(docs).view(np.int64) + lowest for lowest, _, docs in rows])
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])))
    key, doc = key[new], doc[new]
    first = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1))
    size = np.diff(first, append=len(key))
    first, size = first[size > 1], size[size > 1]
    at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    doc = doc[at]
    begin = np.cumsum(size) - size
    name = mix(np.add.reduceat(mix(doc.view(np.uint64) + np.uint64(1)), begin)) if len(doc) else np.zeros(0, np.uint64)
    _, once = np.unique(name, return_index=True)
    kept = np.zeros(len(name), bool)
    kept[once] = True
    kept = np.repeat(kept, size)
    return pa.table({"meeting": pa.array(signed(np.repeat(name, size)[kept])), "doc_id": pa.array(doc[kept])})


def _read_places(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for n, places in zip(part.column("n_shingles").to_pylist(), part.column("set_places").to_pylist()):
        yield n, np.frombuffer(places, np.uint64)


def _compare(column: str, read: Callable[[pa.RecordBatch], Iterator], alike: Callable[..., bool]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares what ``read`` gives for each text with that of the pivot that comes before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, pivots = None, []
        for part in slices(batches, column):
            found = []
            marks = zip(*(part.column(c).to_pylist() for c in ("b", "chunk", "a")))
            for (b, chunk, a), own in zip(marks, read(part)):
                if (b, chunk) != current:
                    current, pivots = (b, chunk), []
                if a is None:
                    pivots.append(own)
                elif any(alike(pivot, own) for pivot in pivots):
                    found.append((a, b))
            yield pa.record_batch([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return run


def _beside_pivots(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``rows`` (``doc_id`` and others) of every ``a`` after that of its pivot ``b``.

    Each row moves to its pivot once; a pivot of very many texts has several places.
    """
    places = pairs.groupBy("b").agg(F.ceil(F.count("*") / PIVOT_PARTNERS).alias("places"))
    dealt = pairs.join(places, "b").select("a", "b", F.pmod(F.xxhash64("a"), "places").alias("chunk"))
    pivots = dealt.select("b", "chunk").distinct().select(F.col("b").alias("doc_id"), "b", "chunk", F.lit(None).cast("long").alias("a"))
    wanted = reliable_checkpoint(dealt.select(F.col("a").alias("doc_id"), "b", "chunk", "a").union(pivots))
    found = rows.join(sized_broadcast(wanted), "doc_id").drop("doc_id")
    # Null comes first: the pivot before its texts.
    return found.repartition("b", "chunk").sortWithinPartitions("b", "chunk", "a")


def _similar(pairs: DataFrame, sets: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``a, b`` pairs whose texts really are similar. Only texts whose sketches allow it are moved."""

    def may_be(one: tuple[int, np.ndarray], other: tuple[int, np.ndarray]) -> bool:
        return (100 + percent) * _least_difference(one[1], other[1]) <= (100 - percent) * (one[0] + other[0])

    def are(one: np.ndarray, other: np.ndarray) -> bool:
        both = len(np.intersect1d(one, other, assume_unique=True))
        return 100 * both >= percent * (len(one) + len(other) - both)

    sketches = _beside_pivots(pairs, sets.select("doc_id", "n_shingles", "set_places"))
    left = reliable_checkpoint(sketches.mapInArrow(_compare("set_places", _read_places, may_be), "a long, b long").distinct())
    texts = _beside_pivots(left, documents)
    return texts.mapInArrow(_compare("text", lambda part: shingle_sets(part.column("text"), words), are), "a long, b long")


def _fits(percent: int) -> Column:
    """Whether set sizes and parities of ``a`` and ``b`` allow them to be similar."""
    differ = sum((F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(f"{p}_b"))) for p in PARITIES), F.lit(0))
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    return (100 * small >= percent * large) & ((100 + percent) * differ <= (100 - percent) * (small + large))


def _side(sets: DataFrame, side: str) -> DataFrame:
    """``sets`` with the names that ``_fits`` reads."""
    names = {"doc_id": side, "n_shingles": f"n_{side}"} | {p: f"{p}_{side}" for p in PARITIES}
    return sets.select(*(F.col(old).alias(new) for old, new in names.items()), *(c for c in sets.columns if c not in names and not c.startswith("set_")))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id, text``).

    Texts link when their sets of ``words``-word shingles (A-Z folded) have a
    Jaccard similarity of at least ``percent`` / 100; a component is named by the
    smallest ``doc_id`` reachable through links. Null, empty and blank texts have
    no shingles and stay alone. Rows with the same id count as one node and each
    keep their row; a null id stays null. An empty table gives no rows.

    Equal sets are tied by fingerprint. The others meet on equal sketch segments,
    where each text is first compared with the smallest id of its segment only.
    Groups of near copies collapse into components there; then only texts that
    share a segment but not a component are still compared.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = reliable_checkpoint(docs.mapInArrow(_set_rows(words), ", ".join(f"{c} long" for c in ("doc_id", "n_shingles", "set_xor", "set_sum", *PARITIES)) + ", set_places binary"))
    same = ["n_shingles", "set_xor", "set_sum"]
    first = sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    # Copies stand behind the first of their set from here on.
    to_first = sets.join(first.where("copies > 1"), same).where("doc_id <> first").select("doc_id", "first").distinct()
    to_first = reliable_checkpoint(to_first)

    known = docs.where("doc_id is not null")
    parts = (sets.agg(F.sum("n_shingles")).first()[0] or 0) // PART_SHINGLES + 1
    keys = known.mapInArrow(_key_rows(words, percent, parts), "part int, lowest long, steps binary, docs binary")
    met = keys.groupBy("part").applyInArrow(_meetings, "meeting long, doc_id long")
    met = met.join(sized_broadcast(to_first), "doc_id", "left").select("meeting", F.coalesce("first", "doc_id").alias("a"))
    met = met.repartition("meeting").distinct().withColumn("b", F.min("a").over(Window.partitionBy("meeting")))
    met = reliable_checkpoint(met)
    pairs = met.select("a", "b").where("a <> b").distinct()
    tried = reliable_checkpoint(pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").where(_fits(percent)).select("a", "b").distinct())
    links = reliable_checkpoint(_similar(tried, sets, known, words, percent))

    inside = connected_components(links)
    members = met.join(inside.withColumnRenamed("node", "a"), "a", "left").select("meeting", F.col("a").alias("doc_id"), F.coalesce("component", "a").alias("part"))
    mixed = members.groupBy("meeting").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("meeting")
    rest = reliable_checkpoint(members.join(mixed, "meeting"))
    # Near copies meet at hundreds of segments. Two texts that have one of their lowest meetings in common are paired at the first such only.
    early = rest.groupBy("doc_id").agg(F.slice(F.sort_array(F.collect_set("meeting")), 1, EARLY_MEETINGS).alias("early"))
    rest = reliable_checkpoint(rest.join(early, "doc_id").join(sets.drop("set_places"), "doc_id"))
    other = _side(rest, "b").withColumnsRenamed({"part": "other", "early": "early_b"})
    here = F.coalesce(F.array_min(F.array_intersect("early", "early_b")), "meeting") == F.col("meeting")
    apart = _side(rest, "a").join(other, "meeting").where((F.col("part") < F.col("other")) & _fits(percent) & here)
    apart = apart.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    links = links.union(_similar(reliable_checkpoint(apart), sets, known, words, percent))

    parts = connected_components(links.union(to_first.toDF("a", "b")))
    return sets.join(parts, sets.doc_id == parts.node, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
