"""Packing tokenized texts into training sequences of one length.

Texts are cut into whole windows, a body of a multiple of ``GRAIN`` tokens and a
short tail. Which lengths share a window is settled on counts alone: every
combination of up to ``DEPTH`` bodies that fills a window exactly is a column,
non-negative least squares finds how often each is used to match the histogram,
the figures are rounded down, and what remains is packed greedily, longest
first. Pieces then find their place by their rank among pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.tokens import TextEncoder
from cinelake.llm.words import slices
from cinelake.session import reliable_checkpoint

GRAIN = 32
DEPTH = 3
RANKED_TOGETHER = 100_000


def _cuts(tokens: int, window: int) -> list[int]:
    full, rest = divmod(tokens, window)
    return [window] * full + [x for x in (rest - rest % GRAIN, rest % GRAIN) if x]


def _pieces(definition: str, end_id: int, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition)
        for part in slices(batches):
            ids, starts = encoder.encode(part.column("text"))
            rows = []
            for doc_id, a, b in zip(part.column("doc_id").to_pylist(), starts[:-1], starts[1:]):
                own, start = np.append(ids[a:b], np.uint32(end_id)).astype("<u4"), 0
                for length in _cuts(len(own), window):
                    rows.append((doc_id, start, length, zlib.crc32(own[start : start + length].tobytes()), len(own)))
                    start += length
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return run


def combinations(lengths: list[int], window: int, depth: int = DEPTH) -> list[tuple[int, ...]]:
    """Every multiset of 2 to ``depth`` of ``lengths`` that sums to ``window``."""
    known, found = set(lengths), []

    def extend(chosen: tuple[int, ...], room: int) -> None:
        for x in lengths:
            if (not chosen or x <= chosen[-1]) and x < room and len(chosen) < depth - 1:
                extend((*chosen, x), room - x)
        if chosen and room in known and room <= chosen[-1]:
            found.append((*chosen, room))

    extend((), window)
    return found


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that minimises ``|a x - b|``, by adding and dropping columns from an active set."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        if not len(gain) or gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[gain.argmax()] = True
        while active.any():
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (best <= 1e-12)
            if not low.any():
                x = best
                break
            step = np.min(x[low] / np.maximum(x[low] - best[low], 1e-300))
            x = x + step * (best - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def packing_plan(counts: dict[int, int], window: int) -> list[tuple[dict[int, int], int]]:
    """``(pieces of each length in a sequence, number of such sequences)``; together they hold exactly ``counts``."""
    left, plan = dict(counts), []

    def use(pattern: dict[int, int], times: int) -> None:
        times = min([times, *(left[x] // n for x, n in pattern.items())])
        if times > 0:
            plan.append((pattern, times))
            for x, n in pattern.items():
                left[x] -= n * times

    if window in left:
        use({window: 1}, left[window])
    bodies = sorted((x for x in counts if x % GRAIN == 0 and x < window), reverse=True)
    if columns := combinations(bodies, window):
        shape = np.array([[column.count(x) for column in columns] for x in bodies], float)
        repeats = nonnegative_least_squares(shape, np.array([counts[x] for x in bodies], float))
        for i in np.argsort(-repeats):
            use({x: columns[i].count(x) for x in columns[i]}, int(repeats[i]))
    while any(left.values()):
        pattern, room = {}, window
        for x in sorted((x for x, n in left.items() if n), reverse=True):
            if n := min(left[x], room // x):
                pattern[x], room = n, room - n * x
        use(pattern, max(left.values()))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length: ranks ``low`` to ``high`` go, ``each`` to a sequence, from ``sequence`` on, at ``offset``."""
    rows, taken, sequence = [], {}, 0
    for pattern, times in plan:
        offset = 0
        for length, each in pattern.items():
            low = taken.get(length, 0)
            rows.append((length, low, low + each * times, each, sequence, offset))
            taken[length] = low + each * times
            offset += each * length
        sequence += times
    return rows


def pack_documents(documents: DataFrame, definition: str, end_id: int, window: int = 2048) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` for every piece of every text.

    Each row of ``documents`` (``doc_id, text``) is encoded with the tokenizer
    ``definition`` and ends with ``end_id``, so a null or empty text is that one
    id. ``start`` counts the text's ids before the piece, ``offset`` those before
    it in its sequence, and ``ids_crc32`` is the checksum of its little-endian
    32-bit ids. Sequences hold at most ``window`` ids. Rows that share an id are
    packed side by side as texts of their own; an empty table gives no rows.

    Only the histogram, at most ``window`` figures, reaches Spark's driver. Ranks are
    taken in chunks of about ``RANKED_TOGETHER`` pieces, so a common length is
    spread over many tasks.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kind = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = reliable_checkpoint(docs.mapInArrow(_pieces(definition, end_id, window), kind))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = documents.sparkSession.createDataFrame(
        _places(packing_plan(counts, window)), "length long, low long, high long, each long, sequence long, at long"
    )
    chunks = 1 + sum(counts.values()) // RANKED_TOGETHER
    pieces = pieces.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "start"), F.lit(chunks)))
    before = pieces.groupBy("length", "chunk").count()
    running = F.sum("count").over(Window.partitionBy("length").orderBy("chunk"))
    before = reliable_checkpoint(before.select("length", "chunk", (running - F.col("count")).alias("before")))
    within = Window.partitionBy("length", "chunk").orderBy("doc_id", "start", "doc_tokens", "ids_crc32")
    ranked = pieces.withColumn("nth", F.row_number().over(within) - 1).join(before, ["length", "chunk"])
    ranked = ranked.withColumn("rank", F.col("nth") + F.col("before"))
    # The plan has a few rows for each of at most ``window`` lengths.
    placed = ranked.join(F.broadcast(places), "length").where("rank >= low and rank < high")
    return placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        F.expr("sequence + (rank - low) div each").alias("sequence_id"),
        F.expr("at + (rank - low) % each * length").alias("offset"),
    )
