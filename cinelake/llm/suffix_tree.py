"""A suffix tree of repeated runs, kept in Spark tables.

A sequence is made of symbols: the words of a text, or the characters of a word.
A context is a run of symbols; what follows it is predicted from the longest kept
context. A context is kept where its followers depart from what the context one
symbol shorter predicts by more than their number would explain, whatever the
size of the corpus. Runs seen once are not stored: their part of a context's
followers is what the context leaves to the shorter one.

The log-probability of a sequence is a sum over all its runs: each run has one
``value``, for what it adds as a context with its follower and what it leaves as
a context. So runs are joined by key, and no task holds the tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import from_planes, runs_hash, signed, slices, to_planes
from cinelake.session import reliable_checkpoint

FILTER_SLOTS = 1 << 20
COMMON_RUNS = 400_000
PART_RUNS = 1 << 21
_SUMS = {"size": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}


@dataclass
class Sequences:
    """Symbols of several sequences one after the other, the sequence of each, and how often each sequence counts."""

    symbols: np.ndarray
    owner: np.ndarray
    times: np.ndarray

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all runs of ``size`` symbols, and which of them lie within one sequence."""
        keys = self.symbols if size == 1 else runs_hash(self.symbols, size)
        return keys, self.owner[: len(keys)] == self.owner[size - 1 :][: len(keys)]


Reader = Callable[[pa.RecordBatch], Sequences]


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits that tell which keys may be in the column ``hash``: of fixed size, and never wrong about a key that is."""
    slot, bit = F.col("hash").bitwiseAND(F.lit(FILTER_SLOTS - 1)), F.expr("shiftleft(1L, int(shiftrightunsigned(hash, 58)))")
    found = keys.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_SLOTS, np.int64)
    bits[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bits[keys & np.uint64(FILTER_SLOTS - 1)] >> (keys >> np.uint64(58))) & np.uint64(1) > 0


def count_symbols(rows: DataFrame, read: Reader, column: str) -> DataFrame:
    """``hash, n``: how often each symbol occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            found = read(part)
            keys, place = np.unique(found.symbols, return_inverse=True)
            n = np.bincount(place, weights=found.times[found.owner], minlength=len(keys)).astype(np.int64)
            yield pa.record_batch([pa.array(signed(keys)), pa.array(n)], ["hash", "n"])

    return rows.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _count_runs(read: Reader, column: str, size: int, repeated: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs whose parts one symbol shorter both occur again; no other run can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            found = read(part)
            short, _ = found.runs(size - 1)
            keys, whole = found.runs(size)
            again = may_hold(repeated, short)
            at = np.flatnonzero(whole & again[: len(keys)] & again[1:][: len(keys)] & (found.times[found.owner[: len(keys)]] > 0))
            own, first, place = np.unique(keys[at], return_index=True, return_inverse=True)
            n = np.bincount(place, weights=found.times[found.owner[at]], minlength=len(own)).astype(np.int64)
            first = at[first]
            yield pa.record_batch([pa.array(signed(own)), pa.array(signed(short[first])), pa.array(signed(short[first + 1])), pa.array(n)], ["hash", "context", "suffix", "n"])

    return run


def grow_tree(rows: DataFrame, read: Reader, column: str, symbols: DataFrame, size: int) -> DataFrame:
    """``hash, n, value`` of the runs of up to ``size`` symbols that have a value; a run may have several rows.

    ``symbols`` has ``hash, n, low``: how often each symbol occurs in training, and the
    natural logarithm of its probability without a context, which is not part of ``value``.
    """
    level, values = symbols, []
    cost = 0.5 * float(np.log(max(2, symbols.agg(F.sum("n")).first()[0] or 0)))
    for length in range(2, size + 1):
        runs = rows.mapInArrow(_count_runs(read, column, length, key_filter(level.where("n > 1"))), "hash long, context long, suffix long, n long")
        runs = runs.groupBy("hash", "context", "suffix").agg(F.sum("n").alias("n")).where("n > 1")
        runs = reliable_checkpoint(runs.join(level.select(F.col("hash").alias("suffix"), "low"), "suffix").drop("suffix"))
        # Gain in log-probability of all that followed a context in training, against the usual cost of its figures.
        contexts = runs.groupBy("context").agg(F.sum("n").alias("again"), F.count("*").alias("followers"), F.sum(F.expr("n * (ln(n) - low)")).alias("fit"))
        contexts = contexts.join(level.select(F.col("hash").alias("context"), F.col("n").alias("total")), "context")
        contexts = contexts.withColumn("leave", F.expr("ln((total - again + 1) / (total + 1))"))
        contexts = contexts.where(F.expr("fit - again * ln(total + 1) + (total - again) * leave") > cost * F.col("followers"))
        contexts = reliable_checkpoint(contexts.select("context", "total", "leave"))
        level = runs.join(contexts, "context", "left").withColumn("high", F.expr("coalesce(ln(n / (total + 1) + exp(leave + low)), low)"))
        level = reliable_checkpoint(level.select("hash", "n", F.col("high").alias("low"), F.expr("high - leave - low").alias("value")))
        values += [level.where("value is not null").select("hash", "n", "value"), contexts.select(F.col("context").alias("hash"), F.lit(0).cast("long").alias("n"), F.col("leave").alias("value"))]
    found = values[0]
    for part in values[1:]:
        found = found.union(part)
    return found


def _add_common(read: Reader, column: str, size: int, hashes: np.ndarray, columns: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each sequence, its length and the sums over its common runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            found, sums = read(part), [np.zeros(len(part)) for _ in columns]
            for length in range(1, size + 1):
                keys, whole = found.runs(length)
                place = np.minimum(np.searchsorted(hashes, signed(keys)), len(hashes) - 1)
                at = np.flatnonzero(whole & (hashes[place] == signed(keys)))
                for total, values in zip(sums, columns):
                    total += np.bincount(found.owner[at], weights=values[place[at]], minlength=len(part))
            lengths = np.bincount(found.owner, minlength=len(part))
            yield pa.record_batch([part.column("row"), pa.array(lengths), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])], ["row", "size", "n_known", "base_score", "score"])

    return run


def _pack_others(read: Reader, column: str, size: int, hashes: np.ndarray, others: np.ndarray, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The other runs that may have a value: for each range of keys one row, with sorted steps between them and the sequence of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            found, keys, owners = read(part), [], []
            for length in range(1, size + 1):
                own, whole = found.runs(length)
                at = np.flatnonzero(whole & may_hold(others, own))
                at = at[hashes[np.minimum(np.searchsorted(hashes, signed(own[at])), len(hashes) - 1)] != signed(own[at])]
                keys.append(own[at])
                owners.append(found.owner[at])
            key, owner = np.concatenate(keys), np.concatenate(owners)
            if not len(key):
                continue
            order = np.argsort(key)
            key, owner = key[order], owner[order]
            place = ((key >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1, [len(place)]))
            used = [np.unique(owner[a:b], return_inverse=True) for a, b in zip(cuts[:-1], cuts[1:])]
            rows = part.column("row").take(pa.array(np.concatenate([x for x, _ in used])))
            ends = pa.array(np.cumsum([0, *(len(x) for x, _ in used)]), pa.int32())
            steps = [to_planes(np.diff(key[a:b], prepend=np.uint64(0))) for a, b in zip(cuts[:-1], cuts[1:])]
            columns = [pa.array(place[cuts[:-1]].astype(np.int32)), pa.ListArray.from_arrays(ends, rows), pa.array([to_planes(x) for _, x in used], pa.binary()), pa.array(steps, pa.binary())]
            yield pa.record_batch(columns, ["part", "rows", "owners", "steps"])

    return run


def _add_others(packed: pa.Table, values: pa.Table) -> pa.Table:
    """For each sequence the sums over its runs in one range of keys."""
    values = values.sort_by("hash")
    hashes = np.append(values["hash"].to_numpy(), np.int64(2**63 - 1))
    columns = [np.append(x, 0.0) for x in (values["known"].to_numpy() > 0, values["base"].to_numpy(), values["chance"].to_numpy())]
    found = []
    for batch in packed.to_batches():
        for i in range(len(batch)):
            rows = batch.column("rows")[i].values
            keys = signed(np.cumsum(from_planes(batch.column("steps")[i].as_py())))
            owner = from_planes(batch.column("owners")[i].as_py()).astype(np.int64)
            place = np.searchsorted(hashes, keys)
            at = np.flatnonzero((hashes[place] == keys) & (place < len(values)))
            sums = [np.bincount(owner[at], weights=x[place[at]], minlength=len(rows)) for x in columns]
            found.append(pa.table([rows, pa.array(np.zeros(len(rows), np.int64)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])], ["row", *_SUMS]))
    # Without packed runs there is no row either.
    return pa.concat_tables(found) if found else pa.table({"row": packed["rows"].combine_chunks().flatten(), **{c: pa.array([], t) for c, t in _SUMS.items()}})


def sum_values(rows: DataFrame, read: Reader, column: str, values: DataFrame, size: int) -> DataFrame:
    """``row, size, n_known, base_score, score``: length of each sequence and sums over its runs of up to ``size`` symbols.

    ``values`` has ``hash, n, known, base, chance``, where a run may have several rows.
    The ``COMMON_RUNS`` most frequent runs are added where the sequence is read; only
    the others are packed and summed by ranges of keys.
    """
    values = reliable_checkpoint(values.groupBy("hash").agg(*(F.sum(c).alias(c) for c in ("n", "known", "base", "chance"))))
    # The lowest power of two that at most COMMON_RUNS runs reach.
    sizes = sorted(values.groupBy(F.coalesce(F.floor(F.log2("n")).cast("int"), F.lit(-1)).alias("power")).count().collect(), reverse=True)
    least, total = 62, 0
    for power, count in sizes:
        total += count
        if total > COMMON_RUNS or power < 0:
            break
        least = power
    common = values.where(F.col("n") >= F.lit(2**least)).toArrow().sort_by("hash")
    hashes = np.append(common["hash"].to_numpy(), np.int64(2**63 - 1))
    columns = [np.append(x, 0.0) for x in (common["known"].to_numpy() > 0, common["base"].to_numpy(), common["chance"].to_numpy())]
    others = values.where(F.col("n") < F.lit(2**least))

    kind = rows.schema["row"].dataType.simpleString()
    sums = rows.mapInArrow(_add_common(read, column, size, hashes, columns), f"row {kind}, size long, n_known long, base_score double, score double")
    # About as many runs as the values were counted from.
    parts = sum(count << (power + 1) for power, count in sizes if 0 <= power < least) // PART_RUNS + 1
    packed = rows.mapInArrow(_pack_others(read, column, size, hashes, key_filter(others), parts), f"part int, rows array<{kind}>, owners binary, steps binary")
    ranged = others.withColumn("part", F.shiftrightunsigned(F.shiftrightunsigned("hash", 32) * parts, 32).cast("int"))
    rest = packed.groupBy("part").cogroup(ranged.groupBy("part")).applyInArrow(_add_others, f"row {kind}, size long, n_known long, base_score double, score double")
    return sums.union(rest).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("size", "n_known", "base_score", "score")))
