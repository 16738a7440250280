"""Token ids in binary files, with constant-time access by document id.

Texts are written in order of their ids, in shards of raw little-endian ids.
Beside each shard lies its index: a minimal perfect hash that gives every key of
the shard a slot of its own, and for each slot the key's fingerprint and where
its ids begin and end. A key is found with a few hashes, however many there are.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.tokens import TextEncoder
from cinelake.llm.words import mix, slices

SPREAD = 1.7
READ_AT_ONCE = 8 << 20


class PerfectHash:
    """Slots ``0`` to ``n - 1`` for ``n`` distinct 64-bit keys.

    Each level has a bit for every place that exactly one of its keys falls on;
    keys that share a place go on to the next level. A key's slot is the number
    of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._before = []
        total = 0
        for bits in levels:
            self._before.append(total + np.cumsum(bits) - bits)
            total += int(bits.sum())

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            place = cls._place(keys, len(levels), size := int(len(keys) * SPREAD) + 1)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for keys that were not built in."""
        found = np.full(len(keys), -1, np.int64)
        for level, bits in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            place = self._place(keys[open_], level, len(bits))
            hit = bits[place]
            found[open_[hit]] = self._before[level][place[hit]]
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(mix(keys) + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


def _write_index(folder: str, name: str, keys: np.ndarray, bounds: np.ndarray) -> None:
    own, first = np.unique(keys, return_index=True)
    last = np.append(first[1:], len(keys))
    hashed = PerfectHash.build(own.view(np.uint64))
    slot = hashed.slots(own.view(np.uint64))
    table = np.zeros((len(own), 3), np.int64)
    table[slot] = np.stack((_fingerprints(own.view(np.uint64)).astype(np.int64), bounds[first], bounds[last]), axis=1)
    packed = {f"level{i}": np.packbits(bits) for i, bits in enumerate(hashed.levels)}
    buffer = io.BytesIO()
    np.savez(buffer, table=table, sizes=np.array([len(bits) for bits in hashed.levels]), **packed)
    files, path = FileSystem.from_uri(folder)
    with files.open_output_stream(f"{path}/{name}.index") as out:
        out.write(buffer.getvalue())


def _write_shard(folder: str, definition: str, end_id: int, dtype: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, sizes, out = TextEncoder(definition), [], [], None
        files, path = FileSystem.from_uri(folder)
        # A name of its own for each attempt: only the shards of attempts that ended well are listed.
        name = uuid.uuid4().hex
        for part in slices(batches):
            out = out or files.open_output_stream(f"{path}/{name}.ids")
            ids, starts = encoder.encode(part.column("text"))
            out.write(np.insert(ids, starts[1:], end_id).astype(dtype).tobytes())
            keys.append(np.asarray(part.column("doc_id"), dtype=np.int64))
            sizes.append(np.diff(starts) + 1)
        if out:
            out.close()
            own, bounds = np.concatenate(keys), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
            _write_index(folder, name, own, bounds)
            yield pa.record_batch([[name], [int(own[0])], [int(own[-1])], [int(bounds[-1])]], ["shard", "first_key", "last_key", "ids"])

    return run


@dataclass
class IdStore:
    """A written store: its shards in key order and the ids before each."""

    folder: str
    dtype: str
    shards: list[str]
    first_keys: list[int]
    starts: list[int]


def write_ids(documents: DataFrame, folder: str, definition: str, end_id: int) -> IdStore:
    """Encode ``documents`` (``doc_id, text``) into a new store in ``folder``, which all executors share.

    Every text ends with ``end_id``; a null or empty one is that id alone. Rows that
    share an id follow each other and are read back as one run of ids. Rows
    without an id cannot be looked up and are left out. An empty table gives a
    store without shards. Ids take two bytes each where the vocabulary allows.
    A shard is a task's range of ids, so shards follow Spark's shuffle partitions.
    """
    spark = documents.sparkSession
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    highest = max([end_id, *TextEncoder(definition).vocabulary_ids()])
    dtype = "<u2" if highest < 1 << 16 else "<u4"
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(_write_shard(folder, definition, end_id, dtype), "shard string, first_key long, last_key long, ids long")
    rows = sorted(written.collect(), key=lambda r: r["first_key"])
    starts = np.cumsum([0, *(r["ids"] for r in rows)]).tolist()
    return IdStore(folder, dtype, [r["shard"] for r in rows], [r["first_key"] for r in rows], starts[:-1])


class _Shard:
    """One shard opened for lookups."""

    def __init__(self, store: IdStore, number: int):
        files, path = FileSystem.from_uri(store.folder)
        name = f"{path}/{store.shards[number]}"
        with files.open_input_file(f"{name}.index") as file, np.load(io.BytesIO(file.read())) as index:
            self._table = index["table"]
            levels = [np.unpackbits(index[f"level{i}"], count=n).astype(bool) for i, n in enumerate(index["sizes"])]
        self._hash, self._ids = PerfectHash(levels), files.open_input_file(f"{name}.ids")
        self._type, self._start = np.dtype(store.dtype), store.starts[number]

    def get(self, keys: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """``key, start, ids`` of the keys that are here, the ids as little-endian 32-bit integers."""
        slots = self._hash.slots(keys.view(np.uint64))
        rows = self._table[slots]
        known = (slots >= 0) & (rows[:, 0] == _fingerprints(keys.view(np.uint64)))
        keys, rows = keys[known], rows[known]
        order, width = np.argsort(rows[:, 1], kind="stable"), self._type.itemsize
        held, low = np.zeros(0, self._type), 0
        for key, (_, a, b) in zip(keys[order].tolist(), rows[order].tolist()):
            if a < low or b > low + len(held):
                low = a
                held = np.frombuffer(self._ids.read_at(max(b - a, READ_AT_ONCE // width) * width, a * width), self._type)
            yield key, self._start + a, held[a - low : b - low].astype("<u4").tobytes()


def _look_up(store: IdStore) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = -1, None
        for batch in batches:
            keys, shards = np.asarray(batch.column("doc_id")), np.asarray(batch.column("shard"))
            for n in np.unique(shards):
                if n != number:
                    number, shard = n, _Shard(store, n)
                rows, size = [], 0
                for row in shard.get(keys[shards == n]):
                    rows.append(row)
                    size += len(row[2])
                    if size > READ_AT_ONCE:
                        yield _found(rows)
                        rows, size = [], 0
                yield _found(rows)

    return run


def _found(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 3
    return pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "ids"])


def read_ids(spark: SparkSession, store: IdStore, keys: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` for every ``doc_id`` of ``keys`` that the store holds.

    ``start`` counts the ids of all texts before it and ``ids`` holds the text's own
    as little-endian 32-bit integers. Unknown and null keys give no row; repeated
    keys give one each. A key that was never written is taken for another with a
    chance of one in four billion.
    """
    if not store.shards:
        return spark.createDataFrame([], "doc_id long, start long, ids binary")
    first = np.array(store.first_keys)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = np.maximum(np.searchsorted(first, np.asarray(batch.column("doc_id")), "right") - 1, 0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(shard.astype(np.int64))], ["doc_id", "shard"])

    known = keys.select(F.col("doc_id").cast("long")).where("doc_id is not null")
    placed = known.mapInArrow(place, "doc_id long, shard long")
    return placed.repartition("shard").sortWithinPartitions("shard", "doc_id").mapInArrow(_look_up(store), "doc_id long, start long, ids binary")
