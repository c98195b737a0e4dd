"""Packing of tokenized documents into sequences of a fixed length.

A document longer than a sequence is cut into full ones, which need no packing,
and a shorter first piece. The short pieces are packed in a hierarchy: each task
packs its own by best fit and closes the sequences that came out nearly full.
What lies in the others goes on, eight groups at a time, to the next round, where
it meets new partners. The rounds end with one group or, where much stays open
because few lengths fit together, once each group has as much as a task should hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradeframe.llm import bytebpe
from gradeframe.llm.sentencepieces import read_model
from gradeframe.llm.store import stored

GROUPS_MERGED = 8
PIECES_AT_ONCE = 100_000
NEARLY_FULL = 4

FIELDS = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, "
          "offset bigint, open boolean, task bigint")
_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), *[
    (name, pa.int64()) for name in ("start", "length", "ids_crc32", "sequence_id", "offset")], ("open", pa.bool_()),
    ("task", pa.int64())])


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, the longest placed first, and how full each
    bin is. Every length goes where it leaves the least room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    room: dict[int, list[int]] = {}
    rooms = 0  # bit k: some bin has room for exactly k
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        if fits := rooms >> need:
            left = need + (fits & -fits).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
        else:
            chosen = len(used)
            used.append(0)
        bins[i], offsets[i] = chosen, used[chosen]
        used[chosen] += need
        if left := size - used[chosen]:
            room.setdefault(left, []).append(chosen)
            rooms |= 1 << left
    return bins, offsets, np.array(used, np.int64)


def _place(pieces: dict[str, np.ndarray], size: int, nearly_full: int, first_id: int, task: int) -> pa.RecordBatch:
    bins, offsets, used = best_fit(pieces["length"], size)
    placed = pieces | {"sequence_id": first_id + bins, "offset": offsets,
                       "open": size - used[bins] > nearly_full if len(bins) else np.zeros(0, bool),
                       "task": np.full(len(bins), task)}
    return pa.RecordBatch.from_arrays([pa.array(placed[f.name], f.type, from_pandas=True) for f in _ARROW],
                                      schema=_ARROW)


def cut(ids: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and checksum of each piece; only the first may be short."""
    data = ids.astype("<u4", copy=False)
    start, stop = 0, (len(ids) - 1) % size + 1
    while start < len(ids):
        yield start, stop - start, zlib.crc32(data[start:stop].tobytes())
        start, stop = stop, stop + size


def _later_round(level: int, size: int, nearly_full: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Packs the pieces of one group anew."""
    def repack(key: tuple, table: pa.Table) -> pa.Table:
        task = key[0].as_py()
        pieces = {f.name: _numbers(table.column(f.name)) for f in list(_ARROW)[:5]}
        return pa.Table.from_batches([_place(pieces, size, nearly_full, (level << 58) + (task << 34), task)])

    return repack


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 1024, nearly_full: int = NEARLY_FULL,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Each document ends with ``end_id``, so an empty or null text has one token.
    Rows that share an id, or have none, are packed as documents of their own.
    Other columns are not read.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_model(spark, tokenizer_path).decode())
    names = [f.name for f in _ARROW][:5]

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = bytebpe.load(model.value), TaskContext.get().partitionId()
        next_id = task << 34
        short: list[tuple] = []
        for batch in batches:
            full = []
            for key, one in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(bytebpe.ids(encoder, one.as_py() or ""), np.uint32(end_id))
                for piece, (start, length, crc) in enumerate(cut(ids, size)):
                    (full if length == size else short).append((key, piece, start, length, crc))
            rows = list(zip(*full)) or [()] * 5
            count = len(full)
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(
                [*rows, range(next_id, next_id + count), [0] * count, [False] * count, [task] * count], _ARROW)],
                schema=_ARROW)
            next_id += count
        columns = [pa.array(v, f.type) for v, f in zip(list(zip(*short)) or [()] * 5, _ARROW)]
        yield _place({n: _numbers(c) for n, c in zip(names, columns)}, size, nearly_full, next_id, task)

    placed = stored(docs.select(F.col(doc_id).cast("bigint"), F.col(text).cast("string")).mapInArrow(
        first_round, T.StructType.fromDDL(FIELDS)))
    groups, level, closed = placed.rdd.getNumPartitions(), 0, []
    while groups > 1:
        closed_now, still = placed.where(~F.col("open")), placed.where("open")
        merged = max(-(-groups // GROUPS_MERGED), -(-still.count() // PIECES_AT_ONCE))
        if merged >= groups:
            break
        still = still.withColumn("task", F.floor(F.col("task") * merged / groups).cast("bigint"))
        closed.append(closed_now)
        groups, level = merged, level + 1
        placed = stored(still.groupBy("task").applyInArrow(_later_round(level, size, nearly_full), T.StructType.fromDDL(FIELDS)))
    for part in closed:
        placed = placed.unionByName(part)
    return placed.drop("open", "task")


def _numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column as numpy; one that holds nulls keeps them, as objects."""
    if column.null_count:
        return np.array(column.to_pylist(), object)
    return column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
