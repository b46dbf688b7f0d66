"""Which of very many keys occur more than once, and where.

Most signature bands and prefix elements occur once in a corpus and lead nowhere. As rows of
their own they would fill the disks of a shuffle twice: once to find the repeated ones, once
to join them back. Here each task packs its keys into one compact block per shard, and the
shards are read as streams that let go of a row as soon as its key is seen again. What stays
in memory is one row for each distinct key of a shard, however often a key occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermatch.llm import shared

SHARDS_PER_PARTITION = 4
# Sorting and copying them takes over 100 bytes for each key.
PACKED_AT_ONCE = 1 << 19
# Keys are held as their upper half and their shard. Two keys that agree in both count as one,
# so callers must confirm what they make of a repeated key.
_KEPT_BITS = 32
_ROW = np.dtype([("key", "u4"), ("size", "i4"), ("place", "i4"), ("node", "i8")])


def _packer(shards: int, at_once: int):
    def blocks(parts: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
        rows, shard = np.concatenate(parts), np.concatenate(keys) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        rows, shard = rows[order], shard[order]
        found, starts = np.unique(shard, return_index=True)
        ends = np.append(starts[1:], len(rows))
        # Column by column, and nodes as steps from the one before, the bytes compress well.
        data = [[np.diff(rows[name][a:b], prepend=0).tobytes() if name == "node" else rows[name][a:b].tobytes() for a, b in zip(starts, ends)] for name in _ROW.names]
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *[pa.array(d, pa.binary()) for d in data]], ["shard", *_ROW.names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, keys, held = [], [], 0
        for batch in batches:
            lists = batch["keys"]
            counts = np.diff(lists.offsets.to_numpy())
            own = lists.flatten().to_numpy().view(np.uint64)
            rows = np.empty(len(own), _ROW)
            rows["key"] = own >> np.uint64(_KEPT_BITS)
            rows["node"], rows["size"] = np.repeat(batch["node"].to_numpy(), counts), np.repeat(batch["size"].to_numpy(), counts)
            rows["place"] = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
            parts.append(rows)
            keys.append(own)
            held += len(own)
            if held >= at_once:
                yield blocks(parts, keys)
                parts, keys, held = [], [], 0
        if held:
            yield blocks(parts, keys)

    return pack


def _settled(first: np.ndarray, shown: np.ndarray, new: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first row of each key, whether it was given out, rows to give out now)."""
    rows = np.concatenate([first, *new])
    shown = np.concatenate([shown, np.zeros(len(rows) - len(shown), bool)])
    order = np.argsort(rows["key"], kind="stable")
    rows, shown = rows[order], shown[order]
    starts = np.flatnonzero(np.append(True, rows["key"][1:] != rows["key"][:-1])) if len(rows) else np.zeros(0, np.int64)
    counts = np.diff(np.append(starts, len(rows)))
    repeated = np.repeat(counts > 1, counts)
    return rows[starts], shown[starts] | (counts > 1), rows[repeated & ~shown]


def _finder(at_once: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def given(shard: int, rows: np.ndarray) -> pa.RecordBatch:
            keys = rows["key"].astype(np.int64) | shard << _KEPT_BITS
            return pa.RecordBatch.from_arrays([pa.array(keys), *[pa.array(np.ascontiguousarray(rows[n])) for n in ("node", "size", "place")]], ["key", "node", "size", "place"])

        current, first, shown, new, waiting = None, np.zeros(0, _ROW), np.zeros(0, bool), [], 0
        for batch in batches:
            for shard, *columns in zip(batch["shard"].to_pylist(), *[batch[name] for name in _ROW.names]):
                if shard != current or waiting > max(len(first), at_once):
                    first, shown, out = _settled(first, shown, new)
                    if len(out):
                        yield given(current, out)
                    new, waiting = [], 0
                    if shard != current:
                        current, first, shown = shard, first[:0], shown[:0]
                rows = np.empty(len(columns[0].as_buffer()) // 4, _ROW)
                for name, data in zip(_ROW.names, columns):
                    rows[name] = np.frombuffer(data.as_buffer(), _ROW[name])
                rows["node"] = np.cumsum(rows["node"])
                new.append(rows)
                waiting += len(rows)
        _, _, out = _settled(first, shown, new)
        if len(out):
            yield given(current, out)

    return find


def repeated_keys(rows: DataFrame) -> DataFrame:
    """Every place of the keys that occur more than once: key, node, size, place.

    `rows` has node, size and keys, an array of well-mixed longs; `place` is the key's index
    there. The keys given out are new numbers, equal where the old ones were. With a small
    probability different keys get the same number and so seem repeated.
    """
    shards = SHARDS_PER_PARTITION * shared.partitions(rows.sparkSession)
    packed = rows.mapInArrow(_packer(shards, PACKED_AT_ONCE), "shard int, key binary, size binary, place binary, node binary")
    return packed.repartition("shard").sortWithinPartitions("shard").mapInArrow(_finder(PACKED_AT_ONCE), "key long, node long, size int, place int")
