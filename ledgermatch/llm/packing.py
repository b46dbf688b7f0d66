"""Best-fit packing of tokenized documents into sequences of a fixed capacity.

Lengths are whole numbers up to the capacity, so documents and gaps fall into at most that
many size classes. A step takes the longest class left, sweeps the gaps upward from the
smallest that fits, gives the documents to them in order of rank, updates the gaps and goes
on with the next class; documents that no gap takes open new sequences. The steps work on
the class counts alone. Spark counts and ranks the documents and gives each its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm import shared
from ledgermatch.llm.tokens import word_tokenizer

CAPACITY = 4096
ROWS_PER_RANKING = 1_000_000


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over size classes.

    Rows (length, first rank, pieces per sequence, first sequence, offset), sorted: the pieces
    of that length from that rank on fill sequence after sequence.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> ranges of sequences (first, count)
    sizes: list[int] = []
    opened, rows = 0, []

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = gap // length
            full = min(count, left // each)
            if full:
                rows.append((length, rank, each, first, capacity - gap))
                leave(gap - each * length, first, full)
                left, rank = left - full * each, rank + full * each
            if full < count and left:  # the last pieces fill one more sequence in part
                rows.append((length, rank, left, first + full, capacity - gap))
                leave(gap - left * length, first + full, 1)
                left, rank, full = 0, rank + left, full + 1
            leave(gap, first + full, count - full)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _cutter(tokenizer: str, capacity: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.documents(batch["text"])):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    raw = ids[start:start + capacity].astype("<u4").tobytes()
                    rows.append((doc, piece, start, len(raw) // 4, zlib.crc32(raw), raw if keep_ids else None))
            if rows:
                columns = list(zip(*rows))
                arrays = [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(columns[:5])]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(columns[5], pa.binary())],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return cut


def _ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0. A length that very many share is numbered in
    several groups, whose sizes are then added up."""
    groups = pieces.sparkSession.createDataFrame([(k, -(-n // ROWS_PER_RANKING)) for k, n in counts.items()] or [(0, 1)], "length long, groups long")
    dealt = pieces.join(F.broadcast(groups), "length").withColumn("group", F.expr("pmod(xxhash64(doc_id, piece), groups)")).drop("groups")
    ahead = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "group").count().select("length", "group", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("ahead"))
    own = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")) - 1
    return dealt.withColumn("own", own).join(sizes, ["length", "group"]).withColumn("rank", F.col("ahead") + F.col("own")).drop("group", "own", "ahead")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Place all documents in sequences of at most `capacity` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and with
    `keep_ids` the ids (little-endian, four bytes each). Only documents longer than the
    capacity are cut. A null or empty text is the end id alone. Equal texts are packed each
    for itself. An empty table gives an empty result.
    """
    shared.prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = docs.mapInArrow(_cutter(tokenizer, capacity, keep_ids),
                             "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    pieces = (pieces if keep_ids else pieces.drop("ids")).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    steps = plan(counts, capacity)
    keys = steps[:, 0] << 48 | steps[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            step = steps[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            nth = rank - step[:, 1]
            found = {"sequence_id": pa.array(step[:, 3] + nth // step[:, 2]), "offset": pa.array(step[:, 4] + nth % step[:, 2] * length)}
            yield pa.RecordBatch.from_arrays([found[c] if c in found else batch[c] for c in columns], columns)

    columns = [*pieces.columns, "sequence_id", "offset"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    order = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return _ranked(pieces, counts).mapInArrow(place, f"{kinds}, sequence_id long, offset long").select(*order, *["ids"] * keep_ids)


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from `pack(..., keep_ids=True)`: sequence_id, ids.
    A group is one sequence, so its size is bounded by the capacity."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"))
