"""Vectors in blocks: how a query set meets all vectors without moving single rows.

Vectors are dealt by hash into shards of a few thousand, each stored as one index row;
queries are stored in blocks. Every query block then visits every shard of its dimension by
an equi-join on the shard number, and the best of each shard are merged.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm import shared

SHARD_ROWS = 4096
QUERY_ROWS = 256

Arrays = dict[str, np.ndarray]


def usable(vectors: DataFrame, keep_zero: bool) -> DataFrame:
    """vec_id and embedding (array of double) of the vectors without null, infinite or NaN
    components; empty vectors go, and all-zero ones unless `keep_zero`."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows if keep_zero else rows.where(F.exists("embedding", lambda x: x != 0))


def packed(arrays: Arrays) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpacked(data: bytes) -> Arrays:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def blocks(rows: DataFrame, size: int, build: Callable[[np.ndarray, np.ndarray], Arrays]) -> DataFrame:
    """One row (dims, block, data) per block of about `size` vectors of equal dimension."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id").combine_chunks()
        ids = table["vec_id"].to_numpy()
        matrix = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        data = packed(build(ids, matrix))
        return pa.table({"dims": pa.array([matrix.shape[1]], pa.int32()), "block": table["block"][:1], "data": pa.array([data], pa.binary())})

    sized = rows.withColumn("dims", F.size("embedding"))
    counts = sized.groupBy("dims").agg(F.ceil(F.count("*") / size).alias("blocks"))
    dealt = sized.join(F.broadcast(counts), "dims").withColumn("block", F.expr("pmod(xxhash64(vec_id), blocks)")).drop("blocks")
    return dealt.groupBy("dims", "block").applyInArrow(run, "dims int, block long, data binary")


def search(index: DataFrame, queries: DataFrame, find: Callable[[Arrays, Arrays], tuple], k: int, kind: str, best: Column) -> DataFrame:
    """Best k of all shards for each query: query_id, rank, vec_id, score.

    `find(shard, queries)` gives arrays (query_id, vec_id, score) with a shard's best k."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block in zip(batch["data"], batch["queries"]):
                query, vector, score = find(unpacked(shard.as_py()), unpacked(block.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(vector), pa.array(score)], ["query_id", "vec_id", "score"])

    shards = index.groupBy("dims").agg(F.max("block").alias("last"))
    visits = queries.join(F.broadcast(shards), "dims").select("dims", F.col("data").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block"))
    found = index.join(visits, ["dims", "block"]).select("data", "queries").mapInArrow(run, f"query_id long, vec_id long, score {kind}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(best, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def query_blocks(rows: DataFrame) -> DataFrame:
    return blocks(rows, QUERY_ROWS, lambda ids, matrix: {"ids": ids, "matrix": matrix})


def index_of(rows: DataFrame, build: Callable[[np.ndarray, np.ndarray], Arrays]) -> DataFrame:
    """The shards, stored once for all query blocks."""
    shared.prepare(rows.sparkSession)
    return blocks(rows, SHARD_ROWS, build).checkpoint()
