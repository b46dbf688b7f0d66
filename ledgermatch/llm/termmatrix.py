"""A sparse document-term matrix over all documents, in compressed sparse row shards.

Each Arrow batch of texts becomes one shard: `starts` says where each document's entries begin,
`places` and `counts` hold one entry for each distinct word of a document. A shard first counts
with the places of its own word list; only these lists, much shorter than the texts, are
shuffled to give every word of the corpus its number. `columns` then maps a shard's places to
these numbers. Words are the runs of characters other than ASCII white space.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ledgermatch.llm import shared
from ledgermatch.llm.text import cuts_of, text_bytes

BLOCK_BYTES = 4 << 20

Entries = tuple[np.ndarray, pa.Array, np.ndarray]


def _counted(rows: np.ndarray, words: pa.Array, counts: np.ndarray | None) -> Entries:
    """(row * number of words + place, word list, count) of the distinct words of each row."""
    words = words.dictionary_encode()
    keys = rows * len(words.dictionary) + words.indices.to_numpy()
    if counts is None:
        found, counts = np.unique(keys, return_counts=True)
    else:
        found, back = np.unique(keys, return_inverse=True)
        counts = np.bincount(back, counts, len(found)).astype(np.int64)
    return found, words.dictionary, counts


def _blocks(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts in pieces of bounded size, each with the number of its first text. Only a text
    that is longer than a piece is cut, between words."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        if last > first:
            bounds = [offsets[first:last + 1]]
        else:
            last = first + 1
            bounds = [np.array(cut, np.int64) for cut in cuts_of(data, int(offsets[first]), int(offsets[last]))]
        for edges in bounds:
            piece = np.ascontiguousarray(data[edges[0]:edges[-1]])
            yield first, pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges - edges[0]), pa.py_buffer(piece))
        first = last


def compressed(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(word list, starts, places, counts) of a column of texts; a null text is empty."""
    parts = []
    for first, texts in _blocks(column):
        split = pc.ascii_split_whitespace(texts)
        rows = first + np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))
        words = split.flatten()
        real = pc.not_equal(words, "")
        parts.append(_counted(rows[real.to_numpy(zero_copy_only=False)], words.filter(real), None))
    if len(parts) != 1:
        rows = [keys // max(len(words), 1) for keys, words, _ in parts]
        words = [words.take(keys % max(len(words), 1)) for keys, words, _ in parts]
        parts = [_counted(np.concatenate([np.zeros(0, np.int64), *rows]), pa.concat_arrays([pa.array([], pa.large_string()), *words]), np.concatenate([np.zeros(0), *[p[2] for p in parts]]))]
    keys, words, counts = parts[0]
    width = max(len(words), 1)
    return words, np.searchsorted(keys, np.arange(len(column) + 1) * width), keys % width, counts


def build(docs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(shards, words) of the matrix of `docs`, written under `folder`.

    `words` has word and column, a number of its own for each distinct word (not gapless).
    `shards` has rows (the columns of `docs` other than text), starts, places, counts and
    columns. Null and empty texts are rows without entries; an empty table has no shards.
    """
    spark = docs.sparkSession
    shared.prepare(spark)
    names = [c for c in docs.columns if c != "text"]
    lists = {"rows": docs.select(*names).schema, "words": StringType(), "starts": IntegerType(), "places": IntegerType(), "counts": IntegerType()}
    kind = StructType([StructField("shard", StringType()), *[StructField(name, ArrayType(of)) for name, of in lists.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                words, starts, places, counts = compressed(batch["text"])
                rows = pa.StructArray.from_arrays([batch[c] for c in names], fields=[batch.schema.field(c) for c in names])
                parts = [rows, words.cast(pa.string()), *[pa.array(v, pa.int32()) for v in (starts, places, counts)]]
                parts = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in parts]
                yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), *parts], ["shard", *lists])

    docs.select(*names, "text").mapInArrow(run, kind).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    listed = shards.select("shard", F.posexplode("words").alias("place", "word"))
    listed.select("word").distinct().withColumn("column", F.monotonically_increasing_id()).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    columns = (listed.join(words, "word").groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("place", "column"))).alias("columns"))
               .select("shard", F.col("columns.column").alias("columns")))
    return shards.drop("words").join(columns, "shard", "left"), words


def row_totals(shards: DataFrame) -> DataFrame:
    """Each row of the matrix with the sum of its entries (`n_words`) and their number (`n_distinct`)."""
    fields = shards.schema["rows"].dataType.elementType
    kind = StructType([*fields.fields, StructField("n_words", LongType()), StructField("n_distinct", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, starts, counts in zip(batch["rows"], batch["starts"], batch["counts"]):
                edges = starts.values.to_numpy()
                sums = np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), pa.array(sums[edges[1:]] - sums[edges[:-1]]), pa.array(np.diff(edges).astype(np.int64))], [*fields.names, "n_words", "n_distinct"])

    return shards.select("rows", "starts", "counts").mapInArrow(run, kind)
