"""Token ids as files of length-delimited binary records.

A record is: payload length (8 bytes), masked checksum of the length (4), payload, masked
checksum of the payload (4); numbers are little-endian. The payload is the document id
(8 bytes) and the token ids of two bytes each, which holds vocabularies up to 65,536. Beside
each data file lies an index file with the byte offset of every record (8 bytes each), so
that a reader can fetch records in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm import shared
from ledgermatch.llm.tokens import word_tokenizer

_HEAD = struct.Struct("<QI")


def masked(checksum: int) -> int:
    """A checksum turned and shifted, so that checksums of data that hold checksums stay sound."""
    return (((checksum >> 15) | (checksum << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join([size, struct.pack("<I", masked(zlib.crc32(size))), payload, struct.pack("<I", masked(zlib.crc32(payload)))])


def id_bytes(ids: np.ndarray) -> bytes:
    """Token ids as the files hold them, two bytes each; raises ValueError where one does not fit."""
    if ids.max(initial=0) > 0xFFFF:
        raise ValueError(f"token id {ids.max()} does not fit two bytes")
    return ids.astype("<u2").tobytes()


def read_record(stream) -> bytes | None:
    """The next record's payload, or None at the end; raises ValueError on damaged data."""
    head = stream.read(_HEAD.size)
    if not head:
        return None
    if len(head) < _HEAD.size or masked(zlib.crc32(head[:8])) != _HEAD.unpack(head)[1]:
        raise ValueError("damaged record length")
    payload, tail = stream.read(_HEAD.unpack(head)[0]), stream.read(4)
    if len(tail) < 4 or masked(zlib.crc32(payload)) != struct.unpack("<I", tail)[0]:
        raise ValueError("damaged record")
    return payload


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


class _FileWriter:
    """One data file and its index, written front to back."""

    def __init__(self, name: str):
        store, path = _open(name)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self._data, self._index = store.open_output_stream(f"{path}.records"), store.open_output_stream(f"{path}.index")
        self._at = 0

    def add(self, payload: bytes) -> None:
        record = frame(payload)
        self._data.write(record)
        self._index.write(struct.pack("<q", self._at))
        self._at += len(record)

    def close(self) -> None:
        self._data.close()
        self._index.close()


def write_records(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode all texts and write them in ascending doc_id order; returns the file list.

    One row per file: file (without its .records or .index), first_doc, records, tokens.
    Each file holds a range of ids. A repeated task writes files of its own under new names,
    and only those of the attempt that ended well are listed. A null or empty text has the
    end id alone. An empty table gives an empty list.
    """
    shared.prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name, out = word_tokenizer(tokenizer), f"{folder}/{uuid.uuid4().hex}", None
        first, records, tokens = None, 0, 0
        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.documents(batch["text"])):
                if out is None:
                    out, first = _FileWriter(name), doc
                out.add(struct.pack("<q", doc) + id_bytes(ids))
                records, tokens = records + 1, tokens + len(ids)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first_doc": [first], "records": [records], "tokens": [tokens]})

    return (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(write, "file string, first_doc long, records long, tokens long").checkpoint())


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary())],
            ["file", "doc_id", "before", "ids"])

    for batch in batches:
        for name in batch["file"].to_pylist():
            store, path = _open(name)
            rows, size, before = [], 0, 0
            with store.open_input_stream(f"{path}.records", buffer_size=1 << 20) as stream:
                while (payload := read_record(stream)) is not None:
                    ids = np.frombuffer(payload, "<u2", offset=8).astype("<u4")
                    rows.append((name, struct.unpack_from("<q", payload)[0], before, ids.tobytes()))
                    before, size = before + len(ids), size + 4 * len(ids)
                    if size > shared.BATCH_BYTES:
                        yield flush(rows)
                        rows, size = [], 0
            if rows:
                yield flush(rows)


def read_records(files: DataFrame) -> DataFrame:
    """All records of the listed files: file, doc_id, before (ids ahead of it in the file),
    ids (little-endian, four bytes each). Checksums are verified; damage raises an error."""
    return files.select("file").repartition(shared.partitions(files.sparkSession)).mapInArrow(
        _read_files, "file string, doc_id long, before long, ids binary")


def read_record_at(name: str, number: int) -> tuple[int, np.ndarray]:
    """(doc_id, ids) of one record of a file, found through the index."""
    store, path = _open(name)
    with store.open_input_file(f"{path}.index") as index:
        at = struct.unpack("<q", index.read_at(8, 8 * number))[0]
    with store.open_input_file(f"{path}.records") as data:
        data.seek(at)
        payload = read_record(data)
    return struct.unpack_from("<q", payload)[0], np.frombuffer(payload, "<u2", offset=8)


def token_spans(files: DataFrame) -> DataFrame:
    """Place and checksum of each document in the written corpus, read from the files:
    doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    ahead = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)).alias("ahead"))
    return (read_records(files).select("file", "doc_id", "before", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
            .join(F.broadcast(placed), "file").select("doc_id", (F.col("ahead") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
