"""Byte-level byte-pair encoding and decoding with recursive queries.

A rank file lists the tokens; two neighbouring tokens merge when their joined bytes are a
token, lowest rank first. Each task holds the merge table in an in-process DuckDB. The
distinct pieces of its texts lie there as rows (word, position, token); a recursive query
joins neighbours with the merge table and contracts each word's leftmost pair of minimum
rank until no pair is left. Decoding joins ids with the token table and puts their bytes
together in order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm import shared
from ledgermatch.llm.tokens import TextEncoder

# Split pattern of the rank files; white space is Unicode's, without the ASCII separators.
_SPACE = r"\p{White_Space}"
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|{_SPACE}+(?=$|{_SPACE})|{_SPACE}+"
LONG_WORD = 500
WORDS_PER_QUERY = 100_000

# A key packs rank, position and next position, so its minimum is the leftmost pair of minimum rank.
CONTRACT_LEFTMOST = """
WITH RECURSIVE parts(word, pos, id, done) AS (
  SELECT word, pos, id, false FROM bytes_of_words
  UNION ALL
  SELECT p.word, p.pos, CASE WHEN p.pos = b.place THEN b.merged ELSE p.id END, b.word IS NULL
  FROM parts p LEFT JOIN (
    SELECT word, (min(k) >> 46)::INTEGER AS merged, (min(k) >> 23) & 8388607 AS place, min(k) & 8388607 AS taken
    FROM (
      SELECT q.word, (m.id::BIGINT << 46) | (q.pos::BIGINT << 23) | q.next_pos AS k
      FROM (SELECT word, pos, lead(pos) OVER w AS next_pos, id::BIGINT * 65536 + lead(id) OVER w AS pair
            FROM parts WHERE NOT done WINDOW w AS (PARTITION BY word ORDER BY pos)) q
      JOIN merges m ON m.pair = q.pair)
    GROUP BY word) b ON b.word = p.word
  WHERE NOT p.done AND p.pos IS DISTINCT FROM b.taken)
SELECT word, list(id ORDER BY pos) AS ids FROM parts WHERE done GROUP BY word ORDER BY word
"""

# For very long words: contracts every occurrence of the minimum-rank pair in one step, from
# the left, so that a word of n bytes does not need n steps. In a run of equal tokens every
# second pair is taken.
CONTRACT_ALL = """
WITH RECURSIVE parts(word, pos, id, done) AS (
  SELECT word, pos, id, false FROM bytes_of_words
  UNION ALL
  SELECT word, pos, CASE WHEN taken THEN merged ELSE id END, best IS NULL
  FROM (SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY pos) AS gone
    FROM (SELECT *, best IS NOT NULL AND merged = best
        AND (nth - coalesce(max(CASE WHEN merged IS DISTINCT FROM best THEN nth END) OVER (PARTITION BY word ORDER BY pos), 0)) % 2 = 1 AS taken
      FROM (SELECT p.word, p.pos, p.id, p.nth, m.id AS merged, min(m.id) OVER (PARTITION BY p.word) AS best
        FROM (SELECT word, pos, id, row_number() OVER w AS nth, id::BIGINT * 65536 + lead(id) OVER w AS pair
              FROM parts WHERE NOT done WINDOW w AS (PARTITION BY word ORDER BY pos)) p
        LEFT JOIN merges m ON m.pair = p.pair)))
  WHERE NOT gone)
SELECT word, list(id ORDER BY pos) AS ids FROM parts WHERE done GROUP BY word ORDER BY word
"""

DECODE = """
SELECT doc, list(bytes ORDER BY pos) AS parts FROM ids_of_docs JOIN tokens USING (id) GROUP BY doc ORDER BY doc
"""


class BytePairEncoder(TextEncoder):
    """Encodes and decodes with a rank file (base64 token and rank on each line)."""

    with_space = True

    def __init__(self, path: str):
        super().__init__()
        import duckdb
        import regex

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self._split = regex.compile(SPLIT_PATTERN).findall
        merges = [(ranks[t[:i]] * 65536 + ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": "", "memory_limit": "1GB"})
        pair, rank = zip(*merges)
        self._load("merges", {"pair": pa.array(pair, pa.int64()), "id": pa.array(rank, pa.int32())})
        self._load("tokens", {"id": pa.array(ranks.values(), pa.int32()), "bytes": pa.array(ranks.keys(), pa.binary())})
        self._known: dict[str, np.ndarray] = {}

    def _load(self, name: str, columns: dict[str, pa.Array]) -> None:
        self._db.register("incoming", pa.table(columns))
        self._db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self._db.unregister("incoming")

    def _contract(self, words: list[str], query: str) -> None:
        data = pa.array(words).cast(pa.binary())
        offsets = np.frombuffer(data.buffers()[1], np.int32)[:len(words) + 1]
        lengths = np.diff(offsets)
        self._load("bytes_of_words", {
            "word": pa.array(np.repeat(np.arange(len(words), dtype=np.int32), lengths)),
            "pos": pa.array((np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)).astype(np.int32)),
            "id": pa.array(self._single[np.frombuffer(data.buffers()[2], np.uint8)[:offsets[-1]]])})
        ids = self._db.sql(query).to_arrow_table()["ids"].combine_chunks()
        values, bounds = ids.values.to_numpy(), ids.offsets.to_numpy()
        self._known.update(zip(words, np.split(values, bounds[1:-1])))

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [self._split(w.decode()) for w in words]
        if len(self._known) > WORDS_PER_QUERY * 5:
            self._known = {}
        new = list(dict.fromkeys(p for parts in pieces for p in parts if p not in self._known))
        short = [p for p in new if len(p) <= LONG_WORD]
        for i in range(0, len(short), WORDS_PER_QUERY):
            self._contract(short[i:i + WORDS_PER_QUERY], CONTRACT_LEFTMOST)
        for p in new:
            if len(p) > LONG_WORD:
                self._contract([p], CONTRACT_ALL)
        ids = [self._known[p] for parts in pieces for p in parts]
        lengths = [sum(len(self._known[p]) for p in parts) for parts in pieces]
        return np.concatenate(ids), np.array(lengths, np.int64)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
        """The bytes of documents whose ids lie one after another."""
        ends = np.cumsum(lengths)
        self._load("ids_of_docs", {"doc": pa.array(np.repeat(np.arange(len(lengths)), lengths)),
                                   "pos": pa.array(np.arange(len(ids)) - np.repeat(ends - lengths, lengths)), "id": pa.array(ids.astype(np.int32))})
        found = self._db.sql(DECODE).to_arrow_table()
        parts = found["parts"].combine_chunks()
        bounds = parts.values.cast(pa.large_binary())
        offsets = np.frombuffer(bounds.buffers()[1], np.int64)[bounds.offset:] if len(bounds) else np.zeros(1, np.int64)
        raw = bounds.buffers()[2].to_pybytes() if len(bounds) else b""
        edges = offsets[parts.offsets.to_numpy()]
        texts = dict(zip(found["doc"].to_pylist(), zip(edges[:-1].tolist(), edges[1:].tolist())))
        for doc in range(len(lengths)):
            a, b = texts.get(doc, (0, 0))
            yield raw[a:b]


@lru_cache(maxsize=1)
def encoder(path: str) -> BytePairEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return BytePairEncoder(path)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ids (array of int) of every text; a null or empty text has an empty array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.astype(np.int32) for x in encoder(ranks).documents(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    shared.prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """doc_id and data (the bytes) of rows (doc_id, ids); null ids give empty data."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            lengths = np.diff(ids.offsets.to_numpy())
            data = list(encoder(ranks).decode(ids.flatten().to_numpy(zero_copy_only=False), lengths))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(data, pa.binary())], ["doc_id", "data"])

    filled = F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    return encoded.select("doc_id", filled).mapInArrow(run, "doc_id long, data binary")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Digests of each text's ids and of the bytes they decode to: doc_id, n_tokens,
    ids_sha256 (ids as little-endian unsigned 32-bit numbers), decoded_sha256."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        for batch in batches:
            rows: list[tuple[int, str, str]] = []
            held: list[np.ndarray] = []

            def flush() -> None:
                lengths = np.array([len(x) for x in held], np.int64)
                for ids, data in zip(held, own.decode(np.concatenate(held), lengths)):
                    rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(data).hexdigest()))
                held.clear()

            size = 0
            for ids in own.documents(batch["text"]):
                held.append(ids)
                size += len(ids)
                if size > 300_000:
                    flush()
                    size = 0
            if held:
                flush()
            n, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    shared.prepare(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
