"""Tokenizing, packing and vector search against their libraries and brute force."""

import random
import zlib

import numpy as np
import pytest

from ledgermatch.llm import bpe, packing, records, topk, vptree
from ledgermatch.llm.tokens import tokenizer_file

ODD_TEXTS = [None, "", " ", "a \n\nb", "don't STOP  now \n\n!", "x" * 3000, "<|endoftext|> é 中文 12  z", "same", "same"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    parts = ["the", "The", " ", "  ", "\n", "'ll", "42", "é", "é", "　", "\U0001f600", "...", "\x1c", "\u0085"]
    return dict(enumerate(ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)] + ["long text " * 3000]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string")


def test_byte_pair_ids_equal_the_library_and_decode(docs, texts):
    import base64

    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    assert {r.doc_id: bytes(r.data) for r in bpe.decode(encoded, path).collect()} == {i: (t or "").encode() for i, t in texts.items()}


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}


def test_records_hold_all_ids_in_order(docs, ids, scratch_dir):
    files = records.write_records(docs, tokenizer_file("word_bpe_49k.json"), f"file://{scratch_dir}/records")
    start, expected = 0, {}
    for doc, own in sorted(ids.items()):
        expected[doc] = (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)
    assert {r.doc_id: tuple(r)[1:] for r in records.token_spans(files).collect()} == expected
    one = files.first()
    doc, found = records.read_record_at(one["file"], one["records"] - 1)
    assert found.tolist() == ids[doc]


def test_damaged_records_are_refused():
    import io

    data = bytearray(records.frame(b"payload"))
    assert records.read_record(io.BytesIO(data)) == b"payload"
    data[14] ^= 1
    with pytest.raises(ValueError):
        records.read_record(io.BytesIO(data))


def test_packing_is_gapless_and_tight(docs, ids):
    capacity = 64
    placed = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), capacity, keep_ids=True)
    sequences = {}
    for r in placed.collect():
        assert list(np.frombuffer(r["ids"], "<u4")) == ids[r.doc_id][r.start:r.start + r.length]
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= capacity
    assert len(sequences) <= -(-sum(map(len, ids.values())) // capacity) + 1
    assert packing.sequences(placed).count() == len(sequences)


def test_packing_ranks_in_groups(docs, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_RANKING", 3)
    rows = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), 64).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = {i: rng.normal(size=8).astype("f4").tolist() for i in range(700)}
    return rows | {i: rows[0] for i in range(700, 900)} | {901: None, 902: [], 903: [0.0] * 8, 904: [float("nan")] * 8, 905: [None] * 8, 906: [1.0, 2.0]}


@pytest.mark.parametrize("kind", ["nearest", "highest"])
def test_vector_search_equals_brute_force(spark, vectors, kind, monkeypatch):
    monkeypatch.setattr(vptree.vectors, "SHARD_ROWS", 300)
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    queries = frame.where("vec_id % 50 = 0")
    usable = {i: np.array(v, float) for i, v in vectors.items() if v and len(v) == 8 and None not in v and np.isfinite(v).all() and (kind == "highest" or any(v))}
    if kind == "nearest":
        found = vptree.nearest(frame, queries, factor=1.0)
        score = lambda a, b: float(np.sqrt(((a - b) ** 2).sum()))
    else:
        found = topk.highest(frame, queries)
        score = lambda a, b: int(np.floor(1024 * a).astype(int) @ np.floor(1024 * b).astype(int))
    expected = set()
    for q in (i for i in usable if i % 50 == 0):
        order = sorted((score(usable[q], v) * (1 if kind == "nearest" else -1), i) for i, v in usable.items() if i != q)[:10]
        expected |= {(q, rank, i, abs(s) if kind == "nearest" else -s) for rank, (s, i) in enumerate(order, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_relaxed_pruning_keeps_most_neighbours(spark, vectors):
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    queries = frame.where("vec_id % 7 = 0 and vec_id > 0")
    exact = {tuple(r) for r in vptree.nearest(frame, queries, factor=1.0).collect()}
    assert len(exact & {tuple(r) for r in vptree.nearest(frame, queries).collect()}) >= 0.9 * len(exact)
