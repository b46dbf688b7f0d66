"""The term matrix and the filter audit against plain counting, on made-up documents."""

import random
from collections import Counter
from itertools import permutations

import pytest

from ledgermatch.llm import filteraudit, termmatrix

SCHEMA = "doc_id long, text string, source string, n_words int, A string, columns string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = [None, "", " \n", "A#b", "é\u0085É É", "word " * 60, "\x1ca b\x1c", " ".join(f"w{i}" for i in range(60))]
    texts += [" ".join(rng.choices(["a", "B", "cc", "D$", "é", "e\tf"] + [f"x{i}" for i in range(rng.choice([3, 300]))], k=rng.randrange(120))) for _ in range(150)]
    texts += texts[:90] + ["long text " * 3000 + "end"]
    return [(i, t, rng.choice(["s1", "s2", "", None]), 7, "x", "y") for i, t in enumerate(texts)] + [(3, "A#b", "s1", 7, "x", "y")] * 3 + [(None, "A#b", "s1", 7, "x", "y")]


def words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("block", [50, 1 << 22])
def test_matrix_holds_every_word_count(spark, rows, scratch_dir, monkeypatch, block):
    monkeypatch.setattr(termmatrix, "BLOCK_BYTES", block)
    docs = spark.createDataFrame(rows, SCHEMA).select("doc_id", "text").where("doc_id <> 3")
    shards, listed = termmatrix.build(docs, f"file://{scratch_dir}/matrix")
    number = {r.column: r.word.encode() for r in listed.collect()}
    assert len(set(number.values())) == len(number) == len({w for r in rows for w in words(r[1])})
    found = {}
    for s in shards.collect():
        for i, row in enumerate(s.rows):
            entries = range(s.starts[i], s.starts[i + 1])
            found[row.doc_id] = Counter({number[s.columns[s.places[e]]]: s.counts[e] for e in entries})
    assert found == {r[0]: Counter(words(r[1])) for r in rows if r[0] not in (3, None)}


def test_long_texts_are_counted_in_pieces(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(termmatrix, "BLOCK_BYTES", 1 << 16)
    text = " ".join(f"w{i % 5000}" for i in range(600_000))
    listed, starts, places, counts = termmatrix.compressed(pa.array(["a a", text, None, "b"]))
    assert starts.tolist() == [0, 1, 5001, 5001, 5002]
    assert {w: c for w, c in zip(listed.take(places[1:5001]).to_pylist(), counts[1:5001].tolist())} == Counter(text.split())


def test_every_order_equals_plain_counting(spark, rows, scratch_dir):
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 240, 2)}
    label_rows = [(i, int(g), int(t)) for i, (g, t) in labels.items()] + [(None, 1, 1), (1, None, None), (4, 0, 0)]
    tested = filteraudit.test_documents(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int"), f"file://{scratch_dir}/matrix")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filteraudit.every_order(tested, "part", tuple("ABCDE")).collect()}

    def fails(doc, text):
        text, own = text or "", words(text)
        first = min((r[0] for r in rows if (r[1] or "") == text and r[0] is not None), default=doc)
        return "".join(f for f, failed in zip("ABCDE", (
            len(own) < 50, 100 * len(set(own)) < 65 * len(own), 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            any(c in "#$%&*|" for c in text), doc is None or doc > first)) if failed)

    docs = [(r[2] or "", fails(r[0], r[1]), *labels.get(r[0], (False, False))) for r in rows]
    expected, removals = {}, Counter()
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                removals[part, f] += len(gone)
                expected[part, order, step] = (len(left), len(gone), sum(f in d[1] for d in own) - len(gone), sum(d[1] == f for d in own), sum(d[2] for d in gone), sum(d[3] for d in gone))
    assert found == {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_without_documents(spark, scratch_dir):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filteraudit.every_order(filteraudit.test_documents(none, labels, f"file://{scratch_dir}/matrix"), "part", tuple("ABCDE")).count() == 0
