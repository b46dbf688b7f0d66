"""Document quality from text evidence and the standing of the site it comes from.

A logistic regression on surface features of the text gives each document its evidence.
Hosts and the paths below them get a share of good documents from grouped sums, shrunk
toward the level above: a path toward its host, a host toward the whole corpus. How strongly
is estimated from how much the sites really differ, so a site with few documents keeps
nearly the global prior. The posterior adds a document's evidence to its site's log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm import shared, text

# At most this many labelled documents train the text classifier.
TRAINING_ROWS = 20_000
KEEP_FROM = 0.5
_MARKS = b".,;:!?|$%&*#@<>/\\=_-+\"'()[]{}~^`"
_FEATURES = 9 + len(_MARKS)


def features(column: pa.Array) -> np.ndarray:
    """Surface features of each text, one row per text; an empty text has zeros."""
    data, offsets = text.text_bytes(column)
    out = np.zeros((len(offsets) - 1, _FEATURES))
    marks = np.frombuffer(_MARKS, np.uint8)
    for first, words, bounds in text.word_blocks(column):
        for row, a, b in zip(range(first, first + len(bounds)), bounds[:-1], bounds[1:]):
            size = int(offsets[row + 1] - offsets[row])
            if a == b:
                continue
            counts = np.zeros(256)
            for start in range(int(offsets[row]), int(offsets[row + 1]), 1 << 20):
                counts += np.bincount(data[start:min(start + (1 << 20), int(offsets[row + 1]))], minlength=256)
            own = words[a:b]
            n = len(own)
            letters = counts[97:123].sum() + counts[65:91].sum() + 1
            out[row, :9] = (np.log1p(n), np.sqrt(len(np.unique(own)) / n), np.mean(own[1:] == own[:-1]) if n > 1 else 0, np.log(size / n),
                            np.sqrt(counts[65:91].sum() / letters), np.sqrt(counts[48:58].sum() / size), np.sqrt(counts[10] / n),
                            np.sqrt(counts[128:].sum() / size), np.sqrt(counts[:9].sum() / size))
            out[row, 9:] = np.sqrt(counts[marks] / n)
    return out


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = features(batch["text"])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * _FEATURES, pa.int32()), pa.array(found.reshape(-1)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "features"])


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float, float]:
    """(weights, intercept, share of good documents) from labels (doc_id, quality 0 or 1).

    Without labels of both classes the weights are zero, and nothing speaks against a text.
    """
    labels = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
    sample = labels.orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS).checkpoint()
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
            .mapInArrow(_feature_rows, "doc_id long, features array<double>")
            .join(F.broadcast(sample), "doc_id").select(array_to_vector("features").alias("features"), "label").checkpoint())
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return np.zeros(_FEATURES), 5.0, 0.99
    model = LogisticRegression(regParam=1e-4, maxIter=60).fit(rows)
    return model.coefficients.toArray(), float(model.intercept), counts[1.0] / sum(counts.values())


def _shrinkage(sites: DataFrame, base: float) -> float:
    """How many documents the level above counts for, by the method of moments: sites that
    differ by no more than chance get a large number."""
    spread = sites.agg(F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("good") / F.col("n") - base) ** 2).alias("squares"), F.count("*").alias("sites")).first()
    if not spread["n"] or spread["sites"] < 2:
        return 1000.0
    chance = base * (1 - base) * spread["sites"] / spread["n"]
    real = max(spread["squares"] / spread["n"] - chance, 1e-6)
    return float(np.clip(base * (1 - base) / real - 1, 1.0, 1000.0))


def score(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per document: doc_id, evidence (log-odds of the text alone), site_share (the
    share of good documents expected at its site), quality (posterior probability), kept.

    `host` and `path` name columns of `docs`; their nulls form a site of their own. A null,
    empty or blank text has no evidence for it and is not kept. A document's own text does
    not count for its site. Documents without a label are scored like all others. An empty
    table gives an empty result.
    """
    # The features of a text take several times its size, so batches are small.
    shared.prepare(docs.sparkSession, shared.BATCH_BYTES // 4)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"))
    weights, intercept, base = train(docs, labels)
    prior = float(np.log(base / (1 - base)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch["text"])
            odds = np.clip(found @ weights + intercept, -30, 30)
            odds[~found.any(axis=1)] = -30
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], batch["path"], pa.array(odds - prior), pa.array(1 / (1 + np.exp(-odds)))],
                                             ["doc_id", "host", "path", "evidence", "p"])

    judged = docs.mapInArrow(judge, "doc_id long, host string, path string, evidence double, p double").checkpoint()
    paths = judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    share = min(max(total if total is not None else base, 0.01), 0.99)
    for_host, for_path = _shrinkage(hosts, share), _shrinkage(paths, share)
    sites = paths.join(hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good")), "host")
    own = F.col("p")
    of_host = (for_host * share + F.col("host_good") - own) / (for_host + F.col("host_n") - 1)
    of_path = (for_path * of_host + F.col("good") - own) / (for_path + F.col("n") - 1)
    site = F.least(F.greatest(of_path, F.lit(0.001)), F.lit(0.999))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + F.log(site / (1 - site)))))
    return (judged.join(sites, ["host", "path"]).select("doc_id", "evidence", site.alias("site_share"), quality.alias("quality"))
            .withColumn("kept", F.col("quality") >= keep_from))
