"""Near-duplicate documents by min-max hashing.

Each document is its set of distinct five-word shingles. A permutation of the hash space
gives two signature values, the smallest and the largest shingle under it, so a signature
needs half the hash evaluations of plain MinHash, and each value still agrees between two
documents with a probability equal to their Jaccard similarity. Bands of four such values
name the pairs to look at; every link is then confirmed on the full sets.

Documents with equal sets form one class from the start. Within a band's bucket the classes
are compared with one leader; only classes which that leaves in different components are
compared further, and in large groups block by block, so that no pairs become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm import repeats, shared, text, vectors
from ledgermatch.llm.tokens import gather

SIMILARITY_PERCENT = 75
BANDS = 32
PERMUTATIONS_PER_BAND = 2
SMALL_BUCKET = 16
BLOCK_SETS = 500
COMPARED_AT_ONCE = 1 << 20

Choice = Callable[[vectors.Arrays, vectors.Arrays, int, np.ndarray], np.ndarray]


def _sets_of_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, set sizes, shingles of all sets, start of each set) of the texts with words, block by block."""
    for first, words, bounds in text.word_blocks(column):
        found = [text.shingle_set(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        sizes = np.array([len(x) for x in found])
        filled = np.flatnonzero(sizes)
        if len(filled):
            yield first + filled, sizes[filled], np.concatenate(found), np.cumsum(sizes[filled]) - sizes[filled]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summary = np.zeros((3, len(batch)), np.uint64)
        for rows, sizes, values, starts in _sets_of_rows(batch["text"]):
            summary[:, rows] = sizes, np.add.reduceat(values, starts), np.add.reduceat(text.mix(values), starts)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(x.view(np.int64)) for x in summary]], ["doc_id", "n_shingles", "set_1", "set_2"])


def _signer(bands: int):
    factors = np.random.default_rng(7).integers(1, 1 << 63, (bands, PERMUTATIONS_PER_BAND), dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sizes, values, starts in _sets_of_rows(batch["text"]):
                keys = np.empty((len(rows), bands), np.uint64)
                for band in range(bands):
                    key = np.full(len(rows), band + 1, np.uint64)
                    for factor in factors[band]:
                        moved = values * factor
                        key = text.mix(key + np.minimum.reduceat(moved, starts))
                        key = text.mix(key + np.maximum.reduceat(moved, starts))
                    keys[:, band] = key
                offsets = pa.array(np.arange(len(rows) + 1) * bands, pa.int32())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), pa.array(np.zeros(len(rows), np.int32)),
                                                  pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64)))], ["node", "size", "keys"])

    return sign


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [text.shingle_set(words[a:b]).tobytes()
                for _, words, bounds in text.word_blocks(batch["text"]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _similar(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def confirm_links(docs: DataFrame, pairs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The pairs (a, b) of document ids whose full shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    sets = (shared.keep_matching(docs.select("doc_id", "text"), ids, "doc_id")
            .mapInArrow(_shingle_sets, "doc_id long, shingles binary"))
    return similar_pairs(pairs, sets, percent)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets (doc_id, shingles) are similar enough."""
    of = lambda side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(_similar(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, bands: int = BANDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    `docs` needs unique doc_id and text; further columns are ignored. Words are split at
    ASCII white space, A-Z count as lower case. A text of one to four words is one shingle.
    A null, empty or blank text has no shingles and is linked with nothing. component_id is
    the smallest doc_id that links reach, so exactly one document of a group is kept.
    An empty table gives an empty result.
    """
    shared.prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = docs.mapInArrow(_summaries, "doc_id long, n_shingles long, set_1 long, set_2 long").checkpoint()

    same = ["n_shingles", "set_1", "set_2"]
    classes = signed.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")).checkpoint()
    later = signed.join(classes.where("copies > 1"), same).where("doc_id <> class_id").select("doc_id").checkpoint()
    # Bands are as large as the texts, so they go straight to the search and are never stored.
    firsts = shared.keep_matching(docs, later, "doc_id", "left_anti")
    buckets = repeats.repeated_keys(firsts.mapInArrow(_signer(bands), "node long, size int, keys array<long>"))
    buckets = buckets.select(F.col("key").alias("band"), "node").checkpoint()
    # A leader drawn by hash differs from band to band, so one odd document leads few buckets.
    leaders = buckets.groupBy("band").agg(F.min_by("node", F.xxhash64("band", "node")).alias("leader"))
    shared_buckets = buckets.join(leaders, "band").checkpoint()
    tried = (shared_buckets.where("node <> leader").groupBy("node", "leader").count()
             .groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
             .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct().checkpoint())
    links = confirm_links(docs, tried, percent).checkpoint()
    links = links.unionByName(_open_links(docs, shared_buckets, links, tried, percent)).checkpoint()

    joined = shared.components(links)
    group = (classes.select(*same, "class_id").join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
             .select(*same, F.coalesce("component", "class_id").alias("group_id")))
    component = F.coalesce("group_id", "doc_id")
    return (signed.join(group, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def _open_links(docs: DataFrame, buckets: DataFrame, links: DataFrame, tried: DataFrame, percent: int) -> DataFrame:
    """Links between classes that share a bucket but are in different components so far.

    Nearly all buckets lie in one component and need nothing. In small buckets the pairs are
    compared one by one; large ones are joined into groups, which are compared in blocks.
    """
    joined = shared.components(links)
    placed = (buckets.select("band", "node").join(joined, "node", "left")
              .select("band", "node", F.coalesce("component", "node").alias("component")).checkpoint())
    mixed = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("node").alias("first"), F.count("*").alias("size"))
             .where("low < high").select("band", "first", "size"))
    placed = placed.join(mixed, "band").checkpoint()
    small = placed.where(F.col("size") <= SMALL_BUCKET)
    other = small.select("band", F.col("node").alias("b"), F.col("component").alias("other"))
    pairs = (small.withColumnRenamed("node", "a").join(other, "band").where("a < b and component <> other")
             .select("a", "b").distinct().join(tried, ["a", "b"], "left_anti").checkpoint())
    large = placed.where(F.col("size") > SMALL_BUCKET)
    groups = shared.components(large.select(F.col("node").alias("a"), F.col("first").alias("b"))).withColumnRenamed("component", "group")
    members = groups.join(large.select("node", "component").distinct(), "node").checkpoint()
    return confirm_links(docs, pairs, percent).unionByName(_block_links(docs, members, percent))


def _pack_block(table: pa.Table) -> pa.Table:
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    data = vectors.packed({"node": table["node"].to_numpy(), "component": table["component"].to_numpy(), "owner": owner[order].astype(np.int32), "value": values[order]})
    return pa.table({"group": table["group"][:1], "block": table["block"][:1], "blocks": table["blocks"][:1], "data": pa.array([data], pa.binary())})


def _one_of_each_other_component(x: vectors.Arrays, y: vectors.Arrays, row: int, alike: np.ndarray) -> np.ndarray:
    alike = alike & (y["component"] != x["component"][row])
    _, first = np.unique(y["component"][alike], return_index=True)
    return y["node"][alike][first]


def _linked(percent: int, choose: Choice):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mine, theirs in zip(batch["mine"], batch["theirs"]):
                x, y = vectors.unpacked(mine.as_py()), vectors.unpacked(theirs.as_py())
                low, high = np.searchsorted(y["value"], x["value"]), np.searchsorted(y["value"], x["value"], "right")
                hits = high - low
                sizes, other_sizes = np.bincount(x["owner"], minlength=len(x["node"])), np.bincount(y["owner"], minlength=len(y["node"]))
                order = np.argsort(x["owner"], kind="stable")
                ends = np.cumsum(sizes)
                # Several sets at once, as long as their hits and the table of counts stay small.
                load = np.cumsum(np.bincount(x["owner"], hits, minlength=len(sizes)) + len(other_sizes)) // COMPARED_AT_ONCE
                edges = np.concatenate([[0], np.flatnonzero(np.diff(load)) + 1, [len(sizes)]])
                found = []
                for first, last in zip(edges[:-1], edges[1:]):
                    own = order[ends[first] - sizes[first]:ends[last - 1]]
                    cell = np.repeat((x["owner"][own] - first) * len(other_sizes), hits[own]) + gather(y["owner"], low[own], hits[own])
                    both = np.bincount(cell, minlength=(last - first) * len(other_sizes)).reshape(last - first, -1)
                    alike = 100 * both >= percent * (sizes[first:last, None] + other_sizes - both)
                    for row in np.flatnonzero(alike.any(axis=1)):
                        found += [(x["node"][first + row], node) for node in choose(x, y, first + row, alike[row])]
                if found:
                    a, b = np.array(found, np.int64).T
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return compare


def compare_blocks(mine: DataFrame, theirs: DataFrame, percent: int, choose: Choice) -> DataFrame:
    """Links (a, b), a < b, between the sets of `mine` and `theirs` in the same group, a block
    of sets against a block of sets. Rows are (group, blocks, block, node, component, shingles),
    with the group's number of blocks and the row's own one; `choose` picks the links of one
    set from those of a block that are similar enough. Each block of `theirs` is a key of its
    own, so that a large group is spread over many tasks."""
    def packed(part: DataFrame, name: str) -> DataFrame:
        rows = part.select("group", "block", "blocks", "node", "component", "shingles").groupBy("group", "block")
        return rows.applyInArrow(_pack_block, "group long, block long, blocks long, data binary").withColumnRenamed("data", name)

    visits = packed(mine, "mine").select("group", "mine", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return visits.join(packed(theirs, "theirs"), ["group", "block"]).select("mine", "theirs").mapInArrow(_linked(percent, choose), "a long, b long")


def _block_links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links within groups (node, component, group): every member outside its group's largest
    component against all members, a block of sets against a block of sets."""
    counts = members.groupBy("group", "component").count()
    groups = counts.groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.ceil(F.sum("count") / BLOCK_SETS).alias("blocks"))
    ids = members.select(F.col("node").alias("doc_id")).checkpoint()
    sets = (shared.keep_matching(docs.select("doc_id", "text"), ids, "doc_id").mapInArrow(_shingle_sets, "doc_id long, shingles binary")
            .withColumnRenamed("doc_id", "node"))
    rows = members.join(groups, "group").join(sets, "node").withColumn("block", F.expr("pmod(xxhash64(node), blocks)")).checkpoint()
    return compare_blocks(rows.where("component <> main"), rows, percent, _one_of_each_other_component)
