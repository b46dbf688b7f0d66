"""Helpers shared by the operators: checkpoints, size-checked broadcasts, components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.session import checkpoint_root

# A column of this many longs takes well under 100 MB as a broadcast hash table.
BROADCAST_ROWS = 1_000_000
BATCH_BYTES = 16 << 20
# The number of a line or word over all documents is its document's times PLACES, plus its place there.
PLACE_BITS = 24
PLACES = 1 << PLACE_BITS


def prepare(spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> None:
    """Use the shared checkpoint folder, and bound the bytes of an Arrow batch so that
    long texts do not add up in a Python worker's memory."""
    checkpoint_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(batch_bytes))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keep_matching(rows: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Semi or anti join of wide rows with a key table: broadcast while the counted
    keys are few, a shuffle join beyond that. `keys` should be stored, as it is read twice."""
    small = keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(keys) if small else keys, column, how)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row (node, component) for each linked
    node, with the smallest node reachable as the component.

    Each round gives every node the smallest of itself and its neighbours as parent and
    contracts the links to parents, so that their number falls by half or more; then the
    parents are followed to their roots in the same way. Each round ends in a checkpoint.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    levels = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other")).select("node", F.least("node", "other").alias("parent"))
        # A parent has a parent of its own that is no larger; one step brings most nodes to their root.
        above = parent.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        parent = parent.join(above, "parent").select("node", F.col("root").alias("parent")).checkpoint()
        levels.append(parent)
        of = lambda side: parent.select(F.col("node").alias(side), F.col("parent").alias(f"to_{side}"))
        links = (links.join(of("a"), "a").join(of("b"), "b")
                 .select(F.greatest("to_a", "to_b").alias("a"), F.least("to_a", "to_b").alias("b"))
                 .where("a <> b").distinct().checkpoint())
    if not levels:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    label = levels.pop()
    while levels:
        down = levels.pop()
        label = (down.join(label.select(F.col("node").alias("parent"), F.col("parent").alias("root")), "parent", "left")
                 .select("node", F.coalesce("root", "parent").alias("parent")))
    return label.select("node", F.col("parent").alias("component"))


def place_numbers(documents: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One number for a document and a place in it. Raises where two could get the same."""
    if places.max(initial=0) >= PLACES or not np.isin(documents >> 63 - PLACE_BITS, (0, -1)).all():
        raise ValueError(f"a document has over {PLACES} places, or its doc_id does not lie within 2 ** {63 - PLACE_BITS} of zero")
    return documents * PLACES + places
