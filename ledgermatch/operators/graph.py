"""Connected clusters of sender accounts that share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_device_clusters(bank: DataFrame) -> DataFrame:
    """Group senders linked, directly or through others, by a shared device hash.

    Label propagation on the sender-device graph: every sender starts with its
    own name as label; each round a device takes the smallest label of its
    senders, each sender the smallest label of its devices, and then the label
    of its label (a shortcut that makes long chains converge in few rounds).
    Labels are always senders of the same cluster and only shrink; when a round
    changes nothing each cluster carries its smallest sender. Each round is two
    grouped aggregates (pre-aggregated per task, so a device shared by very many
    senders is not a hot task) and ends in a checkpoint.
    """
    edges = (bank.where(F.col("sender_account").isNotNull() & F.col("device_hash").isNotNull())
             .select(F.col("sender_account").alias("s"), F.col("device_hash").alias("d"))
             .distinct())
    labels = edges.select("s").distinct().withColumn("label", F.col("s"))
    while True:
        device_label = (edges.join(labels, "s").groupBy("d")
                        .agg(F.min("label").alias("dlabel")))
        proposed = (edges.join(device_label, "d").groupBy("s")
                    .agg(F.min("dlabel").alias("new_label")))
        hooked = (labels.join(proposed, "s", "left")
                  .select("s", F.col("label").alias("_old"),
                          F.least("label", F.coalesce("new_label", "label")).alias("label")))
        # Shortcut: a sender also takes the label of its label, which halves
        # the distance labels still have to travel.
        jump = hooked.select(F.col("s").alias("_via"), F.col("label").alias("_jump"))
        updated = (hooked.join(jump, hooked["label"] == jump["_via"], "left")
                   .select("s", F.least("label", F.coalesce("_jump", "label")).alias("label"),
                           "_old")
                   .withColumn("_changed", F.col("label") < F.col("_old"))
                   .drop("_old"))
        updated = updated.checkpoint()
        labels = updated.select("s", "label")
        if updated.where(F.col("_changed")).isEmpty():
            break
    sizes = (labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")))
    devices = (edges.join(labels, "s").groupBy("label")
               .agg(F.count_distinct("d").alias("devices")))
    return (labels.join(sizes, "label").join(devices, "label")
            .select(F.col("s").alias("sender_account"), F.col("label").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint"), F.col("devices").cast("bigint")))
