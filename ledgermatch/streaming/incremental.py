"""Merging newly delivered feed files into a staged table, restart-safe.

Files are taken in delivery order (delivered_at, then file_id). Each merge run
notes its files in a log as 'started', appends their staged lines to the target
under a folder of its own (merge_run=<id>), then notes them as 'done'. A file
is pending until it is 'done'. When a run stops between the two notes, the next
run takes the same files again and skips every line already written by the
unfinished run, so no line is lost or repeated; only the unfinished runs'
folders are read for that check, never the whole target.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.operators import staging
from ledgermatch.sources.store import path_exists

LINE_KEY = ["file_id", "line_no"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def merge_new_files(spark: SparkSession, raw: DataFrame, files: DataFrame, feed: str,
                    target: str, log: str,
                    stage: Callable[[DataFrame], DataFrame], max_files: int | None = None) -> int:
    """Merge the next pending files of `feed` (all, or the first `max_files` in
    delivery order) into `target`. Returns the number of files merged."""
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    history = _read_or_none(spark, log)
    feed_files = files.where(F.col("feed") == feed).select("file_id", "delivered_at")
    if history is not None:
        done = history.where(F.col("stage") == "done").select("file_id")
        pending = feed_files.join(done, "file_id", "left_anti")
    else:
        pending = feed_files
    if max_files is not None:
        order = Window.orderBy("delivered_at", "file_id")
        pending = pending.withColumn("_n", F.row_number().over(order)).where(
            F.col("_n") <= max_files).drop("_n")
    pending = pending.select("file_id").checkpoint()
    n_files = pending.count()
    if n_files == 0:
        return 0

    lines = stage(raw.join(pending, "file_id", "left_semi").dropDuplicates(LINE_KEY))
    if history is not None and path_exists(spark, target):
        started = history.where(F.col("stage") == "started").select("merge_run").distinct()
        finished = history.where(F.col("stage") == "done").select("merge_run").distinct()
        unfinished = [r[0] for r in started.join(finished, "merge_run", "left_anti").collect()]
        if unfinished:
            written = (spark.read.parquet(target).where(F.col("merge_run").isin(unfinished))
                       .select(*LINE_KEY))
            lines = lines.join(written, LINE_KEY, "left_anti")

    def note(stage_name: str) -> None:
        (pending.select("file_id", F.lit(run_id).alias("merge_run"),
                        F.lit(stage_name).alias("stage"),
                        F.current_timestamp().alias("noted_at"))
         .coalesce(1).write.mode("append").parquet(log))

    note("started")
    (lines.withColumn("merge_run", F.lit(run_id))
     .write.mode("append").partitionBy("merge_run").parquet(target))
    note("done")
    return n_files


def merged_table(spark: SparkSession, target: str) -> DataFrame:
    """The staged table built by the merges, one row per line."""
    return spark.read.parquet(target).drop("merge_run")


def ledger_stage(lines: DataFrame) -> DataFrame:
    return staging.stage_ledger(lines, keep=("file_id", "line_no", "loaded_at"))


def bank_stage(lines: DataFrame) -> DataFrame:
    return staging.stage_bank(lines, keep=("file_id", "line_no", "loaded_at"))
