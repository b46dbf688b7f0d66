"""Merging delivered files in order, restart-safe."""

from pyspark.sql import functions as F

from ledgermatch.sources import feeds
from ledgermatch.streaming import incremental
from tests.compare import same_multiset
from tests.conftest import data_dir


def test_partial_merges_then_rest_equal_one_pass(spark, scratch_dir):
    d = data_dir("odd")
    raw, files = feeds.read_ledger(spark, d), feeds.read_feed_files(spark, d)
    target, log = f"{scratch_dir}/t", f"{scratch_dir}/log"
    assert incremental.merge_new_files(spark, raw, files, "ledger", target, log,
                                       incremental.ledger_stage, max_files=5) == 5
    assert incremental.merge_new_files(spark, raw, files, "ledger", target, log,
                                       incremental.ledger_stage, max_files=7) == 7
    incremental.merge_new_files(spark, raw, files, "ledger", target, log, incremental.ledger_stage)
    assert incremental.merge_new_files(spark, raw, files, "ledger", target, log,
                                       incremental.ledger_stage) == 0
    merged = incremental.merged_table(spark, target)
    expected = incremental.ledger_stage(raw.dropDuplicates(["file_id", "line_no"]))
    assert merged.count() == merged.select("file_id", "line_no").distinct().count()
    assert same_multiset(merged, expected)


def test_first_files_in_delivery_order(spark, scratch_dir):
    d = data_dir("sf0.001")
    raw, files = feeds.read_bank(spark, d), feeds.read_feed_files(spark, d)
    target, log = f"{scratch_dir}/t", f"{scratch_dir}/log"
    incremental.merge_new_files(spark, raw, files, "bank", target, log, incremental.bank_stage,
                                max_files=3)
    first = [r.file_id for r in files.where(F.col("feed") == "bank")
             .orderBy("delivered_at", "file_id").limit(3).collect()]
    got = sorted(r.file_id for r in spark.read.parquet(log).select("file_id").distinct().collect())
    assert got == sorted(first)


def test_stop_between_write_and_done_is_repaired(spark, scratch_dir):
    d = data_dir("sf0.001")
    raw, files = feeds.read_ledger(spark, d), feeds.read_feed_files(spark, d)
    target, log = f"{scratch_dir}/t", f"{scratch_dir}/log"
    incremental.merge_new_files(spark, raw, files, "ledger", target, log,
                                incremental.ledger_stage, max_files=2)
    # Simulate a run that wrote its lines and its 'started' note but stopped
    # before noting the files as done.
    pending = (files.where(F.col("feed") == "ledger").orderBy("delivered_at", "file_id")
               .limit(4).select("file_id"))
    done = spark.read.parquet(log).select("file_id")
    todo = pending.join(done, "file_id", "left_anti")
    (todo.select("file_id", F.lit("stopped-run").alias("merge_run"), F.lit("started").alias("stage"),
                 F.current_timestamp().alias("noted_at")).write.mode("append").parquet(log))
    (incremental.ledger_stage(raw.join(todo, "file_id", "left_semi").dropDuplicates(
        ["file_id", "line_no"])).withColumn("merge_run", F.lit("stopped-run"))
     .write.mode("append").partitionBy("merge_run").parquet(target))
    incremental.merge_new_files(spark, raw, files, "ledger", target, log, incremental.ledger_stage)
    merged = incremental.merged_table(spark, target)
    assert merged.count() == raw.select("file_id", "line_no").distinct().count()
    assert merged.count() == merged.select("file_id", "line_no").distinct().count()
