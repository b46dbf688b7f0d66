"""Whole-job properties: empty inputs, row counts kept, no dependence on the
session time zone or on partitioning."""

from pyspark.sql import functions as F

from ledgermatch.operators import queue, risk, staging
from ledgermatch.plans import jobs
from ledgermatch.plans import queries as Q
from ledgermatch.sources.store import OutputStore
from tests.conftest import data_dir
from tests.golden import bank_frame, ledger_frame


def test_empty_feeds(spark, scratch_dir):
    ledger, bank = ledger_frame(spark).limit(0), bank_frame(spark).limit(0)
    result = jobs.run_reconciliation(spark, ledger, bank, OutputStore(spark, scratch_dir))
    kpis = result.tables["mart.recon_kpis"].first()
    assert kpis.internal_payment_count == 0 and kpis.internal_payment_total is None
    assert kpis.matched_count == 0 and kpis.unmatched_bank_total is None
    assert result.tables["mart.exception_queue"].count() == 0
    assert result.tables["mart.dirty_quality_summary"].first().total_rows == 0
    assert result.tables["mart.recon_monthly"].count() == 0
    assert result.export_rows["fraud_rule_flags_sample"] == 0


def test_staging_and_scoring_keep_every_row(spark):
    d = data_dir("odd")
    raw_ledger = spark.read.parquet(f"{d}/ledger_raw.parquet")
    raw_bank = spark.read.parquet(f"{d}/bank_feed_raw.parquet")
    assert staging.stage_ledger(raw_ledger).count() == raw_ledger.count()
    bank = staging.stage_bank(raw_bank)
    assert bank.count() == raw_bank.count()
    assert risk.score_risk(bank).count() == raw_bank.count()


def test_queue_size_is_sum_of_unmatched(spark):
    kpis = Q.reconciliation_kpis(spark, data_dir("sf0.001")).first()
    size = Q.exception_queue(spark, data_dir("sf0.001")).count()
    assert size == kpis.unmatched_internal_count + kpis.unmatched_bank_count


def test_each_ledger_id_has_at_most_one_match(spark):
    best = Q.best_matches_frame(spark, data_dir("odd"))
    assert best.groupBy("internal_txn_id").count().where(F.col("count") > 1).count() == 0


def test_results_do_not_depend_on_time_zone_or_partitioning(spark):
    d = data_dir("sf0.001")

    def snapshot():
        best = Q.best_matches_frame(spark, d)
        kpis = queue.reconciliation_kpis(
            Q.expected_payments(spark, d), Q.received_deposits(spark, d), best,
            Q.unmatched_ledger_payments(spark, d), Q.unmatched_bank_deposits(spark, d))
        monthly = Q.monthly_exceptions(spark, d)
        return (tuple(kpis.first()), sorted(map(repr, best.collect())),
                sorted(map(repr, monthly.collect())))

    base = snapshot()
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
