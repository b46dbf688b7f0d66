"""Named queries: each takes a SparkSession and the folder holding the raw
tables (ledger_raw, bank_feed_raw, feed_files as Parquet) and returns a DataFrame.

Queries that are documented as writing tables run the matching job stages into
the versioned output store under the session's output root (see
ledgermatch.session.output_root) and return what was published.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.config import ReconConfig
from ledgermatch.operators import (approx, graph, history, insights, matching,
                                   partial, periods, quality, queue, risk, staging)
from ledgermatch.plans import jobs
from ledgermatch.session import checkpoint_root, output_root
from ledgermatch.sources import feeds
from ledgermatch.sources.store import OutputStore
from ledgermatch.streaming import incremental

DEFAULTS = ReconConfig()


# ---------------------------------------------------------------- inputs

def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_ledger(spark, data_dir)


def _bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_bank(spark, data_dir)


def staged_ledger_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_ledger(_ledger(spark, data_dir))


def staged_bank_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_bank(_bank(spark, data_dir))


def expected_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed, dated, positive ledger payments (the bank should show them)."""
    return staging.expected_payments(staged_ledger_frame(spark, data_dir), fenced=True)


def received_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated, positive bank rows reduced to their bank date."""
    return staging.received_deposits(staged_bank_frame(spark, data_dir), fenced=True)


def _stored(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the checkpoint folder, for plans that read it repeatedly."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _job_root(spark: SparkSession, name: str, data_dir: str) -> str:
    """Output folder of one job over one input folder; different inputs never
    share merge logs, checkpoints or published runs."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{name}/{tag}"


def _store(spark: SparkSession, name: str, data_dir: str) -> OutputStore:
    return OutputStore(spark, _job_root(spark, name, data_dir))


def _paths(data_dir: str, *names: str) -> list[str]:
    return [feeds.table_path(data_dir, n) for n in names]


def _save_one(spark: SparkSession, name: str, df: DataFrame, layer: str, table: str,
              data_dir: str) -> DataFrame:
    """Store one relation as its own published run and return the stored table."""
    store = _store(spark, name, data_dir)
    run = store.begin("", resume=False)
    out = run.save(df, layer, table)
    run.commit()
    return out


# ---------------------------------------------------------------- staging

def ingest_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot both feeds as all-text raw tables and count their rows."""
    result = jobs.run_reconciliation(
        spark, _ledger(spark, data_dir), _bank(spark, data_dir), _store(spark, "ingest", data_dir),
        stages=("raw",), input_paths=None)
    return quality.row_counts(spark, {"raw.dirty": result.tables["raw.dirty"],
                                      "raw.fraud": result.tables["raw.fraud"]})


def staged_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staged ledger: every raw row typed and flagged."""
    return _save_one(spark, "staged_ledger", staged_ledger_frame(spark, data_dir),
                     "stg", "dirty_clean", data_dir)


def staged_bank_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staged bank feed: every raw row typed and flagged."""
    return _save_one(spark, "staged_bank_feed", staged_bank_frame(spark, data_dir),
                     "stg", "fraud_clean", data_dir)


def ledger_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of staged ledger defect counts."""
    return _save_one(spark, "ledger_quality_summary",
                     quality.ledger_quality(staged_ledger_frame(spark, data_dir)),
                     "mart", "dirty_quality_summary", data_dir)


def bank_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of staged bank feed defect counts."""
    return _save_one(spark, "bank_quality_summary",
                     quality.bank_quality(staged_bank_frame(spark, data_dir)),
                     "mart", "fraud_quality_summary", data_dir)


def describe_raw_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of both raw tables, as read."""
    return quality.describe_schema(spark, {
        feeds.LEDGER_TABLE: feeds.read_table(spark, data_dir, feeds.LEDGER_TABLE, False),
        feeds.BANK_TABLE: feeds.read_table(spark, data_dir, feeds.BANK_TABLE, False)})


def preview_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five raw ledger rows, unchanged."""
    return quality.preview(feeds.read_table(spark, data_dir, feeds.LEDGER_TABLE, False))


def preview_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five raw bank feed rows, unchanged."""
    return quality.preview(feeds.read_table(spark, data_dir, feeds.BANK_TABLE, False))


# ---------------------------------------------------------------- matching

def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Expected payments and received deposits, each parsed once and stored for matching."""
    return _stored(expected_payments(spark, data_dir)), _stored(received_deposits(spark, data_dir))


def match_candidates_frame(spark: SparkSession, data_dir: str,
                           cfg: ReconConfig = DEFAULTS) -> DataFrame:
    return matching.match_candidates(*_sides(spark, data_dir), cfg)


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment/deposit pair within 3 days and max($1, 1%)."""
    return match_candidates_frame(spark, data_dir)


def _matching_run(spark: SparkSession, data_dir: str, name: str) -> jobs.JobResult:
    return jobs.run_reconciliation(
        spark, _ledger(spark, data_dir), _bank(spark, data_dir), _store(spark, name, data_dir),
        stages=("staging", "matching"),
        input_paths=_paths(data_dir, feeds.LEDGER_TABLE, feeds.BANK_TABLE))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best bank candidate per ledger id (written as the match table)."""
    return _save_one(spark, "best_matches", best_matches_frame(spark, data_dir), "mart",
                     "recon_txn_matches", data_dir)


def best_matches_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _best_of(*_sides(spark, data_dir))


def _best_of(expected: DataFrame, received: DataFrame) -> DataFrame:
    return matching.best_matches(matching.match_candidates(expected, received, DEFAULTS, nearest_only=True))


def unmatched_ledger_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected payments whose id won no match."""
    expected, received = _sides(spark, data_dir)
    return matching.unmatched_expected(expected, _best_of(expected, received))


def unmatched_bank_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received deposits whose id won no match."""
    expected, received = _sides(spark, data_dir)
    return matching.unmatched_received(received, _best_of(expected, received))


def reconciliation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts and dollar totals (written as the KPI table)."""
    return _matching_run(spark, data_dir, "reconciliation_kpis").tables["mart.recon_kpis"]


def exception_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched items of both sides with reason codes (written as the queue)."""
    return _matching_run(spark, data_dir, "exception_queue").tables["mart.exception_queue"]


# ---------------------------------------------------------------- periods

def ledger_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ledger rows, undated rows and gross sales per month."""
    return periods.ledger_by_month(staged_ledger_frame(spark, data_dir))


def bank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged bank rows, untimed rows, amount and fraud-labelled rows per month."""
    return periods.bank_by_month(staged_bank_frame(spark, data_dir))


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger and bank monthly totals side by side (written, in month order)."""
    monthly = periods.monthly_reconciliation(ledger_by_month(spark, data_dir),
                                             bank_by_month(spark, data_dir))
    stored = _save_one(spark, "monthly_reconciliation", monthly.coalesce(1), "mart",
                       "recon_monthly", data_dir)
    return stored.orderBy(F.col("month").asc_nulls_last())


def monthly_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's variance status at the $100 tolerance (written)."""
    monthly = periods.monthly_reconciliation(ledger_by_month(spark, data_dir),
                                             bank_by_month(spark, data_dir))
    return _save_one(spark, "monthly_exceptions",
                     periods.monthly_exceptions(monthly, DEFAULTS.monthly_tol).coalesce(1),
                     "mart", "recon_exceptions", data_dir)


# ---------------------------------------------------------------- risk

def fraud_rule_flags_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.score_risk(staged_bank_frame(spark, data_dir), DEFAULTS)


def fraud_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five fraud rules and a risk tier for every staged bank row (written)."""
    return _save_one(spark, "fraud_rule_flags", fraud_rule_flags_frame(spark, data_dir),
                     "mart", "fraud_rule_flags", data_dir)


def risk_flag_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of at most 200,000 risk rows with a timestamp, exported
    as CSV; returns the exported rows."""
    flags = fraud_rule_flags(spark, data_dir)
    sample = (risk.sample_rows(flags, DEFAULTS.sample_rows, DEFAULTS.sample_seed)
              .where(F.col("txn_ts").isNotNull()))
    store = _store(spark, "risk_flag_sample_export", data_dir)
    run = store.begin("", resume=False)
    out = run.save(sample, "mart", "fraud_rule_flags_sample")
    run.export_csv(out, "fraud_rule_flags_sample")
    run.commit()
    return out


# ---------------------------------------------------------------- jobs

def _full_run(spark: SparkSession, data_dir: str, name: str, **kwargs) -> jobs.JobResult:
    return jobs.run_reconciliation(
        spark, _ledger(spark, data_dir), _bank(spark, data_dir), _store(spark, name, data_dir),
        input_paths=_paths(data_dir, feeds.LEDGER_TABLE, feeds.BANK_TABLE), **kwargs)


def reconcile_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from raw feeds to exports; returns the KPI row."""
    return _full_run(spark, data_dir, "reconcile").tables["mart.recon_kpis"]


def transaction_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching, KPIs and the exception queue with their exports; returns the queue."""
    result = _full_run(spark, data_dir, "transaction_job",
                       stages=("staging", "matching", "exports"),
                       exports=("recon_kpis", "recon_txn_matches", "exception_queue"))
    return result.tables["mart.exception_queue"]


def quality_and_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality summaries, monthly reconciliation and exceptions with their
    exports; returns the monthly exceptions."""
    result = _full_run(spark, data_dir, "quality_monthly_job",
                       stages=("staging", "periods", "exports"),
                       exports=("recon_monthly", "dirty_quality_summary",
                                "fraud_quality_summary", "dirty_clean"))
    return result.tables["mart.recon_exceptions"]


def risk_tiering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk flags for every bank row, stored, plus the sample export."""
    result = _full_run(spark, data_dir, "risk_job", stages=("staging", "risk", "exports"),
                       exports=("fraud_rule_flags_sample",))
    return result.tables["mart.fraud_rule_flags"]


def dashboard_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight dashboard CSV files; one row per file with its data rows."""
    result = _full_run(spark, data_dir, "dashboard")
    rows = [(name, int(result.export_rows[name])) for name, _ in jobs.EXPORTS]
    return spark.createDataFrame(rows, "export_name string, rows bigint")


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job, register raw/stg/mart databases, tables and the two views,
    and list each published relation with its row count."""
    store = _store(spark, "catalog", data_dir)
    jobs.run_reconciliation(spark, _ledger(spark, data_dir), _bank(spark, data_dir), store,
                            input_paths=_paths(data_dir, feeds.LEDGER_TABLE, feeds.BANK_TABLE))
    registered = jobs.register_catalog(spark, store)
    counts = None
    for layer, name, kind in registered:
        part = spark.table(f"{layer}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.lit(kind).alias("kind"),
            "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def restart_reconciliation_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the job after matching, restart it, and return the published KPI row.

    The restart reuses the stages the stopped run finished and publishes one
    complete, consistent set of outputs.
    """
    try:
        _full_run(spark, data_dir, "restart", stop_after="matching")
    except jobs.StoppedEarly:
        pass
    return _full_run(spark, data_dir, "restart").tables["mart.recon_kpis"]


# ---------------------------------------------------------------- follow-up reports

def candidate_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger id: candidates, distinct bank ids and ties with the best."""
    candidates = match_candidates_frame(spark, data_dir).select(
        "internal_txn_id", "bank_txn_id", "abs_day_diff", "abs_amount_diff")
    return insights.candidate_ambiguity(_stored(candidates))


def multi_claimed_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank ids that won the best match for more than one ledger id."""
    return insights.multi_claimed_deposits(best_matches_frame(spark, data_dir))


def match_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best matches by day gap and dollar-gap band."""
    return insights.match_gap_distribution(best_matches_frame(spark, data_dir))


def monthly_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: expected payments, matched ones and the matched share."""
    expected, received = _sides(spark, data_dir)
    return insights.monthly_match_rate(expected, _best_of(expected, received))


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected against received totals per calendar day, with a status."""
    return periods.compare_totals(expected_payments(spark, data_dir), "txn_date", "expected_amount",
                                  received_deposits(spark, data_dir), "bank_date", "received_amount",
                                  "day", DEFAULTS.monthly_tol, grain="day")


def possible_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ids that look like one payment recorded twice."""
    return insights.possible_double_postings(expected_payments(spark, data_dir))


def match_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs, matched ids and unmatched rows over a grid of match settings."""
    return insights.match_parameter_sweep(*_sides(spark, data_dir))


def _queue_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue.open_items(*_sides(spark, data_dir))


def exception_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open exceptions by type and age band at 2025-01-31."""
    return insights.exception_aging(_queue_frame(spark, data_dir))


def unmatched_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched payments totalled per customer."""
    return insights.unmatched_by_customer(unmatched_ledger_payments(spark, data_dir))


def top_unmatched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty customers with the most unmatched dollars."""
    return insights.top_unmatched_customers(unmatched_by_customer(spark, data_dir))


def receiver_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received deposits per receiving account and day."""
    return insights.receiver_daily_totals(received_deposits(spark, data_dir))


def payment_method_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows by month, payment method and status."""
    return insights.payment_method_mix_by_month(staged_ledger_frame(spark, data_dir))


def high_risk_unmatched_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched deposits whose own risk tier is High or Medium."""
    return insights.high_risk_unmatched_deposits(staged_bank_frame(spark, data_dir),
                                                 best_matches_frame(spark, data_dir))


def collection_account_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each receiving account's share of the month's deposits and dollars."""
    return insights.collection_account_concentration(received_deposits(spark, data_dir))


def unmatched_trend_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open exceptions per week and type, for the audit backlog chart."""
    return insights.unmatched_trend_by_week(_queue_frame(spark, data_dir))


def amount_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-score of each deposit against its sender's usual amount."""
    return insights.amount_anomaly_scores(received_deposits(spark, data_dir))


def risk_tier_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank rows per month and risk tier."""
    return insights.risk_tier_by_month(fraud_rule_flags_frame(spark, data_dir))


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each fraud rule fires and how precise its hits are."""
    return insights.rule_hit_rates(fraud_rule_flags_frame(spark, data_dir))


def risk_tier_vs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk tiers against the fraud label."""
    return insights.risk_tier_vs_label(fraud_rule_flags_frame(spark, data_dir))


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud label rates per merchant category, channel and device."""
    return insights.fraud_rate_by_segment(staged_bank_frame(spark, data_dir))


def rule_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best F1 threshold per fraud rule on a fixed grid."""
    return insights.rule_threshold_tuning(staged_bank_frame(spark, data_dir))


def shared_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender accounts grouped into clusters linked by shared devices."""
    return graph.shared_device_clusters(staged_bank_frame(spark, data_dir))


# ---------------------------------------------------------------- borrowers and history


def skipped_payment_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without payment of borrowers who had been paying, to December 2024."""
    return insights.skipped_payment_months(expected_payments(spark, data_dir))


# ---------------------------------------------------------------- delivered files

def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_feed_files(spark, data_dir)


def _quarantine(spark: SparkSession, name: str, data_dir: str, clean: DataFrame, bad: DataFrame,
                layer_names: tuple[str, str]) -> DataFrame:
    store = _store(spark, name, data_dir)
    run = store.begin("", resume=False)
    run.save(clean, "stg", layer_names[0])
    out = run.save(bad, "stg", layer_names[1])
    run.commit()
    return out


# ---------------------------------------------------------------- estimates

def approx_distinct_senders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct senders per month of received deposits."""
    return approx.distinct_senders_by_month(received_deposits(spark, data_dir))


def approx_amount_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 deposit per month."""
    return approx.amount_quantiles_by_month(received_deposits(spark, data_dir))


def approx_top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten receiving accounts with the most deposits."""
    return approx.top_receivers(received_deposits(spark, data_dir))


def approx_candidate_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs per payment month, counted before running the match."""
    return approx.candidate_pair_count(expected_payments(spark, data_dir),
                                       received_deposits(spark, data_dir))


# ---------------------------------------------------------------- one-to-one


# ---------------------------------------------------------------- fraud model


# ---------------------------------------------------------------- incremental and streaming

def _merge_all(spark: SparkSession, data_dir: str, feed: str, raw: DataFrame, stage) -> DataFrame:
    root = _job_root(spark, f"incremental_{feed}", data_dir)
    target, log = f"{root}/staged", f"{root}/merged_files"
    incremental.merge_new_files(spark, raw, _files(spark, data_dir), feed, target, log, stage)
    return incremental.merged_table(spark, target)


def incremental_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending ledger files, in delivery order, into the staged ledger."""
    return _merge_all(spark, data_dir, "ledger", _ledger(spark, data_dir),
                      incremental.ledger_stage)


def incremental_bank_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending bank files, in delivery order, into the staged bank feed."""
    return _merge_all(spark, data_dir, "bank", _bank(spark, data_dir), incremental.bank_stage)


def _landing(data_dir: str, table: str) -> str:
    """Glob selecting a table's Parquet files as a stream source."""
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def _stream_dirs(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """Sink and progress folders of a stream, the same ones at every call with the same
    input, so that a later call goes on where the last one ended."""
    root = _job_root(spark, name, data_dir)
    return f"{root}/sink", f"{root}/progress"
