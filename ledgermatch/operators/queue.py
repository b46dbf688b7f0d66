"""The audit exception queue and the reconciliation KPI row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.config import ReconConfig
from ledgermatch.functions import exact_sum
from ledgermatch.operators import matching

INTERNAL_MISSING = "INTERNAL_MISSING_IN_BANK"
BANK_MISSING = "BANK_MISSING_IN_INTERNAL"

QUEUE_COLUMNS = (
    "exception_type", "txn_id", "customer_id", "event_date", "amount", "payment_method",
    "bank_txn_id", "bank_transaction_type", "is_fraud",
)


def exception_queue(unmatched_ledger: DataFrame, unmatched_bank: DataFrame) -> DataFrame:
    """Both unmatched sides stacked into one queue with reason codes.

    Ledger items carry no bank fields; bank items carry no customer or method and
    repeat their id as bank_txn_id. Repeats are kept; no order.
    """
    ledger_side = unmatched_ledger.select(
        F.lit(INTERNAL_MISSING).alias("exception_type"), "txn_id", "customer_id",
        F.col("txn_date").alias("event_date"), F.col("expected_amount").alias("amount"),
        "payment_method", F.lit(None).cast("string").alias("bank_txn_id"),
        F.lit(None).cast("string").alias("bank_transaction_type"),
        F.lit(None).cast("int").alias("is_fraud"))
    bank_side = unmatched_bank.select(
        F.lit(BANK_MISSING).alias("exception_type"), "txn_id",
        F.lit(None).cast("string").alias("customer_id"),
        F.col("bank_date").alias("event_date"), F.col("received_amount").alias("amount"),
        F.lit(None).cast("string").alias("payment_method"),
        F.col("txn_id").alias("bank_txn_id"),
        F.col("transaction_type").alias("bank_transaction_type"),
        F.col("is_fraud").cast("int").alias("is_fraud"))
    return ledger_side.unionByName(bank_side)


def open_items(expected: DataFrame, received: DataFrame,
               cfg: ReconConfig = ReconConfig()) -> DataFrame:
    """The exception queue of two stored sides, matched here."""
    best = (matching.best_matches(matching.match_candidates(expected, received, cfg, nearest_only=True))
            .select("internal_txn_id", "bank_txn_id").checkpoint())
    return exception_queue(matching.unmatched_expected(expected, best),
                           matching.unmatched_received(received, best))


def _count_total(df: DataFrame, amount: str, count_name: str, total_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(count_name), exact_sum(amount).alias(total_name))


def reconciliation_kpis(expected: DataFrame, received: DataFrame, matches: DataFrame,
                        unmatched_ledger: DataFrame, unmatched_bank: DataFrame) -> DataFrame:
    """One KPI row of counts and dollar totals; sums are NULL over no rows.

    A deposit that wins for several payments counts in matched_bank_total each
    time, so matched plus unmatched need not add up to the totals. Each input is
    reduced to one row by its own aggregate before the one-row frames are joined.
    """
    matched = matches.agg(F.count(F.lit(1)).alias("matched_count"),
                          exact_sum("expected_amount").alias("matched_internal_total"),
                          exact_sum("received_amount").alias("matched_bank_total"))
    row = (_count_total(expected, "expected_amount", "internal_payment_count",
                        "internal_payment_total")
           .crossJoin(_count_total(received, "received_amount", "bank_deposit_count",
                                   "bank_deposit_total"))
           .crossJoin(matched)
           .crossJoin(_count_total(unmatched_ledger, "expected_amount",
                                   "unmatched_internal_count", "unmatched_internal_total"))
           .crossJoin(_count_total(unmatched_bank, "received_amount",
                                   "unmatched_bank_count", "unmatched_bank_total")))
    return row.select(
        "internal_payment_count", "internal_payment_total", "bank_deposit_count",
        "bank_deposit_total", "matched_count", "matched_internal_total", "matched_bank_total",
        "unmatched_internal_count", "unmatched_internal_total", "unmatched_bank_count",
        "unmatched_bank_total")
