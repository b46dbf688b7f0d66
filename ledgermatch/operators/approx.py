"""Sketch-based estimates of deposit statistics, and a pre-run estimate of the
tolerance join's output size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.config import ReconConfig
from ledgermatch.operators import matching, periods


def distinct_senders_by_month(received: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per month, exact deposit count."""
    rows = received.where(F.col("sender_account").isNotNull())
    return (rows.groupBy(periods.month_of(F.col("bank_date")).alias("month"))
            .agg(F.approx_count_distinct("sender_account", rsd).cast("bigint")
                 .alias("senders_estimate"),
                 F.count(F.lit(1)).alias("deposits")))


def amount_quantiles_by_month(received: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile deposit per month from a mergeable
    quantile sketch; rank error at most rows / accuracy."""
    q = F.percentile_approx("received_amount", [0.5, 0.9, 0.99], accuracy)
    return (received.groupBy(periods.month_of(F.col("bank_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("month", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def top_receivers(received: DataFrame, n: int = 10) -> DataFrame:
    """The `n` receiving accounts with the most deposits.

    Counting per account is a partially aggregated group-by, which is exact and
    costs about as much as a sketch, so the counts reported are exact.
    """
    counts = (received.where(F.col("receiver_account").isNotNull())
              .groupBy("receiver_account").agg(F.count(F.lit(1)).alias("deposits_estimate")))
    top = counts.orderBy(F.col("deposits_estimate").desc(), F.col("receiver_account")).limit(n)
    w = Window.orderBy(F.col("deposits_estimate").desc(), F.col("receiver_account"))
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "receiver_account",
                      "deposits_estimate")


def candidate_pair_count(expected: DataFrame, received: DataFrame,
                         cfg: ReconConfig = ReconConfig()) -> DataFrame:
    """Candidate pairs per month of the payment date, counted before the join.

    Deposits are first collapsed to (bank date, amount) with a multiplicity, so
    the counting join moves one row per distinct date and amount instead of one
    per deposit; the exact match rule is applied to those values and the
    multiplicities summed. The count is exact.
    """
    nothing = {name: F.lit(None).cast("string") for name in ("txn_id", "customer_id", "transaction_type")}
    dep = (received.groupBy("bank_date", "received_amount").agg(F.count(F.lit(1)).alias("_deposits"))
           .withColumns({**nothing, "is_fraud": F.lit(None).cast("int")}))
    pay = (expected.groupBy("txn_date", "expected_amount").agg(F.count(F.lit(1)).alias("_payments"))
           .withColumns(nothing))
    # A cell holds few distinct dates and amounts, so none is hot here.
    pairs = matching.match_candidates(pay, dep, cfg, split_hot_cells=False,
                                      carry_left=("_payments",), carry_right=("_deposits",))
    per_month = (pairs.groupBy(periods.month_of(F.col("internal_date")).alias("month"))
                 .agg(F.sum(F.col("_payments") * F.col("_deposits")).alias("pairs_estimate")))
    months = (expected.groupBy(periods.month_of(F.col("txn_date")).alias("month"))
              .agg(F.count(F.lit(1)).alias("expected_rows")))
    return (months.join(per_month, "month", "left")
            .select("month", "expected_rows",
                    F.coalesce("pairs_estimate", F.lit(0)).cast("bigint").alias("pairs_estimate")))
