"""Period roll-ups of both feeds and their side-by-side comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import exact_sum, finite_or_null, sum_flags

MISSING_INTERNAL = "Missing internal records"
MISSING_BANK = "Missing bank deposits"
WITHIN = "Within tolerance"
OUT = "Out of tolerance"


def month_of(c: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(c.cast("date"), "month")


def ledger_by_month(ledger: DataFrame) -> DataFrame:
    """Per month of txn_date (NULL dates form one row): rows, undated rows and the
    unrounded sum of quantity x price. All statuses and repeats count."""
    return (ledger.groupBy(month_of(F.col("txn_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("dirty_txn_count"),
                 sum_flags(F.col("txn_date").isNull()).alias("dirty_null_date_count"),
                 exact_sum(finite_or_null(F.col("quantity") * F.col("price")))
                 .alias("dirty_gross_sales")))


def bank_by_month(bank: DataFrame) -> DataFrame:
    """Per month of txn_ts (NULL timestamps form one row): rows, untimed rows,
    amount total and fraud-labelled rows. Non-positive amounts count."""
    return (bank.groupBy(month_of(F.col("txn_ts")).alias("month"))
            .agg(F.count(F.lit(1)).alias("fraud_txn_count"),
                 sum_flags(F.col("txn_ts").isNull()).alias("fraud_null_ts_count"),
                 exact_sum("amount").alias("fraud_total_amount"),
                 sum_flags(F.col("is_fraud") == 1).alias("fraud_flagged_count")))


def align_periods(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join on `key`, keeping rows of either side. The key is taken
    from whichever side is present; the other side's columns stay NULL.

    NULL keys never join, so each side's NULL-key row stays separate."""
    l = left.withColumnRenamed(key, "_lk")
    r = right.withColumnRenamed(key, "_rk")
    joined = l.join(r, F.col("_lk") == F.col("_rk"), "full")
    return joined.withColumn(key, F.coalesce("_lk", "_rk")).drop("_lk", "_rk")


def monthly_reconciliation(ledger_months: DataFrame, bank_months: DataFrame) -> DataFrame:
    """Ledger and bank monthly totals side by side, sorted by month, NULLs last."""
    return (align_periods(ledger_months, bank_months, "month")
            .select("month", "dirty_txn_count", "dirty_gross_sales", "dirty_null_date_count",
                    "fraud_txn_count", "fraud_total_amount", "fraud_flagged_count",
                    "fraud_null_ts_count")
            .orderBy(F.col("month").asc_nulls_last()))


def recon_status(ledger_total: Column, bank_total: Column, tolerance: float) -> Column:
    """Missing side first, then within or out of the dollar tolerance."""
    return (F.when(ledger_total.isNull(), F.lit(MISSING_INTERNAL))
            .when(bank_total.isNull(), F.lit(MISSING_BANK))
            .when(F.abs(bank_total - ledger_total) <= F.lit(tolerance), F.lit(WITHIN))
            .otherwise(F.lit(OUT)))


def monthly_exceptions(monthly: DataFrame, tolerance: float = 100.0) -> DataFrame:
    """Each month's variance (bank minus ledger, and as a fraction of ledger) and
    status at the dollar tolerance. Every month is kept."""
    ledger = F.col("dirty_gross_sales")
    bank = F.col("fraud_total_amount")
    diff = bank - ledger
    return monthly.select(
        "month", "dirty_txn_count",
        ledger.alias("internal_expected_payments"),
        "fraud_txn_count",
        bank.alias("bank_received_deposits"),
        "fraud_flagged_count",
        diff.alias("dollar_diff"),
        F.try_divide(diff, F.nullif(ledger, F.lit(0.0))).alias("pct_diff"),
        recon_status(ledger, bank, tolerance).alias("recon_status"),
    )


def compare_totals(ledger: DataFrame, ledger_date: str, ledger_amount: str,
                   bank: DataFrame, bank_date: str, bank_amount: str,
                   period: str, tolerance: float, grain: str = "day") -> DataFrame:
    """Rows and totals of both sides per day or month, side by side, with status.

    Output: period, ledger_rows, ledger_total, bank_rows, bank_total, recon_status.
    The undated rows of each side form a NULL period of their own.
    """
    def roll(df: DataFrame, date_col: str, amount_col: str, side: str) -> DataFrame:
        key = F.col(date_col).cast("date")
        if grain == "month":
            key = month_of(F.col(date_col))
        return (df.groupBy(key.alias(period))
                .agg(F.count(F.lit(1)).alias(f"{side}_rows"),
                     exact_sum(amount_col).alias(f"{side}_total")))

    both = align_periods(roll(ledger, ledger_date, ledger_amount, "ledger"),
                         roll(bank, bank_date, bank_amount, "bank"), period)
    return both.select(period, "ledger_rows", "ledger_total", "bank_rows", "bank_total",
                       recon_status(F.col("ledger_total"), F.col("bank_total"), tolerance)
                       .alias("recon_status"))
