"""Typing, trimming, standardising and flagging the raw feeds.

Staging keeps every raw row, repeats included: a value that cannot be read
becomes NULL and raises a 0/1 quality flag instead of dropping the row. Each
function is a single projection, so it fuses into the scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import (
    PAYMENT_METHOD_RULES,
    STATUS_RULES,
    clean_text,
    finite_or_null,
    flag,
    round_cents,
)
from ledgermatch.functions.parsing import (
    bool_from_text,
    money_text,
    number_from_text,
    timestamp_from_text,
)
from ledgermatch.functions.categorize import PAYMENT_METHOD_DEFAULT, STATUS_DEFAULT, categorize
from ledgermatch.sources.feeds import BANK_COLUMNS, LEDGER_COLUMNS, require_columns

STAGED_LEDGER_COLUMNS = (
    "txn_id", "customer_id", "txn_date", "product_name", "quantity", "price",
    "gross_amount", "payment_method", "transaction_status", "flag_missing_txn_id",
    "flag_bad_date", "flag_bad_quantity", "flag_bad_price", "flag_bad_amount",
)

STAGED_BANK_COLUMNS = (
    "txn_id", "txn_ts", "sender_account", "receiver_account", "amount",
    "transaction_type", "merchant_category", "location", "device_used",
    "payment_channel", "ip_address", "device_hash", "is_fraud", "fraud_type",
    "time_since_last_transaction", "spending_deviation_score", "velocity_score",
    "geo_anomaly_score", "flag_missing_txn_id", "flag_bad_timestamp", "flag_bad_amount",
)

# Ledger quality flags in reporting order, with the name used in quarantine reasons.
LEDGER_FLAGS = (
    ("flag_missing_txn_id", "missing_txn_id"),
    ("flag_bad_date", "bad_date"),
    ("flag_bad_quantity", "bad_quantity"),
    ("flag_bad_price", "bad_price"),
    ("flag_bad_amount", "bad_amount"),
)
BANK_FLAGS = (
    ("flag_missing_txn_id", "missing_txn_id"),
    ("flag_bad_timestamp", "bad_timestamp"),
    ("flag_bad_amount", "bad_amount"),
)

_BANK_TEXT = (
    "sender_account", "receiver_account", "transaction_type", "merchant_category",
    "location", "device_used", "payment_channel", "ip_address", "device_hash",
)
_BANK_SCORES = (
    "time_since_last_transaction", "spending_deviation_score", "velocity_score",
    "geo_anomaly_score",
)


# Staging runs as a few stacked projections: trim every field once, read the
# trimmed text once, then check the results. Each value is computed once and
# referenced by name above it, so no parse runs twice for the same field.

def stage_ledger(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed ledger: one row per raw row with the 14 staged columns.

    `keep` names raw columns (such as file_id, line_no) to carry in front.
    """
    require_columns(raw, LEDGER_COLUMNS, "ledger feed")
    carried = [F.col(c) for c in keep]
    trimmed = raw.select(
        *carried,
        clean_text("Transaction_ID").alias("txn_id"),
        clean_text("Customer_ID").alias("customer_id"),
        clean_text("Transaction_Date").alias("_date"),
        clean_text("Product_Name").alias("product_name"),
        clean_text("Quantity").alias("_quantity"),
        money_text("Price").alias("_price"),
        categorize("Payment_Method", PAYMENT_METHOD_RULES, PAYMENT_METHOD_DEFAULT)
        .alias("payment_method"),
        categorize("Transaction_Status", STATUS_RULES, STATUS_DEFAULT)
        .alias("transaction_status"),
    )
    read = trimmed.select(
        *[F.col(c) for c in keep], "txn_id", "customer_id",
        timestamp_from_text(F.col("_date")).cast("date").alias("txn_date"),
        "product_name",
        number_from_text(F.col("_quantity")).alias("_q"),
        number_from_text(F.col("_price")).alias("_p"),
        "payment_method", "transaction_status")
    checked = read.select(
        *[F.col(c) for c in keep], "txn_id", "customer_id", "txn_date", "product_name",
        finite_or_null(F.col("_q")).alias("quantity"), finite_or_null(F.col("_p")).alias("price"),
        "payment_method", "transaction_status")
    with_product = checked.withColumn(
        "_product", finite_or_null(F.col("quantity") * F.col("price")))
    return with_product.select(
        *[F.col(c) for c in keep],
        "txn_id", "customer_id", "txn_date", "product_name", "quantity", "price",
        round_cents(F.col("_product")).alias("gross_amount"),
        "payment_method", "transaction_status",
        flag(F.col("txn_id").isNull()).alias("flag_missing_txn_id"),
        flag(F.col("txn_date").isNull()).alias("flag_bad_date"),
        flag(F.col("quantity").isNull() | (F.col("quantity") <= 0)).alias("flag_bad_quantity"),
        flag(F.col("price").isNull() | (F.col("price") <= 0)).alias("flag_bad_price"),
        flag(F.col("_product").isNull()).alias("flag_bad_amount"),
    )


def stage_bank(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed bank feed: one row per raw row with the 21 staged columns."""
    require_columns(raw, BANK_COLUMNS, "bank feed")
    carried = [F.col(c) for c in keep]
    trimmed = raw.select(
        *carried,
        clean_text("transaction_id").alias("txn_id"),
        clean_text("timestamp").alias("_ts"),
        *[clean_text(c).alias(c) for c in _BANK_TEXT],
        money_text("amount").alias("_amount"),
        F.lower(clean_text("is_fraud")).alias("_fraud"),
        clean_text("fraud_type").alias("fraud_type"),
        *[clean_text(c).alias(f"_{c}") for c in _BANK_SCORES],
    )
    read = trimmed.select(
        *[F.col(c) for c in keep], "txn_id",
        timestamp_from_text(F.col("_ts")).alias("txn_ts"),
        *_BANK_TEXT[:2],
        number_from_text(F.col("_amount")).alias("_amount"),
        *_BANK_TEXT[2:],
        bool_from_text(F.col("_fraud")).alias("is_fraud"),
        "fraud_type",
        *[number_from_text(F.col(f"_{c}")).alias(f"_{c}") for c in _BANK_SCORES],
    )
    typed = read.select(
        *[F.col(c) for c in keep], "txn_id", "txn_ts", *_BANK_TEXT[:2],
        finite_or_null(F.col("_amount")).alias("amount"),
        *_BANK_TEXT[2:], "is_fraud", "fraud_type",
        *[finite_or_null(F.col(f"_{c}")).alias(c) for c in _BANK_SCORES],
    )
    return typed.select(
        "*",
        flag(F.col("txn_id").isNull()).alias("flag_missing_txn_id"),
        flag(F.col("txn_ts").isNull()).alias("flag_bad_timestamp"),
        flag(F.col("amount").isNull() | (F.col("amount") <= 0)).alias("flag_bad_amount"),
    )


@dataclass(frozen=True)
class Selection:
    """Columns and condition, in SQL, that pick some rows of a staged table."""

    columns: tuple[str, ...]
    condition: str

    def statement(self, table: str) -> str:
        return f"SELECT {', '.join(self.columns)} FROM {table} WHERE {self.condition}"

    def rows(self, df: DataFrame, fenced: bool, carry: tuple[str, ...]) -> DataFrame:
        """The picked rows of `df`, with the extra columns `carry`.

        With `fenced`, the columns and the test are computed once, in one pass, and
        the filter applies to the results: the optimizer cannot move the test below
        the parsing (where it would parse every tested field a second time, and
        ahead of any redistribution of the rows). Use it when `df` is computed from
        raw text; leave it off for a stored staged table, whose filters should reach
        the Parquet scan.
        """
        columns = [F.expr(c) for c in (*self.columns, *carry)]
        if not fenced:
            return df.where(self.condition).select(*columns)
        packed = df.select(F.inline(F.array(F.struct(*columns, F.expr(self.condition).alias("_keep")))))
        return packed.where(F.col("_keep")).drop("_keep")


EXPECTED_PAYMENTS = Selection(
    ("txn_id", "customer_id", "txn_date", "gross_amount AS expected_amount", "payment_method"),
    "transaction_status = 'Completed' AND txn_date IS NOT NULL AND gross_amount > 0")
RECEIVED_DEPOSITS = Selection(
    ("txn_id", "CAST(txn_ts AS DATE) AS bank_date", "sender_account", "receiver_account",
     "amount AS received_amount", "transaction_type", "is_fraud"),
    "txn_ts IS NOT NULL AND amount > 0")


def expected_payments(ledger: DataFrame, fenced: bool = False,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Ledger payments that should reach the bank: Completed, dated, positive.

    NULL ids and repeated rows stay in. `carry` names extra columns to keep.
    """
    return EXPECTED_PAYMENTS.rows(ledger, fenced, carry)


def received_deposits(bank: DataFrame, fenced: bool = False,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Bank rows that count as received: dated with a positive amount, by bank date.

    Transaction type and fraud label do not filter. `carry` names extra columns
    to keep.
    """
    return RECEIVED_DEPOSITS.rows(bank, fenced, carry)
