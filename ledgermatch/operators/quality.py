"""Data-quality summaries and profiling views of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions import sum_flags


def ledger_quality(ledger: DataFrame) -> DataFrame:
    """One row: staged ledger rows and their defect counts.

    Blank payment methods and statuses were labelled Other/Unknown by staging and
    are not counted as missing; flag_bad_amount is not reported.
    """
    return ledger.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("flag_missing_txn_id").cast("bigint").alias("missing_txn_id"),
        F.sum("flag_bad_date").cast("bigint").alias("bad_date_rows"),
        F.sum("flag_bad_price").cast("bigint").alias("bad_price_rows"),
        F.sum("flag_bad_quantity").cast("bigint").alias("bad_quantity_rows"),
        sum_flags(F.col("payment_method").isNull()).alias("missing_payment_method"),
        sum_flags(F.col("transaction_status").isNull()).alias("missing_status"),
    )


def bank_quality(bank: DataFrame) -> DataFrame:
    """One row: staged bank rows and their defect counts; unreadable fraud labels
    count as missing."""
    return bank.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("flag_missing_txn_id").cast("bigint").alias("missing_txn_id"),
        F.sum("flag_bad_timestamp").cast("bigint").alias("bad_timestamp_rows"),
        F.sum("flag_bad_amount").cast("bigint").alias("bad_amount_rows"),
        sum_flags(F.col("is_fraud").isNull()).alias("missing_is_fraud"),
    )


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One (tbl, rows) row per named table, all rows counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def describe_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Column names and Spark SQL type names of each table, 1-based ordinal.

    Built from the schemas alone; no data is read.
    """
    rows = [(name, i + 1, field.name, field.dataType.simpleString())
            for name, df in tables.items() for i, field in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any `n` rows, unchanged (fewer if the table is smaller)."""
    return df.limit(n)
