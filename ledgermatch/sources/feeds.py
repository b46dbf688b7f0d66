"""The two raw feeds and the delivered-file list, as Spark tables.

Every raw feed column is text exactly as delivered. Each feed row also carries
load columns: the delivered file (file_id), the line in that file (line_no) and
when it was loaded (loaded_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns the ledger feed must carry, in delivered order.
LEDGER_COLUMNS = (
    "Transaction_ID", "Transaction_Date", "Customer_ID", "Product_Name",
    "Quantity", "Price", "Payment_Method", "Transaction_Status",
)

# Columns the bank feed must carry, in delivered order.
BANK_COLUMNS = (
    "transaction_id", "timestamp", "sender_account", "receiver_account", "amount",
    "transaction_type", "merchant_category", "location", "device_used",
    "payment_channel", "ip_address", "device_hash", "is_fraud", "fraud_type",
    "time_since_last_transaction", "spending_deviation_score", "velocity_score",
    "geo_anomaly_score",
)

# Columns added when a feed line is loaded.
LOAD_COLUMNS = ("file_id", "line_no", "loaded_at")

LEDGER_TABLE = "ledger_raw"
BANK_TABLE = "bank_feed_raw"
FILES_TABLE = "feed_files"


class MissingColumnsError(ValueError):
    """A feed lacks columns the job needs."""


def require_columns(df: DataFrame, required: tuple[str, ...], what: str) -> DataFrame:
    """Fail when `df` lacks any required column (exact names); extra columns pass."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {missing}")
    return df


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str, spread_rows: bool = True) -> DataFrame:
    """A Parquet table stored as `<directory>/<name>.parquet`, spread over the
    cluster (see spread) unless `spread_rows` is false."""
    df = spark.read.parquet(table_path(directory, name))
    return spread(df) if spread_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A feed delivered as one large file with a single row group is read by one
    task, and everything fused into that scan (all the parsing) would then run
    on one core. Such a scan is redistributed round-robin first. A scan of many
    files already has enough partitions and is returned unchanged, so this adds
    no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    try:
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Without access to the physical scan, leave the layout to Spark.
        return df
    if partitions >= cores:
        return df
    if all(c in df.columns for c in LOAD_COLUMNS[:2]):
        # Hashing the line key spreads evenly and, unlike round-robin, needs
        # no sort to stay deterministic when a task is retried.
        return df.repartition(cores, *LOAD_COLUMNS[:2])
    return df.repartition(cores)


def read_ledger(spark: SparkSession, directory: str) -> DataFrame:
    """The raw ledger with its required columns checked."""
    return require_columns(read_table(spark, directory, LEDGER_TABLE), LEDGER_COLUMNS,
                           "ledger feed")


def read_bank(spark: SparkSession, directory: str) -> DataFrame:
    """The raw bank feed with its required columns checked."""
    return require_columns(read_table(spark, directory, BANK_TABLE), BANK_COLUMNS,
                           "bank feed")


def read_feed_files(spark: SparkSession, directory: str) -> DataFrame:
    """One row per delivered file: id, name, feed, business date, delivery time,
    declared rows."""
    return read_table(spark, directory, FILES_TABLE, spread_rows=False)


def raw_ledger_text(df: DataFrame) -> DataFrame:
    """Only the 8 ledger feed columns, all cast to text."""
    require_columns(df, LEDGER_COLUMNS, "ledger feed")
    return df.select(*[df[c].cast("string").alias(c) for c in LEDGER_COLUMNS])


def raw_bank_text(df: DataFrame) -> DataFrame:
    """Only the 18 bank feed columns, all cast to text."""
    require_columns(df, BANK_COLUMNS, "bank feed")
    return df.select(*[df[c].cast("string").alias(c) for c in BANK_COLUMNS])
