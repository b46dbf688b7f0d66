"""How results change as late lines arrive: the queue of two days, and closed months."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.config import ReconConfig
from ledgermatch.functions import count_if_true, exact_sum, finite_or_null
from ledgermatch.operators import periods
from ledgermatch.operators.queue import QUEUE_COLUMNS, open_items


def queue_changes(expected: DataFrame, received: DataFrame, previous: datetime, current: datetime,
                  cfg: ReconConfig = ReconConfig()) -> DataFrame:
    """Exceptions that opened or were resolved between two times.

    Both sides are stored and carry loaded_at; the queue at a time is built from the rows loaded
    before it. Equal queue rows are one exception with a number of occurrences, NULLs being
    equal. One row per exception whose number differs: `items` is the difference, `change` is
    OPENED if the later queue has more, else RESOLVED. So the earlier queue's rows plus the
    opened less the resolved items are the later queue's rows.

    The payments of each time look for their best match among the deposits loaded by then.
    """
    def queue_at(time: datetime, sign: int) -> DataFrame:
        sides = [side.where(F.col("loaded_at") < F.lit(time)).drop("loaded_at") for side in (expected, received)]
        return open_items(*sides, cfg).withColumn("_sign", F.lit(sign))

    both = queue_at(previous, -1).unionByName(queue_at(current, 1))
    changed = both.groupBy(*QUEUE_COLUMNS).agg(F.sum("_sign").alias("_more")).where("_more <> 0")
    return changed.select(F.when(F.col("_more") > 0, F.lit("OPENED")).otherwise(F.lit("RESOLVED")).alias("change"), *QUEUE_COLUMNS, F.abs("_more").alias("items"))


def month_restatement(ledger: DataFrame, bank: DataFrame, close_day: int = 6, tolerance: float = 100.0) -> DataFrame:
    """Each month's ledger and bank totals and status as of its close and as of now.

    A month closes at midnight as day `close_day` of the next month begins. Both staged feeds
    carry loaded_at; lines loaded at the close or later are late. Undated lines are left out, and
    a total over no values is NULL. One pass over each feed gives both totals.
    """
    def roll(lines: DataFrame, date: str, value, side: str) -> DataFrame:
        month = periods.month_of(F.col(date))
        close = F.date_add(F.add_months(month, 1), close_day - 1).cast("timestamp_ntz")
        lines = lines.where(F.col(date).isNotNull()).select(month.alias("month"), value.alias("_value"), (F.col("loaded_at") < close).alias("_in_time"))
        return lines.groupBy("month").agg(
            exact_sum(F.when(F.col("_in_time"), F.col("_value"))).alias(f"{side}_at_close"),
            exact_sum("_value").alias(f"{side}_now"), count_if_true(~F.col("_in_time")).alias(f"_{side}_late"))

    months = periods.align_periods(
        roll(ledger, "txn_date", finite_or_null(F.col("quantity") * F.col("price")), "ledger"),
        roll(bank, "txn_ts", F.col("amount"), "bank"), "month")
    status = lambda when: periods.recon_status(F.col(f"ledger_{when}"), F.col(f"bank_{when}"), tolerance).alias(f"status_{when}")
    return months.select("month", "ledger_at_close", "bank_at_close", status("at_close"), "ledger_now", "bank_now", status("now"),
                         (F.coalesce("_ledger_late", F.lit(0)) + F.coalesce("_bank_late", F.lit(0))).alias("late_lines"))
