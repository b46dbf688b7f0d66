"""One ledger payment settled by two or three deposits at partner counters.

For each customer and payment date, Spark gathers the deposits that could be a part: those of
the same customer and day window, at most three per distinct amount, since more equal amounts
can't make a better set. Each payment's set is then searched on its own. The gathered list is
bounded by the number of different cent amounts below the largest payment, however many
deposits a customer makes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions import clean_text

# Payments and possible parts that one task sorts and gathers. Shuffled, they are so small that
# Spark would put millions in one task.
ROWS_PER_TASK = 200_000

_NOTHING = (np.inf, ())


def cents(amount: Column) -> Column:
    """A dollar amount in whole cents, halves up; NULL from a quadrillion dollars up."""
    fits = F.when(F.abs(amount) < F.lit(1e15), amount)
    return (F.round(fits.cast("decimal(38,10)"), 2) * 100).cast("bigint")


def _closest_pair(amounts: np.ndarray, ids: np.ndarray, target: int) -> tuple[float, tuple]:
    """(gap, ids) of the two elements whose sum is closest to `target`, with the smallest ids
    among equally close ones. Elements are sorted by amount, then id."""
    count = len(amounts)
    if count < 2:
        return _NOTHING
    own = np.arange(count)
    wanted = target - amounts
    # The nearest partner stands at one of these places, as at most one of them is the element itself.
    near = np.searchsorted(amounts, wanted) + np.arange(-2, 2)[:, None]
    valid = (near >= 0) & (near < count) & (near != own)
    gaps = np.where(valid, np.abs(amounts[near.clip(0, count - 1)] - wanted), np.iinfo(np.int64).max)
    gap = int(gaps.min())
    found = []
    for partner in {gap, -gap}:
        value = wanted + partner
        at = np.searchsorted(amounts, value)
        at += at == own
        fits = at < count
        fits[fits] = amounts[at[fits]] == value[fits]
        pairs = np.sort(np.stack([ids[own[fits]], ids[at[fits]]], 1), axis=1)
        if len(pairs):
            found.append(tuple(pairs[np.lexsort(pairs.T[::-1])[0]].tolist()))
    return gap, min(found)


def best_set(amounts: np.ndarray, ids: np.ndarray, target: int) -> tuple[float, tuple]:
    """(gap, ids) of the two or three deposits whose sum is closest to `target`: the smallest
    gap, then the fewest deposits, then the smallest ids in ascending order."""
    order = np.lexsort([ids, amounts])
    amounts, ids = amounts[order], ids[order]
    best = _closest_pair(amounts, ids, target)
    for first in np.argsort(ids):
        if best[0] == 0:
            break
        later = ids > ids[first]
        gap, pair = _closest_pair(amounts[later], ids[later], target - int(amounts[first]))
        if gap < best[0]:
            best = gap, (int(ids[first]), *pair)
    return best


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for amounts, ids, target in zip(batch["amounts"], batch["ids"], batch["target"]):
            amounts, ids = np.asarray(amounts), np.asarray(ids)
            gap, chosen = best_set(amounts, ids, target)
            found.append((gap, list(chosen), int(amounts[np.isin(ids, chosen)].sum())))
        gaps, chosen, totals = zip(*found) if found else ((), (), ())
        fits = np.array(gaps, float) * 100 <= np.maximum(batch["target"].to_numpy(), 10_000)
        yield batch[["customer_id", "txn_date", "target"]].assign(deposit_ids=list(chosen), total=list(totals))[fits]


def partial_payments(payments: DataFrame, deposits: DataFrame, days: int = 3) -> DataFrame:
    """Payment lines that two or three different deposits of their customer settle together.

    `payments` are expected payments with file_id and line_no; `deposits` has deposit_id (unique),
    customer_id, deposit_date and amount. A deposit may be a part if it is dated within `days`
    of the payment and its amount is finite and above 0. The parts must add up to the payment
    within the larger of $1 and 1 %, in whole cents. One row per payment line that has a set,
    with its best one (see best_set). Lines without a customer, and amounts from a quadrillion
    dollars up, match nothing.
    """
    payments = payments.where("customer_id is not null").withColumn("target", cents(F.col("expected_amount"))).where("target is not null")
    rows = payments.count() + deposits.count() * (2 * days + 1)
    tasks = max(payments.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    dealt = lambda part: part.repartition(tasks, "customer_id", "txn_date")
    targets = dealt(payments.select("customer_id", "txn_date", "target")).distinct()
    largest = targets.groupBy("customer_id", "txn_date").agg(F.max("target").alias("largest"))
    # Each deposit is a row for every day it may settle, far more than its table's size tells, so
    # none of these joins may broadcast them.
    parts = (deposits.where("amount > 0 and deposit_date is not null")
             .select(clean_text("customer_id").alias("customer_id"), F.col("deposit_id").cast("bigint").alias("id"), cents(F.col("amount")).alias("part"),
                     F.explode(F.sequence(F.date_sub("deposit_date", days), F.date_add("deposit_date", days))).alias("txn_date"))
             .where("customer_id is not null and part is not null"))
    parts = (dealt(parts).join(largest.hint("merge"), ["customer_id", "txn_date"])
             .where("part <= largest + greatest(100, largest div 100)"))
    smallest = Window.partitionBy("customer_id", "txn_date", "part").orderBy("id")
    parts = parts.withColumn("_rank", F.row_number().over(smallest)).where("_rank <= 3")
    lists = (parts.groupBy("customer_id", "txn_date").agg(F.collect_list(F.struct("part", "id")).alias("parts")).where(F.size("parts") > 1)
             .select("customer_id", "txn_date", F.col("parts.part").alias("amounts"), F.col("parts.id").alias("ids")))
    # Dealt out by payment, so that a customer with many payments is searched by many tasks.
    searches = targets.join(lists.hint("merge"), ["customer_id", "txn_date"]).repartition("customer_id", "txn_date", "target")
    sets = searches.mapInPandas(_search, "customer_id string, txn_date date, target bigint, deposit_ids array<bigint>, total bigint")
    return payments.join(sets, ["customer_id", "txn_date", "target"]).select(
        "file_id", "line_no", "txn_id", "customer_id", "txn_date", "expected_amount", F.size("deposit_ids").alias("deposits"), "deposit_ids",
        (F.col("total") / 100).alias("deposit_total"), ((F.col("total") - F.col("target")) / 100).alias("amount_diff"))
