"""Transaction matching: the tolerance band join, best match per ledger id, and
the unmatched sides.

The match rule pairs a ledger payment (date d, expected amount e) with a bank
deposit (date b, amount r) when |b - d| <= days and |r - e| <= max(abs_tol,
rel_tol * e). The rule has no equality key, so written literally it would compare
every pair. Instead both sides are given grid cells and joined on them:

* Day cell: floor(epoch_day / (2 * days + 1)). A ledger row's day window touches
  at most two day cells.
* Amount cell: floor(g(x)) for an increasing g that makes one cell about one
  tolerance wide at every magnitude: g(x) = x / abs_tol up to the knee
  abs_tol / rel_tol, and g(x) = (1 + ln(x * rel_tol / abs_tol)) / rel_tol above
  it. A ledger row's amount window touches at most three amount cells.

A bank row lands in exactly one cell; a ledger row is copied to every cell its
window touches. The equi-join on the cell, followed by the exact rule, returns
exactly the literal join's pairs: no pair is lost because both cell functions are
monotone, and none is repeated because a bank row has a single cell.

Round amounts on popular days crowd a cell, and its work is the product of its payments
and its deposits. Such hot cells are found with partial aggregates over both sides and
split into a grid of blocks: each payment is put in one row of the grid and copied to all
its columns, each deposit in one column and copied to all its rows, so every pair still
meets exactly once. However many hot cells there are, all are split; their list is
broadcast only while it is short.

The pairs grow with the product of both sides, as more rows share the same days. Where only the
best match of each payment is wanted, `nearest_only` therefore finds it without pairing: both
sides are sorted by amount within each day, and of a day's deposits only the next one below and
the next one above the payment's amount can be its best match. That work grows with the rows.
`candidate_counts` counts pairs in the same order: a payment's candidates on a day are the deposits up
to the highest amount that fits it, less those below the lowest one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.config import ReconConfig
from ledgermatch.session import checkpoint_root

CANDIDATE_COLUMNS = (
    "internal_txn_id", "bank_txn_id", "customer_id", "internal_date", "bank_date",
    "expected_amount", "received_amount", "amount_diff", "abs_amount_diff",
    "abs_day_diff", "transaction_type", "is_fraud",
)

# Order that picks the best candidate of a ledger id: nearest in days, then in
# dollars, then a fixed tie-break over the remaining columns (NULLs last).
BEST_MATCH_ORDER = (
    "abs_day_diff", "abs_amount_diff", "bank_txn_id", "internal_date", "bank_date",
    "expected_amount", "received_amount", "customer_id", "transaction_type", "is_fraud",
)

_CELL_CLAMP = 1e15

# Amount cells that are sorted together when looking for the nearest deposits of a day. A
# payment's window reaches over three cells, so few payments need two such bands.
_BAND_CELLS = 32

# A list of this many hot cells takes well under 100 MB as a broadcast table.
_BROADCAST_CELLS = 500_000


def _amount_grid(abs_tol: float, rel_tol: float):
    """Return g(x) as a Column function for the given tolerances (see module doc)."""
    unit = abs_tol if abs_tol > 0 else (rel_tol if rel_tol > 0 else 1.0)
    if rel_tol <= 0:
        return lambda x: x / F.lit(unit)
    knee = unit / rel_tol

    def grid(x: Column) -> Column:
        above = (F.lit(1.0) + F.log(x * F.lit(rel_tol / unit))) / F.lit(rel_tol)
        return F.when(x <= F.lit(knee), x / F.lit(unit)).otherwise(above)

    return grid


def _cell(value: Column) -> Column:
    """floor() of a grid value, clamped so a long can hold it."""
    return F.floor(F.greatest(F.least(value, F.lit(_CELL_CLAMP)), F.lit(-_CELL_CLAMP)))


def within_days(a: Column, b: Column, days: int) -> Column:
    """Calendar-day gap of at most `days`, either direction, inclusive."""
    return F.abs(F.datediff(b, a)) <= F.lit(days)


def within_amount(expected: Column, received: Column, abs_tol: float, rel_tol: float) -> Column:
    """Gap of at most max(abs_tol, rel_tol * expected), inclusive, in doubles."""
    return F.abs(received - expected) <= F.greatest(F.lit(abs_tol), F.lit(rel_tol) * expected)


def _hot_cells(left: DataFrame, right: DataFrame, cfg: ReconConfig) -> DataFrame | None:
    """The cells whose payments x deposits exceed cfg.hot_cell_rows squared, with the number
    of blocks that either side is split into; None if there are none.

    Counting is a partial aggregate of each side (one row per cell per task before the
    shuffle). The list is stored, since both sides read it.
    """
    rows = max(int(cfg.hot_cell_rows), 1)
    counts = [side.groupBy("day_cell", "amount_cell").agg(F.count(F.lit(1)).alias(name))
              for side, name in ((left, "payments"), (right, "deposits"))]
    work = F.col("payments").cast("double") * F.col("deposits")
    checkpoint_root(left.sparkSession)
    hot = (counts[0].join(counts[1], ["day_cell", "amount_cell"])
           .where(work > F.lit(float(rows) ** 2))
           .select("day_cell", "amount_cell",
                   F.ceil(F.col("payments") / rows).cast("int").alias("payment_blocks"),
                   F.ceil(F.col("deposits") / rows).cast("int").alias("deposit_blocks"))
           .checkpoint())
    found = hot.limit(_BROADCAST_CELLS + 1).count()
    if not found:
        return None
    return F.broadcast(hot) if found <= _BROADCAST_CELLS else hot


def _in_blocks(side: DataFrame, hot: DataFrame, own: str, other: str) -> DataFrame:
    """`side` with its place in the grid of blocks of a hot cell (0, 0 in all others): a block of
    its own side and a copy for each block of the other side.

    A row's own block comes from its place in the stored table, so that equal rows are spread too.
    """
    return (side.withColumn("_place", F.monotonically_increasing_id())
            .join(hot, ["day_cell", "amount_cell"], "left")
            .withColumn(own, F.coalesce(F.pmod(F.xxhash64("_place"), F.col(f"{own}s")), F.lit(0)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(f"{other}s"), F.lit(1)) - 1)))
            .drop("_place", f"{own}s", f"{other}s"))


def _nearest_pairs(expected: DataFrame, received: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Each payment with the deposit that BEST_MATCH_ORDER puts first, if any is close enough.

    Payments of the same date and amount share one search, and equal deposits of a day count
    once. A struct compares its fields in order; `_last` puts its NULLs behind all values.
    """
    days, abs_tol, rel_tol = cfg.match_days, cfg.abs_tol, cfg.rel_tol
    grid = _amount_grid(abs_tol, rel_tol)
    band = lambda amount, slack: F.floor(_cell(grid(amount) + F.lit(slack)) / _BAND_CELLS)
    payments = expected.where(F.col("txn_date").isNotNull() & F.col("expected_amount").isNotNull())
    asked = payments.select("txn_date", F.col("expected_amount").alias("amount")).distinct()
    tol = F.greatest(F.lit(abs_tol), F.lit(rel_tol) * F.col("amount"))
    asked = (asked.withColumn("band", F.explode(F.sequence(band(F.col("amount") - tol, -1e-6), band(F.col("amount") + tol, 1e-6))))
             .withColumn("day", F.explode(F.transform(F.sequence(F.lit(-days), F.lit(days)), lambda gap: F.date_add("txn_date", gap)))))
    deposit = F.struct(*_last("txn_id"), "bank_date", "received_amount", *_last("transaction_type"), *_last("is_fraud"))
    offered = (received.where(F.col("bank_date").isNotNull() & F.col("received_amount").isNotNull())
               .groupBy(F.col("bank_date").alias("day"), F.col("received_amount").alias("amount")).agg(F.min(deposit).alias("deposit"))
               .withColumn("band", band(F.col("amount"), 0.0)))

    def closest(order: Column) -> Column:
        # Deposits have no txn_date and so come before the payments of their amount.
        w = Window.partitionBy("day", "band").orderBy(order, F.col("txn_date").asc_nulls_first())
        return F.last("deposit", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def ranked(side: str) -> Column:
        received_amount = F.col(f"{side}.received_amount")
        return F.when(within_amount(F.col("amount"), received_amount, abs_tol, rel_tol), F.struct(
            F.abs(F.datediff("day", "txn_date")).alias("days"), F.abs(received_amount - F.col("amount")).alias("dollars"), F.col(side).alias("deposit")))

    found = (offered.unionByName(asked, allowMissingColumns=True)
             .select("txn_date", "amount", "day", closest(F.col("amount").asc()).alias("below"), closest(F.col("amount").desc()).alias("above"))
             .where(F.col("txn_date").isNotNull())
             .select("txn_date", F.col("amount").alias("expected_amount"), F.least(ranked("below"), ranked("above")).alias("best"))
             .where(F.col("best").isNotNull())
             .groupBy("txn_date", "expected_amount").agg(F.min("best").alias("best")))
    return payments.join(found, ["txn_date", "expected_amount"]).select(
        F.col("txn_id").alias("internal_txn_id"), "customer_id", F.col("txn_date").alias("internal_date"), "expected_amount",
        F.col("best.deposit.txn_id").alias("bank_txn_id"), "best.deposit.bank_date", "best.deposit.received_amount",
        "best.deposit.transaction_type", "best.deposit.is_fraud")


def _last(column: str) -> tuple[Column, Column]:
    return F.col(column).isNull().alias(f"no_{column}"), F.col(column)


def _fitting_range(expected: Column, abs_tol: float, rel_tol: float) -> tuple[Column, Column]:
    """Two amounts next to the lowest and the highest one that fit `expected` by within_amount: no
    other double lies between each and the range's end, so that only they need the test itself.

    The difference of two amounts within a factor of two is exact. Below twice `abs_tol` it may be
    rounded, by half a step of `abs_tol` at most.
    """
    tol, step = F.greatest(F.lit(abs_tol), F.lit(rel_tol) * expected), math.ulp(abs_tol)
    low, high = expected - tol, expected + tol
    return (F.when(expected < F.lit(2 * abs_tol), low - F.lit(step / 2)).otherwise(low),
            F.when(within_amount(expected, high + F.lit(step), abs_tol, rel_tol), high + F.lit(step)).otherwise(high))


def candidate_counts(expected: DataFrame, received: DataFrame, settings: Sequence[tuple[int, float]], rel_tol: float) -> DataFrame:
    """Per ledger id (NULL ids as one group) the number of rows that match_candidates gives for
    each of the `settings` (days, abs_tol), as n_0, n_1 and so on; ids without any are left out.

    No pairs are made (see module doc), so the work grows with the rows. Amounts must be positive and
    `rel_tol` at most 0.5.
    """
    if not 0 <= rel_tol <= 0.5:
        raise ValueError("rel_tol must lie between 0 and 0.5")
    tolerances, days = sorted({a for _, a in settings}), max(d for d, _ in settings)
    grid = _amount_grid(tolerances[-1], rel_tol)
    band = lambda amount: F.floor(_cell(grid(amount)) / _BAND_CELLS)
    payments = expected.where(F.col("txn_date").isNotNull() & F.col("expected_amount").isNotNull())
    amount = F.col("expected_amount")

    def edges(abs_tol: float) -> list[Column]:
        """Where to read the running count, and its sign. Deposits have place 1 among equal amounts.
        A range that reaches into the next band also takes the rest of its first band."""
        low, high = _fitting_range(amount, abs_tol, rel_tol)
        fits = lambda edge: within_amount(amount, edge, abs_tol, rel_tol)
        edge = lambda sign, at, value, place: F.struct(
            F.lit(abs_tol).alias("abs_tol"), F.lit(sign).alias("sign"), at.alias("band"), value.alias("amount"), place.alias("place"))
        rest = edge(1, band(low), F.lit(math.inf), F.lit(2))
        return [edge(-1, band(low), low, F.when(fits(low), 0).otherwise(2)), edge(1, band(high), high, F.when(fits(high), 2).otherwise(0)),
                F.when(band(low) < band(high), rest)]

    asked = (payments.select("txn_date", "expected_amount").distinct()
             .select("txn_date", "expected_amount", F.explode(F.array(*[e for a in tolerances for e in edges(a)])).alias("edge"))
             .where(F.col("edge").isNotNull()).select("txn_date", "expected_amount", "edge.*"))
    # Each deposit is offered to the payments of every day within reach.
    offered = (received.where(F.col("bank_date").isNotNull() & F.col("received_amount").isNotNull())
               .groupBy("bank_date", F.col("received_amount").alias("amount")).agg(F.count(F.lit(1)).alias("deposits"))
               .withColumns({"band": band(F.col("amount")), "place": F.lit(1), "gap": F.explode(F.sequence(F.lit(-days), F.lit(days)))})
               .withColumn("txn_date", F.date_add("bank_date", F.col("gap"))).drop("bank_date"))
    so_far = Window.partitionBy("txn_date", "band").orderBy("amount", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = {d: F.sum(F.when(F.abs("gap") <= d, F.col("deposits"))).over(so_far) for d, _ in settings}
    read = (offered.unionByName(asked, allowMissingColumns=True)
            .select("txn_date", "expected_amount", "abs_tol", "sign", *[total.alias(f"within_{d}") for d, total in within.items()])
            .where(F.col("sign").isNotNull()))
    names = [f"n_{i}" for i in range(len(settings))]
    found = read.groupBy("txn_date", "expected_amount").agg(*[
        F.sum(F.when(F.col("abs_tol") == a, F.col("sign") * F.coalesce(f"within_{d}", F.lit(0))).otherwise(0)).alias(name)
        for name, (d, a) in zip(names, settings)])
    return (payments.join(found, ["txn_date", "expected_amount"]).groupBy(F.col("txn_id").alias("internal_txn_id"))
            .agg(*[F.sum(name).alias(name) for name in names]).where(F.greatest(*names, F.lit(0)) > 0))


def match_candidates(expected: DataFrame, received: DataFrame,
                     cfg: ReconConfig = ReconConfig(), split_hot_cells: bool = True,
                     carry_left: tuple[str, ...] = (), carry_right: tuple[str, ...] = (),
                     join_condition: Column | None = None, nearest_only: bool = False) -> DataFrame:
    """Every (payment, deposit) pair within the day window and amount tolerance.

    `expected` has txn_id, customer_id, txn_date, expected_amount; `received` has
    txn_id, bank_date, received_amount, transaction_type, is_fraud. Many-to-many,
    repeated rows give repeated pairs, ids are not compared. `carry_left` and
    `carry_right` name extra columns passed through from each side.

    Both sides must be stored tables (or checkpoints) unless `split_hot_cells` is off: an
    extra pass over their dates and amounts finds crowded cells and spreads them over several
    tasks (see module doc). Streams, which can't be counted, switch it off. `join_condition`,
    over carried columns, is added to the join itself (streams use it to bound their state).

    With `nearest_only`, each payment keeps only the pair that best_matches would choose for it
    (see module doc); the options for hot cells, carried columns and the join don't apply. Deposits
    whose amount_diff is the same double on the same side count as equally near only if their
    amounts are equal.
    """
    if nearest_only:
        return _with_differences(_nearest_pairs(expected, received, cfg))
    days, abs_tol, rel_tol = cfg.match_days, cfg.abs_tol, cfg.rel_tol
    width = 2 * days + 1
    grid = _amount_grid(abs_tol, rel_tol)
    tol = F.greatest(F.lit(abs_tol), F.lit(rel_tol) * F.col("expected_amount"))
    eps = F.lit(1e-6)

    left = (expected
            .where(F.col("txn_date").isNotNull() & F.col("expected_amount").isNotNull())
            .select(F.col("txn_id").alias("internal_txn_id"), "customer_id",
                    F.col("txn_date").alias("internal_date"), "expected_amount", *carry_left,
                    F.unix_date("txn_date").alias("_day"), tol.alias("_tol")))
    left = (left
            .withColumn("day_cell", F.explode(F.sequence(
                F.floor((F.col("_day") - days) / width), F.floor((F.col("_day") + days) / width))))
            .withColumn("amount_cell", F.explode(F.sequence(
                _cell(grid(F.col("expected_amount") - F.col("_tol")) - eps),
                _cell(grid(F.col("expected_amount") + F.col("_tol")) + eps))))
            .drop("_day", "_tol"))

    right = (received
             .where(F.col("bank_date").isNotNull() & F.col("received_amount").isNotNull())
             .select(F.col("txn_id").alias("bank_txn_id"), "bank_date", "received_amount",
                     "transaction_type", "is_fraud", *carry_right,
                     F.floor(F.unix_date("bank_date") / width).alias("day_cell"),
                     _cell(grid(F.col("received_amount"))).alias("amount_cell")))

    keys = ["day_cell", "amount_cell"]
    hot = _hot_cells(left.select(*keys), right.select(*keys), cfg) if split_hot_cells else None
    if hot is not None:
        left = _in_blocks(left, hot, "payment_block", "deposit_block")
        right = _in_blocks(right, hot, "deposit_block", "payment_block")
        keys = keys + ["payment_block", "deposit_block"]

    if join_condition is None:
        joined = left.join(right, keys, "inner")
    else:
        right = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                               for c in right.columns])
        on = join_condition
        for k in keys:
            on = on & (F.col(k) == F.col(f"_r_{k}"))
        joined = left.join(right, on, "inner")
    pairs = joined.where(
        within_days(F.col("internal_date"), F.col("bank_date"), days)
        & within_amount(F.col("expected_amount"), F.col("received_amount"), abs_tol, rel_tol))
    return _with_differences(pairs, (*carry_left, *carry_right))


def _with_differences(pairs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    diff = F.col("received_amount") - F.col("expected_amount")
    return pairs.select(
        "internal_txn_id", "bank_txn_id", "customer_id", "internal_date", "bank_date",
        "expected_amount", "received_amount",
        diff.alias("amount_diff"), F.abs(diff).alias("abs_amount_diff"),
        F.abs(F.datediff("bank_date", "internal_date")).cast("bigint").alias("abs_day_diff"),
        "transaction_type", "is_fraud", *carried)


def best_matches(candidates: DataFrame, key: str = "internal_txn_id",
                 order: tuple[str, ...] = BEST_MATCH_ORDER) -> DataFrame:
    """One row per ledger id (all NULL ids together): its best candidate, rn = 1.

    A row_number limited to 1 lets Spark keep only each partition's best row per
    id before the shuffle, so a hot id never brings all its candidates to one task.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (candidates.withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") == 1)
            .withColumn("rn", F.col("rn").cast("bigint")))


def _without_winners(rows: DataFrame, matches: DataFrame, won_col: str) -> DataFrame:
    """Rows whose txn_id is not among the non-NULL `won_col` values of `matches`.

    Rows with a NULL id can never equal a winner, so they bypass the join
    instead of all hashing to one shuffle partition.
    """
    won = (matches.select(F.col(won_col).alias("_won")).where(F.col("_won").isNotNull())
           .distinct())
    keyed = rows.where(F.col("txn_id").isNotNull())
    open_items = keyed.join(won, keyed["txn_id"] == won["_won"], "left_anti")
    return open_items.unionByName(rows.where(F.col("txn_id").isNull()))


def unmatched_expected(expected: DataFrame, matches: DataFrame) -> DataFrame:
    """Expected payments whose txn_id won no match; NULL ids always stay."""
    return _without_winners(expected, matches, "internal_txn_id")


def unmatched_received(received: DataFrame, matches: DataFrame) -> DataFrame:
    """Received deposits whose txn_id won no match; losing candidates stay."""
    return _without_winners(received, matches, "bank_txn_id")
