"""Follow-up reports on matches, unmatched items, deposits and risk flags.

Every report is a grouped aggregate; Spark pre-aggregates inside each task
before shuffling, so a busy key (the main collection account, a NULL id, a
prolific sender) costs one partial row per task rather than one task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.config import ReconConfig
from ledgermatch.functions import count_if_true, exact_sum
from ledgermatch.functions.aggregates import fixed_point, joined_sum, oversized
from ledgermatch.operators import matching, periods, risk
from ledgermatch.session import checkpoint_root


# ------------------------------------------------------------------ matches

def candidate_ambiguity(candidates: DataFrame) -> DataFrame:
    """Per ledger id (NULL ids as one group): candidates, distinct non-NULL bank
    ids, and how many candidates tie the best one on both day and dollar gap."""
    by_gap = (candidates.groupBy("internal_txn_id", "abs_day_diff", "abs_amount_diff")
              .agg(F.count(F.lit(1)).alias("n")))
    per_id = by_gap.groupBy("internal_txn_id").agg(
        F.sum("n").cast("bigint").alias("candidates"),
        F.min_by("n", F.struct("abs_day_diff", "abs_amount_diff")).cast("bigint").alias("tied_best"))
    distinct_ids = (candidates.groupBy("internal_txn_id")
                    .agg(F.count_distinct("bank_txn_id").cast("bigint").alias("distinct_bank_ids"))
                    .withColumnRenamed("internal_txn_id", "_id"))
    joined = per_id.join(distinct_ids, per_id["internal_txn_id"].eqNullSafe(distinct_ids["_id"]))
    return joined.select("internal_txn_id", "candidates", "distinct_bank_ids", "tied_best")


def multi_claimed_deposits(matches: DataFrame) -> DataFrame:
    """Bank ids chosen as best match by more than one ledger id."""
    return (matches.where(F.col("bank_txn_id").isNotNull())
            .groupBy("bank_txn_id")
            .agg(F.count(F.lit(1)).alias("claims"),
                 exact_sum("expected_amount").alias("claimed_expected_total"),
                 F.max("received_amount").alias("received_amount"))
            .where(F.col("claims") > 1))


def amount_band(gap: Column) -> Column:
    """'exact' for no gap, 'cents' up to $1.00, 'dollars' above."""
    return (F.when(gap == 0, F.lit("exact")).when(gap <= 1.0, F.lit("cents"))
            .otherwise(F.lit("dollars")))


def match_gap_distribution(matches: DataFrame) -> DataFrame:
    """Best matches counted by day gap and dollar-gap band."""
    return (matches.groupBy("abs_day_diff", amount_band(F.col("abs_amount_diff")).alias("amount_band"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 exact_sum("expected_amount").alias("expected_total")))


def monthly_match_rate(expected: DataFrame, matches: DataFrame) -> DataFrame:
    """Per month of the payment date: payments, matched payments (id won a
    match), their dollar totals and the matched share of rows."""
    won = (matches.where(F.col("internal_txn_id").isNotNull())
           .select(F.col("internal_txn_id").alias("_won")).distinct()
           .withColumn("_matched", F.lit(True)))
    keyed = expected.where(F.col("txn_id").isNotNull())
    # Rows with a NULL id are never matched and skip the join (see
    # matching._without_winners).
    marked = (keyed.join(won, keyed["txn_id"] == won["_won"], "left")
              .withColumn("_matched", F.coalesce("_matched", F.lit(False))).drop("_won")
              .unionByName(expected.where(F.col("txn_id").isNull())
                           .withColumn("_matched", F.lit(False))))
    return (marked.groupBy(periods.month_of(F.col("txn_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("expected_rows"),
                 count_if_true(F.col("_matched")).alias("matched_rows"),
                 exact_sum("expected_amount").alias("expected_total"),
                 exact_sum(F.when(F.col("_matched"), F.col("expected_amount"))).alias("matched_total"))
            .withColumn("match_rate", F.col("matched_rows") / F.col("expected_rows")))


def possible_double_postings(expected: DataFrame, max_gap_days: int = 1) -> DataFrame:
    """Pairs of different ids of one customer with the same amount, dated at most
    `max_gap_days` apart.

    Each payment is joined only with payments of the same customer, amount and a
    nearby day (the other side is copied to the neighbouring days), so no
    customer's payments are paired wholesale.
    """
    base = (expected.where(F.col("txn_id").isNotNull() & F.col("customer_id").isNotNull())
            .select("customer_id", "txn_id", "expected_amount", "txn_date").distinct())
    a = base.select("customer_id", "expected_amount", F.col("txn_id").alias("first_txn_id"),
                    F.col("txn_date").alias("_d1"))
    b = (base.select("customer_id", "expected_amount", F.col("txn_id").alias("second_txn_id"),
                     F.col("txn_date").alias("_d2"))
         .withColumn("_shift", F.explode(F.sequence(F.lit(-max_gap_days), F.lit(max_gap_days))))
         .withColumn("_d1", F.date_add("_d2", F.col("_shift"))))
    pairs = a.join(b, ["customer_id", "expected_amount", "_d1"]).where(
        F.col("first_txn_id") < F.col("second_txn_id"))
    return (pairs.groupBy("customer_id", "first_txn_id", "second_txn_id", "expected_amount")
            .agg(F.min(F.abs(F.col("_shift"))).cast("int").alias("day_gap"))
            .select("customer_id", "first_txn_id", "second_txn_id", "expected_amount", "day_gap"))


def match_parameter_sweep(expected: DataFrame, received: DataFrame,
                          days_grid=(0, 1, 2, 3, 5), abs_grid=(0.50, 1.00, 5.00),
                          rel_tol: float = 0.01) -> DataFrame:
    """Candidate pairs, matched ledger ids and unmatched ledger rows for each
    (days, abs_tol) on the grid.

    Candidates are counted per ledger id without making the pairs, whose number grows with the
    square of the rows. The counts are kept in the checkpoint folder, as two aggregates read them.
    """
    checkpoint_root(expected.sparkSession)
    grid = [(d, float(a)) for d in days_grid for a in abs_grid]
    counted = matching.candidate_counts(expected, received, grid, rel_tol).checkpoint()
    per_id = (counted.select("internal_txn_id", F.explode(F.array(*[
        F.struct(F.lit(d).alias("days"), F.lit(a).alias("abs_tol"), F.col(f"n_{i}").alias("n"))
        for i, (d, a) in enumerate(grid)])).alias("_s"))
        .select("internal_txn_id", "_s.*").where(F.col("n") > 0))
    counts = per_id.groupBy("days", "abs_tol").agg(
        F.sum("n").cast("bigint").alias("candidates"),
        F.count(F.lit(1)).cast("bigint").alias("matched_ids"))
    total_rows = expected.agg(F.count(F.lit(1)).alias("_total"))
    matched_rows = (expected.where(F.col("txn_id").isNotNull())
                    .join(per_id.where(F.col("internal_txn_id").isNotNull()),
                          F.col("txn_id") == F.col("internal_txn_id"))
                    .groupBy("days", "abs_tol").agg(F.count(F.lit(1)).alias("_matched_rows")))
    settings = F.array(*[F.struct(F.lit(d).alias("days"), F.lit(a).alias("abs_tol")) for d, a in grid])
    all_settings = total_rows.select("_total", F.explode(settings).alias("_s")).select(
        "_total", "_s.days", "_s.abs_tol")
    out = (all_settings.join(counts, ["days", "abs_tol"], "left")
           .join(matched_rows, ["days", "abs_tol"], "left"))
    return out.select(
        F.col("days").cast("int").alias("days"), F.col("abs_tol").cast("double").alias("abs_tol"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("matched_ids", F.lit(0)).cast("bigint").alias("matched_ids"),
        (F.col("_total") - F.coalesce("_matched_rows", F.lit(0))).cast("bigint")
        .alias("unmatched_ledger_rows"))


# ------------------------------------------------------------------ queue

AGE_BANDS = ((7, "0-7"), (30, "8-30"), (90, "31-90"))


def exception_aging(queue: DataFrame, as_of: date = date(2025, 1, 31)) -> DataFrame:
    """Open exceptions per type and age band (days from event date to `as_of`)."""
    age = F.datediff(F.lit(as_of), F.col("event_date"))
    band = F.when(age <= AGE_BANDS[0][0], F.lit(AGE_BANDS[0][1]))
    for limit, label in AGE_BANDS[1:]:
        band = band.when(age <= limit, F.lit(label))
    band = band.otherwise(F.lit("91+"))
    return (queue.groupBy("exception_type", band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("items"), exact_sum("amount").alias("amount_total")))


def unmatched_by_customer(unmatched_ledger: DataFrame) -> DataFrame:
    """Unmatched payments per customer (NULL customers as one row)."""
    return (unmatched_ledger.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 exact_sum("expected_amount").alias("amount_total"),
                 F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date")))


def top_unmatched_customers(by_customer: DataFrame, n: int = 20) -> DataFrame:
    """The `n` customers with the most unmatched dollars, ties by customer id."""
    top = (by_customer.where(F.col("customer_id").isNotNull())
           .orderBy(F.col("amount_total").desc_nulls_last(), F.col("customer_id").asc())
           .limit(n))
    w = Window.orderBy(F.col("amount_total").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "customer_id",
                      "items", "amount_total")


def high_risk_unmatched_deposits(bank: DataFrame, matches: DataFrame,
                                 cfg: ReconConfig = ReconConfig()) -> DataFrame:
    """Unmatched received deposits whose own risk tier is High or Medium."""
    scored = risk.score_risk(bank, cfg).withColumn("rule_count", risk.rule_count())
    received = (scored.where(F.col("txn_ts").isNotNull() & F.col("amount").isNotNull()
                             & (F.col("amount") > 0))
                .select("txn_id", F.col("txn_ts").cast("date").alias("bank_date"),
                        "sender_account", F.col("amount").alias("received_amount"),
                        "rule_count", "risk_tier", "is_fraud"))
    open_items = matching.unmatched_received(received, matches)
    return open_items.where(F.col("risk_tier").isin("High", "Medium"))


# ------------------------------------------------------------------ deposits

def receiver_daily_totals(received: DataFrame) -> DataFrame:
    """Deposits, dollars and fraud-labelled deposits per receiving account and day."""
    return (received.groupBy("receiver_account", "bank_date")
            .agg(F.count(F.lit(1)).alias("deposits"),
                 exact_sum("received_amount").alias("amount_total"),
                 count_if_true(F.col("is_fraud") == 1).alias("fraud_labelled")))


def collection_account_concentration(received: DataFrame) -> DataFrame:
    """Per month and receiving account: deposits, dollars, and their shares of
    the month's deposits and dollars (to watch the main collection account).

    Month totals are a small grouped aggregate joined back on the month, so no
    window has to hold a whole month of accounts in one task.
    """
    month = periods.month_of(F.col("bank_date")).alias("month")
    per_account = (received.groupBy(month, "receiver_account")
                   .agg(F.count(F.lit(1)).alias("deposits"),
                        exact_sum("received_amount").alias("amount_total")))
    per_month = (received.groupBy(periods.month_of(F.col("bank_date")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("_month_deposits"),
                      exact_sum("received_amount").alias("_month_amount")))
    return (per_account.join(per_month, "month")
            .select("month", "receiver_account", "deposits", "amount_total",
                    (F.col("deposits") / F.col("_month_deposits")).alias("deposit_share"),
                    F.try_divide(F.col("amount_total"), F.nullif(F.col("_month_amount"), F.lit(0.0)))
                    .alias("amount_share")))


def unmatched_trend_by_week(queue: DataFrame) -> DataFrame:
    """Open exceptions per week (starting Monday) of their event date and type."""
    week = F.date_trunc("week", F.col("event_date")).cast("date").alias("week")
    return (queue.groupBy(week, "exception_type")
            .agg(F.count(F.lit(1)).alias("items"), exact_sum("amount").alias("amount_total")))


def amount_anomaly_scores(received: DataFrame) -> DataFrame:
    """z-score of each deposit against its sender's mean and sample deviation.

    Sender statistics are a grouped aggregate joined back on the sender, so a
    very active sender is summarised in parallel instead of in one window task.
    """
    rows = received.where(F.col("sender_account").isNotNull())
    stats = (rows.groupBy("sender_account")
             .agg(F.count(F.lit(1)).alias("sender_rows"),
                  F.avg("received_amount").alias("_mean"),
                  F.stddev_samp("received_amount").alias("_sd"),
                  # Equal amounts can leave a tiny deviation from rounding.
                  (F.min("received_amount") < F.max("received_amount")).alias("_varies")))
    scored = rows.join(stats, "sender_account")
    z = F.when((F.col("sender_rows") >= 2) & F.col("_varies") & (F.col("_sd") != 0),
               (F.col("received_amount") - F.col("_mean")) / F.col("_sd"))
    return scored.select("txn_id", "sender_account", "bank_date", "received_amount",
                         "sender_rows", z.alias("z_score"))


def payment_method_mix_by_month(ledger: DataFrame) -> DataFrame:
    """Staged ledger rows and gross totals per month, method and status."""
    return (ledger.groupBy(periods.month_of(F.col("txn_date")).alias("month"),
                           "payment_method", "transaction_status")
            .agg(F.count(F.lit(1)).alias("rows"), exact_sum("gross_amount").alias("gross_total")))


# ------------------------------------------------------------------ risk

def risk_tier_by_month(flags: DataFrame) -> DataFrame:
    """Bank rows, fraud-labelled rows and amount per month and risk tier."""
    return (flags.groupBy(periods.month_of(F.col("txn_ts")).alias("month"), "risk_tier")
            .agg(F.count(F.lit(1)).alias("rows"),
                 count_if_true(F.col("is_fraud") == 1).alias("labelled_fraud"),
                 exact_sum("amount").alias("amount_total")))


def rule_hit_rates(flags: DataFrame) -> DataFrame:
    """Per rule: hits, hits with a label, fraud-labelled hits and precision.

    One pass over the flags computes all fifteen counts; the one-row result is
    then turned into five rows.
    """
    aggs = []
    for name, col in risk.RULES:
        hit = F.col(col) == 1
        aggs += [count_if_true(hit).alias(f"{name}__hits"),
                 count_if_true(hit & F.col("is_fraud").isNotNull()).alias(f"{name}__labelled"),
                 count_if_true(hit & (F.col("is_fraud") == 1)).alias(f"{name}__fraud")]
    one = flags.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"{name}__hits").alias("hits"),
                              F.col(f"{name}__labelled").alias("labelled_hits"),
                              F.col(f"{name}__fraud").alias("fraud_hits"))
                     for name, _ in risk.RULES])
    out = one.select(F.inline(rows))
    return out.withColumn("precision", F.when(F.col("labelled_hits") > 0,
                                              F.col("fraud_hits") / F.col("labelled_hits")))


def risk_tier_vs_label(flags: DataFrame) -> DataFrame:
    """Rows per risk tier and fraud label (NULL label as its own group)."""
    return flags.groupBy("risk_tier", "is_fraud").agg(F.count(F.lit(1)).alias("rows"))


SEGMENT_DIMENSIONS = ("merchant_category", "payment_channel", "device_used")


def fraud_rate_by_segment(bank: DataFrame, dimensions=SEGMENT_DIMENSIONS) -> DataFrame:
    """Fraud label rates per value of each segment dimension, in one scan
    (grouping sets); NULL values form their own group."""
    dims = list(dimensions)
    grouped = bank.groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if_true(F.col("is_fraud").isNotNull()).alias("labelled"),
        count_if_true(F.col("is_fraud") == 1).alias("fraud"),
        F.grouping_id(*dims).alias("_gid"))
    n = len(dims)
    dim_name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dim_name = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dim_name)
        value = F.when(F.col("_gid") == gid, F.col(d)).otherwise(value)
    return grouped.select(dim_name.alias("dimension"), value.alias("value"), "rows", "labelled",
                          "fraud", F.when(F.col("labelled") > 0,
                                          F.col("fraud") / F.col("labelled")).alias("fraud_rate"))


# Threshold grids of the tuning report (rule name, feature, comparison, grid).
THRESHOLD_GRIDS = (
    ("high_amount", "amount", ">=", (1000.0, 2500.0, 5000.0, 10000.0)),
    ("high_velocity", "velocity_score", ">=", (0.5, 0.6, 0.7, 0.8, 0.9)),
    ("geo_anomaly", "geo_anomaly_score", ">=", (0.5, 0.6, 0.7, 0.8, 0.9)),
    ("spend_deviation", "spending_deviation_score", ">=", (0.5, 0.6, 0.7, 0.8, 0.9)),
    ("rapid_repeat", "time_since_last_transaction", "<=", (10.0, 30.0, 60.0, 300.0)),
)


def rule_threshold_tuning(bank: DataFrame, grids=THRESHOLD_GRIDS) -> DataFrame:
    """For each rule, the grid threshold with the best F1 against the fraud
    label (ties to the smaller threshold), over labelled rows, in one scan."""
    labelled = bank.where(F.col("is_fraud").isNotNull())
    fraud = F.col("is_fraud") == 1
    aggs = [count_if_true(fraud).alias("_fraud_rows")]
    entries = []
    for rule, feature, op, grid in grids:
        for i, t in enumerate(grid):
            fires = F.col(feature) >= F.lit(t) if op == ">=" else F.col(feature) <= F.lit(t)
            aggs += [count_if_true(fires).alias(f"h{len(entries)}"),
                     count_if_true(fires & fraud).alias(f"f{len(entries)}")]
            entries.append((rule, t))
    one = labelled.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(float(t)).alias("threshold"),
                              F.col(f"h{i}").alias("hits"), F.col(f"f{i}").alias("fraud_hits"))
                     for i, (rule, t) in enumerate(entries)])
    scored = one.select("_fraud_rows", F.inline(rows)).withColumn(
        "f1", F.when(F.col("hits") + F.col("_fraud_rows") > 0,
                     2.0 * F.col("fraud_hits") / (F.col("hits") + F.col("_fraud_rows")))
        .otherwise(F.lit(0.0)))
    best = scored.groupBy("rule").agg(F.min_by(
        F.struct("threshold", "f1", "hits"),
        F.struct((-F.col("f1")).alias("neg_f1"), F.col("threshold"))).alias("b"))
    return best.select("rule", F.col("b.threshold").alias("best_threshold"),
                       F.col("b.f1").alias("f1"), F.col("b.hits").cast("bigint").alias("hits"))


def sender_rolling_activity(lines: DataFrame, window_hours: int = 24) -> DataFrame:
    """For each line, count and total the same sender's lines in the preceding
    `window_hours` hours, itself included: timestamps in (t - window, t].

    Lines are grouped by sender and window-sized time slice; each slice also sees
    a copy of the previous slice, which holds everything a window can reach back
    to. A busy sender is thus spread over many slices instead of one task. A line
    enters at its own time and leaves a window's length later, so that one running
    sum serves all lines of a slice.
    """
    span = window_hours * 3_600_000_000
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    base = (lines.where(F.col("sender_account").isNotNull() & F.col("txn_ts").isNotNull())
            .withColumn("_us", F.timestamp_diff("MICROSECOND", epoch, F.col("txn_ts")))
            .withColumn("_slice", F.floor(F.col("_us") / F.lit(span))))
    move = lambda rows, own, sign: rows.withColumns({"_own": F.lit(own), "_sign": F.lit(sign)})
    before = base.withColumn("_slice", F.col("_slice") + 1)
    moves = (move(base, True, 1).unionByName(move(before, False, 1))
             .unionByName(move(before.withColumn("_us", F.col("_us") + span), False, -1)))
    w = Window.partitionBy("sender_account", "_slice").orderBy("_us").rangeBetween(Window.unboundedPreceding, 0)

    def held(value: Column) -> tuple[Column, Column]:
        """Running total and count of the non-NULL values inside the window."""
        total = F.sum(F.when(F.col("_sign") > 0, value).otherwise(-value)).over(w)
        return total, F.sum(F.when(value.isNotNull(), F.col("_sign")).otherwise(0)).over(w)

    fixed, fixed_rows = held(fixed_point(F.col("amount")))
    large, large_rows = held(oversized(F.col("amount")))
    return (moves.withColumn("tx_24h", F.sum("_sign").over(w))
            .withColumns({"_fixed": fixed.cast("double"), "_fixed_rows": fixed_rows, "_large": large, "_large_rows": large_rows})
            .withColumn("amount_24h", F.when(F.col("_large_rows") > 0, F.coalesce("_fixed", F.lit(0.0)) + F.col("_large"))
                        .when(F.col("_fixed_rows") > 0, F.col("_fixed")))
            .where(F.col("_own"))
            .select("file_id", "line_no", "sender_account", "txn_ts",
                    F.col("tx_24h").cast("bigint"), "amount_24h"))


def fraud_alert_cases(lines: DataFrame, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """A sender's High and Medium lines grouped into cases: a line at most `gap` after the one
    before it belongs to the same case.

    `lines` are scored distinct lines; those without sender or time are left out. Lines in one
    slice of time as long as the gap always belong together, so each slice is first summed up
    to one row, in every task before the shuffle, and only these rows are put in order.
    """
    span = gap // timedelta(microseconds=1)
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    micros = lambda time: F.timestamp_diff("MICROSECOND", epoch, time)
    risky = lines.where(F.col("risk_tier").isin("High", "Medium") & F.col("sender_account").isNotNull() & F.col("txn_ts").isNotNull())
    slices = risky.groupBy("sender_account", F.floor(micros(F.col("txn_ts")) / F.lit(span)).alias("_slice")).agg(
        F.min("txn_ts").alias("_from"), F.max("txn_ts").alias("_to"), F.count(F.lit(1)).alias("_lines"),
        count_if_true(F.col("risk_tier") == "High").alias("_high"), count_if_true(F.col("is_fraud") == 1).alias("_fraud"),
        F.sum(fixed_point(F.col("amount"))).alias("_fixed"), F.sum(oversized(F.col("amount"))).alias("_large"))
    in_order = Window.partitionBy("sender_account").orderBy("_slice")
    starts = micros(F.col("_from")) - micros(F.lag("_to").over(in_order)) > F.lit(span)
    cases = slices.withColumn("_starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn("_case", F.sum("_starts").over(in_order))
    return cases.groupBy("sender_account", "_case").agg(
        F.min("_from").alias("case_start"), F.max("_to").alias("case_end"), F.sum("_lines").alias("lines"), F.sum("_high").alias("high_lines"),
        F.sum("_fraud").alias("fraud_labelled"), joined_sum(F.sum("_fixed"), F.sum("_large")).alias("amount_total")).drop("_case")


def skipped_payment_months(expected: DataFrame, end_month: date = date(2024, 12, 1)) -> DataFrame:
    """Paid months of a customer that are followed by months without payment.

    Several payments in a month count once. After the last paid month, the months up to and
    including `end_month` are skipped, and next_paid_month is NULL. Payments without a customer
    are left out.
    """
    paid = expected.where("customer_id is not null").select("customer_id", periods.month_of(F.col("txn_date")).alias("last_paid_month")).distinct()
    following = F.lead("last_paid_month").over(Window.partitionBy("customer_id").orderBy("last_paid_month"))
    number = lambda month: F.year(month) * 12 + F.month(month)
    until = F.coalesce(number(F.col("next_paid_month")) - 1, F.lit(end_month.year * 12 + end_month.month))
    return (paid.withColumn("next_paid_month", following)
            .withColumn("months_skipped", (until - number(F.col("last_paid_month"))).cast("int")).where("months_skipped > 0"))
