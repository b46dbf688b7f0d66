"""Reports on small made-up frames, with answers worked out by hand."""

from datetime import date, datetime

import pytest

from ledgermatch.operators import insights, periods

DAY = date(2024, 1, 10)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, expected):
    assert rows(df) == sorted(expected, key=repr)


def test_undated_totals_never_meet(spark):
    ledger = spark.createDataFrame([(DAY, 100.0), (None, 5.0)], "d date, a double")
    bank = spark.createDataFrame([(date(2024, 1, 31), 150.0), (None, 5.0)], "d date, a double")
    same(periods.compare_totals(ledger, "d", "a", bank, "d", "a", "month", 100.0, grain="month"), [
        (date(2024, 1, 1), 1, 100.0, 1, 150.0, "Within tolerance"), (None, 1, 5.0, None, None, "Missing bank deposits"), (None, None, None, 1, 5.0, "Missing internal records")])


def test_unmatched_by_customer(spark):
    open_items = spark.createDataFrame([("A", 10.0, DAY), ("A", 5.5, date(2024, 1, 2)), (None, 7.0, DAY), ("B", 15.5, DAY), ("C", 1.0, DAY)],
                                       "customer_id string, expected_amount double, txn_date date")
    by_customer = insights.unmatched_by_customer(open_items)
    same(by_customer, [("A", 2, 15.5, date(2024, 1, 2), DAY), (None, 1, 7.0, DAY, DAY), ("B", 1, 15.5, DAY, DAY), ("C", 1, 1.0, DAY, DAY)])
    top = [r["customer_id"] for r in insights.top_unmatched_customers(by_customer, 2).collect()]
    assert sorted(top) == ["A", "B"]


def test_exception_aging_bands(spark):
    queue = spark.createDataFrame([("X", date(2025, 1, 24), 1.0), ("X", date(2025, 1, 23), 2.0), ("X", date(2025, 1, 1), 4.0), ("X", date(2024, 12, 31), None), ("Y", date(2024, 11, 1), 3.0)],
                                  "exception_type string, event_date date, amount double")
    same(insights.exception_aging(queue), [("X", "0-7", 1, 1.0), ("X", "8-30", 2, 6.0), ("X", "31-90", 1, None), ("Y", "91+", 1, 3.0)])


def test_candidate_ambiguity(spark):
    candidates = spark.createDataFrame([("T", "B1", 0, 1.0), ("T", "B2", 0, 1.0), ("T", "B2", 1, 0.0), ("U", None, 2, 0.5), (None, "B1", 0, 0.0)],
                                       "internal_txn_id string, bank_txn_id string, abs_day_diff long, abs_amount_diff double")
    same(insights.candidate_ambiguity(candidates), [("T", 3, 2, 2), ("U", 1, 0, 1), (None, 1, 1, 1)])


def test_double_postings(spark):
    paid = spark.createDataFrame([("T1", "A", DAY, 50.0), ("T2", "A", date(2024, 1, 11), 50.0), ("T3", "A", DAY, 51.0), ("T4", "B", DAY, 50.0), ("T1", "A", DAY, 50.0)],
                                 "txn_id string, customer_id string, txn_date date, expected_amount double")
    same(insights.possible_double_postings(paid), [("A", "T1", "T2", 50.0, 1)])


MATCHES = "internal_txn_id string, bank_txn_id string, expected_amount double, received_amount double, abs_day_diff int, abs_amount_diff double"


def test_multi_claimed_deposits_and_gaps(spark):
    matches = spark.createDataFrame([("T1", "B1", 10.0, 10.0, 0, 0.0), ("T2", "B1", 11.0, 10.0, 0, 1.0), ("T3", "B2", 300.0, 302.0, 2, 2.0),
                                     ("T4", None, 5.0, 5.0, 0, 0.0), (None, None, 6.0, 6.0, 0, 0.0)], MATCHES)
    same(insights.multi_claimed_deposits(matches), [("B1", 2, 21.0, 10.0)])
    same(insights.match_gap_distribution(matches), [(0, "exact", 3, 21.0), (0, "cents", 1, 11.0), (2, "dollars", 1, 300.0)])


def test_monthly_match_rate(spark):
    expected = spark.createDataFrame([("T1", DAY, 10.0), ("T1", DAY, 20.0), ("T2", DAY, 30.0), (None, DAY, 40.0), ("T3", date(2024, 2, 1), 5.0)],
                                     "txn_id string, txn_date date, expected_amount double")
    matches = spark.createDataFrame([("T1", "B1", 10.0, 10.0, 0, 0.0), (None, "B2", 40.0, 40.0, 0, 0.0)], MATCHES)
    same(insights.monthly_match_rate(expected, matches), [(date(2024, 1, 1), 4, 2, 100.0, 30.0, 0.5), (date(2024, 2, 1), 1, 0, 5.0, None, 0.0)])


def test_receiving_accounts(spark):
    received = spark.createDataFrame([("R1", DAY, 30.0, 1), ("R1", DAY, 30.0, None), ("R1", date(2024, 1, 11), 20.0, 0), (None, DAY, 20.0, 1)],
                                     "receiver_account string, bank_date date, received_amount double, is_fraud int")
    same(insights.receiver_daily_totals(received), [("R1", DAY, 2, 60.0, 1), ("R1", date(2024, 1, 11), 1, 20.0, 0), (None, DAY, 1, 20.0, 1)])
    january = date(2024, 1, 1)
    same(insights.collection_account_concentration(received), [(january, "R1", 3, 80.0, 0.75, 0.8), (january, None, 1, 20.0, 0.25, 0.2)])


def test_weeks_start_on_monday(spark):
    queue = spark.createDataFrame([("X", date(2024, 1, 8), 1.0), ("X", date(2024, 1, 14), 2.0), ("X", date(2024, 1, 15), 4.0), ("Y", date(2024, 1, 14), None)],
                                  "exception_type string, event_date date, amount double")
    same(insights.unmatched_trend_by_week(queue), [(date(2024, 1, 8), "X", 2, 3.0), (date(2024, 1, 15), "X", 1, 4.0), (date(2024, 1, 8), "Y", 1, None)])


def test_payment_method_mix(spark):
    ledger = spark.createDataFrame([(DAY, "Cash", "completed", 5.0), (DAY, "Cash", "completed", None), (DAY, "Cash", "failed", 1.0), (None, None, None, 2.0)],
                                   "txn_date date, payment_method string, transaction_status string, gross_amount double")
    january = date(2024, 1, 1)
    same(insights.payment_method_mix_by_month(ledger), [(january, "Cash", "completed", 2, 5.0), (january, "Cash", "failed", 1, 1.0), (None, None, None, 1, 2.0)])


def test_risk_reports(spark):
    at = datetime(2024, 1, 10, 9)
    flags = spark.createDataFrame([("High", at, 1, 10.0, 1, 1, 1, 0, 0), ("High", at, 0, 20.0, 1, 1, 1, 0, 0), ("Low", at, None, 5.0, 1, 0, 0, 0, 0), ("Low", None, None, None, 0, 0, 0, 1, 0)],
                                  "risk_tier string, txn_ts timestamp_ntz, is_fraud int, amount double, rule_high_amount int, rule_high_velocity int, "
                                  "rule_geo_anomaly int, rule_spend_deviation int, rule_rapid_repeat int")
    same(insights.risk_tier_by_month(flags), [(date(2024, 1, 1), "High", 2, 1, 30.0), (date(2024, 1, 1), "Low", 1, 0, 5.0), (None, "Low", 1, 0, None)])
    same(insights.rule_hit_rates(flags), [("high_amount", 3, 2, 1, 0.5), ("high_velocity", 2, 2, 1, 0.5), ("geo_anomaly", 2, 2, 1, 0.5),
                                          ("spend_deviation", 1, 0, 0, None), ("rapid_repeat", 0, 0, 0, None)])
    same(insights.risk_tier_vs_label(flags), [("High", 1, 1), ("High", 0, 1), ("Low", None, 2)])


def test_fraud_rate_by_segment(spark):
    bank = spark.createDataFrame([("food", None, 1), ("food", "web", 0), (None, "web", None)], "merchant_category string, payment_channel string, is_fraud int")
    same(insights.fraud_rate_by_segment(bank, ("merchant_category", "payment_channel")), [
        ("merchant_category", "food", 2, 2, 1, 0.5), ("merchant_category", None, 1, 0, 0, None),
        ("payment_channel", "web", 2, 1, 0, 0.0), ("payment_channel", None, 1, 1, 1, 1.0)])


def test_threshold_tuning(spark):
    bank = spark.createDataFrame([(10.0, 1.0, 1), (6.0, 9.0, 1), (5.0, 9.0, 0), (99.0, 1.0, None)], "amount double, wait double, is_fraud int")
    grids = (("amount", "amount", ">=", (5.0, 6.0, 10.0)), ("wait", "wait", "<=", (0.5, 0.7)))
    # From 6 on the rule finds both frauds and nothing else; no wait is short enough, so the smaller threshold wins.
    same(insights.rule_threshold_tuning(bank, grids), [("amount", 6.0, 1.0, 2), ("wait", 0.5, 0.0, 0)])


def test_high_risk_unmatched_deposits(spark):
    from ledgermatch.operators import staging
    from tests import golden

    bank = staging.stage_bank(golden.bank_frame(spark))
    found = lambda won: [r["txn_id"] for r in insights.high_risk_unmatched_deposits(bank, spark.createDataFrame(won, "bank_txn_id string")).orderBy("txn_id").collect()]
    # B9 breaks two rules but has no date; no other deposit breaks more than one.
    assert found([("B7",)]) == ["B1", "B3"]
    assert found([("B1",), (None,)]) == ["B3"]
