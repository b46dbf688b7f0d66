"""Account links, queue changes, closed months, fraud cases and skipped months, on made-up rows."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

from ledgermatch.operators import history, insights, queue

LEDGER = "txn_id string, customer_id string, txn_date date, expected_amount double, payment_method string, loaded_at timestamp_ntz"
BANK = "txn_id string, bank_date date, sender_account string, received_amount double, transaction_type string, is_fraud int, loaded_at timestamp_ntz"
DAY = date(2024, 5, 1)
NOON = datetime(2024, 5, 10, 12)


def _sides(spark, seed, count=120):
    rng = random.Random(seed)
    amount = lambda: rng.choice([20.0, 20.5, 100.0, 101.5, 3000.0, 3020.0])
    day = lambda: DAY + timedelta(rng.randrange(15))
    loaded = lambda: NOON + timedelta(days=rng.randrange(-3, 4))
    ledger = [(rng.choice([None, f"T{rng.randrange(80)}"]), rng.choice([None, "u", "U", "c1", "c2"]), day(), amount(), "Cash", loaded()) for _ in range(count)]
    bank = [(rng.choice([None, f"B{rng.randrange(90)}"]), day(), rng.choice([None, "a", "A", "b", "c"]), amount(), "deposit", 0, loaded()) for _ in range(count)]
    return ledger + ledger[:5], bank + bank[:5], spark.createDataFrame(ledger + ledger[:5], LEDGER).checkpoint(), spark.createDataFrame(bank + bank[:5], BANK).checkpoint()


def test_queue_changes_lead_from_one_queue_to_the_other(spark):
    _, _, expected, received = _sides(spark, 2)
    times = NOON - timedelta(days=1), NOON + timedelta(days=2)
    before, after = (Counter(tuple(r) for r in queue.open_items(*[s.where(f"loaded_at < timestamp_ntz'{t}'").checkpoint() for s in (expected, received)]).collect())
                     for t in times)
    changes = history.queue_changes(expected, received, *times).collect()
    signed = Counter()
    for change, *row, items in changes:
        signed[tuple(row)] += items if change == "OPENED" else -items
        assert items > 0
    assert len(signed) == len(changes) and {r[0] for r in changes} == {"OPENED", "RESOLVED"}
    assert all(before[r] + signed[r] == after[r] for r in before | after | signed)
    assert history.queue_changes(expected, received, times[0], times[0]).count() == 0


def test_closed_months(spark):
    close = datetime(2024, 2, 6)
    early, late = close - timedelta(microseconds=1), close
    ledger = spark.createDataFrame([
        (date(2024, 1, 5), 2.0, 100.0, early), (date(2024, 1, 31), 1.0, 50.005, late), (date(2024, 1, 9), None, 1.0, late),
        (None, 1.0, 1.0, early), (date(2024, 3, 1), None, 5.0, datetime(2024, 3, 2)),
    ], "txn_date date, quantity double, price double, loaded_at timestamp_ntz")
    bank = spark.createDataFrame([
        (datetime(2024, 1, 31, 23, 59), 300.0, early), (datetime(2024, 1, 1), -10.0, late), (datetime(2023, 12, 31), 7.0, datetime(2024, 1, 6)), (None, 9.0, late),
    ], "txn_ts timestamp_ntz, amount double, loaded_at timestamp_ntz")
    assert {tuple(r) for r in history.month_restatement(ledger, bank).collect()} == {
        (date(2023, 12, 1), None, None, "Missing internal records", None, 7.0, "Missing internal records", 1),
        (date(2024, 1, 1), 200.0, 300.0, "Within tolerance", 250.005, 290.0, "Within tolerance", 3),
        (date(2024, 3, 1), None, None, "Missing internal records", None, None, "Missing internal records", 0),
    }


def test_fraud_cases(spark):
    start = datetime(2024, 1, 1, 10)
    at = lambda hours, micros=0: start + timedelta(hours=hours, microseconds=micros)
    rows = [
        ("A", at(0), "High", 1, 5.0), ("A", at(0), "Medium", None, -1.5), ("A", at(24), "High", 0, None),  # exactly a day apart
        ("A", at(12), "Low", 1, 99.0), ("A", at(48, 1), "High", 1, None),  # a microsecond too late
        ("a", at(0), "High", 1, 1.0), (None, at(0), "High", 1, 1.0), ("A", None, "High", 1, 1.0),
        *[("long", at(20 * i), "Medium", 0, 0.1) for i in range(100)],
    ]
    lines = spark.createDataFrame(rows, "sender_account string, txn_ts timestamp_ntz, risk_tier string, is_fraud int, amount double")
    assert {tuple(r) for r in insights.fraud_alert_cases(lines).collect()} == {
        ("A", at(0), at(24), 3, 2, 1, 3.5), ("A", at(48, 1), at(48, 1), 1, 1, 1, None), ("a", at(0), at(0), 1, 1, 1, 1.0), ("long", at(0), at(1980), 100, 0, 0, 10.0)}
    assert insights.fraud_alert_cases(lines.where("false")).count() == 0


def test_skipped_months(spark):
    rows = [("A", date(2024, 1, 31)), ("A", date(2024, 1, 1)), ("A", date(2024, 2, 1)), ("A", date(2024, 6, 9)),
            ("B", date(2024, 11, 30)), ("C", date(2024, 12, 1)), ("D", date(2025, 3, 1)), ("D", date(2023, 12, 1)), ("a", date(2024, 10, 5)), (None, date(2024, 1, 1))]
    found = insights.skipped_payment_months(spark.createDataFrame(rows, "customer_id string, txn_date date"))
    assert {tuple(r) for r in found.collect()} == {
        ("A", date(2024, 2, 1), date(2024, 6, 1), 3), ("A", date(2024, 6, 1), None, 6), ("B", date(2024, 11, 1), None, 1),
        ("D", date(2023, 12, 1), date(2025, 3, 1), 14), ("a", date(2024, 10, 1), None, 2)}
