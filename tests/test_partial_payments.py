"""Payments settled by several deposits, against trying every set. All rows are made up."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
import pytest

from ledgermatch.operators.partial import best_set, partial_payments

PAYMENTS = "file_id long, line_no long, txn_id string, customer_id string, txn_date date, expected_amount double, payment_method string"
DEPOSITS = "deposit_id long, customer_id string, deposit_date date, amount double, counter_city string, total string, target int"


def cents(amount):
    return int((Decimal(repr(amount)) * 100).quantize(Decimal(1), ROUND_HALF_UP))


def brute(amounts, target):
    """(gap, number, ids) of the best of all sets of two or three."""
    return min(((abs(sum(amounts[i] for i in ids) - target), n, ids) for n in (2, 3) for ids in combinations(sorted(amounts), n)), default=None)


def test_best_set_equals_trying_all():
    rng = random.Random(1)
    for _ in range(1500):
        amounts = dict(zip(rng.sample(range(100), rng.randrange(2, 12)), (rng.choice([100, 200, 250, rng.randrange(1, 900)]) for _ in range(12))))
        target = rng.randrange(1, 1500)
        gap, ids = best_set(np.array(list(amounts.values())), np.array(list(amounts)), target)
        assert (gap, len(ids), ids) == brute(amounts, target)


@pytest.mark.parametrize("amounts", [range(3, 4003), range(3, 8003, 2)])
def test_best_set_among_thousands(amounts):
    amounts = np.array(amounts)
    ids = np.random.default_rng(2).permutation(len(amounts))
    gap, found = best_set(amounts, ids, 5001)
    assert gap == 0 and len(found) == (2 if amounts[1] - amounts[0] == 1 else 3)
    assert amounts[np.isin(ids, found)].sum() == 5001


def test_payments_equal_trying_all(spark):
    rng = random.Random(3)
    day = date(2024, 3, 1)
    payments = [(1, i, f"T{i}", rng.choice(["A", "B", "a", None]), day + timedelta(rng.randrange(12)), rng.choice([10.0, 100.0, 250.5, 20000.0, 99.99]), "Cash") for i in range(60)]
    deposits = [(i, rng.choice(["A ", "B", " a", "", None]), rng.choice([None, *[day + timedelta(rng.randrange(12)) for _ in range(20)]]),
                 rng.choice([None, -5.0, 0.0, float("nan"), float("inf"), 1e300, 50.0, 49.995, 5.0, 33.33, 150.5, 9900.0, 10100.0]), "x", "y", 7) for i in range(110)]
    # One customer with very many deposits within a few days.
    payments += [(2, 1, None, "busy", day, 123.45, None), (2, 1, None, "busy", day, 123.45, None), (2, 2, "T", "busy", day, 1e200, None)]
    deposits += [(1000 + i, "busy", day + timedelta(i % 4), 61.0 + i % 3, None, None, None) for i in range(5000)]

    def expected(payment):
        customer, when, amount = payment[3:6]
        own = {d[0]: cents(d[3]) for d in deposits if customer and d[1] and d[1].strip() == customer and d[2] and abs((d[2] - when).days) <= 3
               and d[3] and 0 < d[3] < 1e15}
        if customer == "busy":
            own = {i: c for i, c in own.items() if i < 1006}
        found = brute(own, cents(amount)) if amount < 1e15 else None
        if found and 100 * found[0] <= max(10_000, cents(amount)):
            total = sum(own[i] for i in found[2])
            return [(*payment[:6], found[1], list(found[2]), total / 100, (total - cents(amount)) / 100)]
        return []

    rows = partial_payments(spark.createDataFrame(payments, PAYMENTS), spark.createDataFrame(deposits, DEPOSITS)).collect()
    want = [row for p in payments for row in expected(p)]
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, want)) and len(want) > 10


def test_without_rows(spark):
    assert partial_payments(spark.createDataFrame([], PAYMENTS), spark.createDataFrame([], DEPOSITS)).count() == 0


def test_deposits_are_not_broadcast_once_for_every_day(spark):
    """The table's size does not tell how many rows its deposits become."""
    payments = spark.range(1).selectExpr("id as file_id", "id as line_no", "'T' as txn_id", "concat('C', id div 9) as customer_id", "date_from_unix_date(int(id div 9)) as txn_date", "30d as expected_amount")
    deposits = spark.range(1, 3).selectExpr("id as deposit_id", "concat('C', id div 9) as customer_id", "date_from_unix_date(int(id div 9)) as deposit_date", "10d * id as amount")
    found = partial_payments(payments, deposits)
    assert found._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") == 2
    assert [sorted(row.deposit_ids) for row in found.collect()] == [[1, 2]]
