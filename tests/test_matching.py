"""The bucketed tolerance join against a brute-force pairing, and its plan."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgermatch.config import ReconConfig
from ledgermatch.operators import insights, matching


def _brute(left, right, days, a, r):
    out = []
    for lid, ld, e in left:
        for rid, rd, x in right:
            if abs((rd - ld).days) <= days and abs(x - e) <= max(a, r * e):
                out.append((lid, rid))
    return sorted(out)


def _frames(spark, left, right):
    e = spark.createDataFrame([(i, "C", d, v) for i, d, v in left],
                              "txn_id string, customer_id string, txn_date date, expected_amount double")
    b = spark.createDataFrame([(i, d, v, "deposit", 0) for i, d, v in right],
                              "txn_id string, bank_date date, received_amount double, "
                              "transaction_type string, is_fraud int")
    return e, b


def _random_side(rng, n, prefix):
    base = date(2024, 1, 1)
    amounts = [rng.choice([0.5, 1.0, 1.14, 2.14, 99.5, 100.0, 101.0, 250.0, 1000.0, 10000.0])
               * rng.choice([1, 1, 1.003, 0.997, 1.01, 0.99]) for _ in range(n)]
    return [(f"{prefix}{i}", base + timedelta(days=rng.randint(0, 12)), round(amounts[i], 2))
            for i in range(n)]


@settings(max_examples=8, deadline=None)
@given(seed=st.integers(0, 10_000), days=st.integers(0, 4),
       a=st.sampled_from([0.0, 0.5, 1.0, 5.0]), r=st.sampled_from([0.0, 0.01, 0.05]))
def test_bucketed_join_equals_brute_force(spark, seed, days, a, r):
    rng = random.Random(seed)
    left, right = _random_side(rng, 40, "L"), _random_side(rng, 60, "R")
    e, b = _frames(spark, left, right)
    cfg = ReconConfig(match_days=days, abs_tol=a, rel_tol=r)
    got = sorted((x.internal_txn_id, x.bank_txn_id)
                 for x in matching.match_candidates(e, b, cfg).collect())
    assert got == _brute(left, right, days, a, r)


@settings(max_examples=8, deadline=None)
@given(seed=st.integers(0, 10_000), days=st.integers(0, 4),
       a=st.sampled_from([0.0, 0.5, 1.0, 5.0]), r=st.sampled_from([0.0, 0.01, 0.05]))
def test_nearest_pairs_give_the_best_matches(spark, seed, days, a, r):
    rng = random.Random(seed)
    ids = lambda side: [(rng.choice([None, i, i, side[0][0]]), d, v) for i, d, v in side]
    e, b = _frames(spark, ids(_random_side(rng, 60, "L")), ids(_random_side(rng, 90, "R")))
    b = b.withColumn("is_fraud", F.expr("CASE WHEN hash(received_amount) % 3 <> 0 THEN abs(hash(txn_id, received_amount)) % 2 END"))
    b = b.unionByName(b.withColumn("transaction_type", F.lit("atm"))).checkpoint()
    cfg = ReconConfig(match_days=days, abs_tol=a, rel_tol=r)
    nearest = matching.match_candidates(e, b, cfg, nearest_only=True)
    assert nearest.count() <= e.count()
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(matching.best_matches(nearest)) == rows(matching.best_matches(matching.match_candidates(e, b, cfg)))


@pytest.mark.parametrize("payments, deposits", [(30, 90), (120, 2), (3, 100)])
def test_hot_cells_are_split_without_changing_pairs(spark, payments, deposits):
    rng = random.Random(3)
    left = [(f"L{i}", date(2024, 1, 1), 200.0) for i in range(payments)] + _random_side(rng, 9, "Y")
    right = [(f"R{i}", date(2024, 1, 1) + timedelta(days=rng.randint(0, 2)), 200.0)
             for i in range(deposits)] + _random_side(rng, 20, "X")
    e, b = (side.checkpoint() for side in _frames(spark, left, right))
    joined = matching.match_candidates(e, b, ReconConfig(hot_cell_rows=10))
    got = sorted((x.internal_txn_id, x.bank_txn_id) for x in joined.collect())
    assert got == _brute(left, right, 3, 1.0, 0.01)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "payment_block" in plan
    assert "payment_block" not in matching.match_candidates(e, b)._jdf.queryExecution().toString()


def test_parameter_sweep_counts(spark):
    day = date(2024, 1, 10)
    e, b = _frames(spark, [("L1", day, 20.0), ("L2", day, 20.0), ("L3", day, 90.0)],
                   [("R1", day, 20.0), ("R2", day + timedelta(days=2), 20.75), ("R3", day, 24.0)])
    rows = insights.match_parameter_sweep(e, b, (0, 2), (0.5, 1.0, 5.0)).collect()
    assert {(r.days, r.abs_tol): (r.candidates, r.matched_ids, r.unmatched_ledger_rows) for r in rows} == {
        (0, 0.5): (2, 2, 1), (0, 1.0): (2, 2, 1), (0, 5.0): (4, 2, 1),
        (2, 0.5): (2, 2, 1), (2, 1.0): (4, 2, 1), (2, 5.0): (6, 2, 1)}


def test_candidates_are_counted_like_pairs_at_the_edges_of_the_tolerance(spark):
    # Made-up cents around the tolerances, with the neighbouring doubles of each sum and difference.
    rng = random.Random(11)
    day, grid = date(2024, 1, 10), [(0, 0.5), (0, 5.0), (2, 1.0), (2, 5.0)]
    cents = [rng.randint(1, 1200) for _ in range(150)] + [rng.randint(9_000, 120_000) for _ in range(60)]
    left = [(f"L{i % 170}", day + timedelta(days=i % 3), c / 100) for i, c in enumerate(cents)]
    edges = [x for _, _, e in left for a in (0.5, 1.0, 5.0) for x in (e - max(a, 0.01 * e), e + max(a, 0.01 * e))]
    near = [y for x in edges for y in (x, round(x, 2), math.nextafter(x, 0), math.nextafter(x, math.inf)) if y > 0]
    right = [(f"R{i}", day + timedelta(days=i % 4), x) for i, x in enumerate(near)]
    counted = matching.candidate_counts(*_frames(spark, left, right), grid, 0.01).collect()
    for i, (days, a) in enumerate(grid):
        pairs = Counter(pair[0] for pair in _brute(left, right, days, a, 0.01))
        assert {r.internal_txn_id: r[f"n_{i}"] for r in counted if r[f"n_{i}"]} == pairs


def test_parameter_sweep_makes_no_pairs(spark, monkeypatch):
    monkeypatch.setattr(matching, "match_candidates", lambda *args, **options: pytest.fail("pairs were made"))
    day = date(2024, 1, 10)
    sides = _frames(spark, [(None, day, 20.0)] * 3, [("R", day, 20.0)] * 4)
    assert {tuple(r) for r in insights.match_parameter_sweep(*sides, (0,), (1.0,)).collect()} == {(0, 1.0, 12, 1, 3)}


def test_plan_has_no_pairwise_join(spark):
    rng = random.Random(5)
    e, b = _frames(spark, _random_side(rng, 10, "L"), _random_side(rng, 10, "R"))
    plan = matching.match_candidates(e, b)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_best_match_prunes_before_shuffle(spark):
    rng = random.Random(9)
    e, b = _frames(spark, _random_side(rng, 10, "L"), _random_side(rng, 10, "R"))
    best = matching.best_matches(matching.match_candidates(e, b))
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
