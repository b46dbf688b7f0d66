"""Estimates checked against exact answers computed here."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgermatch.plans import queries as Q
from tests.conftest import data_dir

SCALE = "sf0.01"


def _month(d):
    return d.replace(day=1)


def test_distinct_senders_within_five_percent(spark):
    rows = Q.received_deposits(spark, data_dir(SCALE)).collect()
    senders = defaultdict(set)
    for r in rows:
        if r.sender_account is not None:
            senders[_month(r.bank_date)].add(r.sender_account)
    got = {r.month: r for r in Q.approx_distinct_senders_by_month(spark, data_dir(SCALE)).collect()}
    assert set(got) == set(senders)
    for m, exact in senders.items():
        assert abs(got[m].senders_estimate - len(exact)) <= 0.05 * len(exact)


def test_quantiles_within_one_percent_rank(spark):
    rows = Q.received_deposits(spark, data_dir(SCALE)).collect()
    by_month = defaultdict(list)
    for r in rows:
        by_month[_month(r.bank_date)].append(r.received_amount)
    for r in Q.approx_amount_quantiles_by_month(spark, data_dir(SCALE)).collect():
        values = sorted(by_month[r.month])
        assert r.rows == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * len(values)
            slack = 0.01 * len(values)
            assert lo - slack <= target <= hi + slack


def test_top_receivers(spark):
    rows = Q.received_deposits(spark, data_dir(SCALE)).where(
        F.col("receiver_account").isNotNull()).select("receiver_account").collect()
    counts = Counter(r.receiver_account for r in rows)
    got = Q.approx_top_receivers(spark, data_dir(SCALE)).orderBy("rank_no").collect()
    assert [r.rank_no for r in got] == list(range(1, len(got) + 1))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.receiver_account, r.deposits_estimate) for r in got] == want


def test_pair_count_matches_candidates(spark):
    cands = Q.match_candidates(spark, data_dir(SCALE)).collect()
    per_month = Counter(_month(r.internal_date) for r in cands)
    got = {r.month: r.pairs_estimate for r in Q.approx_candidate_pair_count(
        spark, data_dir(SCALE)).collect()}
    for m, n in got.items():
        assert n == per_month.get(m, 0)
