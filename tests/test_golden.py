"""The whole job on the hand-worked feeds: every published relation checked."""

from collections import Counter
from datetime import date

import pytest

from ledgermatch.plans import jobs
from ledgermatch.sources.store import OutputStore
from tests.golden import bank_frame, ledger_frame


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    store = OutputStore(spark, root)
    result = jobs.run_reconciliation(spark, ledger_frame(spark), bank_frame(spark), store)
    return result


def _rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_quality_summaries(published):
    t = published.tables
    assert tuple(t["mart.dirty_quality_summary"].first()) == (12, 1, 1, 2, 3, 1, 1)
    assert tuple(t["mart.fraud_quality_summary"].first()) == (11, 1, 1, 1, 2)


def test_expected_and_received(published):
    t = published.tables
    assert _rows(t["mart.internal_expected"], "txn_id") == Counter(
        [("T1",), ("T2",), ("T3",), (None,), ("T5",), ("T5",), ("T8",)])
    assert _rows(t["mart.bank_received"], "txn_id") == Counter(
        [(f"B{i}",) for i in range(1, 9)] + [(None,)])


def test_candidates_and_matches(published):
    t = published.tables
    assert _rows(t["mart.recon_match_candidates"], "internal_txn_id", "bank_txn_id") == Counter(
        [("T1", "B1"), ("T1", "B2"), ("T2", "B3"), ("T3", "B1"), ("T3", "B2"), (None, "B6"),
         ("T5", "B7")])
    assert _rows(t["mart.recon_txn_matches"], "internal_txn_id", "bank_txn_id", "rn") == Counter(
        [("T1", "B1", 1), ("T2", "B3", 1), ("T3", "B1", 1), (None, "B6", 1), ("T5", "B7", 1)])


def test_unmatched_and_queue(published):
    t = published.tables
    assert _rows(t["mart.recon_unmatched_internal"], "txn_id") == Counter([(None,), ("T8",)])
    assert _rows(t["mart.recon_unmatched_bank"], "txn_id") == Counter(
        [("B2",), ("B4",), ("B5",), ("B8",), (None,)])
    q = _rows(t["mart.exception_queue"], "exception_type")
    assert q == Counter({("INTERNAL_MISSING_IN_BANK",): 2, ("BANK_MISSING_IN_INTERNAL",): 5})


def test_kpis(published):
    row = tuple(published.tables["mart.recon_kpis"].first())
    assert row == pytest.approx((7, 2070, 9, 4196.01, 5, 1600, 1612, 2, 270, 5, 2635.01))


def test_risk_tiers(published):
    tiers = _rows(published.tables["mart.fraud_rule_flags"], "txn_id", "risk_tier")
    high = [k for k, _ in tiers.items() if k[1] == "High"]
    medium = sorted(k[0] for k, _ in tiers.items() if k[1] == "Medium")
    assert high == [("B1", "High")]
    assert medium == ["B3", "B9"]
    assert sum(n for k, n in tiers.items() if k[1] == "Low") == 8


def test_monthly(published):
    rows = published.tables["mart.recon_exceptions"].collect()
    got = Counter((r.month, r.dirty_txn_count, round(r.internal_expected_payments or 0, 6),
                   r.fraud_txn_count, round(r.bank_received_deposits or 0, 6), r.recon_status)
                  for r in rows)
    assert got == Counter([
        (date(2024, 1, 1), 4, 1300, 6, 3321.01, "Out of tolerance"),
        (date(2024, 2, 1), 2, 700, 2, 800, "Within tolerance"),
        (date(2024, 3, 1), 4, 71.005, None, 0, "Missing bank deposits"),
        (date(2024, 4, 1), None, 0, 2, 65, "Missing internal records"),
        (date(2024, 5, 1), 1, 20, None, 0, "Missing bank deposits"),
        (None, 1, 10, None, 0, "Missing bank deposits"),
        (None, None, 0, 1, 5000, "Missing internal records"),
    ])
    months = [r.month for r in published.tables["mart.recon_monthly"].collect()]
    assert months[-2:] == [None, None]


def test_exports(published):
    rows = published.export_rows
    assert rows["recon_kpis"] == 1 and rows["exception_queue"] == 7
    assert rows["fraud_rule_flags_sample"] == 10
    assert len(rows) == 8
