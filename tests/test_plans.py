"""Physical plans: no Python in the data path, no pairwise joins, pruned scans."""

import pytest

from ledgermatch.plans import queries as Q
from tests.conftest import data_dir

LAZY_QUERIES = [
    Q.expected_payments, Q.received_deposits, Q.match_candidates, Q.best_matches_frame,
    Q.unmatched_ledger_payments, Q.unmatched_bank_deposits, Q.candidate_ambiguity,
    Q.multi_claimed_deposits, Q.match_gap_distribution, Q.monthly_match_rate,
    Q.daily_reconciliation, Q.possible_double_postings, Q.match_parameter_sweep,
    Q.exception_aging, Q.top_unmatched_customers, Q.receiver_daily_totals,
    Q.collection_account_concentration, Q.unmatched_trend_by_week,
    Q.payment_method_mix_by_month, Q.high_risk_unmatched_deposits, Q.amount_anomaly_scores,
    Q.risk_tier_by_month, Q.rule_hit_rates, Q.risk_tier_vs_label, Q.fraud_rate_by_segment,
    Q.rule_threshold_tuning,
     Q.ledger_by_month, Q.bank_by_month,
    Q.approx_distinct_senders_by_month, Q.approx_amount_quantiles_by_month,
    Q.approx_top_receivers, Q.approx_candidate_pair_count,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_plan_is_jvm_only_and_has_no_pairwise_join(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, node


def test_monthly_scan_reads_only_needed_columns(spark):
    plan = Q.bank_by_month(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "timestamp" in schema and "amount" in schema and "is_fraud" in schema
    assert "device_hash" not in schema and "location" not in schema
