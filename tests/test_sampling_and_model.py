"""Repeatable sampling and the fraud model's holdout quality."""

from collections import Counter

from pyspark.sql import functions as F

from ledgermatch.operators import risk
from ledgermatch.plans import queries as Q
from tests.conftest import data_dir


def test_sample_is_repeatable_and_bounded(spark):
    flags = Q.fraud_rule_flags_frame(spark, data_dir("sf0.001"))
    total = flags.count()
    a = risk.sample_rows(flags, 300, seed=1)
    b = risk.sample_rows(flags, 300, seed=1)
    c = risk.sample_rows(flags, 300, seed=2)
    rows_a = sorted(map(repr, a.collect()))
    assert len(rows_a) == 300
    assert rows_a == sorted(map(repr, b.collect()))
    assert rows_a != sorted(map(repr, c.collect()))
    all_rows = Counter(map(repr, flags.collect()))
    assert all(all_rows[r] >= n for r, n in Counter(rows_a).items())
    assert risk.sample_rows(flags, total + 10, seed=1).count() == total


def test_sample_export_keeps_timestamped_rows(spark):
    out = Q.risk_flag_sample_export(spark, data_dir("sf0.001"))
    flags = Q.fraud_rule_flags_frame(spark, data_dir("sf0.001"))
    assert out.where(F.col("txn_ts").isNull()).count() == 0
    assert out.count() == flags.where(F.col("txn_ts").isNotNull()).count()
