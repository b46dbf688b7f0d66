"""Value cases for the column parsers and labelling rules."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgermatch.functions import (
    PAYMENT_METHOD_RULES, STATUS_RULES, categorize, clean_text, parse_bool_flag, parse_date,
    parse_money, parse_number, parse_timestamp, round_cents)
from ledgermatch.functions.categorize import PAYMENT_METHOD_DEFAULT, STATUS_DEFAULT
from ledgermatch.operators.matching import within_amount
from ledgermatch.operators.periods import recon_status


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    got = _apply(spark, [" a ", " a ", "   ", "\ta\t", None, "　b"], clean_text)
    assert got == ["a", "a", None, "\ta\t", None, "b"]


def test_parse_date(spark):
    ok = ["2024-3-5", "2024/03/05", "2024-03-05T10:11:12", " 2024-03-05 "]
    bad = ["2025-02-30", "2023-13-01", "03/05/2024", "20240305", "2024", "2024-03",
           "2024-03/05", "N/A", "", None, "05.03.2024", "2024-03-05 25:00:00"]
    got = _apply(spark, ok + bad, parse_date)
    assert got == [date(2024, 3, 5)] * len(ok) + [None] * len(bad)


def test_parse_timestamp(spark):
    values = ["2024-03-05", "2024-03-05T23:11:12-05:00", "2024-03-05 10:11:12.123456",
              "2024/03/05 10:11", "10:11:12", "2024-03-05 10", "not a time", "01/05/2024 10:11"]
    got = _apply(spark, values, parse_timestamp)
    assert got == [datetime(2024, 3, 5), datetime(2024, 3, 5, 23, 11, 12),
                   datetime(2024, 3, 5, 10, 11, 12, 123456), datetime(2024, 3, 5, 10, 11),
                   None, None, None, None]


def test_parse_number(spark):
    values = ["1e3", ".5", "+5", " 2 ", "2.0", "1,000", "5d", "-", "nan", "inf", "one",
              "2 units", "1e400", "-1"]
    got = _apply(spark, values, parse_number)
    assert got == [1000.0, 0.5, 5.0, 2.0, 2.0, None, None, None, None, None, None, None,
                   None, -1.0]


def test_parse_money(spark):
    values = ["$1,000.00", "-$5", "(20.00)", "1e3", "1.234,56", "abc", "5-", "1.2.3", "\\5",
              "USD 12.50", "12.O0", "500 CR", "n/a", None]
    got = _apply(spark, values, parse_money)
    assert got == [1000.0, -5.0, 20.0, 13.0, 1.23456, None, None, None, None, 12.5, 12.0,
                   500.0, None, None]


def test_parse_bool_flag(spark):
    got = _apply(spark, [" TRUE ", "False", "1", "yes", None, "true"], parse_bool_flag)
    assert got == [1, 0, None, None, None, 1]


def test_round_cents(spark):
    got = _apply(spark, [1.005, 0.125, 2.675, 70.0, -0.001], round_cents, "double")
    assert got == [1.0, 0.13, 2.68, 70.0, 0.0]


def test_payment_method_rules(spark):
    values = ["PayPal Credit", "cashback debit", "   ", None, "pay pal", "CREDITCARD", "wire"]
    got = _apply(spark, values,
                 lambda c: categorize(c, PAYMENT_METHOD_RULES, PAYMENT_METHOD_DEFAULT))
    assert got == ["PayPal", "Debit Card", "Other", None, "PayPal", "Credit Card", "Other"]


def test_status_rules(spark):
    values = ["Incomplete", "failed to complete", "failure", "   ", None, "ON HOLD", "pending"]
    got = _apply(spark, values, lambda c: categorize(c, STATUS_RULES, STATUS_DEFAULT))
    assert got == ["Completed", "Completed", "Failed", "Unknown", None, "Unknown", "Pending"]


@pytest.mark.parametrize("expected,received,ok", [
    (50, 51, True), (1000, 1010, True), (1000, 990, True), (990, 1000, False),
    (1000, 1010.01, False), (1.14, 2.14, False), (103, 104.03, False)])
def test_amount_tolerance(spark, expected, received, ok):
    df = spark.createDataFrame([(float(expected), float(received))], "e double, r double")
    assert df.select(within_amount(F.col("e"), F.col("r"), 1.0, 0.01)).first()[0] is ok


def test_recon_status(spark):
    df = spark.createDataFrame([(0.0, 50.0), (None, None), (10.0, None), (10.0, 500.0)],
                               "l double, b double")
    got = [r[0] for r in df.select(recon_status(F.col("l"), F.col("b"), 100.0)).collect()]
    assert got == ["Within tolerance", "Missing internal records", "Missing bank deposits",
                   "Out of tolerance"]
