"""Small inputs with answers worked out by hand, for cases that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgermatch.functions import parsing
from ledgermatch.operators import insights
from ledgermatch.sources.feeds import BANK_COLUMNS, LEDGER_COLUMNS


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_text_with_a_line_break_at_its_end_is_unreadable(spark, end):
    row = spark.createDataFrame([("5" + end, "2024-01-05" + end)], "n string, d string").select(
        parsing.number_from_text(F.col("n")), F.col("d").rlike(parsing.DATETIME_SHAPE)).first()
    assert tuple(row) == (None, False)


def test_equal_deposits_have_no_score(spark):
    rows = [("t", "A", dt.date(2024, 1, 1), 123.45)] * 400
    received = spark.createDataFrame(rows, "txn_id string, sender_account string, bank_date date, received_amount double").repartition(7)
    assert insights.amount_anomaly_scores(received).where("z_score is not null").count() == 0


def _landed(spark, folder, columns, rows):
    """Append made-up lines (values, line number, load time) to a landing folder."""
    frame = spark.createDataFrame([(*[values.get(c) for c in columns], 1, line, at) for values, line, at in rows],
                                  ", ".join(f"`{c}` string" for c in columns) + ", file_id long, line_no long, loaded_at timestamp_ntz")
    frame.coalesce(1).write.mode("append").parquet(folder)
    return frame.schema


def test_rolling_activity_at_the_window_edges(spark):
    at = lambda hour, minute=0, day=2: dt.datetime(2024, 1, day, hour, minute)
    rows = [(1, "S", at(10), 1.0), (2, "S", at(10), 2.0), (3, "S", at(9, 59, 3), None), (4, "S", at(10, 0, 3), 4.0), (5, "S", at(9, 0, 5), None)]
    lines = spark.createDataFrame(rows, "line_no long, sender_account string, txn_ts timestamp_ntz, amount double").withColumn("file_id", F.lit(1))
    found = {r["line_no"]: (r["tx_24h"], r["amount_24h"]) for r in insights.sender_rolling_activity(lines).collect()}
    assert found == {1: (2, 3.0), 2: (2, 3.0), 3: (3, 3.0), 4: (2, 4.0), 5: (1, None)}
