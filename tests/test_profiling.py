"""Profiling views of the raw feeds."""

from collections import Counter

from ledgermatch.plans import queries as Q
from ledgermatch.sources import feeds
from tests.conftest import data_dir


def test_describe_lists_every_raw_column_in_order(spark):
    rows = Q.describe_raw_schemas(spark, data_dir("sf0.001")).collect()
    ledger = [r for r in rows if r.table_name == "ledger_raw"]
    bank = [r for r in rows if r.table_name == "bank_feed_raw"]
    assert [r.column_name for r in ledger][:8] == list(feeds.LEDGER_COLUMNS)
    assert [r.column_name for r in bank][:18] == list(feeds.BANK_COLUMNS)
    assert [r.ordinal for r in ledger] == list(range(1, len(ledger) + 1))
    assert {r.data_type for r in ledger} == {"string", "bigint", "timestamp_ntz"}


def test_previews_are_raw_rows(spark):
    for query, table in ((Q.preview_ledger_rows, "ledger_raw"), (Q.preview_bank_rows, "bank_feed_raw")):
        shown = Counter(map(tuple, query(spark, data_dir("odd")).collect()))
        raw = Counter(map(tuple, spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").collect()))
        assert sum(shown.values()) == 5
        assert all(raw[row] >= n for row, n in shown.items())
