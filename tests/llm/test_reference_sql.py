"""Queries whose result SQL can state, compared with that SQL on the stored tables."""

from collections import Counter

import duckdb
import pytest

from ledgermatch.llm import queries
from tests.conftest import data_dir


@pytest.mark.parametrize("query, sql, tables", [
    (queries.judged_pages, queries.URL_VERDICTS_SQL, ["pages"]),
    (queries.filter_interactions, queries.FILTER_INTERACTIONS_SQL, ["documents", "labels"]),
])
def test_query_equals_its_sql(spark, query, sql, tables):
    folder = data_dir("sf0.001")
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
        expected = connection.execute(sql).fetchall()
    assert Counter(map(tuple, query(spark, folder).collect())) == Counter(expected)
