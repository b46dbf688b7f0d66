"""Where jobs publish their tables when a cluster names no folder for them."""

import os
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from ledgermatch import session
from ledgermatch.plans import queries
from tests import golden

WRITING_QUERIES = [
    "exception_queue",
    "bank_quality_summary",
    "dashboard_exports",
    "best_matches",
    "fraud_rule_flags",
    "incremental_bank_merge",
    "incremental_ledger_merge",
    "ingest_raw_feeds",
    "ledger_quality_summary",
]


def _cluster(checkpoint_dir):
    conf = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", "spark.checkpoint.dir": checkpoint_dir}
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)), sparkContext=context)


def test_default_warehouse_of_a_cluster_is_replaced_by_the_checkpoint_folder():
    assert session.output_root(_cluster("hdfs://store/checkpoints/")) == "hdfs://store/checkpoints/ledgermatch-output"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.output_root(_cluster(None))


@pytest.fixture(scope="module")
def feeds_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feeds")
    loaded = "TIMESTAMP_NTZ '2024-02-01 06:00:00' AS loaded_at"
    for name, frame, file_id in (("ledger_raw", golden.ledger_frame(spark), 1), ("bank_feed_raw", golden.bank_frame(spark), 2)):
        (frame.selectExpr("*", f"{file_id}L AS file_id", "monotonically_increasing_id() AS line_no", loaded)
         .write.parquet(f"{folder}/{name}.parquet"))
    spark.createDataFrame(
        [(1, "ledger.csv", "ledger", date(2024, 1, 1), datetime(2024, 2, 1), 5), (2, "bank.csv", "bank", date(2024, 1, 1), datetime(2024, 2, 1), 5)],
        "file_id long, file_name string, feed string, business_date date, delivered_at timestamp_ntz, declared_rows long",
    ).write.parquet(f"{folder}/feed_files.parquet")
    return str(folder)


@pytest.mark.parametrize("name", WRITING_QUERIES)
def test_query_publishes_without_a_shared_warehouse(spark, feeds_folder, monkeypatch, name):
    configured = spark.conf.get(session.OUTPUT_ROOT_CONF)
    monkeypatch.setattr(session, "_warehouse_is_shared", lambda spark: False)
    spark.conf.unset(session.OUTPUT_ROOT_CONF)
    try:
        root = session.output_root(spark)
        assert root.endswith("/ledgermatch-output")
        before = _folders(root)
        getattr(queries, name)(spark, feeds_folder).collect()
        assert _folders(root) > before
    finally:
        spark.conf.set(session.OUTPUT_ROOT_CONF, configured)


def _folders(root):
    path = root.removeprefix("file:")
    return set(os.listdir(path)) if os.path.isdir(path) else set()
