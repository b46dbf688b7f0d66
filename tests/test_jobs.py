"""Publishing, restart after a stop, exports and the catalog."""

import csv

import pytest
from pyspark.sql import functions as F

from ledgermatch.plans import jobs
from ledgermatch.sources import csvio, feeds
from ledgermatch.sources.feeds import MissingColumnsError
from ledgermatch.sources.store import OutputStore
from tests import golden
from tests.compare import same_multiset
from tests.conftest import data_dir

SCALE = "sf0.001"


def _inputs(spark):
    d = data_dir(SCALE)
    return (feeds.read_ledger(spark, d), feeds.read_bank(spark, d),
            [feeds.table_path(d, feeds.LEDGER_TABLE), feeds.table_path(d, feeds.BANK_TABLE)])


def _snapshot(tables):
    return {k: sorted(map(tuple, df.collect()), key=repr) for k, df in tables.items()
            if k.startswith("mart.recon") or k == "mart.exception_queue"}


def test_restart_after_stop_equals_clean_run(spark, scratch_dir):
    ledger, bank, paths = _inputs(spark)
    clean = jobs.run_reconciliation(spark, ledger, bank, OutputStore(spark, scratch_dir + "/clean"),
                                    input_paths=paths)
    store = OutputStore(spark, scratch_dir + "/restart")
    with pytest.raises(jobs.StoppedEarly):
        jobs.run_reconciliation(spark, ledger, bank, store, input_paths=paths, stop_after="matching")
    assert store.latest_manifest() is None
    again = jobs.run_reconciliation(spark, ledger, bank, store, input_paths=paths)
    assert "mart.recon_match_candidates" in again.reused
    assert _snapshot(again.tables) == _snapshot(clean.tables)
    assert again.export_rows == clean.export_rows


def test_failed_run_keeps_previous_outputs(spark, scratch_dir):
    ledger, bank, paths = _inputs(spark)
    store = OutputStore(spark, scratch_dir + "/keep")
    first = jobs.run_reconciliation(spark, ledger, bank, store, input_paths=paths)
    with pytest.raises(jobs.StoppedEarly):
        jobs.run_reconciliation(spark, ledger, bank, store, input_paths=paths, resume=False,
                                stop_after="periods")
    assert store.latest_manifest()["run_id"] == first.manifest["run_id"]
    assert store.load("mart", "recon_kpis").count() == 1


def test_missing_column_fails(spark, scratch_dir):
    ledger, bank, _ = _inputs(spark)
    with pytest.raises(MissingColumnsError):
        jobs.run_reconciliation(spark, ledger.drop("Price"), bank,
                                OutputStore(spark, scratch_dir + "/bad"))


def test_exports_read_back(spark, scratch_dir):
    ledger, bank, paths = _inputs(spark)
    store = OutputStore(spark, scratch_dir + "/exports")
    result = jobs.run_reconciliation(spark, ledger, bank, store, input_paths=paths)
    manifest = store.latest_manifest()["outputs"]
    for name, source in jobs.EXPORTS:
        if source is None:
            continue
        table = result.tables[source]
        back = csvio.read_export_csv(spark, manifest[f"exports.{name}"], table.schema)
        assert same_multiset(back, table), name


def test_catalog_registration(spark, scratch_dir):
    ledger, bank, paths = _inputs(spark)
    store = OutputStore(spark, scratch_dir + "/catalog")
    jobs.run_reconciliation(spark, ledger, bank, store, input_paths=paths)
    registered = jobs.register_catalog(spark, store)
    jobs.register_catalog(spark, store)
    assert ("mart", "bank_received", "view") in registered
    assert spark.table("mart.internal_expected").count() == spark.table(
        "stg.dirty_clean").where(F.col("transaction_status") == "Completed").where(
        F.col("txn_date").isNotNull() & (F.col("gross_amount") > 0)).count()


def _write_csv(folder, name, columns, rows):
    folder.mkdir(exist_ok=True)
    with open(folder / name, "w", newline="") as out:
        csv.writer(out, quoting=csv.QUOTE_ALL).writerows([columns, *rows])


def test_job_from_csv_files(spark, tmp_path):
    ledger, bank = tmp_path / "ledger", tmp_path / "bank"
    for part in (0, 1):
        _write_csv(ledger, f"{part}.csv", feeds.LEDGER_COLUMNS, golden.LEDGER_ROWS[part::2])
        _write_csv(bank, f"{part}.csv", feeds.BANK_COLUMNS, golden.BANK_ROWS[part::2])
    store = OutputStore(spark, str(tmp_path / "out"))
    result = jobs.run_from_csv(spark, str(ledger), str(bank), store)
    assert same_multiset(result.tables["raw.dirty"], golden.ledger_frame(spark))
    assert same_multiset(result.tables["raw.fraud"], golden.bank_frame(spark))
    assert tuple(result.tables["mart.recon_kpis"].first()) == pytest.approx((7, 2070, 9, 4196.01, 5, 1600, 1612, 2, 270, 5, 2635.01))
    # A later file without a required column fails the run and leaves the outputs as they were.
    _write_csv(bank, "2.csv", feeds.BANK_COLUMNS[:-1], [row[:-1] for row in golden.BANK_ROWS])
    with pytest.raises(Exception, match="(?i)header|column"):
        jobs.run_from_csv(spark, str(ledger), str(bank), store)
    assert store.latest_manifest()["run_id"] == result.manifest["run_id"]
