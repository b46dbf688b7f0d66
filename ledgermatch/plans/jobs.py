"""The reconciliation jobs: raw feeds in, published tables and exports out.

The full job runs these stages, each stored before the next reads it so that a
lost executor only recomputes from the last stored table:

  raw       raw.dirty, raw.fraud           snapshot of both feeds as text (optional;
                                           otherwise the raw layer is the inputs)
  staging   stg.dirty_clean, stg.fraud_clean
  matching  mart.recon_match_candidates, mart.recon_txn_matches,
            mart.recon_unmatched_internal, mart.recon_unmatched_bank,
            mart.recon_kpis, mart.exception_queue
  periods   mart.dirty_quality_summary, mart.fraud_quality_summary,
            mart.recon_monthly, mart.recon_exceptions
  risk      mart.fraud_rule_flags
  exports   eight dashboard CSV files

mart.internal_expected and mart.bank_received are views over the staged tables.
All outputs of a run are published together (see sources.store).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.config import ReconConfig
from ledgermatch.operators import matching, periods, quality, queue, risk, staging
from ledgermatch.sources import csvio, feeds
from ledgermatch.sources.store import OutputStore, Run, input_fingerprint

# Dashboard exports: file name -> stored relation it is written from.
EXPORTS = (
    ("recon_monthly", "mart.recon_monthly"),
    ("dirty_quality_summary", "mart.dirty_quality_summary"),
    ("fraud_quality_summary", "mart.fraud_quality_summary"),
    ("dirty_clean", "stg.dirty_clean"),
    ("fraud_rule_flags_sample", None),
    ("recon_kpis", "mart.recon_kpis"),
    ("recon_txn_matches", "mart.recon_txn_matches"),
    ("exception_queue", "mart.exception_queue"),
)
# Exports small enough to gather into a single file.
_SMALL_EXPORTS = {"recon_monthly", "dirty_quality_summary", "fraud_quality_summary",
                  "recon_kpis"}

# Relations published as catalog tables (the export sample is a file only).
CATALOG_TABLES = (
    "raw.dirty", "raw.fraud", "stg.dirty_clean", "stg.fraud_clean",
    "mart.dirty_quality_summary", "mart.fraud_quality_summary", "mart.recon_monthly",
    "mart.recon_exceptions", "mart.recon_match_candidates", "mart.recon_txn_matches",
    "mart.recon_unmatched_internal", "mart.recon_unmatched_bank", "mart.recon_kpis",
    "mart.fraud_rule_flags", "mart.exception_queue",
)

ALL_STAGES = ("raw", "staging", "matching", "periods", "risk", "exports")
# The full job without a copy of the raw feeds: the raw layer then points at
# the stored inputs.
DEFAULT_STAGES = ALL_STAGES[1:]


class StoppedEarly(RuntimeError):
    """Raised when a run is asked to stop after a stage (nothing is published)."""


@dataclass
class JobResult:
    """Stored relations of a finished run and the export row counts."""

    tables: dict[str, DataFrame]
    export_rows: dict[str, int] = field(default_factory=dict)
    manifest: dict | None = None
    reused: list[str] = field(default_factory=list)


def _views(tables: dict[str, DataFrame]) -> None:
    if "stg.dirty_clean" in tables:
        tables["mart.internal_expected"] = staging.expected_payments(tables["stg.dirty_clean"])
    if "stg.fraud_clean" in tables:
        tables["mart.bank_received"] = staging.received_deposits(tables["stg.fraud_clean"])


def planned_outputs(stages: tuple[str, ...]) -> dict[str, str]:
    out: dict[str, str] = {}
    names = {
        "raw": ["raw.dirty", "raw.fraud"],
        "staging": ["stg.dirty_clean", "stg.fraud_clean"],
        "matching": ["mart.recon_match_candidates", "mart.recon_txn_matches",
                     "mart.recon_unmatched_internal", "mart.recon_unmatched_bank",
                     "mart.recon_kpis", "mart.exception_queue"],
        "periods": ["mart.dirty_quality_summary", "mart.fraud_quality_summary",
                    "mart.recon_monthly", "mart.recon_exceptions"],
        "risk": ["mart.fraud_rule_flags"],
        "exports": ["mart.fraud_rule_flags_sample"] + [f"exports.{n}" for n, _ in EXPORTS],
    }
    for stage in stages:
        for key in names[stage]:
            out[key] = key.replace(".", "/", 1)
    return out


def run_reconciliation(spark: SparkSession, ledger_raw: DataFrame, bank_raw: DataFrame,
                       store: OutputStore, cfg: ReconConfig = ReconConfig(),
                       stages: tuple[str, ...] = DEFAULT_STAGES,
                       input_paths: list[str] | None = None,
                       resume: bool = True, stop_after: str | None = None,
                       exports: tuple[str, ...] | None = None,
                       parallel: bool = True) -> JobResult:
    """Run the chosen stages over the raw feeds and publish their outputs together.

    `input_paths` (ledger, bank) identify the inputs: a restart after a stop
    reuses the stages that finished over the same inputs, and when the raw
    snapshot stage is not run the raw layer points at the inputs themselves.
    `stop_after` ends the run (unpublished) after a stage; `exports` limits which
    dashboard files are written. With `parallel`, the matching, period and risk
    stages, which only share the staged tables, run as concurrent Spark jobs.
    """
    feeds.require_columns(ledger_raw, feeds.LEDGER_COLUMNS, "ledger feed")
    feeds.require_columns(bank_raw, feeds.BANK_COLUMNS, "bank feed")
    fingerprint = input_fingerprint(spark, input_paths or [], (cfg, stages, exports))
    run = store.begin(fingerprint, resume=resume and bool(input_paths))
    store.record_plan(run, planned_outputs(stages), fingerprint)
    t: dict[str, DataFrame] = {}

    def done(stage: str) -> None:
        if stop_after == stage:
            raise StoppedEarly(f"stopped after stage {stage}; run {run.run_id} not published")

    needs_ledger = (any(s in stages for s in ("matching", "periods"))
                    or ("exports" in stages and (exports is None or "dirty_clean" in exports)))

    if "raw" in stages:
        t["raw.dirty"] = run.save(feeds.raw_ledger_text(ledger_raw), "raw", "dirty")
        t["raw.fraud"] = run.save(feeds.raw_bank_text(bank_raw), "raw", "fraud")
        done("raw")
    elif input_paths and len(input_paths) == 2:
        run.outputs["raw.dirty"], run.outputs["raw.fraud"] = input_paths
    src_ledger = t.get("raw.dirty", ledger_raw)
    src_bank = t.get("raw.fraud", bank_raw)

    staged = [("stg", "dirty_clean", lambda: staging.stage_ledger(src_ledger))] if needs_ledger else []
    if any(s != "raw" for s in stages):
        staged.append(("stg", "fraud_clean", lambda: staging.stage_bank(src_bank)))
    _run_all(run, t, staged, parallel)
    _views(t)
    if staged:
        done("staging")

    def matching_stage() -> None:
        expected, received = t["mart.internal_expected"], t["mart.bank_received"]
        cand = run.save(matching.match_candidates(expected, received, cfg),
                        "mart", "recon_match_candidates")
        nearest = matching.match_candidates(expected, received, cfg, nearest_only=True)
        best = run.save(matching.best_matches(nearest), "mart", "recon_txn_matches")
        t.update({"mart.recon_match_candidates": cand, "mart.recon_txn_matches": best})
        _run_all(run, t, [
            ("mart", "recon_unmatched_internal",
             lambda: matching.unmatched_expected(expected, best)),
            ("mart", "recon_unmatched_bank", lambda: matching.unmatched_received(received, best)),
        ], parallel)
        un_l, un_b = t["mart.recon_unmatched_internal"], t["mart.recon_unmatched_bank"]
        _run_all(run, t, [
            ("mart", "recon_kpis", lambda: queue.reconciliation_kpis(
                expected, received, best, un_l, un_b).coalesce(1)),
            ("mart", "exception_queue", lambda: queue.exception_queue(un_l, un_b)),
        ], parallel)

    def periods_stage() -> None:
        ledger, bank = t["stg.dirty_clean"], t["stg.fraud_clean"]
        t["mart.dirty_quality_summary"] = run.save(
            quality.ledger_quality(ledger).coalesce(1), "mart", "dirty_quality_summary")
        t["mart.fraud_quality_summary"] = run.save(
            quality.bank_quality(bank).coalesce(1), "mart", "fraud_quality_summary")
        monthly = run.save(periods.monthly_reconciliation(
            periods.ledger_by_month(ledger), periods.bank_by_month(bank)).coalesce(1),
            "mart", "recon_monthly")
        t["mart.recon_monthly"] = monthly
        t["mart.recon_exceptions"] = run.save(
            periods.monthly_exceptions(monthly, cfg.monthly_tol), "mart", "recon_exceptions")

    def risk_stage() -> None:
        t["mart.fraud_rule_flags"] = run.save(risk.score_risk(t["stg.fraud_clean"], cfg),
                                              "mart", "fraud_rule_flags")

    middle = [(name, fn) for name, fn in (("matching", matching_stage), ("periods", periods_stage),
                                          ("risk", risk_stage)) if name in stages]
    if stop_after in {name for name, _ in middle}:
        parallel_middle = False
    else:
        parallel_middle = parallel
    if parallel_middle and len(middle) > 1:
        with ThreadPoolExecutor(max_workers=len(middle)) as pool:
            for future in [pool.submit(fn) for _, fn in middle]:
                future.result()
    else:
        for name, fn in middle:
            fn()
            done(name)

    export_rows: dict[str, int] = {}
    if "exports" in stages:
        def export(name: str, source: str | None) -> None:
            if source is None:
                flags = t["mart.fraud_rule_flags"]
                df = run.save(risk.sample_rows(flags, cfg.sample_rows, cfg.sample_seed)
                              .where(F.col("txn_ts").isNotNull()), "mart", "fraud_rule_flags_sample")
            else:
                df = t[source]
            if source == "mart.recon_monthly":
                df = df.orderBy(F.col("month").asc_nulls_last())
            run.export_csv(df, name, single_file=name in _SMALL_EXPORTS)
            # Every export is written from a stored table, so its row count is
            # the stored table's (read from Parquet metadata).
            export_rows[name] = df.count()

        chosen = [(n, src) for n, src in EXPORTS if exports is None or n in exports]
        if parallel:
            with ThreadPoolExecutor(max_workers=4) as pool:
                for future in [pool.submit(export, n, src) for n, src in chosen]:
                    future.result()
        else:
            for n, src in chosen:
                export(n, src)
        done("exports")

    manifest = run.commit()
    return JobResult(tables=t, export_rows=export_rows, manifest=manifest, reused=run.reused)


def run_from_csv(spark: SparkSession, ledger_csv: str, bank_csv: str, store: OutputStore,
                 cfg: ReconConfig = ReconConfig(), **options) -> JobResult:
    """The whole job from delivered CSV files: each path is one file or a folder of them.

    All files of a feed carry the same header line. A feed without a required column, or a file
    whose header differs from the others', fails the run before anything is published, so
    earlier outputs stay whole. Fields are kept as text, unchanged, and an empty field is NULL,
    quoted or not. Both feeds are first stored as raw.dirty and raw.fraud; `options` are those
    of run_reconciliation.
    """
    def read(path: str, columns: tuple[str, ...]) -> DataFrame:
        rows = csvio.read_feed_csv(spark, path, columns)
        return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns])

    return run_reconciliation(spark, read(ledger_csv, feeds.LEDGER_COLUMNS), read(bank_csv, feeds.BANK_COLUMNS),
                              store, cfg, stages=ALL_STAGES, input_paths=[ledger_csv, bank_csv], **options)


def _run_all(run: Run, t: dict[str, DataFrame], saves, parallel: bool) -> None:
    """Store each (layer, name, build) and record it in `t`, concurrently if asked."""
    def one(layer: str, name: str, build) -> None:
        t[f"{layer}.{name}"] = run.save(build(), layer, name)

    if parallel and len(saves) > 1:
        with ThreadPoolExecutor(max_workers=len(saves)) as pool:
            for future in [pool.submit(one, *s) for s in saves]:
                future.result()
    else:
        for s in saves:
            one(*s)


def published_views(spark: SparkSession, store: OutputStore) -> dict[str, DataFrame]:
    """Every relation of the newest published run, plus the two views."""
    manifest = store.latest_manifest()
    if manifest is None:
        return {}
    tables = {k: spark.read.parquet(v) for k, v in manifest["outputs"].items()
              if not k.startswith("exports.")}
    _views(tables)
    return tables


def register_catalog(spark: SparkSession, store: OutputStore) -> list[tuple[str, str, str]]:
    """Create the raw, stg and mart databases if missing, point a table at each
    published relation and define the two views over the staged tables. Tables switch one
    after another; OutputStore.load always reads one whole run.

    Returns (layer, name, kind) for each registered relation.
    """
    manifest = store.latest_manifest()
    if manifest is None:
        return []
    registered = []
    for layer in ("raw", "stg", "mart"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    for key, location in sorted(manifest["outputs"].items()):
        layer, name = key.split(".", 1)
        if key not in CATALOG_TABLES:
            continue
        _point_table(spark, f"{layer}.{name}", location)
        registered.append((layer, name, "table"))
    for source, name, selection in (("stg.dirty_clean", "internal_expected", staging.EXPECTED_PAYMENTS),
                                    ("stg.fraud_clean", "bank_received", staging.RECEIVED_DEPOSITS)):
        if source in manifest["outputs"]:
            spark.sql(f"CREATE OR REPLACE VIEW mart.{name} AS {selection.statement(source)}")
            registered.append(("mart", name, "view"))
    return registered


def _point_table(spark: SparkSession, table: str, location: str) -> None:
    """Let a catalog table show the Parquet files at `location`.

    An existing table is moved there in one step, so its readers always find it; only
    one whose columns have changed is made anew.
    """
    if spark.catalog.tableExists(table):
        if spark.table(table).schema == spark.read.parquet(location).schema:
            quoted = location.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=location, source="parquet")
