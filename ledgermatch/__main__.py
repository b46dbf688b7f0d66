"""Command line: run the reconciliation job or one named query.

  python -m ledgermatch job   --data DIR --out ROOT [--master URL] [--catalog]
  python -m ledgermatch job   --ledger-csv PATH --bank-csv PATH --out ROOT [...]
  python -m ledgermatch query NAME --data DIR [--out ROOT] [--master URL] [--show N]

With spark-submit, pass this file's module path (`ledgermatch/__main__.py`)
with the same arguments. DIR holds ledger_raw, bank_feed_raw and feed_files
as Parquet; PATH is a delivered CSV file or a folder of them; ROOT is a shared
folder for the published tables and exports.
"""

from __future__ import annotations

import argparse

from ledgermatch.plans import jobs, queries
from ledgermatch.session import OUTPUT_ROOT_CONF, build_session
from ledgermatch.sources import feeds
from ledgermatch.sources.store import OutputStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgermatch")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run the full reconciliation and publish it")
    job.add_argument("--data")
    job.add_argument("--ledger-csv")
    job.add_argument("--bank-csv")
    job.add_argument("--out", required=True)
    job.add_argument("--master")
    job.add_argument("--catalog", action="store_true", help="register raw/stg/mart tables")
    one = sub.add_parser("query", help="run one named query and show its rows")
    one.add_argument("name")
    one.add_argument("--data", required=True)
    one.add_argument("--out")
    one.add_argument("--master")
    one.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "job" and bool(args.data) == bool(args.ledger_csv and args.bank_csv):
        parser.error("give either --data, or --ledger-csv and --bank-csv")

    extra = {OUTPUT_ROOT_CONF: args.out} if getattr(args, "out", None) else {}
    spark = build_session(args.master, extra=extra)
    if args.command == "job":
        store = OutputStore(spark, args.out)
        if args.data:
            result = jobs.run_reconciliation(
                spark, feeds.read_ledger(spark, args.data), feeds.read_bank(spark, args.data), store,
                input_paths=[feeds.table_path(args.data, feeds.LEDGER_TABLE),
                             feeds.table_path(args.data, feeds.BANK_TABLE)])
        else:
            result = jobs.run_from_csv(spark, args.ledger_csv, args.bank_csv, store)
        result.tables["mart.recon_kpis"].show(vertical=True)
        if args.catalog:
            jobs.register_catalog(spark, store)
    else:
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown query {args.name}")
        fn(spark, args.data).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
