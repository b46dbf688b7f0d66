"""ledgermatch: reconcile a lender's payment ledger against its bank feed on Spark.

The package turns two raw, all-text feeds (an internal loan-payment ledger and a
bank transaction feed) into typed staging tables, transaction-level matches within
a day window and amount tolerance, monthly variance reports, an audit exception
queue, rule-based fraud-risk tiers and dashboard-ready CSV exports.

Layout:
  functions/  Column-level building blocks (trimming, parsing, categorising, sums).
  operators/  DataFrame -> DataFrame operators (staging, matching, periods, risk...).
  sources/    Reading feeds, CSV import/export and the versioned output store.
  plans/      Whole jobs and the named queries that compose the operators.
  streaming/  Structured Streaming and incremental variants of the staging jobs.
"""

from ledgermatch.config import ReconConfig

__all__ = ["ReconConfig"]
