"""Continuous and incremental loading of the feeds.

* staging: Structured Streaming jobs that stage, tier and total feed lines as
  files land, exactly once per line, with progress kept in a checkpoint.
* incremental: batch merges of newly delivered files into staged tables, safe
  to rerun after a stop.
"""
