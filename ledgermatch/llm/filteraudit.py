"""How text filters overlap: what each removes, alone and after the others.

A filter that looks useful alone may remove nothing that an earlier one leaves, and the order
in which filters run decides which of them gets the blame for a lost good document. The audit
reduces all documents to a count for each set of failed filters, at most 32 for five filters,
and works out every order from these counts.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm import termmatrix

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
MARKS = r"[#$%&*|]"


def test_documents(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Which filters the `docs` (doc_id, text, source) fail, counted: part, A, B, C, D, E, good, toxic, n.

    A: under 50 words. B: fewer distinct words than 65 % of all. C: more than 5 % capitals.
    D: holds a mark such as # or |. E: the same text as a document with a smaller doc_id.
    A document is good or toxic if `labels` (doc_id, quality, toxic) says so with a 1.

    Null texts are empty and fail only A, and E after the first one. A null source is the empty
    one. A null doc_id counts as larger than all others. Repeated rows count each time and don't
    fail E for each other's sake. Other columns play no part. The word counts come from a
    document-term matrix, written under `folder`.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
        (capitals * 100 > F.length(text) * MAX_CAPITALS_PERCENT).alias("C"), text.rlike(MARKS).alias("D"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    shards, _ = termmatrix.build(rows, folder)
    rows = termmatrix.row_totals(shards).select(
        "*", (F.col("n_words") < MIN_WORDS).alias("A"), (F.col("n_distinct") * 100 < F.col("n_words") * MIN_DISTINCT_PERCENT).alias("B"))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])

    # Copies of a text fail the same filters, so they are counted together before the first one
    # is looked for: however many there are, few rows per text remain.
    same = ["digest", "part", "A", "B", "C", "D", "good", "toxic"]
    each = rows.groupBy("doc_id", *same).count()
    groups = each.groupBy(*same).agg(F.sum("count").alias("n"), F.min(F.struct("doc_id", "count")).alias("first"))
    firsts = groups.groupBy("digest").agg(F.min("first.doc_id").alias("first_doc"))
    ahead = F.when(F.col("first.doc_id") == F.col("first_doc"), F.col("first.count")).otherwise(F.lit(0))
    split = F.explode(F.array(F.struct(F.lit(False).alias("E"), ahead.alias("n")), F.struct(F.lit(True).alias("E"), (F.col("n") - ahead).alias("n"))))
    return (groups.join(firsts, "digest").select(*same[1:], split.alias("found")).select(*same[1:], "found.*")
            .where("n > 0").groupBy(*same[1:], "E").agg(F.sum("n").alias("n")))


def every_order(tested: DataFrame, part: str, filters: tuple[str, ...]) -> DataFrame:
    """For each value of `part`, each order of the filters and each step in it: what the step
    keeps and removes, zeros included.

    `tested` has `part`, one true or false column for each filter, good, toxic and n, the number
    of such documents. `removed` are those that fail the step's filter and no earlier one,
    `redundant` those that fail it but were removed before, `unique_fails` those that fail no
    other filter, and `shapley` the filter's removals summed over all orders.
    """
    bit = {name: 1 << i for i, name in enumerate(filters)}
    steps = [{"filter_order": "".join(order), "step": at + 1, "own": bit[name], "before": sum(bit[f] for f in order[:at])}
             for order in permutations(filters) for at, name in enumerate(order)]
    fails = sum((F.when(F.col(name), F.lit(bit[name])).otherwise(F.lit(0)) for name in filters), F.lit(0))
    counts = tested.groupBy(part, fails.alias("fails")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))
    patterns = counts.groupBy(part).agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("patterns"))
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")

    def total(value, where) -> Column:
        return F.aggregate("patterns", F.lit(0).cast("long"), lambda sum_, p: sum_ + F.when(where(p.fails), value(p)).otherwise(F.lit(0)))

    own, before = F.col("own"), F.col("before")
    fails_own = lambda fails: fails.bitwiseAND(own) != 0
    removed = lambda fails: fails_own(fails) & (fails.bitwiseAND(before) == 0)
    # Of all orders, those in which a document's first failed filter is this one.
    share = lambda p: p.n * (F.lit(factorial(len(filters))) / F.bit_count(p.fails)).cast("long")
    return patterns.select(part, "patterns", F.inline(table)).select(
        part, "filter_order", "step",
        total(lambda p: p.n, lambda fails: fails.bitwiseAND(own + before) == 0).alias("kept"),
        total(lambda p: p.n, removed).alias("removed"),
        total(lambda p: p.n, lambda fails: fails_own(fails) & (fails.bitwiseAND(before) != 0)).alias("redundant"),
        total(lambda p: p.n, lambda fails: fails == own).alias("unique_fails"),
        total(lambda p: p.good, removed).alias("good_lost"),
        total(lambda p: p.toxic, removed).alias("toxic_lost"),
        total(share, fails_own).alias("shapley"))
