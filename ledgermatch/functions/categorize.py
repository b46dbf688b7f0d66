"""Rule-based labelling of free-text categories and 0/1 quality flags."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.functions.text import _col

# Payment method labels: the first rule whose text occurs in the lower-cased raw
# value wins; no hit gives 'Other'.
PAYMENT_METHOD_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("paypal", "pay pal"), "PayPal"),
    (("credit",), "Credit Card"),
    (("debit",), "Debit Card"),
    (("cash",), "Cash"),
)
PAYMENT_METHOD_DEFAULT = "Other"

# Payment status labels, applied the same way; no hit gives 'Unknown'.
# 'Incomplete' contains 'complete' and so counts as Completed.
STATUS_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("complete",), "Completed"),
    (("pending",), "Pending"),
    (("fail",), "Failed"),
)
STATUS_DEFAULT = "Unknown"


def categorize(c: Column | str, rules: Sequence[tuple[Iterable[str], str]],
               default: str) -> Column:
    """Label a text column by case-insensitive substring rules, first hit wins.

    NULL stays NULL; a value that hits no rule (including blanks) gets `default`.
    """
    raw = _col(c)
    lowered = F.lower(raw)
    expr = F.when(raw.isNull(), F.lit(None).cast("string"))
    for needles, label in rules:
        hit = None
        for needle in needles:
            test = lowered.contains(needle.lower())
            hit = test if hit is None else (hit | test)
        expr = expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(default))


def flag(bad: Column) -> Column:
    """1 where `bad` is true, else 0 (also when `bad` is NULL)."""
    return F.when(bad, F.lit(1)).otherwise(F.lit(0)).cast("int")
