"""Aggregate helpers shared by the summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.functions.text import _col

# Money totals are summed as fixed-point decimals (six places) and returned as
# doubles, so a total does not depend on how rows are split across partitions.
# Values too large for the fixed-point type (absurd amounts in dirty feeds) are
# summed as doubles instead of failing the query.
_SUM_TYPE = "decimal(38,6)"
_FIXED_LIMIT = 1e18


def fixed_point(c: Column) -> Column:
    """The value as a six-place decimal when it fits, else NULL."""
    return F.when(F.abs(c) < F.lit(_FIXED_LIMIT), c).cast(_SUM_TYPE)


def oversized(c: Column) -> Column:
    """The value when it is too large for fixed_point, else NULL."""
    return F.when(F.abs(c) >= F.lit(_FIXED_LIMIT), c)


def exact_sum(c: Column | str) -> Column:
    """Partition-independent sum of a double column; NULL over no values."""
    c = _col(c)
    return joined_sum(F.sum(fixed_point(c)), F.sum(oversized(c)))


def joined_sum(fixed: Column, large: Column) -> Column:
    """The sum as a double from its fixed-point and its oversized part."""
    return (F.when(large.isNull(), fixed.cast("double"))
            .otherwise(F.coalesce(fixed.cast("double"), F.lit(0.0)) + large))


def sum_flags(cond: Column) -> Column:
    """Sum of 1 for rows where `cond` holds, else 0, as a bigint.

    Like SQL SUM it is NULL over no rows, which keeps an empty summary
    distinguishable from a clean one.
    """
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def count_if_true(cond: Column) -> Column:
    """Rows where `cond` is true, as a bigint (0 over no rows)."""
    return F.count(F.when(cond, F.lit(1))).cast("bigint")
