"""Column-level building blocks: every function here returns a Spark Column.

All of them are built from Spark SQL built-ins, so they run inside whole-stage
code generation with no Python in the data path.
"""

from ledgermatch.functions.text import SPACES, clean_text
from ledgermatch.functions.parsing import (
    finite_or_null,
    parse_bool_flag,
    parse_date,
    parse_money,
    parse_number,
    parse_timestamp,
    round_cents,
)
from ledgermatch.functions.categorize import (
    PAYMENT_METHOD_RULES,
    STATUS_RULES,
    categorize,
    flag,
)
from ledgermatch.functions.aggregates import count_if_true, exact_sum, sum_flags

__all__ = [
    "SPACES", "clean_text", "finite_or_null", "parse_bool_flag", "parse_date",
    "parse_money", "parse_number", "parse_timestamp", "round_cents",
    "PAYMENT_METHOD_RULES", "STATUS_RULES", "categorize", "flag", "exact_sum",
    "count_if_true", "sum_flags",
]
