"""A small hand-worked ledger and bank feed, made up for the tests, covering
every parsing and matching rule with a known answer."""

from ledgermatch.sources.feeds import BANK_COLUMNS, LEDGER_COLUMNS

LEDGER_ROWS = [
    ("T1", "2024-01-10", "U1", "Tablet", "2", "$25.00", "pay pal", "Completed"),
    ("T2", "2024-01-10", "U2", "Laptop", "1", "$1,000.00", "creditcard", "complete"),
    ("T3", "2024-01-11", "U3", "Tablet", "1", "50", "DEBIT", "Incomplete"),
    (None, "2024-01-20", "U4", "Phone", "1", "200", "Cash", "COMPLETED"),
    ("T5", "2024-02-05", "U5", "Phone", "1", "300", None, "Completed"),
    ("T5", "2024-02-20", "U5", "Phone", "1", "400", "wire", "Completed"),
    ("T7", "2024-02-30", "U7", "Cable", "1", "10", "Cash", "Completed"),
    ("T8", "2024-03-01", "U8", "Cable", "-2", "-35", "PayPal Credit", "Completed"),
    ("T9", "2024-03-02", "U9", "Cable", "two", "abc", "Cash", "Pending"),
    ("T10", "2024-03-03", None, "Cable", "1", "1.005", "Cash", "Failed"),
    ("T11", "2024-03-04", "U11", "Cable", "0", "5", "Cash", None),
    ("T12", "2024-05-01", "U12", "Cable", "1", "(20.00)", "Cash", "refunded"),
]

_BANK_GIVEN = ("transaction_id", "timestamp", "amount", "is_fraud", "time_since_last_transaction",
               "spending_deviation_score", "velocity_score", "geo_anomaly_score")
_BANK_VALUES = [
    ("B1", "2024-01-10T09:00:00", "51.00", "false", "30", "0.8", "0", "0.8"),
    ("B2", "2024-01-13T23:59:59", "50.00", "FALSE", "31", "0.79", "0.79", "0.79"),
    ("B3", "2024-01-13T00:00:00", "1010.00", "True", None, "0.8", "0.8", "0"),
    ("B4", "2024-01-14T00:00:00", "1000.00", "false", None, "-2", None, None),
    ("B5", "2024-01-10T12:00:00", "1010.01", "false", None, None, "0.9", None),
    ("B6", "2024-01-20T12:00:00", "200", "false", None, None, None, None),
    ("B7", "2024-02-05T12:00:00", "300", "false", None, None, None, None),
    ("B8", "2024-02-25T12:00:00", "500", "false", None, None, None, None),
    ("B9", "not a time", "$5,000", "1", "-5", None, None, None),
    (None, "2024-04-01T12:00:00", "75", "false", None, None, None, None),
    ("B11", "2024-04-02T12:00:00", "-10", None, None, None, None, None),
]
BANK_ROWS = [tuple(dict(zip(_BANK_GIVEN, v)).get(c) for c in BANK_COLUMNS) for v in _BANK_VALUES]


def ledger_frame(spark):
    return spark.createDataFrame(LEDGER_ROWS, ", ".join(f"{c} string" for c in LEDGER_COLUMNS))


def bank_frame(spark):
    return spark.createDataFrame(BANK_ROWS, ", ".join(f"{c} string" for c in BANK_COLUMNS))
