"""CSV feed reading and export round trips with awkward values."""

from pyspark.sql import Row

from ledgermatch.sources import csvio
from tests.compare import same_multiset

# Made-up ledger lines with quoting, commas, line breaks, padding and blanks.
_CSV = ('Transaction_ID,Transaction_Date,Customer_ID,Product_Name,Quantity,Price,'
        'Payment_Method,Transaction_Status,Extra\n'
        '" T1 ",2024-01-10,U1,"Tablet, 10""",2,"$1,000.00",pay pal,Completed,x\n'
        'T2,,U2,"line one\nline two",1,50,,"",y\n')


def test_read_feed_csv(spark, scratch_dir):
    path = f"{scratch_dir}/ledger.csv"
    with open(path, "w") as f:
        f.write(_CSV)
    cols = ("Transaction_ID", "Transaction_Date", "Customer_ID", "Product_Name", "Quantity",
            "Price", "Payment_Method", "Transaction_Status")
    rows = csvio.read_feed_csv(spark, path, cols).orderBy("Customer_ID").collect()
    assert rows[0]["Transaction_ID"] == " T1 "
    assert rows[0]["Product_Name"] == 'Tablet, 10"'
    assert rows[0]["Price"] == "$1,000.00"
    assert rows[1]["Product_Name"] == "line one\nline two"
    assert rows[1]["Transaction_Date"] is None and rows[1]["Transaction_Status"] == ""
    assert rows[1]["Extra"] == "y"


def test_export_round_trip(spark, scratch_dir):
    from datetime import datetime
    df = spark.createDataFrame([
        Row(a=" padded ", b='quote "x", comma', c="", d=None,
            t=datetime(2024, 1, 2, 3, 4, 5, 123456), v=12345678.9),
        Row(a="new\nline", b=None, c="z", d="w", t=None, v=None)],
        "a string, b string, c string, d string, t timestamp_ntz, v double")
    path = f"{scratch_dir}/export"
    csvio.export_csv(df, path, single_file=True)
    back = csvio.read_export_csv(spark, path, df.schema)
    assert same_multiset(back, df)


def test_missing_required_column_fails(spark, scratch_dir):
    import pytest

    from ledgermatch.sources.feeds import LEDGER_COLUMNS, MissingColumnsError
    path = f"{scratch_dir}/short.csv"
    with open(path, "w") as f:
        f.write("Transaction_ID,Transaction_Date\nT1,2024-01-10\n")
    with pytest.raises(MissingColumnsError):
        csvio.read_feed_csv(spark, path, LEDGER_COLUMNS)
