"""Reading delivered CSV feeds and writing dashboard CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.sources.feeds import require_columns

# Reader dialect: header line, fields quoted with '"', a quote inside a quoted
# field written as two quotes, every value kept as text exactly as delivered.
_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    # A quoted empty field ("") is read as this marker and turned back into an
    # empty string below, while an unquoted empty field stays NULL.
    "emptyValue": "\u0001",
}
_EMPTY_MARK = "\u0001"

# Writer dialect: header, comma separator, quotes doubled inside quoted values,
# values not trimmed, empty strings written as "" and NULLs as nothing,
# timestamps to the microsecond.
_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def read_feed_csv(spark: SparkSession, path: str | list[str], required: tuple[str, ...],
                  multiline: bool = True, with_source: bool = False) -> DataFrame:
    """Read delivered CSV files (a file, folder or glob) with every column as text.

    Quoted fields may hold commas, doubled quotes and line breaks. An empty
    field is NULL and a quoted empty field ("") an empty string. `multiline`
    allows line breaks inside quoted fields; it reads each file in one task, so a
    feed made of many files still spreads over the cluster. Extra columns pass
    through; missing required ones raise MissingColumnsError. With `with_source`
    the file path is added as `source_file`.
    """
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", str(multiline).lower())
    df = reader.csv(path)
    source = [F.col("_metadata.file_path").alias("source_file")] if with_source else []
    def text(c: str):
        value = F.col(f"`{c}`").cast("string")
        return F.when(value == F.lit(_EMPTY_MARK), F.lit("")).otherwise(value).alias(c)

    df = df.select(*[text(c) for c in df.columns], *source)
    require_columns(df, required, f"CSV feed {path}")
    return df


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV export into the folder `path`.

    Large relations are written by every task in parallel, one part file each;
    `single_file` gathers a small report into one file.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def read_export_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back with its original schema; quoted empty strings come
    back as empty strings and empty fields as NULL."""
    df = (spark.read.options(**_WRITE_OPTIONS).option("multiLine", "true")
          .option("emptyValue", _EMPTY_MARK).schema(schema).csv(path))
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.simpleString() == "string":
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)
