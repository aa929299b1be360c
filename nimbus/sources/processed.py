"""Exporting processed observations as CSV or Parquet, and reading the CSV back typed.

The CSV dialect is the common one: a header row, an empty field for null, booleans as
True/False, timestamps as ``yyyy-MM-dd HH:mm:ss`` with a fraction only when non-zero, and
RFC 4180 quoting so commas, quotes and line breaks inside text survive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.schemas import PROCESSED_COLUMNS, PROCESSED_NAMES

FORMATS = ("csv", "parquet")
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _timestamp_text(c: Column) -> Column:
    whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    fraction = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(fraction)


def _as_csv_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, "True").when(~c, "False")
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = _timestamp_text(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_processed(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> str:
    """Write processed rows as ``csv`` or ``parquet``; any other format fails before writing."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported output format {fmt!r}; use one of {FORMATS}")
    if fmt == "parquet":
        df.write.mode(mode).parquet(path)
    else:
        _as_csv_text(df).write.mode(mode).options(**_CSV_OPTIONS).csv(path)
    return path


def _typed(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "double":
        return c.try_cast("double")
    if kind in ("int", "bigint"):
        number = c.try_cast("double")
        return F.coalesce(c.try_cast(kind), F.when(number == F.floor(number), number).try_cast(kind))
    if kind == "boolean":
        return F.when(F.lower(c) == "true", True).when(F.lower(c) == "false", False)
    if kind == "timestamp_ntz":
        return c.try_cast("timestamp_ntz")
    if kind == "date":
        return c.try_cast("date")
    return c


def read_processed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read processed CSV files with the declared 48-column schema, plus ``source_path``, the
    file each row came from. Whole numbers keep every digit, also when written as ``123.0``."""
    text = T.StructType([T.StructField(n, T.StringType()) for n in PROCESSED_NAMES])
    raw = spark.read.schema(text).options(**_CSV_OPTIONS).csv(path)
    return raw.select(
        *[_typed(name, kind).alias(name) for name, kind in PROCESSED_COLUMNS],
        F.col("_metadata.file_path").alias("source_path"),
    )


def read_processed_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read processed Parquet files."""
    return spark.read.parquet(path).select(*PROCESSED_NAMES)
