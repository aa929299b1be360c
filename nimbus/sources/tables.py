"""Reading stored tables by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table."""
    return spark.read.parquet(table_path(base_dir, name))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Treat NaN in every floating-point column as a missing value."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_raw_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed raw records, spread over at least as many partitions as there are cores.

    Parsing JSON is the costly step; a large input already arrives in many splits and is left
    as it is, while a small one would otherwise be parsed by a single task.
    """
    raw = read_table(spark, base_dir, "raw_readings")
    cores = spark.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        raw = raw.repartition(cores)
    return raw
