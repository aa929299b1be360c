"""Landing raw records as JSON Lines, one folder per batch, and reading them back.

Each line holds one record: its index within the batch and the payload as a JSON string, so a
payload comes back character for character even when it is not valid JSON or holds line breaks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.weather import instant_as_utc
from nimbus.session import list_in_groups

LANDED_SCHEMA = "record_index int, landed_at timestamp_ntz, payload string, source_file string"


#: Records of one batch that stay together in a part file.
PART_RECORDS = 50_000


def write_raw_json(raw: DataFrame, landing_dir: str, mode: str = "append") -> None:
    """Land records as UTF-8 JSON Lines under ``landing_dir``, one folder per source_file.

    A large batch is written by several tasks, each with the records of its own index ranges.
    Each line keeps the record's index within its batch and, when known, its landing time. Mode
    ``overwrite`` replaces the batches that ``raw`` holds and leaves others alone.
    """
    landed = raw if "landed_at" in raw.columns else raw.withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    (
        landed.select("record_index", "landed_at", "payload", "source_file")
        .repartition("source_file", F.floor(F.col("record_index") / PART_RECORDS))
        .write.mode(mode)
        .option("encoding", "UTF-8")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .json(landing_dir)
    )


def landed_records(landed: DataFrame, part_files: bool = False) -> DataFrame:
    """source_file, record_index, landed_at (as written, else the file's modification time)
    and payload of records read from the landing folder, in batch or as a stream; with
    ``part_files`` also part_file, the path that each record was read from."""
    arrived = instant_as_utc(F.col("_metadata.file_modification_time"))
    return landed.select(
        "source_file",
        "record_index",
        F.coalesce(F.col("landed_at"), arrived).alias("landed_at"),
        "payload",
        *([F.col("_metadata.file_path").alias("part_file")] if part_files else []),
    )


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed records of ``landing_dir``."""
    list_in_groups(spark)
    return landed_records(spark.read.schema(LANDED_SCHEMA).json(landing_dir))


def batch_landing_times(raw: DataFrame) -> DataFrame:
    """One row per source_file with its landing time: the greatest landed_at of its records."""
    return raw.groupBy("source_file").agg(F.max("landed_at").alias("file_landed_at"))


def latest_batch(raw: DataFrame) -> DataFrame:
    """Every record of the most recently landed file (ties: greatest source_file)."""
    files = batch_landing_times(raw)
    newest = files.agg(
        F.max_by("source_file", F.struct("file_landed_at", "source_file")).alias("source_file")
    )
    # ``newest`` is a global aggregate: exactly one row.
    chosen = raw.join(F.broadcast(newest), "source_file", "left_semi")
    return chosen.select("source_file", "record_index", "payload")


def read_raw_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Raw batches stored as one JSON array per file (the service's original landing form).

    One row per array element with source_file, record_index, landed_at (the file's
    modification time) and payload (the element as JSON text). A file that is not a readable
    JSON array gives one row with a null record_index and its whole text as payload, so it is
    reported, not lost. Each file is read by one task, as a JSON array cannot be split; large
    inputs should be landed as JSON Lines.
    """
    from nimbus.functions.json import allow_duplicate_keys, parse_json_text

    allow_duplicate_keys(spark)
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        instant_as_utc(F.col("_metadata.file_modification_time")).alias("landed_at"),
        F.col("value").alias("text"),
        parse_json_text(F.col("value")).alias("doc"),
    )
    arrays = files.withColumn(
        "is_array", F.coalesce(F.schema_of_variant("doc").startswith("ARRAY"), F.lit(False))
    )
    elements = spark.sql(
        "SELECT a.source_file, CAST(e.pos AS INT) AS record_index, a.landed_at, "
        "to_json(e.value) AS payload FROM {arrays} AS a, "
        "LATERAL variant_explode(a.doc) e WHERE a.is_array",
        arrays=arrays,
    )
    broken = arrays.filter(~F.col("is_array")).select(
        "source_file", F.lit(None).cast("int").alias("record_index"), "landed_at",
        F.col("text").alias("payload"),
    )
    return elements.unionByName(broken)


# DuckDB statements over a view named raw_readings: what a landing round trip returns, and the
# records of the most recently landed file.
WRITE_RAW_JSON_SQL = "SELECT source_file, record_index, payload FROM raw_readings"

LATEST_BATCH_SQL = """WITH files AS (SELECT source_file, max(landed_at) AS file_landed_at
  FROM raw_readings GROUP BY source_file),
newest AS (SELECT source_file FROM files ORDER BY file_landed_at DESC, source_file DESC LIMIT 1)
SELECT r.source_file, r.record_index, r.payload FROM raw_readings r JOIN newest USING (source_file)"""
