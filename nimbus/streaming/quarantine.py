"""Continuous quarantine of corrupt run-record files as new files appear."""

from pyspark.sql import DataFrame, SparkSession

from nimbus.operators.runs import corrupt_run_files
from nimbus.plans.load import _children
from nimbus.schemas import RUN_LOG_SCHEMA

QUARANTINE_SCHEMA = "file_path string, size_bytes bigint, content string"


def quarantined(spark: SparkSession, quarantine_dir: str, skip: str | None = None) -> DataFrame:
    """Every file quarantined so far (optionally leaving out one batch's part)."""
    parts = [
        f"{quarantine_dir}/{d}" for d in _children(spark, quarantine_dir)
        if d.startswith("batch=") and d != skip
    ]
    if not parts:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(*parts)


def quarantine_micro_batch(files: DataFrame, batch_id: int, quarantine_dir: str) -> None:
    """Quarantine the corrupt files of one micro-batch that are not quarantined yet."""
    tag = f"batch={batch_id:012d}"
    known = quarantined(files.sparkSession, quarantine_dir, skip=tag).select("file_path")
    fresh = corrupt_run_files(files).join(known, "file_path", "left_anti")
    fresh.dropDuplicates(["file_path"]).write.mode("overwrite").parquet(f"{quarantine_dir}/{tag}")


def start_quarantine_stream(
    spark: SparkSession, run_files_dir: str, quarantine_dir: str, checkpoint_dir: str,
    trigger: dict | None = None,
):
    """Quarantine corrupt run-record files arriving as rows of ``run_files_dir``."""
    stream = spark.readStream.schema(RUN_LOG_SCHEMA).parquet(run_files_dir)
    writer = stream.writeStream.foreachBatch(lambda b, i: quarantine_micro_batch(b, i, quarantine_dir))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
