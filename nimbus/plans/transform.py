"""The transform job: landed raw records to deduplicated, validated, enriched observations."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from nimbus.operators.clean import clean_and_enrich
from nimbus.operators.flatten import classify_records, flatten_classified, typed_records
from nimbus.schemas import PROCESSED_NAMES


def processed_records(raw: DataFrame) -> DataFrame:
    """The processed rows with lineage: source_file and record_index of the kept copy, then the
    48 processed columns."""
    return clean_and_enrich(flatten_classified(classify_records(raw)))


def transform_batch(raw: DataFrame) -> DataFrame:
    """All landed raw readings as one batch of 48-column processed observations."""
    return processed_records(raw).select(*PROCESSED_NAMES)


def run_transform(raw: DataFrame, output_dir: str, quality_report=None) -> dict:
    """Transform a batch and write its outputs under ``output_dir``.

    Payloads are parsed once, into ``records``, which is partitioned by whether a record was ``rejected``; the
    rejected ones keep their payload and reason. ``processed`` holds the clean rows with their lineage
    and ``quality`` the batch's data-quality summary. Returns the rows read, rejected and written, counted by
    observed metrics on the writes themselves rather than extra passes.
    """
    from nimbus.operators.profiles import quality_summary

    spark, out = raw.sparkSession, output_dir.rstrip("/")
    read_metrics, write_metrics = Observation("records"), Observation("processed")
    rejected = F.col("reason").isNotNull()
    records = typed_records(classify_records(raw)).withColumn("rejected", rejected).observe(
        read_metrics, F.count(F.lit(1)).alias("read"), F.count_if(rejected).alias("rejected")
    )
    records.write.mode("overwrite").partitionBy("rejected").parquet(f"{out}/records")
    usable = spark.read.schema(records.schema).parquet(f"{out}/records").where("NOT rejected").drop("rejected", "payload", "reason")
    processed = clean_and_enrich(usable).observe(write_metrics, F.count(F.lit(1)).alias("written"))
    processed.write.mode("overwrite").parquet(f"{out}/processed")
    report = (quality_report or quality_summary)(spark.read.parquet(f"{out}/processed").select(*PROCESSED_NAMES))
    report.write.mode("overwrite").parquet(f"{out}/quality")
    return {
        "records_read": read_metrics.get["read"],
        "records_rejected": read_metrics.get["rejected"],
        "records_written": write_metrics.get["written"],
        "columns": len(PROCESSED_NAMES),
        "processed_path": f"{out}/processed",
    }
