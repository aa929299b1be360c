"""Continuous ingest of files that often land late: of each repeated reading, the copy that arrived first counts.

The stream's own state remembers the first arrival of every (city_id, extracted_at), so neither the
names of files nor the split into micro-batches matter, and nothing is dropped for lateness.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.functions.json import allow_duplicate_keys
from nimbus.operators.clean import DEDUP_KEYS, clean_kept
from nimbus.operators.flatten import flatten_records
from nimbus.schemas import FLAT_COLUMNS
from nimbus.session import list_in_groups
from nimbus.sources.landing import LANDED_SCHEMA, landed_records

#: What decides between copies, first to last.
ARRIVAL = ["landed_at", "source_file", "record_index"]
_VALUES = [(name, kind) for name, kind in FLAT_COLUMNS if name not in DEDUP_KEYS] + [("lacks_critical", "boolean")]
KEPT_SCHEMA = (
    "city_id bigint, extracted_at string, landed_at timestamp_ntz, source_file string, record_index int, "
    + ", ".join(f"{name} {kind}" for name, kind in _VALUES)
)
FILES_SCHEMA = "source_file string, landed_at timestamp_ntz"


def first_arrivals(records: DataFrame) -> DataFrame:
    """The first copy of each reading, from a stream of flattened records: rows whose copy is new in a micro-batch.

    All of a micro-batch's rows carry its one time stamp, which tells the copies it brought from older ones.
    """
    stamped = records.withColumn("read_at", F.current_timestamp())
    first = F.min(F.struct(*ARRIVAL, *(name for name, _ in _VALUES), "read_at")).alias("first")
    kept = stamped.groupBy(*DEDUP_KEYS).agg(first)
    fresh = kept.where(F.col("first.read_at") == F.current_timestamp())
    return fresh.select(*DEDUP_KEYS, "first.*").drop("read_at")


def start_late_ingest(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> list:
    """Ingest ``landing_dir`` into ``output_dir``; returns the two running queries.

    One keeps the readings, the other the names and landing times of all files. Each micro-batch
    writes a folder of its own, which a replay overwrites. ``trigger`` as in :func:`nimbus.streaming.ingest.start_ingest`.
    """
    allow_duplicate_keys(spark)
    list_in_groups(spark)
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = landed_records(reader.json(landing_dir))

    def writer(table: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{output_dir}/{table}/batch={batch_id}")

        return write

    files = landed.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    started = []
    for table, rows in (("readings", first_arrivals(flatten_records(landed, ["landed_at"]))), ("files", files)):
        query = rows.writeStream.outputMode("update").foreachBatch(writer(table)).option("checkpointLocation", f"{checkpoint_dir}/{table}")
        started.append(query.trigger(**(trigger or {"availableNow": True})).start())
    return started


def _batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch bigint").parquet(folder).drop("batch")


def kept_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The clean readings ingested so far, one per city and extraction time: lineage, ``late`` and the processed columns.

    A reading is ``late`` when a file of the same folder with a greater name had landed before it. When two
    files landed at the same time but were read one after the other, both copies may be stored; the first by name counts.
    """
    stored = _batches(spark, f"{output_dir}/readings", KEPT_SCHEMA)
    others = [F.col(name) for name, _ in _VALUES]
    kept = stored.groupBy(*DEDUP_KEYS).agg(F.min(F.struct(*ARRIVAL, *others)).alias("first")).select(*DEDUP_KEYS, "first.*")

    files = _batches(spark, f"{output_dir}/files", FILES_SCHEMA).groupBy("source_file").agg(F.min("landed_at").alias("file_landed_at"))
    folder = F.regexp_replace("source_file", "[^/]*$", "")
    greater = Window.partitionBy(folder).orderBy(F.desc("source_file")).rowsBetween(Window.unboundedPreceding, -1)
    overtaken = files.select("source_file", F.min("file_landed_at").over(greater).alias("overtaken_at"))
    late = F.coalesce(F.col("overtaken_at") < F.col("landed_at"), F.lit(False)).alias("late")
    return clean_kept(kept.join(overtaken, "source_file").select(*kept.columns, late))
