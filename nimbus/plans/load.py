"""The load job: landed batches into the warehouse, one run for any number of files.

Files are applied in landing order. A file loads only when none of its clean rows breaks a
warehouse rule (not-null ids and names, column lengths) and none of the names it sets would then
belong to two city ids. The name rule depends on which earlier files loaded. All files are judged
at once, first as if every other file loaded, then again without those that failed, until nothing
changes: a file is settled as soon as the files that it depends on are.

Writes follow the commit order: the new dimension version, the facts, the id marks, then the
audit rows. Readers only see loads that have their audit rows, so a load that stops half-way
leaves no trace, and a load tried again under the same token replaces its own output.
"""

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.operators.profiles import load_statistics
from nimbus.operators.warehouse import (
    append_facts,
    append_ids,
    breaks_rules,
    city_snapshot,
    merge_city_dimension,
    new_load_token,
)
from nimbus.plans.transform import processed_records
from nimbus.schemas import (
    DIMENSION_NAMES,
    DIMENSION_SCHEMA,
    FACT_NAMES,
    FACT_SCHEMA,
    LOAD_HISTORY_NAMES,
    LOAD_HISTORY_SCHEMA,
)
from nimbus.session import path_exists, shared_dir
from nimbus.sources.landing import batch_landing_times
from nimbus.sources.tables import table_path

LOADED_FILES = "source_file string, part_file string"
#: Starts the tokens of the audit rows that loads leave when an error ends them.
ERROR_TOKEN = "error-"


def _children(spark: SparkSession, path: str) -> list:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class Warehouse:
    """Table locations under ``root``, optionally starting from the tables in ``seed_dir``
    (``<seed_dir>/<table>.parquet``), which are read but never written."""

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir
        self.facts_path = f"{self.root}/weather_fact"
        self.dimension_root = f"{self.root}/city_dimension"
        self.history_path = f"{self.root}/load_history"

    def committed_loads(self) -> list[str]:
        """Tokens of the loads whose audit rows are completely written, in name order."""
        folders = [d for d in _children(self.spark, self.history_path) if d.startswith("load=")]
        return [d[5:] for d in folders if path_exists(self.spark, f"{self.history_path}/{d}/_SUCCESS")]

    def _loaded(self, name: str, schema, names: list, folder: str, tokens: list[str], seeded: bool = True) -> DataFrame:
        """The seed's rows of a table and those that the loads ``tokens`` wrote."""
        out = self.spark.createDataFrame([], schema)
        if self.seed_dir and seeded:
            out = self.spark.read.parquet(table_path(self.seed_dir, name)).select(*names)
        paths = [f"{folder}/load={token}" for token in tokens]
        if not paths:
            return out
        return out.unionByName(self.spark.read.schema(schema).parquet(*paths).select(*names))

    def facts(self, pending: str | None = None) -> DataFrame:
        """The seed's facts and those of committed loads; with ``pending``, also of that load.

        Facts that ``compact_facts`` has rewritten are read from there, laid out by date.
        """
        loads = self.committed_loads() + ([pending] if pending else [])
        version = self._compacted()
        if not version:
            return self._loaded("weather_fact", FACT_SCHEMA, FACT_NAMES, self.facts_path, loads)
        held = {row["token"] for row in self.spark.read.parquet(f"{self.root}/compacted_loads/{version}").collect()}
        rest = self._loaded("weather_fact", FACT_SCHEMA, FACT_NAMES, self.facts_path, [t for t in loads if t not in held], seeded=False)
        compacted = self.spark.read.schema(FACT_SCHEMA).parquet(f"{self.root}/facts_by_date/{version}").select(*FACT_NAMES)
        return compacted.unionByName(rest)

    def _compacted(self) -> str | None:
        """The newest complete version of the facts laid out by date."""
        root = f"{self.root}/facts_by_date"
        return max((v for v in _children(self.spark, root) if path_exists(self.spark, f"{root}/{v}/_SUCCESS")), default=None)

    def compact_facts(self) -> None:
        """Rewrite all committed facts by date, without copies of one reading that repeated loads left.

        Of facts with the same city_id and extracted_at, the first loaded stays (ties: the least id); facts without
        extracted_at all stay. Ranges of date, country, city and time go to tasks of about equal size. The new
        version counts once it is complete; until then, and if the job stops, readers see the old one.
        """
        loads = self.committed_loads()
        own_key = F.when(F.col("extracted_at").isNull(), F.col("id"))
        first = Window.partitionBy("city_id", "extracted_at", own_key).orderBy("loaded_at", "id")
        kept = self.facts().withColumn("copy", F.row_number().over(first)).where("copy = 1").drop("copy")
        number = max((int(v.partition("=")[2]) for v in _children(self.spark, f"{self.root}/facts_by_date")), default=0) + 1
        version, order = f"version={number:08d}", ("date", "country_code", "city_id", "dt_unix")
        self.spark.createDataFrame([(t,) for t in loads], "token string").write.mode("overwrite").parquet(f"{self.root}/compacted_loads/{version}")
        kept.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("date").parquet(f"{self.root}/facts_by_date/{version}")

    def history(self) -> DataFrame:
        return self._loaded("load_history", LOAD_HISTORY_SCHEMA, LOAD_HISTORY_NAMES, self.history_path, self.committed_loads())

    def own_history(self, errors: bool = True) -> DataFrame:
        """Audit rows written by loads into this warehouse (the seed's rows left out); without
        ``errors``, only those of loads that ran to their end."""
        loads = [t for t in self.committed_loads() if errors or not t.startswith(ERROR_TOKEN)]
        return self._loaded("load_history", LOAD_HISTORY_SCHEMA, LOAD_HISTORY_NAMES, self.history_path, loads, seeded=False)

    def loaded_files(self, retrying: str | None = None) -> DataFrame:
        """What committed loads have loaded, but for the load ``retrying``: ``source_file``, and
        ``part_file`` where only that part of it was at hand."""
        paths = [f"{self.root}/loaded_files/load={t}" for t in self.committed_loads() if t != retrying]
        if not paths:
            return self.spark.createDataFrame([], LOADED_FILES)
        return self.spark.read.schema(LOADED_FILES).parquet(*paths)

    def dimension_versions(self, retrying: str | None = None) -> list:
        """Folders of the committed dimension versions, oldest first, without ``retrying``'s own."""
        committed = {*self.committed_loads()} - {retrying}
        return [v for v in _children(self.spark, self.dimension_root) if v.startswith("version=") and v.partition("-")[2] in committed | {""}]

    def dimension(self, retrying: str | None = None) -> DataFrame:
        """The newest committed dimension; for the load ``retrying``, the one it started from."""
        versions = self.dimension_versions(retrying)
        if versions:
            latest = f"{self.dimension_root}/{versions[-1]}"
            return self.spark.read.schema(DIMENSION_SCHEMA).parquet(latest).select(*DIMENSION_NAMES)
        return self._loaded("city_dimension", DIMENSION_SCHEMA, DIMENSION_NAMES, self.dimension_root, [])

    def write_dimension(self, dimension: DataFrame, token: str = "") -> str:
        """Write a new dimension version; the version being read is never overwritten.

        A version written under a load's ``token`` counts once that load is committed, and a
        retry writes over it. Without a token it counts at once.
        """
        versions = self.dimension_versions(retrying=token or None)
        number = int(versions[-1].split("=")[1].partition("-")[0]) + 1 if versions else 1
        path = f"{self.dimension_root}/version={number:08d}" + (f"-{token}" if token else "")
        dimension.select(*DIMENSION_NAMES).write.mode("overwrite" if token else "errorifexists").parquet(path)
        return path

    def write_statistics(self) -> DataFrame:
        """Write the row counts, latest load and span of readings as they stand; returns them."""
        path = f"{self.root}/load_statistics"
        load_statistics(self.facts(), self.dimension(), self.history()).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def next_id(self, table: DataFrame) -> int:
        """One more than the largest id of ``table`` (a scan of its id column)."""
        top = table.agg(F.max("id")).first()[0]
        return (top or 0) + 1

    def _marks(self, name: str) -> str:
        return f"{self.root}/_id_marks/{name}"

    def next_table_id(self, name: str, table: DataFrame, retrying: str | None = None) -> int:
        """The first free id of a table, from the high-water marks loads leave behind; the mark
        of the load ``retrying`` is ignored, so a retried load reuses its own ids. The table's
        id column is scanned only before the first mark exists."""
        marks = [
            d for d in _children(self.spark, self._marks(name))
            if d.startswith("load=") and d != f"load={retrying}"
        ]
        if not marks:
            return self.next_id(table)
        paths = [f"{self._marks(name)}/{d}" for d in marks]
        top = self.spark.read.schema("max_id bigint").parquet(*paths).agg(F.max("max_id")).first()[0]
        return (top or 0) + 1

    def record_max_id(self, name: str, token: str, max_id: int) -> None:
        """Leave a load's high-water mark for a table."""
        self.spark.createDataFrame([(int(max_id),)], "max_id bigint").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self._marks(name)}/load={token}")


def _file_assignments(processed: DataFrame, files: DataFrame) -> DataFrame:
    """Per (file, city): the name the file gives the city (from its first row)."""
    named = processed.filter(F.col("city_id").isNotNull())
    per_file = named.groupBy("source_file", "city_id").agg(
        F.min_by("city_name", "record_index").alias("name")
    )
    return per_file.join(files, "source_file").select(
        "source_file", "file_landed_at", "city_id", "name"
    )


def name_clashes(assignments: DataFrame, dimension: DataFrame, candidates: DataFrame) -> DataFrame:
    """Files among ``candidates`` that fail the one-name-one-city rule: ``source_file`` and
    ``clashing_names``, the number of names it sets that would belong to two cities.

    ``assignments`` holds (source_file, file_landed_at, city_id, name) per file and city; the
    dimension's own names count as assigned before any file. A file that fails changes nothing.
    """
    stored = dimension.select(
        F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("file_landed_at"),
        "city_id", F.col("city_name").alias("name"),
    )
    history = assignments.join(candidates, "source_file", "left_semi").unionByName(stored)
    named = history.where("name IS NOT NULL")
    # Only names that two cities ever hold can clash, and only their cities' histories matter.
    contested = named.groupBy("name").agg(F.min("city_id").alias("a"), F.max("city_id").alias("b")).where("a <> b").select("name")
    cities = named.join(contested, "name", "left_semi").select("city_id").distinct()
    history = history.join(cities, "city_id", "left_semi").select(
        "source_file", "city_id", "name", F.struct("file_landed_at", "source_file").alias("at")
    ).checkpoint()
    failed, known = history.select("source_file", F.lit(0).cast("bigint").alias("clashing_names")).limit(0), None
    while True:
        found = failed.agg(F.count("*"), F.sum(F.xxhash64("source_file").cast("decimal(38,0)"))).first()
        if found == known:
            return failed
        known, failed = found, _clashes_without(history, failed.select("source_file"), contested).checkpoint()


def _clashes_without(history: DataFrame, failed: DataFrame, contested: DataFrame) -> DataFrame:
    """Judge every file as if exactly the files ``failed`` did not load."""
    state = history.join(failed.withColumn("fails", F.lit(True)), "source_file", "left")
    earlier = Window.partitionBy("city_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.when(F.col("fails").isNull(), F.struct("name")), ignorenulls=True).over(earlier)["name"]
    state = state.withColumn("before", before)
    moves = F.col("fails").isNull() & ~F.col("before").eqNullSafe(F.col("name"))
    sets = F.col("source_file").isNotNull().cast("int")
    entry = lambda name, gained, set_, held: F.struct(name.alias("name"), gained.alias("gained"), set_.alias("sets"), held.alias("held"))
    changes = state.select("at", F.inline(F.array(
        entry(F.col("name"), moves.cast("int"), sets, F.lit(0)), entry(F.col("before"), -moves.cast("int"), F.lit(0), sets)
    )))
    per_file = changes.join(contested, "name", "left_semi").groupBy("name", "at").agg(
        *(F.sum(c).alias(c) for c in ("gained", "sets", "held"))
    )
    holders = F.coalesce(F.sum("gained").over(Window.partitionBy("name").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Cities with the name once the file has set all of its names.
    after = per_file.withColumn("cities", F.col("sets") + holders - F.col("held"))
    return after.where("sets > 0 AND cities > 1").groupBy(F.col("at.source_file").alias("source_file")).agg(F.count("*").alias("clashing_names"))


def resolve_files(processed: DataFrame, raw: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per landed file: clean row count, whether it breaks a row rule, and its final status."""
    files = batch_landing_times(raw)
    per_file = processed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.max(breaks_rules(processed.columns).cast("int")).alias("bad_rows"),
    )
    status = files.join(per_file, "source_file", "left").select(
        "source_file",
        "file_landed_at",
        F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
        (F.coalesce("bad_rows", F.lit(0)) > 0).alias("breaks_rules"),
    )
    candidates = status.filter(~F.col("breaks_rules")).select("source_file")
    clashes = name_clashes(_file_assignments(processed, files).checkpoint(), dimension, candidates)
    name_clash = F.col("clashing_names").isNotNull()
    failed_col = F.col("breaks_rules") | name_clash
    return status.join(clashes, "source_file", "left").select(
        "source_file",
        "file_landed_at",
        F.when(failed_col, 0).otherwise(F.col("clean_rows")).cast("bigint").alias("records_loaded"),
        F.when(failed_col, "failed").otherwise("success").alias("status"),
        F.when(F.col("breaks_rules"), "rows break not-null or length rules")
        .when(name_clash, "a city name would belong to two city ids")
        .alias("error_message"),
        F.coalesce("clashing_names", F.lit(0)).alias("clashing_names"),
    )


def write_audit(warehouse: Warehouse, statuses: DataFrame, load_time, seconds: float, token: str) -> None:
    """Write one audit row per file of ``statuses``, which commits the load ``token``."""
    first_audit = warehouse.next_table_id("load_history", warehouse.history(), retrying=token)
    audit = append_ids(
        statuses.withColumn("one", F.lit(0)), first_audit, "source_file", "one",
    ).select(
        "id",
        F.lit(load_time).cast("timestamp_ntz").alias("load_timestamp"),
        "records_loaded",
        "source_file",
        "status",
        F.when(F.col("status") == "failed", F.col("error_message")).alias("error_message"),
        F.lit(float(seconds)).alias("duration_seconds"),
    )
    warehouse.record_max_id("load_history", token, first_audit + statuses.count() - 1)
    audit.write.mode("overwrite").parquet(f"{warehouse.history_path}/load={token}")


def load_batches(
    warehouse: Warehouse,
    raw: DataFrame,
    load_time=None,
    load_token: str | None = None,
    processed: DataFrame | None = None,
) -> DataFrame:
    """Load every file of ``raw`` into ``warehouse``; returns source_file, records_loaded,
    status and clashing_names per file. The processed batch is checkpointed once and feeds every write.

    ``load_token`` names this load's output folders; retrying a load with the same token
    replaces its earlier output instead of adding to it. ``processed`` may be given when the
    caller has already transformed (and, for a stream, deduplicated) the batch.
    """
    started = time.monotonic()
    shared_dir(raw.sparkSession)
    load_time = load_time or datetime.now(timezone.utc).replace(tzinfo=None)
    token = load_token or new_load_token()
    processed = (processed if processed is not None else processed_records(raw)).checkpoint()
    dimension = warehouse.dimension(retrying=token)
    # One row per file, so that the steps below need not go through all records for the landing times.
    landed = batch_landing_times(raw).withColumnRenamed("file_landed_at", "landed_at").checkpoint()
    statuses = resolve_files(processed, landed, dimension).checkpoint()
    loaded = statuses.filter(F.col("status") == "success").select("source_file")
    good_rows = processed.join(loaded, "source_file", "left_semi")

    snapshot = city_snapshot(good_rows, landed)
    warehouse.write_dimension(merge_city_dimension(dimension, snapshot, load_time), token)
    first_fact = warehouse.next_table_id("weather_fact", warehouse.facts(), retrying=token)
    _, top_fact = append_facts(
        warehouse.facts_path, good_rows, load_time, first_fact, token, with_max_id=True
    )
    warehouse.record_max_id("weather_fact", token, top_fact if top_fact is not None else first_fact - 1)

    part = F.col("part_file") if "part_file" in raw.columns else F.lit(None).cast("string").alias("part_file")
    parts = raw.select("source_file", part).distinct().join(loaded, "source_file", "left_semi")
    parts.write.mode("overwrite").parquet(f"{warehouse.root}/loaded_files/load={token}")
    write_audit(warehouse, statuses, load_time, time.monotonic() - started, token)
    return statuses.select("source_file", "records_loaded", "status", "clashing_names")


def _audit_error(warehouse: Warehouse, raw: DataFrame, error: Exception, load_time, seconds: float) -> DataFrame:
    """Audit every file of ``raw`` as failed with the error's text; returns their statuses."""
    statuses = batch_landing_times(raw).select(
        "source_file", F.lit(0).cast("bigint").alias("records_loaded"), F.lit("failed").alias("status"),
        F.lit(str(error)).alias("error_message"),
    ).checkpoint()
    token = ERROR_TOKEN + new_load_token()
    warehouse.facts().limit(0).write.parquet(f"{warehouse.facts_path}/load={token}")
    warehouse.loaded_files().limit(0).write.parquet(f"{warehouse.root}/loaded_files/load={token}")
    write_audit(warehouse, statuses, load_time, seconds, token)
    return statuses


def audited_load(
    warehouse: Warehouse, raw: DataFrame, load_time=None, load_token: str | None = None, processed: DataFrame | None = None
) -> DataFrame:
    """Like ``load_batches``; when that raises an error, the files are audited as failed before it is passed on."""
    started, load_time = time.monotonic(), load_time or datetime.now(timezone.utc).replace(tzinfo=None)
    try:
        return load_batches(warehouse, raw, load_time, load_token, processed)
    except Exception as error:
        _audit_error(warehouse, raw, error, load_time, time.monotonic() - started)
        raise


def uncommitted(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Raw rows of files with no 'success' audit row."""
    committed = history.filter(F.col("status") == "success").select("source_file")
    return raw.join(committed, "source_file", "left_anti")


def not_loaded(warehouse: Warehouse, raw: DataFrame, load_token: str) -> DataFrame:
    """Raw rows that no other load of this warehouse has loaded, told apart by part file where both know it."""
    done = warehouse.loaded_files(retrying=load_token)
    if "part_file" not in raw.columns:
        return raw.join(done, "source_file", "left_anti")
    left = raw.join(done.where("part_file IS NULL"), "source_file", "left_anti")
    return left.join(done.where("part_file IS NOT NULL"), "part_file", "left_anti").select(*raw.columns)


def incremental_load(warehouse: Warehouse, raw: DataFrame, load_time=None) -> DataFrame:
    """Load only the files without a successful audit row; files already committed are
    skipped, so running it twice loads nothing the second time."""
    pending = uncommitted(raw, warehouse.history())
    return audited_load(warehouse, pending, load_time)


def nightly_load(warehouse: Warehouse, raw: DataFrame, load_time=None) -> DataFrame:
    """Load every file without a successful audit row; one row of counts and warehouse statistics.

    When the load raises an error, nothing of it is committed: its files are audited as failed with
    the error's text, so the next run takes them up again. With nothing outstanding, nothing is written.
    """
    started, load_time = time.monotonic(), load_time or datetime.now(timezone.utc).replace(tzinfo=None)
    pending = uncommitted(raw, warehouse.history())
    counts = (0, 0, 0)
    if not pending.isEmpty():
        try:
            statuses = load_batches(warehouse, pending, load_time)
        except Exception as error:
            statuses = _audit_error(warehouse, pending, error, load_time, time.monotonic() - started)
        failed = F.col("status") == "failed"
        counts = statuses.agg(F.count_if(~failed), F.count_if(failed), F.coalesce(F.sum("records_loaded"), F.lit(0))).first()
    names = ("files_loaded", "files_failed", "records_loaded")
    return warehouse.write_statistics().select(
        *(F.lit(n).cast("bigint").alias(name) for n, name in zip(counts, names)),
        *(F.col(c).cast("bigint").alias(c) for c in ("fact_rows", "city_rows", "load_rows")), "earliest_reading", "latest_reading",
    )


def reconcile_loads(raw: DataFrame, processed: DataFrame, history: DataFrame) -> DataFrame:
    """Compare landed files with the load audit: one row per file that either knows.

    ``finding`` says what is wrong first: never landed, never loaded, loaded more than once, or
    loaded with another number of records than the file's clean ones; else ``ok``.
    """
    landed = raw.groupBy("source_file").agg(F.count_distinct("record_index").alias("landed_records"))
    clean = processed.groupBy("source_file").agg(F.count("*").alias("clean_records"))
    success = F.coalesce(F.col("status") == "success", F.lit(False))
    audited = history.where("source_file IS NOT NULL").groupBy("source_file").agg(
        F.count_if(success).alias("successful_loads"), F.count_if(~success).alias("other_loads"),
        F.max_by(F.col("records_loaded").cast("bigint"), F.when(success, F.struct("load_timestamp", "id"))).alias("audited_records"),
    )
    both = landed.withColumn("landed", F.lit(True)).join(clean, "source_file", "left").join(audited, "source_file", "full")
    counts = ["landed_records", "clean_records", "successful_loads", "other_loads"]
    found = both.select("source_file", "landed", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts), "audited_records")
    finding = (
        F.when(F.col("landed").isNull(), "not_landed").when(F.col("successful_loads") == 0, "not_loaded")
        .when(F.col("successful_loads") > 1, "loaded_again")
        .when(~F.col("audited_records").eqNullSafe(F.col("clean_records")), "count_differs").otherwise("ok")
    )
    return found.select("source_file", *counts, "audited_records", finding.alias("finding"))


# DuckDB statement over a view named weather_fact: all facts without the copies that repeated loads left.
COMPACT_FACTS_SQL = f"""SELECT {", ".join(FACT_NAMES)} FROM weather_fact WHERE extracted_at IS NULL
UNION ALL SELECT {", ".join(FACT_NAMES)} FROM weather_fact WHERE extracted_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id, extracted_at ORDER BY loaded_at, id) = 1"""
