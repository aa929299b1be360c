"""Ready-to-run queries over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables (``<folder>/<table>.parquet``)
and returns a DataFrame. They are the command-line and scheduler-facing surface of the library;
the operators they call take DataFrames and can be composed freely.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators import fields, flatten, name_history, profiles, reports, tracing
from nimbus.operators import runs as run_ops
from nimbus.operators import warehouse as wh
from nimbus.plans import analytics, load, scheduled, transform
from nimbus.session import new_work_dir
from nimbus.sources import landing, polling, processed, service
from nimbus.sources.tables import read_raw_readings, read_table
from nimbus.streaming import polls


def _facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_fact")


# Fact-table reports -------------------------------------------------------------------------


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_summary(_facts(spark, base_dir))


def kpi_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_extremes(_facts(spark, base_dir))


def country_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.country_averages(_facts(spark, base_dir))


def condition_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.condition_averages(_facts(spark, base_dir))


def condition_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.condition_share(_facts(spark, base_dir))


def country_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.country_statistics(_facts(spark, base_dir))


def temp_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.temp_category_mix(_facts(spark, base_dir))


def temperature_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.temperature_histogram(_facts(spark, base_dir))


def hottest_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hottest_observations(_facts(spark, base_dir))


def top_hottest_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_hottest_cities(_facts(spark, base_dir))


def rainy_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rainy_observations(_facts(spark, base_dir))


def severe_warm_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.severe_warm_observations(_facts(spark, base_dir))


def temperature_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.temperature_comparison(_facts(spark, base_dir))


def scan_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.scan_facts(_facts(spark, base_dir))


def temperature_map_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.temperature_map_points(_facts(spark, base_dir))


def humidity_wind_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.humidity_wind_points(_facts(spark, base_dir))


def temp_humidity_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.temp_humidity_points(_facts(spark, base_dir))


def inspection_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.inspection_views(_facts(spark, base_dir))


# Profiles -----------------------------------------------------------------------------------


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.quality_summary(_facts(spark, base_dir))


def missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.missing_values(_facts(spark, base_dir))


def numeric_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.numeric_stats(_facts(spark, base_dir))


def approx_numeric_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.approx_numeric_quartiles(_facts(spark, base_dir))


def approx_distinct_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.approx_distinct_cities(_facts(spark, base_dir))


def load_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.load_statistics(
        _facts(spark, base_dir),
        read_table(spark, base_dir, "city_dimension"),
        read_table(spark, base_dir, "load_history"),
    )


def raw_schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.raw_schema_profile(read_raw_readings(spark, base_dir))


# Raw records --------------------------------------------------------------------------------


def read_raw_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten.read_raw_json(read_raw_readings(spark, base_dir))


def flatten_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten.flatten_observations(read_raw_readings(spark, base_dir))


def reject_malformed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejected records as kept in a quarantine table, each with its reason."""
    quarantine = f"{new_work_dir(spark, 'quarantine')}/rejects"
    flatten.reject_malformed(read_raw_readings(spark, base_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def _raw_view(view):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return view(read_raw_readings(spark, base_dir))

    run.__name__ = view.__name__
    run.__doc__ = view.__doc__
    return run


primary_condition = _raw_view(fields.primary_condition)
precipitation_defaults = _raw_view(fields.precipitation_defaults)
coerce_numeric = _raw_view(fields.coerce_numeric)
epoch_timestamps = _raw_view(fields.epoch_timestamps)
parse_extracted_at = _raw_view(fields.parse_extracted_at)
temp_category = _raw_view(fields.temp_category)
humidity_category = _raw_view(fields.humidity_category)
wind_strength = _raw_view(fields.wind_strength)
daylight_hours = _raw_view(fields.daylight_hours)
heat_index_diff = _raw_view(fields.heat_index_diff)
precipitation_flags = _raw_view(fields.precipitation_flags)
weather_severity = _raw_view(fields.weather_severity)
calendar_parts = _raw_view(fields.calendar_parts)
dedup_observations = _raw_view(fields.dedup_observations)
drop_missing_critical = _raw_view(fields.drop_missing_critical)
filter_temperature_range = _raw_view(fields.filter_temperature_range)
filter_humidity_range = _raw_view(fields.filter_humidity_range)


def transform_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The processed batch as written, beside its rejects, its quality report and its counts."""
    folder = new_work_dir(spark, "transform")
    done = transform.run_transform(read_raw_readings(spark, base_dir), folder)
    return processed.read_processed_parquet(spark, done["processed_path"])


# Run records --------------------------------------------------------------------------------


def _run_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_logs")


def read_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ops.read_run_history(_run_logs(spark, base_dir))


def run_success_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ops.run_success_stats(_run_logs(spark, base_dir))


def latest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ops.latest_run(_run_logs(spark, base_dir))


def run_stage_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ops.run_stage_details(_run_logs(spark, base_dir))


def recent_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ops.recent_runs(_run_logs(spark, base_dir))


def run_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ops.run_duration_stats(_run_logs(spark, base_dir))


def failed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ops.failed_runs(_run_logs(spark, base_dir))


def run_log_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ops.run_log_validity(_run_logs(spark, base_dir))


def quarantine_corrupt_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    quarantine = f"{new_work_dir(spark, 'quarantine')}/run_quarantine"
    return run_ops.quarantine_corrupt_runs(_run_logs(spark, base_dir), quarantine)


# Service replies ----------------------------------------------------------------------------


def accept_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of every reply; accepted bodies are stamped and landed as one raw batch."""
    replies = read_table(spark, base_dir, "api_responses")
    landing.write_raw_json(service.accepted_records(replies, "landing/replies"), f"{new_work_dir(spark, 'landing')}/raw")
    return service.accept_responses(replies)


def response_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return service.response_outcomes(read_table(spark, base_dir, "api_responses"))


def _recorded_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """A request for every enabled city, with its newest recorded reply in place of the service."""
    cities = polling.enabled_cities(read_table(spark, base_dir, "poll_targets"))
    return polling.with_recorded_replies(cities, read_table(spark, base_dir, "api_responses"), [datetime.max])


def fetch_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reply to one request for every enabled city; recorded replies stand in for the service."""
    sent = polling.send_requests(_recorded_requests(spark, base_dir), polling.recorded_transport, requests_per_second=0)
    return sent.drop("polled_at")


def fetch_and_land(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of one request for every enabled city; accepted observations land as one raw batch."""
    folder = new_work_dir(spark, "poll")
    return scheduled.fetch_and_land(_recorded_requests(spark, base_dir), polling.recorded_transport, folder, "landing/poll/weather_raw.json", 0)


def poll_on_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every enabled city polled at 8 o'clock on each day with recorded replies, which stand in for the service."""
    replies, folder = read_table(spark, base_dir, "api_responses"), new_work_dir(spark, "polls")
    days = sorted(row[0].isoformat() for row in replies.select(F.to_date("requested_at")).distinct().collect())
    if not days:
        return spark.createDataFrame([], "polled_at timestamp_ntz, city string, response_id bigint, outcome string, city_id bigint, city_name string")
    cities = polling.enabled_cities(read_table(spark, base_dir, "poll_targets"))
    schedule = {"first": f"{days[0]}T08:00:00", "until": f"{days[-1]}T08:00:00", "minutes": polls.DAILY, "days": ",".join(days)}
    polls.start_polling(
        cities, polling.recorded_transport, folder, f"{folder}/checkpoint", schedule, recorded=replies, requests_per_second=0
    ).awaitTermination()
    return polls.poll_outcomes(spark, folder)


def trace_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every enabled city, how far its newest observations came."""
    cities = polling.enabled_cities(read_table(spark, base_dir, "poll_targets"))
    rows = transform.processed_records(read_raw_readings(spark, base_dir))
    return tracing.trace_cities(cities, read_table(spark, base_dir, "api_responses"), rows, _facts(spark, base_dir))


# Landing and exports ------------------------------------------------------------------------


def write_raw_json(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = f"{new_work_dir(spark, 'landing')}/raw"
    landing.write_raw_json(read_table(spark, base_dir, "raw_readings"), folder)
    return landing.read_landed(spark, folder).select("source_file", "record_index", "payload")


def latest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.latest_batch(read_table(spark, base_dir, "raw_readings"))


def export_processed_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'export')}/processed_csv"
    processed.write_processed(transform_batch(spark, base_dir), path, "csv")
    return processed.read_processed_csv(spark, path).drop("source_path")


def export_processed_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'export')}/processed_parquet"
    processed.write_processed(transform_batch(spark, base_dir), path, "parquet")
    return processed.read_processed_parquet(spark, path)


def read_processed_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'export')}/processed_csv"
    processed.write_processed(transform_batch(spark, base_dir), path, "csv")
    return processed.read_processed_csv(spark, path)


# Warehouse ----------------------------------------------------------------------------------


# Load time used by the ready-made warehouse queries, so their output is repeatable.
QUERY_LOAD_TIME = datetime(2026, 6, 1, 12, 0, 0)


def city_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw_readings(spark, base_dir)
    return wh.city_snapshot(transform.processed_records(raw), raw)


def upsert_city_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw_readings(spark, base_dir)
    snapshot = wh.city_snapshot(transform.processed_records(raw), raw)
    house = load.Warehouse(spark, new_work_dir(spark, "warehouse"), base_dir)
    merged = wh.upsert_city_dimension(house.dimension(), snapshot, QUERY_LOAD_TIME)
    house.write_dimension(merged)
    return house.dimension()


def conform_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw_readings(spark, base_dir)
    rows = transform.processed_records(raw)
    merged = wh.merge_city_dimension(
        read_table(spark, base_dir, "city_dimension"), wh.city_snapshot(rows, raw), QUERY_LOAD_TIME
    )
    return wh.conform_tables(rows.drop("source_file", "record_index"), merged)


def append_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw_readings(spark, base_dir)
    house = load.Warehouse(spark, new_work_dir(spark, "warehouse"), base_dir)
    token = wh.new_load_token()
    rows = transform.processed_records(raw).checkpoint()
    wh.append_facts(house.facts_path, rows, QUERY_LOAD_TIME, house.next_id(house.facts()), token)
    return house.facts(pending=token)


LOAD_RESULT = ["source_file", "records_loaded", "status"]


def load_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all landed files; the warehouse's statistics after the load are kept beside it."""
    house = load.Warehouse(spark, new_work_dir(spark, "warehouse"), base_dir)
    statuses = load.load_batches(house, read_raw_readings(spark, base_dir), QUERY_LOAD_TIME)
    house.write_statistics()
    return statuses.select(*LOAD_RESULT)


def load_batch_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load files that rename cities over a stored dimension in which some names are doubled."""
    house = load.Warehouse(spark, new_work_dir(spark, "warehouse"))
    house.write_dimension(read_table(spark, base_dir, "stored_cities"))
    statuses = load.load_batches(house, read_table(spark, base_dir, "renamed_readings"), QUERY_LOAD_TIME)
    return statuses.select("source_file", "status", "records_loaded", "clashing_names")


def reconcile_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw_readings(spark, base_dir)
    return load.reconcile_loads(raw, transform.processed_records(raw), read_table(spark, base_dir, "load_history"))


def daily_city_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_city_weather(_facts(spark, base_dir))


def append_load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    house = load.Warehouse(spark, new_work_dir(spark, "warehouse"), base_dir)
    load.load_batches(house, read_raw_readings(spark, base_dir), QUERY_LOAD_TIME)
    return house.history()


def incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    house = load.Warehouse(spark, new_work_dir(spark, "warehouse"), base_dir)
    return load.incremental_load(house, read_raw_readings(spark, base_dir), QUERY_LOAD_TIME).select(*LOAD_RESULT)


def nightly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    house = load.Warehouse(spark, new_work_dir(spark, "warehouse"), base_dir)
    return load.nightly_load(house, read_raw_readings(spark, base_dir), QUERY_LOAD_TIME)


def compact_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All facts, once per reading, rewritten by date."""
    house = load.Warehouse(spark, new_work_dir(spark, "warehouse"), base_dir)
    house.compact_facts()
    return house.facts()


def city_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_history.city_name_history(transform.processed_records(read_table(spark, base_dir, "renamed_readings")))


# Jobs ---------------------------------------------------------------------------------------


def analytics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.analytics_report(_facts(spark, base_dir), new_work_dir(spark, "analytics"))


def adhoc_sql(spark: SparkSession, base_dir: str, sql: str = analytics.ADHOC_EXAMPLE_SQL) -> DataFrame:
    tables = {
        name: read_table(spark, base_dir, name)
        for name in ("weather_fact", "city_dimension", "load_history")
    }
    return analytics.adhoc_sql(spark, tables, sql)


def _full_run(spark: SparkSession, base_dir: str, folder: str, **options) -> dict:
    house = load.Warehouse(spark, f"{folder}/warehouse", base_dir)
    requests = _recorded_requests(spark, base_dir)
    return scheduled.full_run(house, f"{folder}/runs", requests, polling.recorded_transport, requests_per_second=0, **options)


def scheduled_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """A full run: poll every enabled city, then transform, load and analyse; returns its record."""
    return scheduled.run_record_frame(spark, _full_run(spark, base_dir, new_work_dir(spark, "run")))


def write_run_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved record of a full run, with the counts, durations and KPIs of its stages, as it stands in its file."""
    folder = new_work_dir(spark, "run")
    record = _full_run(spark, base_dir, folder)
    return spark.read.text(f"{folder}/runs/{record['run_id']}.json", wholetext=True).select(F.col("value").alias("content"))


def resume_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stages of a full run that stopped after its transformation and was continued under its id."""
    folder = new_work_dir(spark, "run")
    stopped = _full_run(spark, base_dir, folder, last_stage="transformation")
    return scheduled.stage_records(spark, _full_run(spark, base_dir, folder, run_id=stopped["run_id"]))
