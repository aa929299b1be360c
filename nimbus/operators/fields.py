"""Per-field views of flattened raw records: one function per derivation.

Each returns source_file and record_index with the inputs and output of one step, for every
usable raw record (repeats included), so a step can be inspected on its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions import weather as W
from nimbus.operators import clean
from nimbus.operators.flatten import LINEAGE, flatten_observations, flatten_records
from nimbus.schemas import FLAT_NAMES

CONDITION_COLUMNS = ["weather_id", "weather_main", "weather_description", "weather_icon"]
PRECIPITATION_COLUMNS = ["rain_1h_mm", "rain_3h_mm", "snow_1h_mm", "snow_3h_mm"]
NUMERIC_COLUMNS = [
    "longitude", "latitude", "temp_celsius", "feels_like_celsius", "temp_min_celsius",
    "temp_max_celsius", "pressure_hpa", "humidity_percent", "wind_speed_mps",
    "cloudiness_percent",
]


def primary_condition(raw: DataFrame) -> DataFrame:
    """Id, main, description and icon of the first element of each record's weather array."""
    return flatten_observations(raw, CONDITION_COLUMNS)


def precipitation_defaults(raw: DataFrame) -> DataFrame:
    """Rain and snow amounts: 0 when omitted, null when sent as null or junk."""
    return flatten_observations(raw, PRECIPITATION_COLUMNS)


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """The ten coordinate and core measure fields as numbers, junk as null."""
    return flatten_observations(raw, NUMERIC_COLUMNS)


def epoch_timestamps(raw: DataFrame) -> DataFrame:
    """Observation, sunrise and sunset times as zoneless UTC timestamps."""
    flat = flatten_observations(raw, ["dt_unix", "sunrise_unix", "sunset_unix"])
    return flat.select(
        *LINEAGE,
        W.epoch_to_timestamp(F.col("dt_unix")).alias("dt_datetime"),
        W.epoch_to_timestamp(F.col("sunrise_unix")).alias("sunrise_datetime"),
        W.epoch_to_timestamp(F.col("sunset_unix")).alias("sunset_datetime"),
    )


def parse_extracted_at(raw: DataFrame) -> DataFrame:
    """The extraction stamp text and its parsed timestamp (null when unparseable)."""
    flat = flatten_observations(raw, ["extracted_at"])
    return flat.select(
        *LINEAGE,
        "extracted_at",
        W.parse_local_datetime(F.col("extracted_at")).alias("extracted_at_datetime"),
    )


def temp_category(raw: DataFrame) -> DataFrame:
    """Each reading's temperature and its band."""
    flat = flatten_observations(raw, ["temp_celsius"])
    return flat.select(
        *LINEAGE, "temp_celsius", W.temp_category(F.col("temp_celsius")).alias("temp_category")
    )


def humidity_category(raw: DataFrame) -> DataFrame:
    """Each reading's humidity and its band."""
    flat = flatten_observations(raw, ["humidity_percent"])
    return flat.select(
        *LINEAGE,
        "humidity_percent",
        W.humidity_category(F.col("humidity_percent")).alias("humidity_category"),
    )


def wind_strength(raw: DataFrame) -> DataFrame:
    """Each reading's wind speed and its band."""
    flat = flatten_observations(raw, ["wind_speed_mps"])
    return flat.select(
        *LINEAGE, "wind_speed_mps", W.wind_strength(F.col("wind_speed_mps")).alias("wind_strength")
    )


def daylight_hours(raw: DataFrame) -> DataFrame:
    """Sunrise, sunset and the hours between them."""
    flat = flatten_observations(raw, ["sunrise_unix", "sunset_unix"])
    return flat.select(
        *LINEAGE,
        "sunrise_unix",
        "sunset_unix",
        W.daylight_hours(F.col("sunrise_unix"), F.col("sunset_unix")).alias("daylight_hours"),
    )


def heat_index_diff(raw: DataFrame) -> DataFrame:
    """Measured and felt temperature and their difference."""
    flat = flatten_observations(raw, ["temp_celsius", "feels_like_celsius"])
    return flat.select(
        *LINEAGE,
        "temp_celsius",
        "feels_like_celsius",
        W.heat_index_diff(F.col("temp_celsius"), F.col("feels_like_celsius")).alias(
            "heat_index_diff"
        ),
    )


def precipitation_flags(raw: DataFrame) -> DataFrame:
    """Whether each reading has rain or snow, from the measured amounts only."""
    flat = flatten_observations(raw, PRECIPITATION_COLUMNS)
    return flat.select(
        *LINEAGE,
        W.above_zero(F.col("rain_1h_mm"), F.col("rain_3h_mm")).alias("is_raining"),
        W.above_zero(F.col("snow_1h_mm"), F.col("snow_3h_mm")).alias("is_snowing"),
    )


def weather_severity(raw: DataFrame) -> DataFrame:
    """Each reading's severity score."""
    flat = flatten_observations(raw, ["temp_celsius", "wind_speed_mps", "humidity_percent", "cloudiness_percent"])
    c = F.col
    score = W.weather_severity(
        c("temp_celsius"), c("wind_speed_mps"), c("humidity_percent"), c("cloudiness_percent")
    )
    return flat.select(*LINEAGE, score.alias("weather_severity"))


def calendar_parts(raw: DataFrame) -> DataFrame:
    """Date, hour, weekday and month name of each observation time (UTC)."""
    flat = flatten_observations(raw, ["dt_unix"])
    parts = W.calendar_parts(W.epoch_to_timestamp(F.col("dt_unix")))
    return flat.select(*LINEAGE, *[col.alias(name) for name, col in parts.items()])


def dedup_observations(raw: DataFrame) -> DataFrame:
    """The first copy of each (city_id, extracted_at) among flattened rows."""
    return clean.dedup_observations(flatten_observations(raw))


def drop_missing_critical(raw: DataFrame) -> DataFrame:
    """Deduplicated rows whose record had a name and both coordinates."""
    deduped = clean.dedup_observations(flatten_records(raw))
    return clean.drop_missing_critical(deduped).select(*LINEAGE, *FLAT_NAMES)


def filter_temperature_range(raw: DataFrame) -> DataFrame:
    """Flattened rows with -50 <= temp_celsius <= 60."""
    return clean.filter_temperature_range(flatten_observations(raw))


def filter_humidity_range(raw: DataFrame) -> DataFrame:
    """Flattened rows with 0 <= humidity_percent <= 100."""
    return clean.filter_humidity_range(flatten_observations(raw))
