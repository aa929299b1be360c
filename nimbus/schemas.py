"""Declared schemas of every table the warehouse reads or writes."""

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def _struct(cols):
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in cols])


# The 32 columns of a flattened observation, in output order.
FLAT_COLUMNS = [
    ("city_id", "bigint"),
    ("city_name", "string"),
    ("country_code", "string"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("weather_id", "int"),
    ("weather_main", "string"),
    ("weather_description", "string"),
    ("weather_icon", "string"),
    ("temp_celsius", "double"),
    ("feels_like_celsius", "double"),
    ("temp_min_celsius", "double"),
    ("temp_max_celsius", "double"),
    ("pressure_hpa", "double"),
    ("humidity_percent", "double"),
    ("sea_level_hpa", "double"),
    ("ground_level_hpa", "double"),
    ("wind_speed_mps", "double"),
    ("wind_direction_deg", "double"),
    ("wind_gust_mps", "double"),
    ("cloudiness_percent", "double"),
    ("visibility_meters", "double"),
    ("rain_1h_mm", "double"),
    ("rain_3h_mm", "double"),
    ("snow_1h_mm", "double"),
    ("snow_3h_mm", "double"),
    ("dt_unix", "bigint"),
    ("timezone_offset_sec", "int"),
    ("sunrise_unix", "bigint"),
    ("sunset_unix", "bigint"),
    ("extracted_at", "string"),
    ("extraction_source", "string"),
]

# Columns added by cleaning (times) and by enrichment, completing the 48-column processed row.
TIME_COLUMNS = [
    ("dt_datetime", "timestamp_ntz"),
    ("sunrise_datetime", "timestamp_ntz"),
    ("sunset_datetime", "timestamp_ntz"),
    ("extracted_at_datetime", "timestamp_ntz"),
]
ENRICHED_COLUMNS = [
    ("temp_category", "string"),
    ("humidity_category", "string"),
    ("wind_strength", "string"),
    ("daylight_hours", "double"),
    ("heat_index_diff", "double"),
    ("is_raining", "boolean"),
    ("is_snowing", "boolean"),
    ("weather_severity", "double"),
    ("date", "date"),
    ("hour", "int"),
    ("day_of_week", "string"),
    ("month", "string"),
]
PROCESSED_COLUMNS = FLAT_COLUMNS + TIME_COLUMNS + ENRICHED_COLUMNS
FACT_COLUMNS = [("id", "bigint")] + PROCESSED_COLUMNS + [("loaded_at", "timestamp_ntz")]
DIMENSION_COLUMNS = [
    ("city_id", "bigint"),
    ("city_name", "string"),
    ("country_code", "string"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("timezone_offset_sec", "int"),
    ("first_seen", "timestamp_ntz"),
    ("last_updated", "timestamp_ntz"),
]
LOAD_HISTORY_COLUMNS = [
    ("id", "bigint"),
    ("load_timestamp", "timestamp_ntz"),
    ("records_loaded", "bigint"),
    ("source_file", "string"),
    ("status", "string"),
    ("error_message", "string"),
    ("duration_seconds", "double"),
]
RAW_COLUMNS = [
    ("source_file", "string"),
    ("record_index", "int"),
    ("landed_at", "timestamp_ntz"),
    ("payload", "string"),
]
RUN_LOG_COLUMNS = [
    ("file_path", "string"),
    ("modified_at", "timestamp_ntz"),
    ("size_bytes", "bigint"),
    ("content", "string"),
]

FLAT_SCHEMA = _struct(FLAT_COLUMNS)
PROCESSED_SCHEMA = _struct(PROCESSED_COLUMNS)
FACT_SCHEMA = _struct(FACT_COLUMNS)
DIMENSION_SCHEMA = _struct(DIMENSION_COLUMNS)
LOAD_HISTORY_SCHEMA = _struct(LOAD_HISTORY_COLUMNS)
RAW_SCHEMA = _struct(RAW_COLUMNS)
RUN_LOG_SCHEMA = _struct(RUN_LOG_COLUMNS)

FLAT_NAMES = [name for name, _ in FLAT_COLUMNS]
PROCESSED_NAMES = [name for name, _ in PROCESSED_COLUMNS]
FACT_NAMES = [name for name, _ in FACT_COLUMNS]
DIMENSION_NAMES = [name for name, _ in DIMENSION_COLUMNS]
LOAD_HISTORY_NAMES = [name for name, _ in LOAD_HISTORY_COLUMNS]

# Warehouse string length limits, in characters, per column.
MAX_LENGTHS = {
    "country_code": 10,
    "weather_icon": 10,
    "temp_category": 20,
    "humidity_category": 20,
    "wind_strength": 20,
    "day_of_week": 20,
    "month": 20,
    "weather_main": 50,
    "extracted_at": 50,
    "city_name": 100,
    "extraction_source": 100,
    "weather_description": 200,
}
