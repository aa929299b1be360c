"""Cleaning and enrichment of flattened observation rows.

Cleaning runs in a fixed order, because the order changes results: keep the first copy per
(city_id, extracted_at), drop rows lacking a name or a coordinate, convert times, then keep
temperatures in [-50, 60] and humidity in [0, 100]. A first copy that fails a later rule
therefore removes its key entirely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions import weather as W
from nimbus.schemas import ENRICHED_COLUMNS, FLAT_NAMES, PROCESSED_NAMES

DEDUP_KEYS = ["city_id", "extracted_at"]


def dedup_observations(flat: DataFrame) -> DataFrame:
    """Keep the first copy of each (city_id, extracted_at) by source_file, then record_index.

    Nulls in the key equal each other. Expressed as a grouped ``min`` over a struct led by the
    position, so partial aggregation collapses repeats before the shuffle and a key holding
    many copies never gathers them in one task.
    """
    others = [c for c in flat.columns if c not in DEDUP_KEYS and c not in ("source_file", "record_index")]
    first = F.min(F.struct("source_file", "record_index", *others)).alias("first")
    kept = flat.groupBy(*DEDUP_KEYS).agg(first)
    return kept.select(
        *[F.col(f"first.{c}").alias(c) if c not in DEDUP_KEYS else F.col(c) for c in flat.columns]
    )


def drop_missing_critical(deduped: DataFrame) -> DataFrame:
    """Drop rows whose record lacked name, coord.lat or coord.lon (absent or JSON null)."""
    return deduped.filter(~F.col("lacks_critical"))


def with_times(df: DataFrame) -> DataFrame:
    """Add dt/sunrise/sunset as UTC zoneless timestamps and the parsed extraction stamp."""
    return df.withColumns(
        {
            "dt_datetime": W.epoch_to_timestamp(F.col("dt_unix")),
            "sunrise_datetime": W.epoch_to_timestamp(F.col("sunrise_unix")),
            "sunset_datetime": W.epoch_to_timestamp(F.col("sunset_unix")),
            "extracted_at_datetime": W.parse_local_datetime(F.col("extracted_at")),
        }
    )


def filter_temperature_range(df: DataFrame) -> DataFrame:
    """Keep -50 <= temp_celsius <= 60; null fails."""
    return df.filter(F.col("temp_celsius").between(-50.0, 60.0))


def filter_humidity_range(df: DataFrame) -> DataFrame:
    """Keep 0 <= humidity_percent <= 100; null fails."""
    return df.filter(F.col("humidity_percent").between(0.0, 100.0))


def enrichment_columns() -> dict:
    """The twelve derived columns, as expressions over a row holding the timed columns."""
    c = F.col
    derived = {
        "temp_category": W.temp_category(c("temp_celsius")),
        "humidity_category": W.humidity_category(c("humidity_percent")),
        "wind_strength": W.wind_strength(c("wind_speed_mps")),
        "daylight_hours": W.daylight_hours(c("sunrise_unix"), c("sunset_unix")),
        "heat_index_diff": W.heat_index_diff(c("temp_celsius"), c("feels_like_celsius")),
        "is_raining": W.above_zero(c("rain_1h_mm"), c("rain_3h_mm")),
        "is_snowing": W.above_zero(c("snow_1h_mm"), c("snow_3h_mm")),
        "weather_severity": W.weather_severity(
            c("temp_celsius"), c("wind_speed_mps"), c("humidity_percent"), c("cloudiness_percent")
        ),
        **W.calendar_parts(c("dt_datetime")),
    }
    assert list(derived) == [name for name, _ in ENRICHED_COLUMNS]
    return derived


def enrich(df: DataFrame) -> DataFrame:
    """Add the twelve derived columns."""
    return df.withColumns(enrichment_columns())


def clean_and_enrich(flat: DataFrame) -> DataFrame:
    """Dedup, drop incomplete records, convert times, range-filter and enrich, in that order.

    Keeps the lineage columns of each kept copy next to the 48 processed columns.
    """
    return clean_kept(dedup_observations(flat))


def clean_kept(kept: DataFrame) -> DataFrame:
    """Clean and enrich rows that are already one per reading."""
    ranged = filter_humidity_range(filter_temperature_range(with_times(drop_missing_critical(kept))))
    lineage = [c for c in kept.columns if c not in FLAT_NAMES and c != "lacks_critical"]
    return enrich(ranged).select(*lineage, *PROCESSED_NAMES)
