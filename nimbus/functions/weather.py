"""Per-reading derivations: times, labels, precipitation flags and the severity score.

All are built-in Spark expressions, so they run inside whole-stage code generation, and none
depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Epoch seconds that still give a timestamp between years 1 and 9999.
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799
# Local date-time text: yyyy-MM-ddTHH:mm:ss with an optional fraction of one to six digits.
_LOCAL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a zoneless timestamp of UTC wall-clock time; null stays null."""
    in_range = seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(
        in_range, F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))
    ).cast("timestamp_ntz")


def instant_as_utc(instant: Column) -> Column:
    """An instant (TIMESTAMP) as the zoneless UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH)).cast("timestamp_ntz")


def parse_local_datetime(text: Column) -> Column:
    """Read yyyy-MM-ddTHH:mm:ss[.ffffff] as a zoneless timestamp; null for any other text."""
    return F.when(
        text.rlike(_LOCAL_DATETIME), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz")
    )


def temp_category(temp: Column) -> Column:
    """Cold below 10, Cool below 20, Warm below 30, else Hot; Unknown for null."""
    return (
        F.when(temp.isNull(), "Unknown")
        .when(temp < 10, "Cold")
        .when(temp < 20, "Cool")
        .when(temp < 30, "Warm")
        .otherwise("Hot")
    )


def humidity_category(humidity: Column) -> Column:
    """Dry below 30, Comfortable below 60, else Humid; Unknown for null."""
    return (
        F.when(humidity.isNull(), "Unknown")
        .when(humidity < 30, "Dry")
        .when(humidity < 60, "Comfortable")
        .otherwise("Humid")
    )


def wind_strength(speed: Column) -> Column:
    """Calm below 5, Moderate below 10, else Strong; Unknown for null."""
    return (
        F.when(speed.isNull(), "Unknown")
        .when(speed < 5, "Calm")
        .when(speed < 10, "Moderate")
        .otherwise("Strong")
    )


def daylight_hours(sunrise: Column, sunset: Column) -> Column:
    """Hours between sunrise and sunset epoch seconds, neither rounded nor clamped."""
    return (sunset - sunrise).cast("double") / F.lit(3600.0)


def heat_index_diff(temp: Column, feels_like: Column) -> Column:
    """How much warmer (positive) or colder it feels than measured."""
    return feels_like - temp


def above_zero(*amounts: Column) -> Column:
    """True when any amount is above 0; a null amount counts as not above 0."""
    test = amounts[0] > 0
    for amount in amounts[1:]:
        test = test | (amount > 0)
    return F.coalesce(test, F.lit(False))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double the way NumPy does: x * 10^d to the nearest integer, ties to even."""
    scale = float(10**decimals)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def weather_severity(temp: Column, wind: Column, humidity: Column, cloud: Column) -> Column:
    """Harshness score: distance from 25 degrees, wind, dryness and cloud cover.

    abs(t - 25)/10 + wind/5 + (100 - humidity)/50 + cloud/100, added left to right in double
    precision and rounded to 2 decimals with ties to even; null when any input is null.
    """
    raw = (
        F.abs(temp - F.lit(25.0)) / F.lit(10.0)
        + wind / F.lit(5.0)
        + (F.lit(100.0) - humidity) / F.lit(50.0)
        + cloud / F.lit(100.0)
    )
    return round_half_even(raw, 2)


def calendar_parts(ts: Column) -> dict:
    """Date, hour and full English weekday and month names of a zoneless timestamp."""
    return {
        "date": F.to_date(ts),
        "hour": F.hour(ts),
        "day_of_week": F.date_format(ts, "EEEE"),
        "month": F.date_format(ts, "MMMM"),
    }
