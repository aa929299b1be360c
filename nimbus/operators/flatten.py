"""From landed raw records to flat, typed observation rows.

Each payload is parsed once into a VARIANT. Fields are then read by path with their JSON type
checked, so an absent key, a JSON null, a number written as a string and a value of the wrong
kind stay distinguishable. Records whose structure is malformed are set aside with a reason
instead of failing the batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.json import (
    allow_duplicate_keys,
    document_kind,
    field_sql,
    finite_sql,
    integral_of_sql,
    kind_of_type_sql,
    number_sql,
    parse_json_text,
    select_where,
    text_sql,
)
from nimbus.schemas import FLAT_COLUMNS, FLAT_NAMES

# Output column -> JSON path of its value in a raw record.
FIELD_PATHS = {
    "city_id": "$.id",
    "city_name": "$.name",
    "country_code": "$.sys.country",
    "longitude": "$.coord.lon",
    "latitude": "$.coord.lat",
    "weather_id": "$.weather[0].id",
    "weather_main": "$.weather[0].main",
    "weather_description": "$.weather[0].description",
    "weather_icon": "$.weather[0].icon",
    "temp_celsius": "$.main.temp",
    "feels_like_celsius": "$.main.feels_like",
    "temp_min_celsius": "$.main.temp_min",
    "temp_max_celsius": "$.main.temp_max",
    "pressure_hpa": "$.main.pressure",
    "humidity_percent": "$.main.humidity",
    "sea_level_hpa": "$.main.sea_level",
    "ground_level_hpa": "$.main.grnd_level",
    "wind_speed_mps": "$.wind.speed",
    "wind_direction_deg": "$.wind.deg",
    "wind_gust_mps": "$.wind.gust",
    "cloudiness_percent": "$.clouds.all",
    "visibility_meters": "$.visibility",
    "rain_1h_mm": "$.rain['1h']",
    "rain_3h_mm": "$.rain['3h']",
    "snow_1h_mm": "$.snow['1h']",
    "snow_3h_mm": "$.snow['3h']",
    "dt_unix": "$.dt",
    "timezone_offset_sec": "$.timezone",
    "sunrise_unix": "$.sys.sunrise",
    "sunset_unix": "$.sys.sunset",
    "extracted_at": "$.extracted_at",
    "extraction_source": "$.extraction_source",
}

# Precipitation amounts default to 0 when their object or key is absent.
PRECIPITATION = {
    "rain_1h_mm": "rain",
    "rain_3h_mm": "rain",
    "snow_1h_mm": "snow",
    "snow_3h_mm": "snow",
}

# Nested parts that must be objects when present, in the order their problems are reported.
STRUCTURED_FIELDS = ["sys", "coord", "weather", "main", "wind", "clouds", "rain", "snow"]

# The fields whose absence (or JSON null) makes a record useless.
CRITICAL_FIELDS = ["city_name", "latitude", "longitude"]

LINEAGE = ["source_file", "record_index"]


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Add ``record`` (the parsed VARIANT, null when unreadable) and ``record_kind``."""
    allow_duplicate_keys(raw.sparkSession)
    parsed = raw.withColumn("record", parse_json_text(F.col("payload")))
    return parsed.withColumn("record_kind", document_kind(F.col("payload"), F.col("record")))


def parse_status(kind: Column) -> Column:
    """object, other_json or unreadable, from the JSON type of a parsed payload."""
    return (
        F.when(kind.isNull(), "unreadable").when(kind == "object", "object").otherwise("other_json")
    )


def _with_parts(parsed: DataFrame, leaves: list) -> DataFrame:
    """Pull the nested parts and the wanted leaf values of each record as VARIANTs, with their
    JSON types. The parts decide rejection, so they are always read."""
    parts = {f"part_{name}": f"$.{name}" for name in STRUCTURED_FIELDS}
    parts["part_weather0"] = "$.weather[0]"
    parts.update({f"leaf_{name}": FIELD_PATHS[name] for name in leaves})
    step = parsed.selectExpr("*", *[f"{field_sql('record', p)} AS {c}" for c, p in parts.items()])
    typed = step.selectExpr("*", *[f"schema_of_variant({c}) AS type_{c}" for c in parts])
    return typed.selectExpr("*", *[f"{kind_of_type_sql('type_' + c)} AS kind_{c}" for c in parts])


def _reject_reason_sql() -> str:
    cases = ["WHEN record_kind IS NULL THEN 'unreadable'", "WHEN record_kind <> 'object' THEN 'not_object'"]
    for name in STRUCTURED_FIELDS:
        kind = f"kind_part_{name}"
        if name == "weather":
            good = f"({kind} = 'array' AND coalesce(kind_part_weather0 = 'object', false))"
        else:
            good = f"{kind} = 'object'"
        cases.append(f"WHEN {kind} IS NOT NULL AND NOT ({good}) THEN 'bad_{name}'")
    return "CASE " + " ".join(cases) + " END"


def _value_sql(name: str, kind_name: str) -> str:
    """First step: the raw number (DOUBLE or exact DECIMAL) or the final text of a field."""
    value, kind = f"leaf_{name}", f"kind_leaf_{name}"
    if kind_name == "double":
        return f"{number_sql(value, kind)} AS {name}"
    if kind_name in ("bigint", "int"):
        return f"{number_sql(value, kind, exact=True)} AS {name}"
    return f"{text_sql(value, kind)} AS {name}"


def _typed_value_sql(name: str, kind_name: str) -> str:
    """Second step: finite doubles, integral integers, precipitation defaults."""
    if kind_name == "double":
        typed = finite_sql(name)
    elif kind_name in ("bigint", "int"):
        typed = integral_of_sql(name, kind_name)
    else:
        typed = name
    if name in PRECIPITATION:
        container = f"kind_part_{PRECIPITATION[name]}"
        typed = f"CASE WHEN {container} IS NULL OR kind_leaf_{name} IS NULL THEN 0.0D ELSE {typed} END"
    return f"{typed} AS {name}"


def _needed_leaves(columns: list | None, critical: bool) -> list:
    wanted = set(columns or FLAT_NAMES) | (set(CRITICAL_FIELDS) if critical else set())
    return [name for name in FLAT_NAMES if name in wanted]


def classify_records(raw: DataFrame, columns: list | None = None, critical: bool = True) -> DataFrame:
    """Every raw row with its parsed parts and ``reject_reason`` (null for usable records).

    ``columns`` limits the flat columns prepared (all by default); ``critical`` also prepares
    the name and coordinates that decide whether a record is complete.
    """
    leaves = _needed_leaves(columns, critical)
    return _with_parts(parse_payloads(raw), leaves).selectExpr(
        "*", f"{_reject_reason_sql()} AS reject_reason"
    )


def flatten_classified(
    classified: DataFrame, extra: list | None = None, columns: list | None = None
) -> DataFrame:
    """Typed rows of the usable records, keeping lineage, ``extra`` columns and, when the
    critical fields were prepared, the ``lacks_critical`` flag."""
    typed = _typed_rows(classified, extra or [], columns)
    return select_where(typed, F.col("reject_reason").isNull(), [c for c in typed.columns if c != "reject_reason"])


def typed_records(classified: DataFrame) -> DataFrame:
    """All records in one shape: lineage, the 32 flat columns, ``lacks_critical``, and for rejected ones
    ``payload`` and ``reason``. A rejected record's flat columns hold whatever could be read."""
    typed = _typed_rows(classified, ["payload"], None)
    payload = F.when(F.col("reject_reason").isNotNull(), F.col("payload")).alias("payload")
    columns = [*LINEAGE, *FLAT_NAMES, "lacks_critical", payload, F.col("reject_reason").alias("reason")]
    return select_where(typed, F.lit(True), columns)


def _typed_rows(classified: DataFrame, extra: list, columns: list | None) -> DataFrame:
    prepared = [n for n in FLAT_NAMES if f"kind_leaf_{n}" in classified.columns]
    wanted = [n for n in FLAT_NAMES if n in set(columns or FLAT_NAMES)]
    critical = all(n in prepared for n in CRITICAL_FIELDS)
    missing = [f"coalesce(kind_leaf_{n}, 'null') = 'null'" for n in CRITICAL_FIELDS]
    lacks_critical = " OR ".join(missing) if critical else "CAST(NULL AS BOOLEAN)"
    containers = sorted({f"kind_part_{c}" for c in PRECIPITATION.values()})
    precipitation_kinds = [f"kind_leaf_{n}" for n in PRECIPITATION if n in wanted]
    kinds = dict(FLAT_COLUMNS)
    values = classified.selectExpr(
        *LINEAGE,
        *extra,
        "reject_reason",
        f"({lacks_critical}) AS lacks_critical",
        *containers,
        *precipitation_kinds,
        *[_value_sql(name, kinds[name]) for name in wanted],
    )
    return values.selectExpr(
        *LINEAGE,
        *extra,
        *[_typed_value_sql(name, kinds[name]) for name in wanted],
        "lacks_critical",
        "reject_reason",
    )


def flatten_records(raw: DataFrame, extra: list | None = None) -> DataFrame:
    """Lineage, the 32 flat columns and ``lacks_critical`` for every usable raw record."""
    return flatten_classified(classify_records(raw), extra)


def flatten_observations(raw: DataFrame, columns: list | None = None) -> DataFrame:
    """source_file, record_index and the typed flat columns of every usable raw record (all 32,
    or only ``columns``, in which case only their JSON paths are read).

    Unreadable, non-object and structurally malformed records give no row; repeated raw
    rows give repeated output rows.
    """
    wanted = [n for n in FLAT_NAMES if n in set(columns or FLAT_NAMES)]
    classified = classify_records(raw, wanted, critical=False)
    return flatten_classified(classified, columns=wanted).select(*LINEAGE, *wanted)


def reject_malformed(raw: DataFrame) -> DataFrame:
    """The raw rows that cannot become observations, with the payload and the reason.

    ``unreadable`` (not valid JSON), ``not_object`` (valid JSON of another kind) or
    ``bad_<field>`` for the first of sys, coord, weather, main, wind, clouds, rain and snow
    that is present but malformed.
    """
    return rejected_records(classify_records(raw))


def rejected_records(classified: DataFrame) -> DataFrame:
    """source_file, record_index, payload and reason of the classified rows that were rejected."""
    columns = [*LINEAGE, "payload", F.col("reject_reason").alias("reason")]
    return select_where(classified, F.col("reject_reason").isNotNull(), columns)


def read_raw_json(raw: DataFrame) -> DataFrame:
    """source_file, record_index and parse_status (object, other_json or unreadable) per row."""
    parsed = parse_payloads(raw)
    return parsed.select(*LINEAGE, parse_status(F.col("record_kind")).alias("parse_status"))
