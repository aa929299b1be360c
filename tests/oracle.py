"""Plain-Python statements of the raw-record rules, used to check the Spark operators."""

import json
import math

STRUCTURED = ["sys", "coord", "weather", "main", "wind", "clouds", "rain", "snow"]
NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_MISSING = object()


def parse(payload):
    """Standard JSON plus NaN/Infinity tokens, last value of a repeated key; None if invalid."""
    if payload is None or payload.strip() == "":
        return _MISSING
    try:
        return json.loads(payload)
    except (ValueError, RecursionError):
        return _MISSING


def status(payload):
    doc = parse(payload)
    if doc is _MISSING:
        return "unreadable"
    return "object" if isinstance(doc, dict) else "other_json"


def reject_reason(payload):
    doc = parse(payload)
    if doc is _MISSING:
        return "unreadable"
    if not isinstance(doc, dict):
        return "not_object"
    for name in STRUCTURED:
        if name not in doc:
            continue
        value = doc[name]
        if name == "weather":
            ok = isinstance(value, list) and len(value) > 0 and isinstance(value[0], dict)
        else:
            ok = isinstance(value, dict)
        if not ok:
            return f"bad_{name}"
    return None


def _get(doc, *path):
    cur = doc
    for key in path:
        if isinstance(key, int):
            if not isinstance(cur, list) or len(cur) <= key:
                return _MISSING
            cur = cur[key]
        else:
            if not isinstance(cur, dict) or key not in cur:
                return _MISSING
            cur = cur[key]
    return cur


def _number(v):
    import re

    if isinstance(v, bool) or v is None or v is _MISSING:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and re.fullmatch(NUMBER_TEXT[1:-1], v):
        x = float(v)
    else:
        return None
    return None if math.isnan(x) or math.isinf(x) else x


def _integral(v, bits):
    import re
    from decimal import Decimal

    if isinstance(v, bool) or v is None or v is _MISSING:
        return None
    if isinstance(v, int):
        d = Decimal(v)
    elif isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        d = Decimal(repr(v))
    elif isinstance(v, str) and re.fullmatch(NUMBER_TEXT[1:-1], v):
        d = Decimal(v)
    else:
        return None
    if d != d.to_integral_value():
        return None
    n = int(d)
    limit = 2 ** (bits - 1)
    return n if -limit <= n < limit else None


def _text(v):
    return v if isinstance(v, str) else None


FIELDS = [
    ("city_id", ("id",), "bigint"), ("city_name", ("name",), "string"),
    ("country_code", ("sys", "country"), "string"), ("longitude", ("coord", "lon"), "double"),
    ("latitude", ("coord", "lat"), "double"), ("weather_id", ("weather", 0, "id"), "int"),
    ("weather_main", ("weather", 0, "main"), "string"),
    ("weather_description", ("weather", 0, "description"), "string"),
    ("weather_icon", ("weather", 0, "icon"), "string"), ("temp_celsius", ("main", "temp"), "double"),
    ("feels_like_celsius", ("main", "feels_like"), "double"),
    ("temp_min_celsius", ("main", "temp_min"), "double"),
    ("temp_max_celsius", ("main", "temp_max"), "double"),
    ("pressure_hpa", ("main", "pressure"), "double"), ("humidity_percent", ("main", "humidity"), "double"),
    ("sea_level_hpa", ("main", "sea_level"), "double"), ("ground_level_hpa", ("main", "grnd_level"), "double"),
    ("wind_speed_mps", ("wind", "speed"), "double"), ("wind_direction_deg", ("wind", "deg"), "double"),
    ("wind_gust_mps", ("wind", "gust"), "double"), ("cloudiness_percent", ("clouds", "all"), "double"),
    ("visibility_meters", ("visibility",), "double"), ("rain_1h_mm", ("rain", "1h"), "double"),
    ("rain_3h_mm", ("rain", "3h"), "double"), ("snow_1h_mm", ("snow", "1h"), "double"),
    ("snow_3h_mm", ("snow", "3h"), "double"), ("dt_unix", ("dt",), "bigint"),
    ("timezone_offset_sec", ("timezone",), "int"), ("sunrise_unix", ("sys", "sunrise"), "bigint"),
    ("sunset_unix", ("sys", "sunset"), "bigint"), ("extracted_at", ("extracted_at",), "string"),
    ("extraction_source", ("extraction_source",), "string"),
]


def flatten(payload):
    """The 32 flat values of a usable record, or None when it is rejected."""
    if reject_reason(payload) is not None:
        return None
    doc = parse(payload)
    out = {}
    for name, path, kind in FIELDS:
        value = _get(doc, *path)
        if name.startswith(("rain_", "snow_")) and value is _MISSING:
            out[name] = 0.0
            continue
        if kind == "double":
            out[name] = _number(value)
        elif kind == "bigint":
            out[name] = _integral(value, 64)
        elif kind == "int":
            out[name] = _integral(value, 32)
        else:
            out[name] = _text(value)
    return out


def lacks_critical(payload):
    doc = parse(payload)
    for path in (("name",), ("coord", "lat"), ("coord", "lon")):
        v = _get(doc, *path)
        if v is _MISSING or v is None:
            return True
    return False
