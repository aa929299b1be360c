import math

import pytest
from pyspark.sql import functions as F

from nimbus.operators import fields
from nimbus.operators.flatten import flatten_observations, read_raw_json, reject_malformed
from nimbus.schemas import FLAT_NAMES
from nimbus.sources.tables import read_table

from . import oracle

# Invented raw payloads covering the edge cases of the record format.
BASE = (
    '{"coord":{"lon":-7.25,"lat":41.75},"weather":[{"id":701,"main":"Mist","description":"thin mist",'
    '"icon":"50n"}],"main":{"temp":11,"feels_like":9.75,"temp_min":10,"temp_max":13,'
    '"pressure":987,"humidity":83},"wind":{"speed":2.5,"deg":215},"clouds":{"all":65},'
    '"dt":1780000000,"sys":{"country":"XK","sunrise":1779990000,"sunset":1780030000},'
    '"timezone":-1800,"id":4000123,"name":"Brindleford","extracted_at":"2026-05-28T20:30:00.000125",'
    '"extraction_source":"weather_api"}'
)


def variant(**replace):
    import json

    doc = json.loads(BASE)
    for key, value in replace.items():
        if value is ...:
            doc.pop(key, None)
        else:
            doc[key] = value
    return json.dumps(doc)


ODD_PAYLOADS = [
    BASE,
    variant(weather=...),
    variant(weather=[]),
    variant(rain=None),
    '{"main": 5, "id": 1}',
    variant(rain={"1h": None}),
    variant(rain={"3h": 2.0}),
    variant(main={"temp": "12.5", "humidity": 50}),
    variant(main={"temp": "abc", "humidity": 50}),
    variant(coord={"lon": 1.0, "lat": "n/a"}),
    variant(coord={"lon": 1.0}),
    variant(name=None),
    variant(id=12.5),
    variant(id="77"),
    variant(timezone=2**40),
    BASE.replace('"temp":11', '"temp":NaN'),
    BASE.replace('"id":4000123', '"id":1,"id":2'),
    BASE.replace('"name":"Brindleford"', '"name":"a NaN, b: Infinity"'),
    '[1, 2, 3]',
    '"text"',
    "",
    "   ",
    BASE[:100],
    "  " + BASE + "\n",
    '{"sys": "x"}',
    '{"weather": [1, {"id": 2}]}',
    '{"snow": {"1h": "0.5"}, "name": "Ünïcødé"}',
]


def raw_frame(spark, payloads):
    rows = [("landing/test/batch_a.json", i, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "source_file string, record_index int, landed_at timestamp_ntz, payload string"
    )


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=0.0)
    return a == b


def check_against_oracle(raw):
    payloads = {(r["source_file"], r["record_index"]): r["payload"] for r in raw.collect()}
    got = {
        (r["source_file"], r["record_index"]): r.asDict()
        for r in flatten_observations(raw).collect()
    }
    want = {k: oracle.flatten(p) for k, p in payloads.items()}
    want = {k: v for k, v in want.items() if v is not None}
    assert set(got) == set(want)
    for key, expected in want.items():
        for name in FLAT_NAMES:
            assert same(got[key][name], expected[name]), (key, name, got[key][name], expected[name])
    statuses = {(r["source_file"], r["record_index"]): r["parse_status"] for r in read_raw_json(raw).collect()}
    assert statuses == {k: oracle.status(p) for k, p in payloads.items()}
    reasons = {(r["source_file"], r["record_index"]): r["reason"] for r in reject_malformed(raw).collect()}
    expected_reasons = {k: oracle.reject_reason(p) for k, p in payloads.items()}
    assert reasons == {k: v for k, v in expected_reasons.items() if v is not None}


def test_edge_cases_match_plain_python(spark):
    check_against_oracle(raw_frame(spark, ODD_PAYLOADS))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_tables_match_plain_python(spark, tables, name):
    raw = read_table(spark, tables[name], "raw_readings")
    check_against_oracle(raw)


def test_specific_edge_values(spark):
    raw = raw_frame(spark, ODD_PAYLOADS)
    rows = {r["record_index"]: r for r in flatten_observations(raw).collect()}
    assert rows[1]["weather_main"] is None and rows[1]["weather_id"] is None
    assert 2 not in rows and 3 not in rows and 4 not in rows
    assert rows[5]["rain_1h_mm"] is None and rows[5]["rain_3h_mm"] == 0.0
    assert rows[7]["temp_celsius"] == 12.5
    assert rows[8]["temp_celsius"] is None
    assert rows[9]["latitude"] is None
    assert rows[12]["city_id"] is None and rows[13]["city_id"] == 77
    assert rows[14]["timezone_offset_sec"] is None
    assert rows[15]["temp_celsius"] is None
    assert rows[16]["city_id"] == 2
    assert rows[17]["city_name"] == "a NaN, b: Infinity"
    assert rows[23]["city_name"] == "Brindleford"
    assert rows[26]["snow_1h_mm"] == 0.5 and rows[26]["city_name"] == "Ünïcødé"


def test_precipitation_flags_and_severity(spark):
    raw = raw_frame(spark, [BASE, variant(rain={"3h": 2.0}), variant(wind=...)])
    flags = {r["record_index"]: r for r in fields.precipitation_flags(raw).collect()}
    assert flags[0]["is_raining"] is False and flags[1]["is_raining"] is True
    sev = {r["record_index"]: r["weather_severity"] for r in fields.weather_severity(raw).collect()}
    assert sev[0] == 2.89 and sev[2] is None
    cal = fields.calendar_parts(raw).filter(F.col("record_index") == 0).first()
    assert str(cal["date"]) == "2026-05-28" and cal["hour"] == 20
    assert cal["day_of_week"] == "Thursday" and cal["month"] == "May"
    day = fields.daylight_hours(raw).filter(F.col("record_index") == 0).first()
    assert day["daylight_hours"] == 40000 / 3600
    heat = fields.heat_index_diff(raw).filter(F.col("record_index") == 0).first()
    assert heat["heat_index_diff"] == -1.25
    ts = fields.parse_extracted_at(raw).filter(F.col("record_index") == 0).first()
    assert str(ts["extracted_at_datetime"]) == "2026-05-28 20:30:00.000125"


def _json_type(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "integer" if isinstance(v, int) else "number"


def brute_force_profile(payloads):
    from collections import Counter

    counts = Counter()
    for p in payloads:
        doc = oracle.parse(p)
        if not isinstance(doc, dict):
            continue
        seen = set()
        for k, v in doc.items():
            seen.add((k, _json_type(v)))
            if isinstance(v, dict):
                for k2, v2 in v.items():
                    seen.add((f"{k}.{k2}", _json_type(v2)))
            elif isinstance(v, list):
                for item in v:
                    if isinstance(item, dict):
                        for k2, v2 in item.items():
                            seen.add((f"{k}[].{k2}", _json_type(v2)))
        counts.update(seen)
    return dict(counts)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_raw_schema_profile_matches_plain_python(spark, tables, name):
    from nimbus.operators.profiles import raw_schema_profile

    raw = read_table(spark, tables[name], "raw_readings")
    got = {(r["path"], r["json_type"]): r["records"] for r in raw_schema_profile(raw).collect()}
    want = brute_force_profile([r["payload"] for r in raw.collect()])
    assert got == want


def test_profile_edge_cases(spark):
    from nimbus.operators.profiles import raw_schema_profile

    raw = raw_frame(spark, ODD_PAYLOADS)
    got = {(r["path"], r["json_type"]): r["records"] for r in raw_schema_profile(raw).collect()}
    assert got == brute_force_profile(ODD_PAYLOADS)
