import datetime

import pytest

from nimbus.plans.load import Warehouse, load_batches
from nimbus.schemas import MAX_LENGTHS
from nimbus.sources.tables import read_table

from .test_transform import brute_force_transform

T = datetime.datetime(2026, 6, 1, 12, 0, 0)
FACT_TEXT = ["city_name", "country_code", "weather_main", "weather_description", "weather_icon",
             "extracted_at", "extraction_source"]


def _enriched_lengths_ok(values):
    for col in FACT_TEXT:
        v = values.get(col)
        if v is not None and len(v) > MAX_LENGTHS[col]:
            return False
    return values["city_id"] is not None and values["city_name"] is not None


def brute_force_load(raw_rows, dimension_rows):
    """Files in landing order; a file loads when its rows keep the rules and the dimension
    keeps one id per name afterwards."""
    kept = brute_force_transform(raw_rows)
    landed = {}
    for r in raw_rows:
        landed[r["source_file"]] = max(landed.get(r["source_file"], r["landed_at"]), r["landed_at"])
    by_file = {}
    for (src, idx, values) in kept.values():
        by_file.setdefault(src, []).append((idx, values))
    names = {r["city_id"]: r["city_name"] for r in dimension_rows}
    result = {}
    for src in sorted(landed, key=lambda f: (landed[f], f)):
        rows = sorted(by_file.get(src, []), key=lambda x: x[0])
        ok = all(_enriched_lengths_ok(v) for _, v in rows)
        if ok:
            changes = {}
            for _, v in rows:
                changes.setdefault(v["city_id"], v["city_name"])
            after = dict(names)
            after.update(changes)
            holders = {}
            for city, name in after.items():
                if name is not None:
                    holders.setdefault(name, set()).add(city)
            clash = any(
                len(holders[name]) > 1 for city, name in changes.items() if name is not None
            )
            if clash:
                ok = False
            else:
                names = after
        result[src] = ("success", len(rows)) if ok else ("failed", 0)
    return result


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_load_matches_plain_python(spark, tables, scratch, name):
    folder = tables[name]
    raw = read_table(spark, folder, "raw_readings")
    dim = read_table(spark, folder, "city_dimension").collect()
    want = brute_force_load(raw.collect(), dim)
    house = Warehouse(spark, f"{scratch}/wh", folder)
    got = {r["source_file"]: (r["status"], r["records_loaded"]) for r in load_batches(house, raw, T).collect()}
    assert got == want
    loaded = sum(n for status, n in want.values() if status == "success")
    facts = house.facts()
    seed = read_table(spark, folder, "weather_fact").count()
    assert facts.count() == seed + loaded
    assert facts.select("id").distinct().count() == seed + loaded
