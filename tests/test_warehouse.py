import datetime

import pytest
from pyspark.sql import functions as F
from nimbus.plans.load import Warehouse, incremental_load, load_batches
from nimbus.plans.transform import processed_records
from nimbus.schemas import DIMENSION_SCHEMA

T0 = datetime.datetime(2026, 1, 1, 0, 0, 0)
T1 = datetime.datetime(2026, 2, 1, 0, 0, 0)


def payload(city_id, name, stamp, temp=20.0, country="AA"):
    # Invented observation record.
    city_id = "null" if city_id is None else city_id
    return (
        f'{{"id":{city_id},"name":"{name}","coord":{{"lat":1.0,"lon":2.0}},'
        f'"sys":{{"country":"{country}","sunrise":1,"sunset":2}},"main":{{"temp":{temp},"humidity":50}},'
        f'"wind":{{"speed":3}},"clouds":{{"all":10}},"dt":1767867464,"timezone":0,'
        f'"extracted_at":"{stamp}","extraction_source":"weather_api"}}'
    )


def raw_rows(spark, files):
    rows = []
    for source, landed, records in files:
        for i, p in enumerate(records):
            rows.append((source, i, landed, p))
    return spark.createDataFrame(rows, "source_file string, record_index int, landed_at timestamp_ntz, payload string")


def empty_dimension(spark):
    return spark.createDataFrame([], DIMENSION_SCHEMA)


def test_sequential_name_rule(spark, scratch):
    # f1 names city 1 "A"; f2 gives "A" to city 2 while city 1 holds it -> fails;
    # f3 renames city 1 to "B"; f4 then gives "A" to city 2 -> loads.
    files = [
        ("f1", T0, [payload(1, "A", "2026-01-01T00:00:01")]),
        ("f2", T0 + datetime.timedelta(hours=1), [payload(2, "A", "2026-01-01T00:00:02")]),
        ("f3", T0 + datetime.timedelta(hours=2), [payload(1, "B", "2026-01-01T00:00:03")]),
        ("f4", T0 + datetime.timedelta(hours=3), [payload(2, "A", "2026-01-01T00:00:04"),
                                                  payload(None, "C", "2026-01-01T00:00:05")]),
        ("f5", T0 + datetime.timedelta(hours=4), [payload(3, "D", "2026-01-01T00:00:06")]),
    ]
    house = Warehouse(spark, f"{scratch}/wh")
    status = {r["source_file"]: (r["status"], r["records_loaded"]) for r in load_batches(house, raw_rows(spark, files), T1).collect()}
    assert status == {"f1": ("success", 1), "f2": ("failed", 0), "f3": ("success", 1),
                      "f4": ("failed", 0), "f5": ("success", 1)}
    dim = {r["city_id"]: r["city_name"] for r in house.dimension().collect()}
    assert dim == {1: "B", 3: "D"}
    facts = house.facts()
    assert facts.count() == 3 and facts.select("id").distinct().count() == 3
    history = house.history().collect()
    assert len(history) == 5 and all(r["load_timestamp"] == T1 for r in history)


def test_cascade_after_failed_rename(spark, scratch):
    # f2 fails (city 2 cannot take "A"), so city 2 keeps "X" and f3 cannot give "X" to city 3.
    files = [
        ("f1", T0, [payload(1, "A", "s1"), payload(2, "X", "s2")]),
        ("f2", T0 + datetime.timedelta(hours=1), [payload(2, "A", "s3")]),
        ("f3", T0 + datetime.timedelta(hours=2), [payload(3, "X", "s4")]),
    ]
    house = Warehouse(spark, f"{scratch}/wh")
    status = {r["source_file"]: r["status"] for r in load_batches(house, raw_rows(spark, files), T1).collect()}
    assert status == {"f1": "success", "f2": "failed", "f3": "failed"}


def test_incremental_skips_committed(spark, scratch):
    files = [("f1", T0, [payload(1, "A", "s1")]), ("f2", T1, [payload(2, "B", "s2")])]
    raw = raw_rows(spark, files)
    house = Warehouse(spark, f"{scratch}/wh")
    first = incremental_load(house, raw.filter(F.col("source_file") == "f1"), T1)
    assert first.count() == 1
    second = {r["source_file"] for r in incremental_load(house, raw, T1).collect()}
    assert second == {"f2"}
    assert incremental_load(house, raw, T1).count() == 0
    assert house.facts().count() == 2


def test_ids_stay_unique_across_loads_and_retries(spark, scratch):
    house = Warehouse(spark, f"{scratch}/wh")
    raw1 = raw_rows(spark, [("f1", T0, [payload(1, "A", "s1"), payload(2, "B", "s2")])])
    raw2 = raw_rows(spark, [("f2", T1, [payload(3, "C", "s3")])])
    load_batches(house, raw1, T1, load_token="run-b")
    load_batches(house, raw2, T1, load_token="run-a")
    load_batches(house, raw2, T1, load_token="run-a")
    facts = house.facts()
    assert facts.count() == 3 and facts.select("id").distinct().count() == 3
    audit = house.history()
    assert audit.count() == 2 and audit.select("id").distinct().count() == 2


def test_load_passes_over_the_records_twice(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    # Made-up readings of two batches.
    rows = [(f"f{k}", 0, T0, payload(k, f"City {k}", "2026-01-01T00:00:01")) for k in (1, 2)]
    raw = spark.createDataFrame(rows, "source_file string, record_index int, landed_at timestamp_ntz, payload string")
    done = load_batches(Warehouse(spark, f"{scratch}/house"), raw.mapInArrow(count, raw.schema), T1, processed=processed_records(raw))
    assert sorted((r["source_file"], r["records_loaded"], r["status"]) for r in done.collect()) == [("f1", 1, "success"), ("f2", 1, "success")]
    # Once for the landing times, once for the names of the loaded parts.
    assert seen.value == 2 * len(rows)
