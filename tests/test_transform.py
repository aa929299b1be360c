import math

from pyspark.sql import functions as F

from nimbus.operators import fields
from nimbus.plans.transform import processed_records, run_transform, transform_batch
from nimbus.sources.tables import read_table

from . import oracle


def brute_force_transform(rows):
    """Dedup first copy per (city_id, extracted_at), drop incomplete, then range filters."""
    flat = []
    for r in rows:
        values = oracle.flatten(r["payload"])
        if values is not None:
            flat.append((r["source_file"], r["record_index"], values, oracle.lacks_critical(r["payload"])))
    first = {}
    for src, idx, values, lacks in flat:
        key = (values["city_id"], values["extracted_at"])
        if key not in first or (src, idx) < first[key][:2]:
            first[key] = (src, idx, values, lacks)
    kept = {}
    for key, (src, idx, values, lacks) in first.items():
        t, h = values["temp_celsius"], values["humidity_percent"]
        if lacks or t is None or not (-50 <= t <= 60) or h is None or not (0 <= h <= 100):
            continue
        kept[key] = (src, idx, values)
    return kept


def test_transform_matches_brute_force(spark, tables):
    for name in ("odd", "sf0.001"):
        raw = read_table(spark, tables[name], "raw_readings")
        want = brute_force_transform(raw.collect())
        got = {(r["city_id"], r["extracted_at"]): r for r in processed_records(raw).collect()}
        assert set(got) == set(want), name
        for key, (src, idx, values) in want.items():
            row = got[key]
            assert (row["source_file"], row["record_index"]) == (src, idx)
            for col in ("temp_celsius", "humidity_percent", "city_name", "rain_1h_mm"):
                a, b = row[col], values[col]
                assert (a is None and b is None) or a == b or math.isclose(a, b)


def test_first_copy_failing_a_rule_removes_key(spark):
    # Invented records: the first copy of a key is out of range, the later one is fine.
    bad = '{"id":1,"name":"A","coord":{"lat":1,"lon":1},"main":{"temp":99,"humidity":50},"extracted_at":"2026-01-01T00:00:00"}'
    good = bad.replace('"temp":99', '"temp":20')
    raw = spark.createDataFrame(
        [("f1", 0, None, bad), ("f2", 0, None, good)],
        "source_file string, record_index int, landed_at timestamp_ntz, payload string",
    )
    assert transform_batch(raw).count() == 0
    assert fields.dedup_observations(raw).count() == 1


def test_processed_schema_and_enrichment(spark, tables):
    raw = read_table(spark, tables["odd"], "raw_readings")
    out = transform_batch(raw)
    assert len(out.columns) == 48
    bad = out.filter(
        (F.col("temp_category").isNull())
        | (F.col("is_raining").isNull())
        | (F.col("wind_speed_mps").isNull() & (F.col("wind_strength") != "Unknown"))
    )
    assert bad.count() == 0


def test_run_transform_writes_outputs(spark, tables, scratch):
    raw = read_table(spark, tables["odd"], "raw_readings")
    info = run_transform(raw, scratch)
    assert info["records_read"] == raw.count()
    assert info["records_written"] == spark.read.parquet(f"{scratch}/processed").count()
    assert info["records_rejected"] == spark.read.parquet(f"{scratch}/records").where("rejected AND payload IS NOT NULL").count() > 0
    assert spark.read.parquet(f"{scratch}/quality").count() == 1


def test_results_do_not_depend_on_session_time_zone(spark, tables):
    raw = read_table(spark, tables["odd"], "raw_readings")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = transform_batch(raw).collect()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = transform_batch(raw).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(repr, utc)) == sorted(map(repr, far))


def test_result_does_not_depend_on_partitioning(spark, tables):
    raw = read_table(spark, tables["odd"], "raw_readings")
    one = transform_batch(raw.coalesce(1)).collect()
    many = transform_batch(raw.repartition(13)).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, many))
