import datetime

import pytest

from nimbus.plans.transform import transform_batch
from nimbus.sources import landing, processed
from nimbus.sources.tables import read_table


def test_raw_json_round_trip(spark, tables, scratch):
    raw = read_table(spark, tables["odd"], "raw_readings")
    # Invented payloads with line breaks, quotes, non-ASCII text and invalid JSON.
    extra = spark.createDataFrame(
        [("landing/x/weather_raw_1.json", 0, None, 'line\nbreak "quoted" ünï'),
         ("landing/x/weather_raw_1.json", 1, None, '{"cut": '),
         ("landing/x/weather_raw_1.json", 1, None, '{"cut": ')],
        raw.schema,
    )
    both = raw.unionByName(extra)
    landing.write_raw_json(both, f"{scratch}/landing")
    back = landing.read_landed(spark, f"{scratch}/landing").select("source_file", "record_index", "payload")
    want = both.select("source_file", "record_index", "payload")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_latest_batch(spark):
    t = datetime.datetime(2026, 1, 1)
    raw = spark.createDataFrame(
        [("a", 0, t, "{}"), ("b", 0, t, "{}"), ("b", 1, t, "[]"), ("c", 0, t - datetime.timedelta(days=1), "{}")],
        "source_file string, record_index int, landed_at timestamp_ntz, payload string",
    )
    got = landing.latest_batch(raw).collect()
    assert {r["source_file"] for r in got} == {"b"} and len(got) == 2


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_processed_round_trip(spark, tables, scratch, fmt):
    batch = transform_batch(read_table(spark, tables["odd"], "raw_readings"))
    # Invented text that needs quoting, and a country code that is not a null marker.
    from pyspark.sql import functions as F

    batch = batch.withColumn(
        "weather_description",
        F.when(F.col("city_id") % 3 == 0, F.lit('rain, "heavy"\nthen sun')).otherwise(F.col("weather_description")),
    ).withColumn("country_code", F.when(F.col("city_id") % 2 == 0, F.lit("NA")).otherwise(F.col("country_code")))
    path = processed.write_processed(batch, f"{scratch}/out", fmt)
    if fmt == "csv":
        back = processed.read_processed_csv(spark, path)
        assert back.filter("source_path IS NULL").count() == 0
        back = back.drop("source_path")
    else:
        back = processed.read_processed_parquet(spark, path)
    assert back.schema == batch.schema or [f.dataType for f in back.schema] == [f.dataType for f in batch.schema]
    assert back.exceptAll(batch).count() == 0 and batch.exceptAll(back).count() == 0


def test_unknown_format_writes_nothing(spark, tables, scratch):
    import os

    batch = transform_batch(read_table(spark, tables["odd"], "raw_readings"))
    with pytest.raises(ValueError):
        processed.write_processed(batch, f"{scratch}/json_out", "json")
    assert not os.path.exists(f"{scratch}/json_out")


def test_read_json_array_files(spark, scratch):
    import json
    import os

    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    # Invented batch files: a good array, a truncated one, and an array with a non-object.
    with open(os.path.join(folder, "weather_raw_1.json"), "w", encoding="utf-8") as f:
        json.dump([{"id": 1, "name": "Hà Nội"}, {"id": 2, "name": "B"}], f, indent=2, ensure_ascii=False)
    with open(os.path.join(folder, "weather_raw_2.json"), "w", encoding="utf-8") as f:
        f.write('[{"id": 3, "name": "C"}, {"id"')
    with open(os.path.join(folder, "weather_raw_3.json"), "w", encoding="utf-8") as f:
        f.write('[5, {"id": 4}]')
    rows = landing.read_raw_json_arrays(spark, folder).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["source_file"]), []).append(r)
    first = sorted(by_file["weather_raw_1.json"], key=lambda r: r["record_index"])
    assert [json.loads(r["payload"])["name"] for r in first] == ["Hà Nội", "B"]
    assert [r["record_index"] for r in by_file["weather_raw_2.json"]] == [None]
    assert sorted(r["payload"] for r in by_file["weather_raw_3.json"]) == ["5", '{"id":4}']


def test_many_landed_folders_are_listed_by_few_tasks(spark, scratch):
    from nimbus.sources import landing

    # Made-up records, one per batch.
    rows = spark.range(60).selectExpr("concat('b', id) AS source_file", "0 AS record_index", "'{}' AS payload")
    landing.write_raw_json(rows, f"{scratch}/landing")
    context = spark.sparkContext
    context.setJobGroup("listing of landed folders", "")
    try:
        found = landing.read_landed(spark, f"{scratch}/landing")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("listing of landed folders")]
    tasks = [tracker.getStageInfo(k).numTasks for job in jobs for k in job.stageIds]
    assert tasks and max(tasks) <= 4 * context.defaultParallelism
    assert found.count() == 60
