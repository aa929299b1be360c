"""Files that land late or twice, in streams and batch loads that share a warehouse."""

import datetime

import pytest
from pyspark.sql import functions as F

from nimbus.operators.clean import clean_and_enrich
from nimbus.operators.flatten import flatten_records
from nimbus.plans.load import Warehouse, nightly_load
from nimbus.sources.landing import read_landed, write_raw_json
from nimbus.sources.tables import read_table
from nimbus.streaming import first_arrivals
from tests.test_warehouse import T0, payload, raw_rows


def three_files(spark, folder):
    """Three made-up records of three cities, each landed as a file of its own."""
    for k in range(3):
        write_raw_json(raw_rows(spark, [(f"f{k}", T0 + datetime.timedelta(hours=k), [payload(k + 1, f"N{k}", f"s{k}")])]), folder)


def expected(raw):
    """Keep the first arrival of each reading, by plain Python over the flattened records."""
    rows = flatten_records(raw, ["landed_at"])
    first = {}
    for r in rows.collect():
        key, place = (r.city_id, r.extracted_at), (r.landed_at, r.source_file, r.record_index)
        first[key] = min(first.get(key, place), place)
    clean = clean_and_enrich(rows.withColumn("extracted_at", F.concat_ws("|", F.coalesce("extracted_at", F.lit("\0")), "landed_at", "source_file", "record_index")))
    passing = {(r.source_file, r.record_index) for r in clean.collect()}
    files = {(r.source_file, r.landed_at) for r in raw.select("source_file", "landed_at").distinct().collect()}
    folder = lambda name: name.rpartition("/")[0]
    late = lambda at, name: any(folder(f) == folder(name) and f > name and t < at for f, t in files)
    return {k: (name, index, late(at, name)) for k, (at, name, index) in first.items() if (name, index) in passing}


@pytest.mark.parametrize("waves", [1, 3])
def test_first_arrival_is_kept_however_the_stream_is_split(spark, tables, scratch, waves):
    raw = read_table(spark, tables["odd"], "late_readings")
    times = sorted(r[0] for r in raw.select("landed_at").distinct().collect())
    for k in range(waves):
        part = times[len(times) * k // waves : len(times) * (k + 1) // waves]
        write_raw_json(raw.where(F.col("landed_at").between(part[0], part[-1])), f"{scratch}/landing")
        for query in first_arrivals.start_late_ingest(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"):
            query.awaitTermination()
    got = {(r.city_id, r.extracted_at): (r.source_file, r.record_index, r.late) for r in first_arrivals.kept_readings(spark, f"{scratch}/out").collect()}
    want = expected(raw)
    assert got == want and any(v[2] for v in want.values())


def test_stream_lists_many_folders_by_few_tasks(spark, scratch):
    # Made-up records, one per batch.
    write_raw_json(spark.range(60).selectExpr("concat('b', id) AS source_file", "0 AS record_index", "'{}' AS payload"), f"{scratch}/landing")
    tracker, tasks = spark.sparkContext.statusTracker(), []
    for query in first_arrivals.start_late_ingest(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"):
        query.awaitTermination()
        jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
        tasks += [tracker.getStageInfo(k).numTasks for job in jobs for k in job.stageIds if tracker.getStageInfo(k)]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
