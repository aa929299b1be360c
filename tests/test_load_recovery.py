"""Loads that stop half-way, are tried again, or meet renamed cities."""

import datetime

import pytest
from pyspark.sql import functions as F

from nimbus.functions.json import allow_duplicate_keys, parse_json_text
from nimbus.operators.profiles import approx_numeric_quartiles, numeric_stats
from nimbus.plans import load
from nimbus.schemas import FACT_SCHEMA
from nimbus.sources.landing import write_raw_json
from nimbus.sources.tables import read_table
from tests.test_warehouse import T0, T1, payload, raw_rows

HOUR = datetime.timedelta(hours=1)


def handed_over(spark):
    """City 1 is X, then Y; city 2 then takes X (made-up names)."""
    return raw_rows(spark, [
        ("f1", T0, [payload(1, "X", "s1")]), ("f2", T0 + HOUR, [payload(1, "Y", "s2")]), ("f3", T0 + 2 * HOUR, [payload(2, "X", "s3")]),
    ])


def state(house):
    facts = house.facts()
    return (
        sorted((r.city_id, r.city_name) for r in facts.collect()), facts.select("id").distinct().count(),
        sorted((r.city_id, r.city_name) for r in house.dimension().collect()),
        sorted((r.source_file, r.status, r.records_loaded) for r in house.history().collect()),
    )


@pytest.mark.parametrize("stop", ["write_dimension", "record_max_id", "append_facts"])
def test_stopped_load_leaves_no_trace_and_can_be_retried(spark, scratch, monkeypatch, stop):
    undisturbed = load.Warehouse(spark, f"{scratch}/a")
    load.load_batches(undisturbed, handed_over(spark), T1, "t1")
    house = load.Warehouse(spark, f"{scratch}/b")
    owner = load if stop == "append_facts" else load.Warehouse
    real = getattr(owner, stop)

    def broken(*args, **kwargs):
        real(*args, **kwargs)
        raise RuntimeError("stopped after this write")

    with monkeypatch.context() as patched:
        patched.setattr(owner, stop, broken)
        with pytest.raises(RuntimeError):
            load.load_batches(house, handed_over(spark), T1, "t1")
    assert house.facts().count() == house.dimension().count() == house.history().count() == 0
    for _ in range(2):
        load.load_batches(house, handed_over(spark), T1, "t1")
        assert state(house) == state(undisturbed)


def expected_statuses(assignments, stored):
    """Apply files one after another; each sets names of cities unless one would have two owners."""
    names, out = dict(stored), {}
    files = {}
    for r in assignments:
        files.setdefault((r.file_landed_at, r.source_file), {})[r.city_id] = r.name
    for (_, source_file), changes in sorted(files.items()):
        after = {**names, **changes}
        clashing = {n for n in changes.values() if n is not None and sum(x == n for x in after.values()) > 1}
        out[source_file] = len(clashing)
        names = names if clashing else after
    return out


def test_renamed_cities_over_a_dimension_with_doubled_names(spark, tables):
    raw = read_table(spark, tables["sf0.001"], "renamed_readings")
    stored = read_table(spark, tables["sf0.001"], "stored_cities")
    processed = load.processed_records(raw).checkpoint()
    assignments = load._file_assignments(processed, load.batch_landing_times(raw)).checkpoint()
    want = expected_statuses(assignments.collect(), [(r.city_id, r.city_name) for r in stored.collect()])
    got = load.name_clashes(assignments, stored, assignments.select("source_file").distinct())
    assert {r.source_file: r.clashing_names for r in got.collect()} == {k: n for k, n in want.items() if n}
    assert any(want.values()) and not all(want.values())


def test_chain_of_dependent_files(spark):
    """Each file gives its city the name that the file before frees; the first one fails, and so do all."""
    length = 5
    stored = [(k, f"n{k}") for k in range(length)] + [(99, "taken")]
    rows = [(f"f{k}", T0 + datetime.timedelta(k), k, f"n{k - 1}" if k else "taken") for k in range(length)]
    assignments = spark.createDataFrame(rows, "source_file string, file_landed_at timestamp_ntz, city_id long, name string")
    got = load.name_clashes(assignments, spark.createDataFrame(stored, "city_id long, city_name string"), assignments.select("source_file"))
    assert {r.source_file: r.clashing_names for r in got.collect()} == expected_statuses(assignments.collect(), stored) == {f"f{k}": 1 for k in range(length)}


def test_text_after_a_document_is_no_json(spark):
    allow_duplicate_keys(spark)
    # Made-up texts, most of them deliberately broken.
    good = ['{"a":1}', " [1, 2] \n", '"x"', "1", "NaN", '{"a": NaN}', "null"]
    bad = ['{"a":1}{"b":2}', '{"a":1} x', "1,2", "1],[2", '1,"b":2', "[1]]", '{"a":1}}', "", " ", "NaN NaN"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_json_text(F.col("t")).isNotNull().alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == {t: t in good for t in good + bad}


def test_profiles_of_an_empty_fact_table(spark):
    facts = spark.createDataFrame([], FACT_SCHEMA)
    for profile in (numeric_stats(facts), approx_numeric_quartiles(facts)):
        assert {r["count"] for r in profile.collect()} == {0}
