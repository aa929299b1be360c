"""The nightly load, the history of city names, and run records read from their folder."""

import itertools

import pytest

from nimbus.operators.name_history import city_name_history
from nimbus.operators.profiles import raw_schema_profile
from nimbus.plans import load
from nimbus.sources.tables import read_table
from tests.test_warehouse import T0, T1, payload, raw_rows


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_name_history_matches_plain_python(spark, tables, name):
    rows = load.processed_records(read_table(spark, tables[name], "renamed_readings")).checkpoint()
    readings = [r for r in rows.collect() if r.city_id is not None and r.extracted_at_datetime is not None]
    readings.sort(key=lambda r: (r.city_id, r.extracted_at_datetime, r.extracted_at))
    want = []
    for city, own in itertools.groupby(readings, key=lambda r: r.city_id):
        periods = [list(g) for _, g in itertools.groupby(own, key=lambda r: r.city_name)]
        starts = [p[0].extracted_at_datetime for p in periods] + [None]
        want += [(city, k + 1, p[0].city_name, starts[k], starts[k + 1], len(p)) for k, p in enumerate(periods)]
    got = city_name_history(rows).orderBy("city_id", "period").collect()
    assert [tuple(r) for r in got] == want
    assert any(r.period > 1 for r in got)


def test_nightly_load_audits_errors_and_takes_the_files_up_again(spark, scratch, monkeypatch):
    house = load.Warehouse(spark, f"{scratch}/wh")
    raw = raw_rows(spark, [("f1", T0, [payload(1, "X", "s1"), payload(2, "Y", "s2")]), ("f2", T0, [payload(3, "X", "s3")])])
    real = load.append_facts

    def broken(*args, **kwargs):
        real(*args, **kwargs)
        raise RuntimeError("disk gone")

    with monkeypatch.context() as patched:
        patched.setattr(load, "append_facts", broken)
        assert tuple(load.nightly_load(house, raw, T1).first())[:6] == (0, 2, 0, 0, 0, 2)
    assert {r.error_message for r in house.history().collect()} == {"disk gone"}
    assert tuple(load.nightly_load(house, raw, T1).first())[:6] == (1, 1, 2, 2, 2, 4)
    assert house.history().select("id").distinct().count() == 4
    done = load.nightly_load(house, raw.where("source_file = 'f1'"), T1).first()
    assert tuple(done)[:6] == (0, 0, 0, 2, 2, 4)


def test_schema_profile_counts_a_record_once_for_keys_with_dots(spark):
    # Made-up records whose keys look like paths.
    texts = ['{"main.temp": 1, "main": {"temp": 2}, "x[].y": null}', '{"x": [{"y": null}, {"y": null}, 3], "main": {"temp": 1.5}}']
    raw = raw_rows(spark, [("f", T0, texts)])
    got = {(r.path, r.json_type): r.records for r in raw_schema_profile(raw).collect()}
    assert got == {
        ("main.temp", "integer"): 1, ("main.temp", "number"): 1, ("main", "object"): 2, ("x[].y", "null"): 2, ("x", "array"): 1,
    }
