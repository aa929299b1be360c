"""Loads that an error ends are audited, and the stream's memory of earlier readings."""

import pytest

from nimbus.plans import load
from nimbus.sources.landing import write_raw_json
from tests.test_warehouse import T0, T1, payload, raw_rows


def broken(*args, **kwargs):
    raise RuntimeError("disk gone")


def test_incremental_load_audits_an_error_and_passes_it_on(spark, scratch, monkeypatch):
    house, raw = load.Warehouse(spark, f"{scratch}/wh"), raw_rows(spark, [("f1", T0, [payload(1, "X", "s1")])])
    with monkeypatch.context() as patched:
        patched.setattr(load, "append_facts", broken)
        with pytest.raises(RuntimeError, match="disk gone"):
            load.incremental_load(house, raw, T1)
    assert [(r.status, r.records_loaded, r.error_message) for r in house.history().collect()] == [("failed", 0, "disk gone")]
    assert [r.status for r in load.incremental_load(house, raw, T1).collect()] == ["success"]
    assert (house.facts().count(), house.history().select("id").distinct().count()) == (1, 2)
