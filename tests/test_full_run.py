"""Polling and full runs over made-up poll targets and replies."""

import datetime
import json
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from nimbus.plans import scheduled
from nimbus.plans.load import Warehouse
from nimbus.sources import polling
from tests.test_warehouse import payload

T = datetime.datetime(2026, 3, 1, 12)


def targets(spark):
    rows = [(1, " Hanoi ", True), (2, "hanoi", True), (3, "Ghost", True), (4, "Off", False), (5, "HUE", True), (6, None, True), (7, "x", None)]
    return spark.createDataFrame(rows, "target_id long, target_name string, enabled boolean").where("target_name IS NOT NULL")


def replies(spark):
    hour = datetime.timedelta(hours=1)
    body = lambda city, name: json.dumps({k: v for k, v in json.loads(payload(city, name, "s")).items() if not k.startswith("extract")})
    rows = [
        (1, "Hanoi", T, 200, None, body(1, "Hanoi"), 5), (2, "HANOI ", T + hour, 200, None, body(1, "Hanoi"), 5), (3, "hanoi", T + hour, 429, None, "", 5),
        (4, "Hue", T, 200, None, body(2, "Hue"), 5), (5, "off", T, 200, None, body(3, "Off"), 5), (6, "hue", T - hour, None, "timeout", None, 5),
    ]
    return spark.createDataFrame(rows, "response_id long, target_name string, requested_at timestamp_ntz, status_code int, error string, body string, elapsed_ms int")


def requests(spark, times=(datetime.datetime.max,)):
    return polling.with_recorded_replies(polling.enabled_cities(targets(spark)), replies(spark), list(times))


def test_each_city_is_answered_by_its_newest_reply_until_then(spark):
    got = {(r.city, r.polled_at): r.recorded and r.recorded.response_id for r in requests(spark, [T, T + datetime.timedelta(minutes=90), datetime.datetime(2026, 1, 1)]).collect()}
    assert len(got) == 9
    found = {(city, at.hour): k for (city, at), k in got.items() if k}
    assert found == {("hanoi", 12): 1, ("hanoi", 13): 3, ("hue", 12): 4, ("hue", 13): 4}


def test_one_request_per_city_within_the_rate(spark, scratch):
    def transport(request, timeout):
        (Path(scratch) / f"{request['city']}-{time.time_ns()}").write_text(str(timeout))
        if request["city"] == "ghost":
            raise OSError("unreachable")
        return {"status_code": 200, "body": "{}"}

    cities = polling.enabled_cities(targets(spark))
    started = time.time()
    got = {r.city: r for r in polling.send_requests(cities, transport, requests_per_second=2, timeout=3).collect()}
    sent = sorted(Path(scratch).iterdir(), key=lambda p: p.name.split("-")[1])
    assert sorted(p.name.split("-")[0] for p in sent) == ["ghost", "hanoi", "hue"] and {p.read_text() for p in sent} == {"3"}
    assert got["hanoi"].status_code == 200 and got["ghost"].error == "request error: unreachable"
    # Three requests have three turns, half a second apart, whichever tasks send them.
    assert time.time() - started >= 1


def state(house):
    return (
        sorted((r.city_id, r.city_name) for r in house.facts().collect()), sorted((r.city_id, r.city_name) for r in house.dimension().collect()),
        sorted((r.status, r.records_loaded) for r in house.history().collect()),
    )


def test_a_run_continues_where_it_stopped(spark, scratch, monkeypatch):
    whole, cut = Warehouse(spark, f"{scratch}/a/house"), Warehouse(spark, f"{scratch}/b/house")
    want = scheduled.full_run(whole, f"{scratch}/a", requests(spark), polling.recorded_transport, requests_per_second=0)
    assert [(name, stage["status"]) for name, stage in want["stages"].items()] == [(name, "success") for name in scheduled.STAGES]
    assert want["stages"]["extraction"]["records"] == 1 and want["stages"]["analytics"]["kpis"]

    # The load is committed, but the run dies before it can note so.
    save = scheduled.Run._save
    with monkeypatch.context() as patched:
        patched.setattr(scheduled.Run, "_save", lambda run, *status: None if "loading" in run.record["stages"] else save(run, *status))
        stopped = scheduled.full_run(cut, f"{scratch}/b", requests(spark), polling.recorded_transport, last_stage="loading", requests_per_second=0)
    assert cut.facts().count() == 1
    never = lambda request, timeout: pytest.fail("a finished stage is done again")
    got = scheduled.full_run(cut, f"{scratch}/b", requests(spark), never, run_id=stopped["run_id"], requests_per_second=0)
    rows = lambda record: [tuple(r) for r in scheduled.stage_records(spark, record).collect()]
    assert rows(got) == rows(want) and state(cut) == state(whole)
    saved = json.loads(spark.read.text(f"{scratch}/b/{got['run_id']}.json", wholetext=True).first()[0])
    assert saved["status"] == "success" and saved["stages"].keys() == set(scheduled.STAGES)


def test_a_run_without_observations_fails_and_is_recorded(spark, scratch):
    house = Warehouse(spark, f"{scratch}/house")
    record = scheduled.full_run(house, scratch, requests(spark).withColumn("recorded", F.lit(None).cast("struct<body:string>")), polling.recorded_transport, requests_per_second=0)
    assert record["status"] == "failed" and list(record["stages"]) == ["extraction"] and "no observation" in record["error"]
    assert [tuple(r) for r in scheduled.stage_records(spark, record).collect()] == [("extraction", "failed", None)]
