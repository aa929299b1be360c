"""Polling streams, traced cities and facts laid out by date."""

import datetime
import re

import pytest

from nimbus import entrypoints as q
from nimbus.operators.tracing import trace_cities
from nimbus.plans import load
from nimbus.sources import polling, service
from nimbus.streaming import polls
from tests.test_full_run import T, replies, targets
from tests.test_reports import _rows
from tests.test_sql_statements import _duck


@pytest.mark.parametrize(
    "query,sql", [(q.fetch_and_land, service.FETCH_AND_LAND_SQL), (q.poll_on_schedule, service.POLL_ON_SCHEDULE_SQL), (q.compact_facts, load.COMPACT_FACTS_SQL)]
)
def test_results_match_sql(spark, tables, query, sql):
    con = _duck(tables["odd"])
    for name in ("poll_targets", "api_responses", "weather_fact"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{tables['odd']}/{name}.parquet'")
    got, want = query(spark, tables["odd"]).toPandas(), con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)


def test_a_restarted_stream_repeats_no_poll_and_skips_none(spark, scratch):
    cities, hour = polling.enabled_cities(targets(spark)), datetime.timedelta(hours=1)
    for last in (T, T + hour, T + hour, T + 4 * hour):
        schedule = {"first": (T - hour).isoformat(), "minutes": polls.HOURLY, "until": last.isoformat()}
        polls.start_polling(
            cities, polling.recorded_transport, scratch, f"{scratch}/ckpt", schedule, recorded=replies(spark), requests_per_second=0
        ).awaitTermination()
    got = polls.poll_outcomes(spark, scratch).collect()
    assert sorted((r.polled_at, r.city) for r in got) == [(T + k * hour, c) for k in range(-1, 5) for c in ("ghost", "hanoi", "hue")]
    # Before T there is only a timeout; each later poll lands one batch of its accepted observations.
    landed = spark.read.json(f"{scratch}/landing").select("source_file", "payload").collect()
    accepted = [(r.polled_at, r.city) for r in got if r.outcome == "ok"]
    assert len({r.source_file for r in landed}) == len({at for at, _ in accepted}) == 5 and len(landed) == len(accepted)


def test_a_report_for_one_day_reads_that_day_only(spark, tables, scratch):
    house = load.Warehouse(spark, scratch, tables["odd"])
    house.compact_facts()
    once = house.facts().count()
    date = house.facts().agg({"date": "max"}).first()[0]
    day = house.facts().where(f"date = '{date}'")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[isnotnull\(date#\d+\), \(date#\d+ = {date}\)\]", plan)
    assert day.count() > 0
    house.compact_facts()
    assert house.facts().count() == once


def test_cities_are_traced_to_the_stage_that_lost_them(spark):
    processed = spark.createDataFrame([(1, T), (1, T + datetime.timedelta(days=1)), (9, T)], "city_id long, extracted_at_datetime timestamp_ntz")
    facts = spark.createDataFrame([(1, T), (None, T)], "city_id long, loaded_at timestamp_ntz")
    got = {r.city: tuple(r)[1:] for r in trace_cities(polling.enabled_cities(targets(spark)), replies(spark), processed, facts).collect()}
    assert got["ghost"] == (0, None, 0, None, None, None)
    assert got["hanoi"] == (3, T + datetime.timedelta(hours=1), 1, 1, T + datetime.timedelta(days=1), T)
    assert got["hue"] == (2, T, 0, 2, None, None)
