import datetime

import pytest

from nimbus.sources import service

T = datetime.datetime(2026, 3, 1, 12, 0, 0)


def replies(spark):
    # Invented service replies covering each outcome.
    rows = [
        (1, 10, "Hanoi", T, 200, None, '{"id": 1581130, "name": "Hanoi"}', 120),
        (2, 11, "Nowhere", T, 404, None, '{"cod":"404"}', 80),
        (3, 12, "Busy", T, 429, None, "Too many", 10),
        (4, 13, "Down", T, 503, None, "<html>down</html>", 10),
        (5, 14, "Slow", T, None, " Timeout ", None, 10000),
        (6, 15, "Lost", T, None, "connection error", None, 5),
        (7, 16, "Cut", T, 200, None, '{"id": 5, "name"', 90),
        (8, 17, "Odd", T, 200, None, '{"id": "5", "name": 7}', 90),
    ]
    return spark.createDataFrame(rows, "response_id long, target_id long, target_name string, requested_at timestamp_ntz, "
                                       "status_code int, error string, body string, elapsed_ms int")


def test_outcomes(spark):
    got = {r["response_id"]: r for r in service.accept_responses(replies(spark)).collect()}
    assert [got[i]["outcome"] for i in range(1, 9)] == [
        "ok", "not_found", "rate_limited", "http_error", "timeout", "request_error", "bad_body", "ok"]
    assert got[1]["city_id"] == 1581130 and got[1]["city_name"] == "Hanoi" and got[1]["extracted_at"] == T
    assert got[8]["city_id"] is None and got[8]["city_name"] is None
    shares = {r["outcome"]: r["share_percent"] for r in service.response_outcomes(replies(spark)).collect()}
    assert shares["ok"] == 25.0 and abs(sum(shares.values()) - 100.0) < 1e-9


def test_accepted_records_are_stamped(spark):
    import json

    recs = service.accepted_records(replies(spark), "landing/run/batch.json").collect()
    docs = [json.loads(r["payload"]) for r in recs]
    assert all(d["extraction_source"] == "weather_api" and d["extracted_at"].startswith("2026-03-01T12:00:00") for d in docs)


@pytest.mark.parametrize("base", ["odd", "sf0.01"])
def test_classification_matches_sql(spark, tables, base):
    import duckdb

    from nimbus.sources.tables import read_table

    from .test_reports import _rows

    con = duckdb.connect()
    con.execute(f"CREATE VIEW api_responses AS SELECT * FROM '{tables[base]}/api_responses.parquet'")
    replies = read_table(spark, tables[base], "api_responses")
    for frame, sql in [(service.accept_responses(replies), service.ACCEPT_RESPONSES_SQL),
                       (service.response_outcomes(replies), service.RESPONSE_OUTCOMES_SQL)]:
        got = frame.toPandas()
        want = con.execute(sql).df()
        assert list(got.columns) == list(want.columns)
        assert _rows(got) == _rows(want)


def test_empty_body_is_stamped(spark):
    import json

    # An invented reply whose body is an empty object.
    rows = [(1, 10, "X", T, 200, None, " { } ", 5)]
    df = spark.createDataFrame(rows, replies(spark).schema)
    doc = json.loads(service.accepted_records(df, "landing/b.json").first()["payload"])
    assert set(doc) == {"extracted_at", "extraction_source"}


def test_records_are_numbered_in_response_order_whatever_the_ids(spark):
    import json

    # Invented replies whose ids lie further apart than a record index can count.
    rows = [(k * (1 << 33) + 5, 10, "X", T, 200, None, '{"id": %d}' % k, 5) for k in (3, 0, 2, 1)]
    found = service.accepted_records(spark.createDataFrame(rows, replies(spark).schema), "landing/b.json").collect()
    assert sorted((r["record_index"], json.loads(r["payload"])["id"]) for r in found) == [(k, k) for k in range(4)]
