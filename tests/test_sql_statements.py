import duckdb
import pytest

from nimbus.operators import profiles
from nimbus.schemas import FACT_COLUMNS
from nimbus.sources import landing
from nimbus.sources.tables import read_table

from .test_reports import _rows

VIEWS = ["weather_fact", "raw_readings", "poll_targets", "api_responses"]


def _duck(folder):
    con = duckdb.connect()
    for t in VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("base", ["odd", "sf0.01"])
def test_profiles_and_sources_match_sql(spark, tables, base):
    folder = tables[base]
    con = _duck(folder)
    raw = read_table(spark, folder, "raw_readings")
    cases = [
        (profiles.numeric_stats(read_table(spark, folder, "weather_fact")), profiles.numeric_stats_sql(FACT_COLUMNS)),
        (landing.latest_batch(raw), landing.LATEST_BATCH_SQL),
    ]
    for frame, sql in cases:
        got = frame.toPandas()
        want = con.execute(sql).df()
        assert list(got.columns) == list(want.columns)
        assert _rows(got) == _rows(want)
