import datetime
import math

import duckdb
import pandas as pd
import pytest

from nimbus.operators import profiles, reports
from nimbus.sources.tables import read_table

TABLES = ["weather_fact", "city_dimension", "load_history"]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.12g}")
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(pdf):
    return sorted(
        (tuple(_norm(x) for x in r) for r in pdf.astype(object).itertuples(index=False, name=None)),
        key=repr,
    )


def _duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


CASES = [
    ("kpi_summary", reports.kpi_summary, reports.KPI_SUMMARY_SQL),
    ("kpi_extremes", reports.kpi_extremes, reports.KPI_EXTREMES_SQL),
    ("daily_city_weather", reports.daily_city_weather, reports.DAILY_CITY_WEATHER_SQL),
    ("country_averages", reports.country_averages, reports.COUNTRY_AVERAGES_SQL),
    ("condition_averages", reports.condition_averages, reports.CONDITION_AVERAGES_SQL),
    ("condition_share", reports.condition_share, reports.CONDITION_SHARE_SQL),
    ("country_statistics", reports.country_statistics, reports.COUNTRY_STATISTICS_SQL),
    ("temp_category_mix", reports.temp_category_mix, reports.TEMP_CATEGORY_MIX_SQL),
    ("temperature_histogram", reports.temperature_histogram, reports.TEMPERATURE_HISTOGRAM_SQL),
    ("hottest_observations", reports.hottest_observations, reports.HOTTEST_OBSERVATIONS_SQL),
    ("top_hottest_cities", reports.top_hottest_cities, reports.TOP_HOTTEST_CITIES_SQL),
    ("rainy_observations", reports.rainy_observations, reports.RAINY_OBSERVATIONS_SQL),
    ("severe_warm_observations", reports.severe_warm_observations, reports.SEVERE_WARM_OBSERVATIONS_SQL),
    ("temperature_comparison", reports.temperature_comparison, reports.TEMPERATURE_COMPARISON_SQL),
    ("scan_facts", reports.scan_facts, reports.SCAN_FACTS_SQL),
    ("temperature_map_points", reports.temperature_map_points, reports.TEMPERATURE_MAP_POINTS_SQL),
    ("inspection_views", reports.inspection_views, reports.INSPECTION_VIEWS_SQL),
    ("quality_summary", profiles.quality_summary, profiles.QUALITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("base", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, tables, base, name, report, sql):
    folder = tables[base]
    got = report(read_table(spark, folder, "weather_fact")).toPandas()
    want = _duck(folder).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)


def test_rounding_rules(spark):
    # Invented readings: a mean exactly halfway between hundredths and a severity of 4.015.
    rows = [("AA", 10.0, 1), ("AA", 10.01, 2), ("BB", None, 3)]
    df = spark.createDataFrame(rows, "country_code string, temp_celsius double, city_id long")
    for c, t in [("humidity_percent", "double"), ("weather_main", "string"), ("wind_speed_mps", "double"),
                 ("city_name", "string")]:
        from pyspark.sql import functions as F

        df = df.withColumn(c, F.lit("x") if t == "string" else F.lit(1.0))
    averages = {r["country_code"]: r["avg_temp"] for r in reports.country_averages(df).collect()}
    assert averages == {"AA": 10.01, "BB": None}
    stats = {r["country_code"]: r["avg_temp"] for r in reports.country_statistics(df).collect()}
    assert stats["AA"] == 10.0
    from pyspark.sql import functions as F

    from nimbus.functions.weather import round_half_even

    value = spark.range(1).select(round_half_even(F.lit(4.015), 2).alias("v")).first()["v"]
    assert value == 4.01


def test_histogram_constant_and_empty(spark):
    one = spark.createDataFrame([(5.0,), (5.0,)], "temp_celsius double")
    bins = reports.temperature_histogram(one).collect()
    assert len(bins) == 20 and bins[0]["bin_start"] == 4.5 and bins[-1]["bin_end"] == 5.5
    assert sum(b["observations"] for b in bins) == 2
    none = spark.createDataFrame([(None,)], "temp_celsius double")
    assert reports.temperature_histogram(none).count() == 0
