import numpy as np
import pytest
from pyspark.sql import functions as F

from nimbus.operators import profiles
from nimbus.operators.quantiles import exact_quantiles, key_value, ordered_keys
from nimbus.sources.tables import read_table


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = {
        "wide": rng.normal(0, 1000, 5000).round(3),
        "ties": rng.integers(0, 5, 3000).astype(float),
        "single": np.array([42.0]),
        "pair": np.array([1.0, 2.0]),
        "close": np.nextafter(1.0, 2.0) + np.arange(7) * np.finfo(float).eps,
        "odd": np.array([-0.0, 0.0, 5e-324, -5e-324, 1.7e308, -1.7e308, -np.inf, 3.0, -3.0]),
    }
    rows = [tuple(float(v[k]) if k < len(v) else None for v in values.values()) + (None,) for k in range(5000)]
    df = spark.createDataFrame(rows, ", ".join(f"{k} double" for k in [*values, "empty"])).repartition(5)
    got = {r["column_name"]: r for r in exact_quantiles(df, df.columns, [0.25, 0.5, 0.75, 1.0]).collect()}
    assert "empty" not in got
    for k, arr in values.items():
        want = np.quantile(arr, [0.25, 0.5, 0.75, 1.0], method="linear")
        assert [got[k][f"q_{i}"] for i in range(4)] == pytest.approx(want, rel=1e-12, abs=1e-12)
    assert exact_quantiles(df.where("false"), ["wide"], [0.5]).count() == 0


def test_ordered_keys_keep_order_and_value():
    values = np.array([-np.inf, -1e300, -2.5, -5e-324, 0.0, 5e-324, 1.0, np.nextafter(1.0, 2.0), 1e300, np.inf, np.nan])
    keys = ordered_keys(values)
    assert (keys[1:] > keys[:-1]).all()
    assert [key_value(k) for k in keys[:-1]] == values[:-1].tolist() and np.isnan(key_value(keys[-1]))
    assert ordered_keys(np.array([-0.0])) == ordered_keys(np.array([0.0]))


def test_numeric_stats_match_pandas(spark, tables):
    facts = read_table(spark, tables["odd"], "weather_fact")
    got = {r["column_name"]: r for r in profiles.numeric_stats(facts).collect()}
    pdf = facts.select("temp_celsius", "id", "hour").toPandas()
    for col in ["temp_celsius", "id", "hour"]:
        s = pdf[col].dropna().astype(float)
        row = got[col]
        assert row["count"] == len(s)
        assert row["p25"] == pytest.approx(s.quantile(0.25))
        assert row["p50"] == pytest.approx(s.quantile(0.5))
        assert row["p75"] == pytest.approx(s.quantile(0.75))
        assert row["std"] == pytest.approx(s.std())
    assert got["dt_datetime"]["std"] is None


def test_approx_quartiles_rank_error(spark, tables):
    facts = read_table(spark, tables["sf0.01"], "weather_fact")
    got = {r["column_name"]: r for r in profiles.approx_numeric_quartiles(facts).collect()}
    pdf = facts.select("temp_celsius", "humidity_percent").toPandas()
    for col in pdf.columns:
        s = pdf[col].dropna().to_numpy()
        n = len(s)
        for q, key in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = got[col][key]
            assert (s < v).sum() <= q * n + 0.01 * n
            assert (s <= v).sum() >= q * n - 0.01 * n


def test_approx_distinct_small_groups_exact(spark, tables):
    facts = read_table(spark, tables["sf0.01"], "weather_fact")
    got = {r["country_code"]: r["approx_cities"] for r in profiles.approx_distinct_cities(facts).collect()}
    exact = (
        facts.filter(F.col("country_code").isNotNull()).groupBy("country_code")
        .agg(F.count_distinct("city_id").alias("n")).collect()
    )
    for r in exact:
        assert got[r["country_code"]] == r["n"]


def test_approx_distinct_large_group_within_tolerance(spark):
    # Invented ids: one country with 50,000 cities, another with 100.
    big = spark.range(50_000).select(F.lit("AA").alias("country_code"), F.col("id").alias("city_id"))
    small = spark.range(100).select(F.lit("BB").alias("country_code"), (F.col("id") * 7919).alias("city_id"))
    got = {r["country_code"]: r["approx_cities"] for r in profiles.approx_distinct_cities(big.unionByName(small)).collect()}
    assert abs(got["AA"] - 50_000) <= 0.05 * 50_000
    assert got["BB"] == 100
