"""Fact-history KPIs kept current while fact rows arrive as a stream.

Each micro-batch writes its partial aggregates (counts, sums, extremes) and its distinct city
names and country codes under its batch id; the published KPI row combines all of them, so
distinct counts stay distinct across micro-batches and a replayed batch replaces its own part.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators.reports import fact_rows
from nimbus.plans.load import _children
from nimbus.schemas import FACT_SCHEMA

PARTIAL_SCHEMA = (
    "rows bigint, temp_n bigint, temp_sum double, temp_max double, temp_min double, "
    "hum_n bigint, hum_sum double, wind_n bigint, wind_sum double, raining bigint"
)


def partial_kpis(facts: DataFrame) -> DataFrame:
    """One row of mergeable aggregates of a set of fact rows."""
    rows = fact_rows(facts)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("temp_celsius").alias("temp_n"),
        F.sum("temp_celsius").alias("temp_sum"),
        F.max("temp_celsius").alias("temp_max"),
        F.min("temp_celsius").alias("temp_min"),
        F.count("humidity_percent").alias("hum_n"),
        F.sum("humidity_percent").alias("hum_sum"),
        F.count("wind_speed_mps").alias("wind_n"),
        F.sum("wind_speed_mps").alias("wind_sum"),
        F.count_if(F.col("is_raining")).alias("raining"),
    )


def combine_kpis(partials: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """The KPI row from per-batch partials and per-batch distinct names and codes, as one
    aggregation over their tagged union."""
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("bigint")
    null_s = F.lit(None).cast("string")
    numeric = ["temp_n", "temp_sum", "temp_max", "temp_min", "hum_n", "hum_sum", "wind_n", "wind_sum", "raining"]

    def shaped(df, city, country):
        cols = [F.col(c) if c in df.columns else (null_l if c.endswith(("_n", "raining")) else null_d).alias(c) for c in numeric]
        return df.select(*[c.alias(n) if not isinstance(c, str) else c for c, n in zip(cols, numeric)],
                         city.alias("city_name"), country.alias("country_code"))

    union = (
        shaped(partials, null_s, null_s)
        .unionByName(shaped(cities, F.col("city_name"), null_s))
        .unionByName(shaped(countries, null_s, F.col("country_code")))
    )
    totals = union.agg(
        F.count_distinct("city_name").alias("total_cities"),
        F.count_distinct("country_code").alias("total_countries"),
        F.sum("temp_sum").alias("ts"), F.sum("temp_n").alias("tn"),
        F.max("temp_max").alias("max_temperature"), F.min("temp_min").alias("min_temperature"),
        F.sum("hum_sum").alias("hs"), F.sum("hum_n").alias("hn"),
        F.sum("wind_sum").alias("ws"), F.sum("wind_n").alias("wn"),
        F.coalesce(F.sum("raining"), F.lit(0)).alias("cities_with_rain"),
    )
    return totals.select(
        "total_cities",
        "total_countries",
        F.when(F.col("tn") > 0, F.col("ts") / F.col("tn")).alias("avg_temperature"),
        "max_temperature",
        "min_temperature",
        F.when(F.col("hn") > 0, F.col("hs") / F.col("hn")).alias("avg_humidity"),
        F.when(F.col("wn") > 0, F.col("ws") / F.col("wn")).alias("avg_wind_speed"),
        F.col("cities_with_rain").cast("bigint").alias("cities_with_rain"),
    )


def _read_parts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    parts = [f"{folder}/{d}" for d in _children(spark, folder) if d.startswith("batch=")]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def current_kpis(spark: SparkSession, state_dir: str) -> DataFrame:
    """The KPI row over every micro-batch processed so far."""
    return combine_kpis(
        _read_parts(spark, f"{state_dir}/partials", PARTIAL_SCHEMA),
        _read_parts(spark, f"{state_dir}/cities", "city_name string"),
        _read_parts(spark, f"{state_dir}/countries", "country_code string"),
    )


def update_kpis(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Record one micro-batch's part of the KPIs and publish the updated KPI row."""
    spark = batch.sparkSession
    tag = f"batch={batch_id:012d}"
    rows = batch.persist()
    partial_kpis(rows).write.mode("overwrite").parquet(f"{state_dir}/partials/{tag}")
    rows.select("city_name").filter(F.col("city_name").isNotNull()).distinct().write.mode(
        "overwrite"
    ).parquet(f"{state_dir}/cities/{tag}")
    rows.select("country_code").filter(F.col("country_code").isNotNull()).distinct().write.mode(
        "overwrite"
    ).parquet(f"{state_dir}/countries/{tag}")
    rows.unpersist()
    current_kpis(spark, state_dir).write.mode("overwrite").parquet(f"{state_dir}/published/{tag}")


def start_kpi_stream(spark: SparkSession, facts_dir: str, state_dir: str, checkpoint_dir: str, trigger: dict | None = None):
    """Keep the KPI row current over fact files arriving in ``facts_dir``."""
    stream = spark.readStream.schema(FACT_SCHEMA).parquet(facts_dir)
    writer = stream.writeStream.foreachBatch(lambda b, i: update_kpis(b, i, state_dir))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def published_kpis(spark: SparkSession, state_dir: str) -> DataFrame:
    """The most recently published KPI row."""
    folder = f"{state_dir}/published"
    tags = [d for d in _children(spark, folder) if d.startswith("batch=")]
    if not tags:
        return current_kpis(spark, state_dir)
    return spark.read.parquet(f"{folder}/{tags[-1]}")
