"""The history of city names, of which the city dimension keeps only the latest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _stretches(rows: DataFrame, *keys: str) -> DataFrame:
    """Unbroken runs of one name within each group of ``keys``, numbered from 1 in ``stretch``."""
    order = Window.partitionBy(*keys).orderBy("at")
    same = (F.row_number().over(order) > 1) & F.col("city_name").eqNullSafe(F.lag("city_name").over(order))
    numbered = rows.withColumn("stretch", F.sum((~same).cast("int")).over(order))
    return numbered.groupBy(*keys, "stretch").agg(
        F.first("city_name").alias("city_name"), F.min("at").alias("at"), F.sum("readings").alias("readings")
    )


def city_name_history(processed: DataFrame) -> DataFrame:
    """One row per period in which a city kept its name, from processed observations.

    Rows without an id or a readable extraction time are left out. Names are compared as exact text,
    and a city that returns to an earlier name begins a new period. ``valid_to`` is the start of the
    next period, null for the last one. Each day of a city is reduced to its runs of equal names
    first, so that a city with very many readings is not sorted by one task.
    """
    dated = processed.where("city_id IS NOT NULL AND extracted_at_datetime IS NOT NULL").select(
        "city_id", "city_name", F.to_date("extracted_at_datetime").alias("day"),
        F.struct("extracted_at_datetime", "extracted_at").alias("at"), F.lit(1).cast("bigint").alias("readings"),
    )
    daily = _stretches(dated, "city_id", "day").drop("stretch")
    start = F.col("at.extracted_at_datetime")
    return _stretches(daily, "city_id").select(
        "city_id", F.col("stretch").cast("int").alias("period"), "city_name", start.alias("valid_from"),
        F.lead(start).over(Window.partitionBy("city_id").orderBy("stretch")).alias("valid_to"), "readings",
    )
