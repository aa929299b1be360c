"""Follow cities from poll to fact, to see which went silent and where."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.sources.polling import city_key
from nimbus.sources.service import accept_responses


def trace_cities(cities: DataFrame, replies: DataFrame, processed: DataFrame, facts: DataFrame) -> DataFrame:
    """Per ``city``: ``requests``, ``last_accepted``, ``failures_since``, ``city_id``, ``last_processed`` and ``last_loaded``.

    ``failures_since`` counts the requests after the newest accepted one. From the reply on, cities are
    matched by id, whatever their names. Each table is reduced to one row per city before it is joined.
    """
    outcome = accept_responses(replies).select("response_id", "outcome", "city_id")
    asked = replies.select("response_id", "requested_at", city_key("target_name").alias("city")).join(outcome, "response_id")
    when = F.struct("requested_at", "response_id")
    ok = F.col("outcome") == "ok"
    newest = asked.where(ok).groupBy("city").agg(F.max(when).alias("accepted"), F.max_by("city_id", when).alias("city_id"))
    counts = asked.drop("city_id").join(newest, "city", "left").groupBy("city").agg(
        F.count("*").alias("requests"), F.count_if(F.coalesce(when > F.col("accepted"), F.lit(True))).alias("failures_since")
    )
    done = processed.groupBy("city_id").agg(F.max("extracted_at_datetime").alias("last_processed"))
    loaded = facts.groupBy("city_id").agg(F.max("loaded_at").alias("last_loaded"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return cities.join(counts, "city", "left").join(newest, "city", "left").join(done, "city_id", "left").join(loaded, "city_id", "left").select(
        "city", none("requests"), F.col("accepted.requested_at").alias("last_accepted"), none("failures_since"), "city_id", "last_processed", "last_loaded"
    )
