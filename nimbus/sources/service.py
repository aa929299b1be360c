"""Classification of the weather service's replies, and the raw records made of accepted ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.json import allow_duplicate_keys, document_kind, json_kind, parse_json_text
from nimbus.functions.weather import instant_as_utc
from nimbus.session import shared_dir


def _outcome(status, body_kind, error):
    return (
        F.when((status == 200) & (body_kind == "object"), "ok")
        .when(status == 200, "bad_body")
        .when(status == 404, "not_found")
        .when(status == 429, "rate_limited")
        .when(status.isNotNull(), "http_error")
        .when(F.lower(F.trim(error)) == "timeout", "timeout")
        .otherwise("request_error")
    )


def classified_replies(replies: DataFrame) -> DataFrame:
    """Each reply with its parsed body and outcome."""
    allow_duplicate_keys(replies.sparkSession)
    parsed = replies.withColumn("doc", parse_json_text(F.col("body")))
    kind = document_kind(F.col("body"), F.col("doc"))
    return parsed.withColumn("outcome", _outcome(F.col("status_code"), kind, F.col("error")))


def accept_responses(replies: DataFrame) -> DataFrame:
    """Outcome of every recorded reply; for successful ones the city id (an integer), name
    (a string) and extraction stamp (the request time)."""
    classified = classified_replies(replies)
    ok = F.col("outcome") == "ok"
    id_value = F.try_variant_get("doc", "$.id", "variant")
    name_value = F.try_variant_get("doc", "$.name", "variant")
    city_id = F.when(ok & (json_kind(id_value) == "integer"), F.try_variant_get(id_value, "$", "bigint"))
    city_name = F.when(ok & (json_kind(name_value) == "string"), F.try_variant_get(name_value, "$", "string"))
    return classified.select(
        "response_id",
        *(c for c in ("target_name", "city", "polled_at") if c in replies.columns),
        "outcome",
        city_id.alias("city_id"),
        city_name.alias("city_name"),
        F.when(ok, F.col("requested_at")).alias("extracted_at"),
    )


def _in_order(rows: DataFrame, column: str) -> DataFrame:
    """Adds ``place``, each row's number from 0 on by rising ``column``, whatever gaps that has.

    Tasks number the rows of their own ranges; only the ranges' row counts are added up in one place.
    """
    shared_dir(rows.sparkSession)
    part, at = F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")
    ranged = rows.orderBy(column).select("*", part, at).checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    shifts = ranges.select("part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    placed = ranged.join(F.broadcast(shifts), "part").withColumn("place", F.col("at") + F.col("shift"))
    return placed.drop("part", "at", "shift")


def accepted_records(replies: DataFrame, batch_name: str | Column, source: str = "weather_api", by_city: bool = False) -> DataFrame:
    """Successful reply bodies stamped with their extraction time and source, as raw records of
    one landed batch: source_file (``batch_name``), record_index (in response order, or ``by_city`` for
    the replies of each poll), landed_at and payload."""
    ok = classified_replies(replies).filter(F.col("outcome") == "ok")
    stamp = F.date_format("requested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    # '"extracted_at":"...","extraction_source":"..."}' spliced in before the body's last brace.
    members = F.expr("substring(stamp_json, 2)")
    body = F.regexp_replace(F.trim("body"), r"\}\s*$", "")
    empty = body.rlike(r"^\{\s*$")
    ok = ok.withColumn(
        "stamp_json",
        F.to_json(F.struct(stamp.alias("extracted_at"), F.lit(source).alias("extraction_source"))),
    )
    payload = F.when(empty, F.concat(body, members)).otherwise(F.concat(body, F.lit(","), members))
    if by_city:
        place = F.row_number().over(Window.partitionBy("polled_at").orderBy("city")) - 1
        placed = ok.select("*", payload.alias("payload"), place.alias("place"))
    else:
        placed = _in_order(ok.select("response_id", payload.alias("payload")), "response_id")
    return placed.select(
        F.lit(batch_name).alias("source_file"),
        F.col("place").cast("int").alias("record_index"),
        instant_as_utc(F.current_timestamp()).alias("landed_at"),
        "payload",
    )


def response_outcomes(replies: DataFrame) -> DataFrame:
    """Replies per outcome, with each outcome's share of all replies."""
    counted = classified_replies(replies).groupBy("outcome").agg(F.count(F.lit(1)).alias("responses"))
    # The window spans the grouped rows only: one per outcome.
    total = F.sum("responses").over(Window.partitionBy())
    return counted.withColumn("share_percent", F.col("responses") / total * 100)


# DuckDB statements of the reply classification and the outcome shares, over a view named
# api_responses. The body is only inspected once it is known to be valid JSON.
_CLASSIFIED_REPLIES_SQL = """r AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM api_responses),
v AS (SELECT *, status_code = 200 AND coalesce(json_type(jb) = 'OBJECT', false) AS ok FROM r),
c AS (SELECT *, CASE WHEN ok THEN 'ok'
       WHEN status_code = 200 THEN 'bad_body'
       WHEN status_code = 404 THEN 'not_found'
       WHEN status_code = 429 THEN 'rate_limited'
       WHEN status_code IS NOT NULL THEN 'http_error'
       WHEN lower(trim(error)) = 'timeout' THEN 'timeout'
       ELSE 'request_error' END AS outcome FROM v)"""

ACCEPT_RESPONSES_SQL = f"""WITH {_CLASSIFIED_REPLIES_SQL}
SELECT response_id, target_name, outcome,
  CASE WHEN ok AND json_type(jb, '$.id') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(jb, '$.id') AS BIGINT) END AS city_id,
  CASE WHEN ok AND json_type(jb, '$.name') = 'VARCHAR' THEN json_extract_string(jb, '$.name') END AS city_name,
  CASE WHEN ok THEN requested_at END AS extracted_at
FROM c"""

RESPONSE_OUTCOMES_SQL = f"""WITH {_CLASSIFIED_REPLIES_SQL}
SELECT outcome, count(*) AS responses, count(*) / sum(count(*)) OVER () * 100 AS share_percent
FROM c GROUP BY outcome"""


# The same statement's part that names each reply's outcome, for statements that go on from there.
_ACCEPTED_SQL = ACCEPT_RESPONSES_SQL.replace("response_id, target_name", "response_id, requested_at, lower(trim(target_name, ' ')) AS city")


def _polled_sql(polls: str, columns: str) -> str:
    """The outcome for every enabled city at each time that the query ``polls`` gives as polled_at."""
    return f"""WITH said AS ({_ACCEPTED_SQL}),
cities AS (SELECT DISTINCT lower(trim(target_name, ' ')) AS city FROM poll_targets WHERE enabled),
asked AS (SELECT * FROM cities, ({polls}))
SELECT {columns} FROM (
  SELECT a.polled_at, a.city, s.response_id, coalesce(s.outcome, 'request_error') AS outcome, s.city_id, s.city_name, s.extracted_at,
    row_number() OVER (PARTITION BY a.polled_at, a.city ORDER BY s.requested_at DESC NULLS LAST, s.response_id DESC) AS place
  FROM asked a LEFT JOIN said s ON s.city = a.city AND s.requested_at <= a.polled_at) WHERE place = 1"""


FETCH_AND_LAND_SQL = _polled_sql(
    "SELECT TIMESTAMP '9999-12-31' AS polled_at", "city, response_id, outcome, city_id, city_name, extracted_at"
)
POLL_ON_SCHEDULE_SQL = _polled_sql(
    "SELECT DISTINCT date_trunc('day', requested_at) + INTERVAL 8 HOUR AS polled_at FROM api_responses",
    "polled_at, city, response_id, outcome, city_id, city_name",
)
