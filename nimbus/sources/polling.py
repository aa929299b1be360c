"""Polling the weather service: which cities, when, and one request for each.

Requests are the one step that runs Python on executors. They go through a transport: a function of
the request (a dict with at least ``city``) and a timeout in seconds that returns a dict with any of the
reply's fields. Recorded replies can stand in for the service.
"""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Transport = Callable[[dict, float], dict]

REPLY_SCHEMA = (
    "city string, polled_at timestamp_ntz, response_id bigint, requested_at timestamp_ntz, status_code int, "
    "error string, body string, elapsed_ms int"
)
_ARROW = {"string": pa.string(), "timestamp_ntz": pa.timestamp("us"), "bigint": pa.int64(), "int": pa.int32()}
_REPLY = pa.schema([(name, _ARROW[kind]) for name, kind in (column.split() for column in REPLY_SCHEMA.split(", "))])
#: Columns of a recorded reply that a transport can give back.
RECORDED = ["response_id", "requested_at", "status_code", "error", "body", "elapsed_ms"]


def city_key(name: str) -> Column:
    """A city's name without spaces at either end and in lower case."""
    return F.lower(F.trim(name))


def enabled_cities(targets: DataFrame) -> DataFrame:
    """``city``, once however often and in whatever spelling an enabled poll target lists it."""
    return targets.where("enabled").select(city_key("target_name").alias("city")).distinct()


def http_transport(base_url: str, api_key: str, units: str = "metric") -> Transport:
    """A transport that calls the service over HTTP."""

    def call(request: dict, timeout: float) -> dict:
        query = urllib.parse.urlencode({"q": request["city"], "appid": api_key, "units": units})
        try:
            with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as reply:
                return {"status_code": reply.status, "body": reply.read().decode("utf-8", "replace")}
        except urllib.error.HTTPError as error:
            return {"status_code": error.code, "body": error.read().decode("utf-8", "replace")}
        except TimeoutError:
            return {"error": "timeout"}
        except OSError as error:
            return {"error": f"connection error: {error}"}

    return call


def recorded_transport(request: dict, timeout: float) -> dict:
    """A transport that answers with the reply that ``with_recorded_replies`` attached."""
    return request["recorded"] or {"error": "no recorded reply"}


def with_recorded_replies(cities: DataFrame, replies: DataFrame, times: list[datetime]) -> DataFrame:
    """A request for every city at each of ``times``, with the newest reply recorded until then.

    Returns ``city``, ``polled_at`` and ``recorded``, null where there is none. Replies belong to a city by
    its name. They are first reduced to one for each city and time, so a city with many costs no more.
    """
    polls = F.array(*(F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in sorted(times)))
    due = F.array_min(F.filter(polls, lambda t: t >= F.col("requested_at")))
    newest = F.max_by(F.struct(*RECORDED), F.struct("requested_at", "response_id")).alias("newest")
    known = replies.groupBy(city_key("target_name").alias("city"), due.alias("polled_at")).agg(newest)
    asked = cities.select("city", F.explode(polls).alias("polled_at")).join(known, ["city", "polled_at"], "left")
    until_then = Window.partitionBy("city").orderBy("polled_at")
    return asked.select("city", "polled_at", F.last("newest", ignorenulls=True).over(until_then).alias("recorded"))


def send_requests(requests: DataFrame, transport: Transport, requests_per_second: float = 1.0, timeout: float = 10.0) -> DataFrame:
    """The replies to one request per row of ``requests`` (``city``, and optionally ``polled_at`` and ``recorded``).

    All tasks share one budget: request k of task t waits until its turn, number k * tasks + t, so that no
    more than ``requests_per_second`` are sent; 0 sets no limit. A failed request gives a row with its error and
    never stops the others. Keep the result (for example in a table): reading it again sends the requests again.
    """
    spread = requests.repartition(requests.sparkSession.sparkContext.defaultParallelism, "city")
    tasks = spread.rdd.getNumPartitions() if requests_per_second else 1
    pause = 1 / requests_per_second if requests_per_second else 0.0

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, began = TaskContext.get().partitionId(), time.monotonic()
        for batch in batches:
            replies = []
            for request in batch.to_pylist():
                time.sleep(max(0.0, began + turn * pause - time.monotonic()))
                turn += tasks
                started, requested_at = time.monotonic(), datetime.now(timezone.utc).replace(tzinfo=None)
                try:
                    reply = transport(request, timeout)
                except Exception as error:
                    reply = {"error": f"request error: {error}"}
                elapsed = int(1000 * (time.monotonic() - started))
                replies.append({"city": request["city"], "polled_at": request.get("polled_at"), "requested_at": requested_at, "elapsed_ms": elapsed} | reply)
            yield pa.RecordBatch.from_pylist(replies, _REPLY)

    return spread.mapInArrow(send, REPLY_SCHEMA)
