"""Polling at set times, as a stream: its progress is the time of the last poll, so a restart repeats and skips none."""

from collections.abc import Iterator
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from nimbus.session import path_exists
from nimbus.sources.landing import write_raw_json
from nimbus.sources.polling import REPLY_SCHEMA, Transport, send_requests, with_recorded_replies
from nimbus.sources.service import accept_responses, accepted_records

#: Minutes between polls.
DAILY, HOURLY, DEFAULT_MINUTES = 24 * 60, 60, 30


class PollTimes(DataSource):
    """The times at which polls are due, as a streaming source.

    Options: ``first``, the first poll (ISO text, UTC); ``minutes`` between polls (default 30); ``until``, after which none is
    due (default: never); ``days``, a comma-separated list of the only dates with polls (default: all).
    """

    @classmethod
    def name(cls) -> str:
        return "poll_times"

    def schema(self) -> str:
        return "polled_at timestamp_ntz"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PollTimesReader(self.options)


class PollTimesReader(DataSourceStreamReader):
    """Offsets count the polls since the first; polls of an interval are read by one task, since they are few."""

    def __init__(self, options: dict):
        self.first, self.step = datetime.fromisoformat(options["first"]), timedelta(minutes=int(options.get("minutes", DEFAULT_MINUTES)))
        self.until = datetime.fromisoformat(options["until"]) if "until" in options else datetime.max
        self.days = {date.fromisoformat(day) for day in options["days"].split(",")} if options.get("days") else None

    def initialOffset(self) -> dict:
        return {"polls": 0}

    def latestOffset(self) -> dict:
        now = min(datetime.now(timezone.utc).replace(tzinfo=None), self.until)
        return {"polls": max(0, (now - self.first) // self.step + 1)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["polls"], end["polls"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for k in range(*partition.value):
            due = self.first + k * self.step
            if self.days is None or due.date() in self.days:
                yield (due,)


def start_polling(
    cities: DataFrame, transport: Transport, output_dir: str, checkpoint_dir: str, schedule: dict, recorded: DataFrame | None = None,
    trigger: dict | None = None, requests_per_second: float = 1.0, timeout: float = 10.0,
):
    """Poll every ``city`` whenever a poll is due by ``schedule`` (options of :class:`PollTimes`).

    Replies go to ``<output_dir>/replies``, and each poll's accepted observations, stamped with the time of the poll, land as
    one raw batch under ``<output_dir>/landing``; a poll that accepts none lands nothing. Polls that are due
    together are sent together. With ``recorded`` replies, each request carries the newest one up to its poll.
    ``trigger`` as in :func:`nimbus.streaming.ingest.start_ingest`.
    """
    spark = cities.sparkSession
    spark.dataSource.register(PollTimes)

    def poll(due: DataFrame, batch_id: int) -> None:
        # A few times for all cities.
        times = [row["polled_at"] for row in due.collect()]
        if not times:
            return
        folder = f"{output_dir}/replies/batch={batch_id}"
        if not path_exists(due.sparkSession, f"{folder}/_SUCCESS"):
            no_record = F.explode(F.array(*(F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in times)))
            requests = with_recorded_replies(cities, recorded, times) if recorded else cities.select("city", no_record.alias("polled_at"))
            send_requests(requests, transport, requests_per_second, timeout).write.mode("overwrite").parquet(folder)
        replies = cities.sparkSession.read.schema(REPLY_SCHEMA).parquet(folder).withColumn("requested_at", F.col("polled_at"))
        name = F.concat(F.lit("landing/polls/weather_raw_"), F.date_format("polled_at", "yyyyMMdd_HHmmss"), F.lit(".json"))
        write_raw_json(accepted_records(replies, name, by_city=True), f"{output_dir}/landing", "overwrite")

    due = spark.readStream.format("poll_times").options(**schedule).load()
    writer = due.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def poll_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """What came of every request so far: ``polled_at``, ``city``, ``response_id``, ``outcome``, ``city_id`` and ``city_name``."""
    replies = spark.read.schema(f"{REPLY_SCHEMA}, batch bigint").parquet(f"{output_dir}/replies")
    return accept_responses(replies).select("polled_at", "city", "response_id", "outcome", "city_id", "city_name")
