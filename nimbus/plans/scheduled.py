"""Full runs: poll the service, transform, load and analyse, each stage recorded as soon as it is done.

A run stops at its first failure. Its folder keeps a record of every finished stage, so a run that
stopped anywhere, even with its whole cluster, continues under its id and repeats no finished stage.
"""

import json
import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.plans.analytics import analytics_report
from nimbus.plans.load import Warehouse, audited_load
from nimbus.plans.transform import run_transform
from nimbus.session import path_exists
from nimbus.sources.landing import read_landed, write_raw_json
from nimbus.sources.polling import Transport, send_requests
from nimbus.sources.service import accept_responses, accepted_records

STAGES = ("extraction", "transformation", "loading", "analytics")


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def write_json(spark: SparkSession, content: dict, path: str) -> None:
    """Save one JSON document; it is complete once its folder holds ``_SUCCESS``."""
    text = json.dumps(content, indent=2, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """A document saved by ``write_json``; None if it is missing or incomplete."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


class Run:
    """One run: its record ``<runs_dir>/<run_id>.json`` and its stages' output under ``<runs_dir>/_work/<run_id>``."""

    def __init__(self, spark: SparkSession, runs_dir: str, run_id: str | None = None):
        self.spark, self.run_id = spark, run_id or _now().strftime("run_%Y%m%d_%H%M%S_%f")
        self.path, self.work = f"{runs_dir}/{self.run_id}.json", f"{runs_dir}/_work/{self.run_id}"
        self.record = read_json(spark, f"{self.work}/record") or {"run_id": self.run_id, "start_time": _now().isoformat(), "stages": {}}

    def stage(self, name: str, work: Callable[[], dict]) -> bool:
        """Do a stage, unless an earlier attempt has finished it, and record it; False if it fails."""
        if self.record["stages"].get(name, {}).get("status") == "success":
            return True
        started = time.monotonic()
        try:
            done = {"status": "success", **work()}
        except Exception as error:
            done = {"status": "failed", "error": str(error)}
        self.record["stages"][name] = done | {"duration_seconds": time.monotonic() - started}
        self._save("failed" if done["status"] == "failed" else "success" if name == STAGES[-1] else "running", done.get("error"))
        return done["status"] == "success"

    def _save(self, status: str, error: str | None) -> None:
        """The inner copy counts for resuming; the record for reports is written after it."""
        self.record.pop("error", None)
        seconds = sum(stage["duration_seconds"] for stage in self.record["stages"].values())
        self.record |= {"status": status, "end_time": _now().isoformat(), "duration_seconds": seconds} | ({"error": error} if error else {})
        write_json(self.spark, self.record, f"{self.work}/record")
        write_json(self.spark, self.record, self.path)


def fetch_and_land(
    requests: DataFrame, transport: Transport, work_dir: str, batch_name: str, requests_per_second: float = 1.0, timeout: float = 10.0
) -> DataFrame:
    """Send one request per city and land the accepted observations as one batch under ``<work_dir>/landing``.

    Returns per city its ``response_id``, ``outcome``, and for accepted ones ``city_id``, ``city_name`` and
    ``extracted_at``. Replies are stored first, so no request is sent twice. Without any accepted observation nothing lands.
    """
    send_requests(requests, transport, requests_per_second, timeout).write.mode("overwrite").parquet(f"{work_dir}/replies")
    replies = requests.sparkSession.read.parquet(f"{work_dir}/replies")
    write_raw_json(accepted_records(replies, batch_name, by_city=True), f"{work_dir}/landing", "overwrite")
    return accept_responses(replies).select("city", "response_id", "outcome", "city_id", "city_name", "extracted_at")


def full_run(
    warehouse: Warehouse, runs_dir: str, requests: DataFrame, transport: Transport, run_id: str | None = None, last_stage: str = STAGES[-1],
    requests_per_second: float = 1.0, timeout: float = 10.0,
) -> dict:
    """Run all stages up to ``last_stage`` for the cities of ``requests``; returns the run's record.

    With the ``run_id`` of an earlier run, its finished stages are kept and the others done. A load is
    named after its run, so one that stopped half-way is replaced, never added to. The extraction fails when no
    observation is accepted, the loading when the batch breaks a rule of the warehouse.
    """
    spark = warehouse.spark
    run = Run(spark, runs_dir.rstrip("/"), run_id)
    batch_name = f"landing/{run.run_id}/weather_raw_{run.run_id[4:19]}.json"
    raw = lambda: read_landed(spark, f"{run.work}/landing")

    def extract() -> dict:
        outcomes = fetch_and_land(requests, transport, run.work, batch_name, requests_per_second, timeout)
        counts = {r["outcome"]: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
        if not counts.get("ok"):
            raise RuntimeError(f"no observation was accepted: {counts}")
        return {"records": counts["ok"], "filepath": batch_name, "requests": sum(counts.values())}

    def transform() -> dict:
        info = run_transform(raw(), f"{run.work}/transform")
        return {
            "records_input": info["records_read"], "records_output": info["records_written"], "records_rejected": info["records_rejected"],
            "columns": info["columns"], "filepath": info["processed_path"],
        }

    def load() -> dict:
        processed = spark.read.parquet(f"{run.work}/transform/processed")
        status = audited_load(warehouse, raw(), load_token=run.run_id, processed=processed).first()
        if status["status"] != "success":
            raise RuntimeError(f"the batch breaks a rule of the warehouse; names that would belong to two cities: {status['clashing_names']}")
        return {"records_loaded": status["records_loaded"]}

    def analyse() -> dict:
        kpis = analytics_report(warehouse.facts(), f"{run.work}/analytics").first().asDict()
        return {"records_analyzed": kpis.pop("records_analyzed"), "dashboard_path": f"{run.work}/analytics", "kpis": kpis}

    for name, work in zip(STAGES, (extract, transform, load, analyse)):
        if not run.stage(name, work) or name == last_stage:
            break
    return run.record


def stage_records(spark: SparkSession, record: dict) -> DataFrame:
    """One row per stage that a run has reached: ``stage``, ``status`` and the number of ``records`` it put out."""
    counts = dict(zip(STAGES, ("records", "records_output", "records_loaded", "records_analyzed")))
    rows = [(name, stage["status"], stage.get(counts[name])) for name, stage in record["stages"].items()]
    return spark.createDataFrame(rows, "stage string, status string, records bigint")


def run_record_frame(spark: SparkSession, record: dict) -> DataFrame:
    """A run record as a one-row DataFrame: top-level fields plus the stages as JSON text."""
    row = [record.get(name) for name in ("run_id", "start_time", "end_time", "status", "duration_seconds", "error")]
    schema = (
        "run_id string, start_time string, end_time string, status string, "
        "duration_seconds double, error string, stages string"
    )
    return spark.createDataFrame([(*row, json.dumps(record["stages"], default=str))], schema)
