import datetime

from nimbus.operators.reports import kpi_summary
from nimbus.plans.load import Warehouse, load_batches
from nimbus.sources.landing import batch_landing_times, write_raw_json
from nimbus.sources.tables import read_table
from nimbus.streaming import kpis

T = datetime.datetime(2026, 6, 1)


def test_streaming_kpis_equal_batch(spark, tables, scratch):
    facts = read_table(spark, tables["odd"], "weather_fact")
    for part in (facts.filter("id % 2 = 0"), facts.filter("id % 2 = 1")):
        part.write.mode("append").parquet(f"{scratch}/facts")
        kpis.start_kpi_stream(spark, f"{scratch}/facts", f"{scratch}/state", f"{scratch}/ckpt").awaitTermination()
    kpis.update_kpis(facts.filter("id % 2 = 1"), 1, f"{scratch}/state")
    got = kpis.published_kpis(spark, f"{scratch}/state").first().asDict()
    want = kpi_summary(facts).first().asDict()
    for k, v in want.items():
        assert (v is None and got[k] is None) or abs(got[k] - v) <= 1e-9 * max(1.0, abs(v)), k
