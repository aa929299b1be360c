"""Command line: run a query, a load or the continuous ingest.

    python -m nimbus query country_averages /data/weather [--output out/ --format parquet]
    python -m nimbus load /data/landing_tables /warehouse [--seed /data/weather] [--incremental]
    python -m nimbus ingest /landing /warehouse /checkpoints/ingest [--every "30 minutes"]

Queries read ``<tables>/<table>.parquet``; without ``--output`` the result is shown.
Jobs that write need ``spark.checkpoint.dir`` to name a folder every executor can reach.
"""

import argparse
import inspect

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from nimbus import entrypoints


def _queries() -> dict:
    out = {}
    for name, fn in vars(entrypoints).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != entrypoints.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"]:
            out[name] = fn
    return out


#: Rows printed at most.
SHOWN = 50


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="nimbus", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one ready-made query")
    q.add_argument("name", choices=sorted(_queries()))
    q.add_argument("tables")
    q.add_argument("--output")
    q.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    ld = sub.add_parser("load", help="load landed raw records into a warehouse")
    ld.add_argument("tables", help="folder holding raw_readings.parquet")
    ld.add_argument("warehouse")
    ld.add_argument("--seed", help="folder of existing warehouse tables to start from")
    ld.add_argument("--incremental", action="store_true", help="skip files already committed")
    st = sub.add_parser("ingest", help="ingest a landing folder continuously")
    st.add_argument("landing")
    st.add_argument("warehouse")
    st.add_argument("checkpoint")
    st.add_argument("--seed")
    st.add_argument("--every", help="processing-time trigger, e.g. '30 minutes'; default: run once")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"nimbus-{args.command}").getOrCreate()
    if args.command == "query":
        df = _queries()[args.name](spark, args.tables)
        if args.output:
            df.write.mode("errorifexists").format(args.format).option("header", "true").save(args.output)
        else:
            df.show(SHOWN, truncate=False)
            print(f"At most {SHOWN} rows are shown; --output writes all of them.")
    elif args.command == "load":
        from nimbus.plans.load import Warehouse, incremental_load, load_batches
        from nimbus.sources.tables import read_raw_readings

        house = Warehouse(spark, args.warehouse, args.seed)
        raw = read_raw_readings(spark, args.tables)
        run = incremental_load if args.incremental else load_batches
        done = run(house, raw)
        done.groupBy("status").agg(F.count("*").alias("files"), F.sum("records_loaded").alias("records")).show()
        failed = done.where("status <> 'success'").orderBy("source_file")
        failed.show(SHOWN, truncate=False)
        print(f"At most {SHOWN} failed files are shown; the load history has all of them.")
    else:
        from nimbus.plans.load import Warehouse
        from nimbus.streaming.ingest import start_ingest

        house = Warehouse(spark, args.warehouse, args.seed)
        trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
        start_ingest(spark, args.landing, house, args.checkpoint, trigger).awaitTermination()


if __name__ == "__main__":
    main()
