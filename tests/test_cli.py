from nimbus.__main__ import _queries, main


def test_cli_lists_and_runs_queries(spark, tables, scratch, capsys):
    assert {"kpi_summary", "transform_batch", "load_batch"} <= set(_queries())
    main(["query", "kpi_summary", tables["sf0.001"]])
    assert "total_cities" in capsys.readouterr().out
    main(["query", "country_averages", tables["sf0.001"], "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0
