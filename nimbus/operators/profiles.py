"""Data-quality profiles of the fact table and of raw records.

Profiles are single aggregation passes: per-column counts are one ``agg`` unpivoted afterwards,
so the table is read once however many columns it has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.functions.json import kind_of_type
from nimbus.operators.flatten import parse_payloads
from nimbus.operators.quantiles import exact_quantiles
from nimbus.operators.reports import fact_rows

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def quality_summary(facts: DataFrame) -> DataFrame:
    """One row: rows, columns, duplicate city names (null counting as a name), distinct cities
    and countries, and the earliest and latest reading."""
    rows = fact_rows(facts)
    names_with_null = F.count_distinct("city_name") + F.when(
        F.count_if(F.col("city_name").isNull()) > 0, 1
    ).otherwise(0)
    return rows.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.lit(len(facts.columns)).cast("int").alias("total_columns"),
        (F.count(F.lit(1)) - names_with_null).alias("duplicate_cities"),
        F.count_distinct("city_name").alias("unique_cities"),
        F.count_distinct("country_code").alias("unique_countries"),
        F.min("dt_datetime").alias("earliest_reading"),
        F.max("dt_datetime").alias("latest_reading"),
    )


QUALITY_SUMMARY_SQL = """SELECT count(*) AS total_records, 50 AS total_columns,
  count(*) - count(DISTINCT city_name) - CASE WHEN count(*) > count(city_name) THEN 1 ELSE 0 END
    AS duplicate_cities,
  count(DISTINCT city_name) AS unique_cities, count(DISTINCT country_code) AS unique_countries,
  min(dt_datetime) AS earliest_reading, max(dt_datetime) AS latest_reading
FROM weather_fact"""


def missing_values(facts: DataFrame) -> DataFrame:
    """Null count (NaN included) of every column, in table order."""
    rows = fact_rows(facts)
    counts = rows.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
            for c in rows.columns
        ]
    )
    return counts.select(F.inline(pairs))


def missing_values_sql(columns: list, doubles: set) -> str:
    """SQL of :func:`missing_values` for a table with these columns."""
    parts = []
    for c in columns:
        test = f"{c} IS NULL OR isnan({c})" if c in doubles else f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {test}) AS null_count FROM weather_fact")
    return "\nUNION ALL ".join(parts)


def _numeric_columns(df: DataFrame) -> list:
    keep = (T.IntegerType, T.LongType, T.DoubleType, T.TimestampNTZType, T.TimestampType)
    return [f for f in df.schema.fields if isinstance(f.dataType, keep)]


def _as_seconds(f: T.StructField) -> Column:
    c = F.col(f.name)
    if isinstance(f.dataType, T.TimestampNTZType):
        return (F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c) / F.lit(1e6)).alias(f.name)
    if isinstance(f.dataType, T.TimestampType):
        return (F.unix_micros(c) / F.lit(1e6)).alias(f.name)
    return c.cast("double").alias(f.name)


def _per_column(rows: DataFrame, names: list, measures) -> DataFrame:
    """Aggregate many columns in one pass without exploding them: a row per column, ``column_name``
    and what ``measures`` gives for it. An empty table still has a row per column."""
    wide = rows.agg(*(F.struct(*(m.alias(k) for k, m in measures(name).items())).alias(name) for name in names))
    named = (F.struct(F.lit(name).alias("column_name"), *(F.col(name)[k].alias(k) for k in measures(name))) for name in names)
    return wide.select(F.inline(F.array(*named)))


def numeric_stats(facts: DataFrame) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max of every integer, bigint,
    double and timestamp column (timestamps in epoch seconds, no deviation).

    Quartiles interpolate linearly at (count - 1) * q, as :func:`exact_quantiles` computes
    them: digit by digit from counts of all columns at once, with no task ever holding a column.
    """
    rows = fact_rows(facts)
    fields = _numeric_columns(rows)
    timestamp_cols = {f.name for f in fields if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))}
    values = rows.select(*[_as_seconds(f) for f in fields])
    moments = _per_column(
        values, [f.name for f in fields],
        lambda c: {"count": F.count(c), "mean": F.avg(c), "std": F.stddev_samp(c), "min": F.min(c), "max": F.max(c)},
    )
    quartiles = exact_quantiles(values, values.columns, [0.25, 0.5, 0.75])
    order = F.create_map(*[x for i, f in enumerate(fields) for x in (F.lit(f.name), F.lit(i))])
    joined = moments.join(quartiles, "column_name", "left")
    std = F.when(~F.col("column_name").isin(*timestamp_cols), F.col("std"))
    return joined.select(
        "column_name",
        "count",
        "mean",
        std.alias("std"),
        "min",
        F.col("q_0").alias("p25"),
        F.col("q_1").alias("p50"),
        F.col("q_2").alias("p75"),
        "max",
    ).orderBy(order[F.col("column_name")])


def approx_numeric_quartiles(facts: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate quartiles of every double column with an exact count, from mergeable
    quantile sketches (rank error well under 1% of the count)."""
    rows = fact_rows(facts)
    doubles = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.DoubleType)]
    accuracy = int(1 / relative_error)
    stats = _per_column(
        rows, doubles, lambda c: {"count": F.count(c), "q": F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)}
    )
    order = F.create_map(*[x for i, c in enumerate(doubles) for x in (F.lit(c), F.lit(i))])
    return stats.select(
        "column_name",
        "count",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    ).orderBy(order[F.col("column_name")])


def approx_distinct_cities(facts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per known country: exact rows and an estimate of distinct city ids from a mergeable
    HLL sketch (Apache DataSketches).

    Small sketches keep their hashed values in list and set modes, so groups of up to
    thousands of cities are counted exactly (up to 26-bit hash collisions); larger groups use
    the HLL estimate, with a relative error of about 0.8% at the default size.
    """
    known = facts.filter(F.col("country_code").isNotNull())
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("city_id", lg_config_k))
    return known.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.greatest(estimate, F.lit(1)).cast("bigint").alias("approx_cities"),
    )


def load_statistics(facts: DataFrame, dimension: DataFrame, history: DataFrame) -> DataFrame:
    """One row: table row counts, the latest load (time, records, status) and the span of
    readings in the fact table.

    The three tables are tagged and unioned (only the columns used), so the whole report is a
    single aggregation.
    """
    null_ts = F.lit(None).cast("timestamp_ntz")
    null_load = F.lit(None).cast("struct<load_timestamp:timestamp_ntz,records_loaded:bigint,status:string>")
    null_key = F.lit(None).cast("struct<load_timestamp:timestamp_ntz,id:bigint>")
    parts = [
        facts.select(F.lit("fact").alias("t"), F.col("dt_datetime").alias("reading"),
                     null_load.alias("load"), null_key.alias("load_key")),
        dimension.select(F.lit("city").alias("t"), null_ts.alias("reading"),
                         null_load.alias("load"), null_key.alias("load_key")),
        history.select(
            F.lit("load").alias("t"), null_ts.alias("reading"),
            F.struct("load_timestamp", F.col("records_loaded").cast("bigint").alias("records_loaded"), "status").alias("load"),
            F.struct("load_timestamp", F.col("id").cast("bigint").alias("id")).alias("load_key"),
        ),
    ]
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    one = tagged.agg(
        F.count_if(F.col("t") == "fact").alias("fact_rows"),
        F.count_if(F.col("t") == "city").alias("city_rows"),
        F.count_if(F.col("t") == "load").alias("load_rows"),
        F.max_by("load", "load_key").alias("latest"),
        F.min("reading").alias("earliest_reading"),
        F.max("reading").alias("latest_reading"),
    )
    return one.select(
        "fact_rows",
        "city_rows",
        "load_rows",
        F.col("latest.load_timestamp").alias("latest_load_time"),
        F.col("latest.records_loaded").alias("latest_load_records"),
        F.col("latest.status").alias("latest_load_status"),
        "earliest_reading",
        "latest_reading",
    )


LOAD_STATISTICS_SQL = """SELECT (SELECT count(*) FROM weather_fact) AS fact_rows,
  (SELECT count(*) FROM city_dimension) AS city_rows,
  (SELECT count(*) FROM load_history) AS load_rows,
  (SELECT load_timestamp FROM load_history ORDER BY load_timestamp DESC, id DESC LIMIT 1) AS latest_load_time,
  (SELECT records_loaded FROM load_history ORDER BY load_timestamp DESC, id DESC LIMIT 1) AS latest_load_records,
  (SELECT status FROM load_history ORDER BY load_timestamp DESC, id DESC LIMIT 1) AS latest_load_status,
  (SELECT min(dt_datetime) FROM weather_fact) AS earliest_reading,
  (SELECT max(dt_datetime) FROM weather_fact) AS latest_reading"""


def raw_schema_profile(raw: DataFrame) -> DataFrame:
    """Which keys occur in raw object records, at what nesting and with which JSON types.

    Paths are top-level keys, keys of top-level objects (``main.temp``) and keys of objects
    inside top-level arrays (``weather[].id``); ``records`` counts payload rows with at least
    one such occurrence. Each record's different paths and types are found within its row.
    """
    def kind(value: Column) -> Column:
        return F.coalesce(kind_of_type(F.schema_of_variant(value)), F.lit("null"))

    def keys(value: Column, prefix: Column) -> Column:
        members = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
        return F.transform(members, lambda m: F.struct(F.concat(prefix, m.key).alias("path"), kind(m.value).alias("json_type")))

    def below(member: Column) -> Column:
        elements = F.filter(F.try_variant_get(member.value, "$", "array<variant>"), lambda e: kind(e) == "object")
        inside = F.flatten(F.transform(elements, lambda e: keys(e, F.concat(member.key, F.lit("[].")))))
        return F.when(kind(member.value) == "object", keys(member.value, F.concat(member.key, F.lit(".")))).when(
            kind(member.value) == "array", inside
        )

    objects = parse_payloads(raw).filter(F.col("record_kind") == "object")
    top = F.map_entries(F.try_variant_get("record", "$", "map<string, variant>"))
    nested = F.flatten(F.filter(F.transform(top, below), lambda found: found.isNotNull()))
    found = objects.select(F.inline(F.array_distinct(F.concat(keys(F.col("record"), F.lit("")), nested))))
    return found.groupBy("path", "json_type").agg(F.count("*").alias("records"))


def numeric_stats_sql(columns: list) -> str:
    """DuckDB statement of :func:`numeric_stats` over a view named weather_fact, for a table
    with these (name, type) columns."""
    parts = []
    for name, kind in columns:
        if kind in ("int", "bigint", "double"):
            value = f"CASE WHEN isnan(CAST({name} AS DOUBLE)) THEN NULL ELSE CAST({name} AS DOUBLE) END"
            std = "stddev_samp(v)"
        elif kind in ("timestamp_ntz", "timestamp"):
            value = f"epoch({name})"
            std = "CAST(NULL AS DOUBLE)"
        else:
            continue
        parts.append(
            f"SELECT '{name}' AS column_name, count(v) AS count, avg(v) AS mean, {std} AS std, "
            f"min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
            f"quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT {value} AS v FROM weather_fact)"
        )
    return "\nUNION ALL ".join(parts)
