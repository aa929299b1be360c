"""KPI, distribution and ranking reports over the fact table.

Every report reads all fact rows (repeated loads included) with NaN taken as null. Grouped
reports rely on partial aggregation, so a city or country holding a large share of the rows is
reduced on each partition before the shuffle; rankings use a top-k or a range-partitioned sort.
Rounded means are computed exactly on decimals, never on accumulated doubles.

Each report with a SQL statement of its result has it as a ``*_SQL`` constant, written for
DuckDB over a view named after the table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.weather import round_half_even
from nimbus.sources.tables import nan_as_null

# Exact sums of stored doubles: six decimals cover every stored reading.
_EXACT = "decimal(24,6)"

# Shared SQL pieces: NaN-as-null readings and an exact 2-decimal rounding of a mean kept in
# integer millionths (half away from zero and half to even).
_FACTS_SQL = """facts AS (
  SELECT * REPLACE (
    CASE WHEN isnan(temp_celsius) THEN NULL ELSE temp_celsius END AS temp_celsius,
    CASE WHEN isnan(feels_like_celsius) THEN NULL ELSE feels_like_celsius END AS feels_like_celsius,
    CASE WHEN isnan(humidity_percent) THEN NULL ELSE humidity_percent END AS humidity_percent,
    CASE WHEN isnan(wind_speed_mps) THEN NULL ELSE wind_speed_mps END AS wind_speed_mps,
    CASE WHEN isnan(rain_1h_mm) THEN NULL ELSE rain_1h_mm END AS rain_1h_mm,
    CASE WHEN isnan(weather_severity) THEN NULL ELSE weather_severity END AS weather_severity)
  FROM weather_fact)"""


def _micro_sum(col: str) -> str:
    return f"sum(CAST(round({col} * 1000000) AS HUGEINT))"


def _round2_away(total: str, n: str) -> str:
    return (
        f"CASE WHEN {n} > 0 THEN sign({total}) * ((abs({total}) * 200 + {n} * 1000000) "
        f"// ({n} * 2000000)) / 100.0 END"
    )


def _round2_even(total: str, n: str) -> str:
    # q = floor(mean * 100), r = remainder in units of 1/(n * 10^6); ties go to the even q.
    return (
        f"CASE WHEN {n} > 0 THEN (floor({total} * 100 / ({n} * 1000000)) + "
        f"CASE WHEN ({total} * 100) % ({n} * 1000000) * 2 > {n} * 1000000 THEN 1 "
        f"WHEN ({total} * 100) % ({n} * 1000000) * 2 = {n} * 1000000 "
        f"AND CAST(floor({total} * 100 / ({n} * 1000000)) AS HUGEINT) % 2 = 1 THEN 1 ELSE 0 END"
        f") / 100.0 END"
    )


def fact_rows(facts: DataFrame) -> DataFrame:
    """The fact table with NaN read as null in every double column."""
    return nan_as_null(facts)


def _exact_mean(col: str) -> Column:
    return F.avg(F.col(col).cast(_EXACT))


def _latest_first(*ranking: Column) -> list:
    """Tie-breaks shared by the row rankings: newest reading, then city and extraction stamp."""
    return [
        *ranking,
        F.col("dt_datetime").desc_nulls_last(),
        F.col("city_id").asc_nulls_last(),
        F.col("extracted_at").asc_nulls_last(),
    ]


# ---------------------------------------------------------------------------------------------
# KPIs


def kpi_columns() -> list:
    """Aggregate expressions of the KPI row (counts, averages, extremes, raining rows)."""
    return [
        F.count_distinct("city_name").alias("total_cities"),
        F.count_distinct("country_code").alias("total_countries"),
        F.avg("temp_celsius").alias("avg_temperature"),
        F.max("temp_celsius").alias("max_temperature"),
        F.min("temp_celsius").alias("min_temperature"),
        F.avg("humidity_percent").alias("avg_humidity"),
        F.avg("wind_speed_mps").alias("avg_wind_speed"),
        F.count_if(F.col("is_raining")).alias("cities_with_rain"),
    ]


def _city_with(measure: str, largest: bool) -> Column:
    """Name of the row with the extreme measure; ties to the newest reading, then lowest id."""
    m = F.col(measure)
    signed = m if largest else -m
    order = F.when(
        m.isNotNull(), F.struct(signed, F.col("dt_datetime"), -F.col("city_id"))
    )
    return F.max_by("city_name", order)


def extreme_columns() -> list:
    """Aggregate expressions naming the hottest, coldest, most humid and windiest city."""
    return [
        _city_with("temp_celsius", True).alias("hottest_city"),
        _city_with("temp_celsius", False).alias("coldest_city"),
        _city_with("humidity_percent", True).alias("most_humid_city"),
        _city_with("wind_speed_mps", True).alias("windiest_city"),
    ]


def kpi_summary(facts: DataFrame) -> DataFrame:
    """One row: distinct cities and countries, temperature, humidity and wind statistics, and
    the number of raining rows (rows, not cities)."""
    return fact_rows(facts).agg(*kpi_columns())


KPI_SUMMARY_SQL = f"""WITH {_FACTS_SQL}
SELECT count(DISTINCT city_name) AS total_cities, count(DISTINCT country_code) AS total_countries,
  avg(temp_celsius) AS avg_temperature, max(temp_celsius) AS max_temperature,
  min(temp_celsius) AS min_temperature, avg(humidity_percent) AS avg_humidity,
  avg(wind_speed_mps) AS avg_wind_speed, count(*) FILTER (WHERE is_raining) AS cities_with_rain
FROM facts"""


def kpi_extremes(facts: DataFrame) -> DataFrame:
    """One row naming the hottest, coldest, most humid and windiest city over all history."""
    return fact_rows(facts).agg(*extreme_columns())


def _extreme_sql(measure: str, direction: str) -> str:
    return (
        f"(SELECT city_name FROM facts WHERE {measure} IS NOT NULL ORDER BY {measure} {direction}, "
        f"dt_datetime DESC NULLS LAST, city_id ASC LIMIT 1)"
    )


KPI_EXTREMES_SQL = f"""WITH {_FACTS_SQL}
SELECT {_extreme_sql('temp_celsius', 'DESC')} AS hottest_city,
  {_extreme_sql('temp_celsius', 'ASC')} AS coldest_city,
  {_extreme_sql('humidity_percent', 'DESC')} AS most_humid_city,
  {_extreme_sql('wind_speed_mps', 'DESC')} AS windiest_city"""


# ---------------------------------------------------------------------------------------------
# Grouped reports


def country_averages(facts: DataFrame) -> DataFrame:
    """Per country (null included): rows, and mean temperature and humidity rounded to 2
    decimals half away from zero; hottest first, null mean first."""
    grouped = fact_rows(facts).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("city_count"),
        F.round(_exact_mean("temp_celsius"), 2).cast("double").alias("avg_temp"),
        F.round(_exact_mean("humidity_percent"), 2).cast("double").alias("avg_humidity"),
    )
    return grouped.orderBy(F.col("avg_temp").desc_nulls_first(), F.col("country_code"))


COUNTRY_AVERAGES_SQL = f"""WITH {_FACTS_SQL}, s AS (
  SELECT country_code, count(*) AS city_count,
    count(temp_celsius) AS nt, {_micro_sum('temp_celsius')} AS st,
    count(humidity_percent) AS nh, {_micro_sum('humidity_percent')} AS sh
  FROM facts GROUP BY country_code)
SELECT country_code, city_count, {_round2_away('st', 'nt')} AS avg_temp,
  {_round2_away('sh', 'nh')} AS avg_humidity
FROM s ORDER BY avg_temp DESC NULLS FIRST"""


def condition_averages(facts: DataFrame) -> DataFrame:
    """Per weather condition (null included): rows and mean temperature rounded to 2 decimals
    half away from zero; most frequent first."""
    grouped = fact_rows(facts).groupBy("weather_main").agg(
        F.count(F.lit(1)).alias("count"),
        F.round(_exact_mean("temp_celsius"), 2).cast("double").alias("avg_temp"),
    )
    return grouped.orderBy(F.col("count").desc(), F.col("weather_main"))


CONDITION_AVERAGES_SQL = f"""WITH {_FACTS_SQL}, s AS (
  SELECT weather_main, count(*) AS count, count(temp_celsius) AS nt,
    {_micro_sum('temp_celsius')} AS st
  FROM facts GROUP BY weather_main)
SELECT weather_main, count, {_round2_away('st', 'nt')} AS avg_temp FROM s ORDER BY count DESC"""


def condition_share(facts: DataFrame) -> DataFrame:
    """Per non-null weather condition: rows and their percentage of all such rows."""
    counted = (
        fact_rows(facts)
        .filter(F.col("weather_main").isNotNull())
        .groupBy("weather_main")
        .agg(F.count(F.lit(1)).alias("observations"))
    )
    # The window runs over the grouped rows only: one row per distinct condition.
    total = F.sum("observations").over(Window.partitionBy())
    shares = counted.withColumn("percentage", F.col("observations") / total * 100)
    return shares.orderBy(F.col("observations").desc(), F.col("weather_main"))


CONDITION_SHARE_SQL = f"""WITH {_FACTS_SQL}, s AS (
  SELECT weather_main, count(*) AS observations FROM facts
  WHERE weather_main IS NOT NULL GROUP BY weather_main)
SELECT weather_main, observations, observations / sum(observations) OVER () * 100 AS percentage
FROM s ORDER BY observations DESC"""


def country_statistics(facts: DataFrame) -> DataFrame:
    """Per known country: mean temperature, humidity and wind (x*100 rounded half to even,
    divided by 100) and rows with a city name; hottest first."""
    def mean2(col):
        return F.bround(_exact_mean(col), 2).cast("double")

    grouped = (
        fact_rows(facts)
        .filter(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(
            mean2("temp_celsius").alias("avg_temp"),
            mean2("humidity_percent").alias("avg_humidity"),
            mean2("wind_speed_mps").alias("avg_wind"),
            F.count("city_name").alias("city_rows"),
        )
    )
    return grouped.orderBy(F.col("avg_temp").desc_nulls_last(), F.col("country_code"))


COUNTRY_STATISTICS_SQL = f"""WITH {_FACTS_SQL}, s AS (
  SELECT country_code, count(temp_celsius) AS nt, {_micro_sum('temp_celsius')} AS st,
    count(humidity_percent) AS nh, {_micro_sum('humidity_percent')} AS sh,
    count(wind_speed_mps) AS nw, {_micro_sum('wind_speed_mps')} AS sw, count(city_name) AS city_rows
  FROM facts WHERE country_code IS NOT NULL GROUP BY country_code)
SELECT country_code, {_round2_even('st', 'nt')} AS avg_temp, {_round2_even('sh', 'nh')} AS avg_humidity,
  {_round2_even('sw', 'nw')} AS avg_wind, city_rows
FROM s ORDER BY avg_temp DESC"""


TEMPERATURE_BANDS = ["Cold", "Cool", "Warm", "Hot"]


def temp_category_mix(facts: DataFrame) -> DataFrame:
    """Per known country, the percentage of its categorised rows in each temperature band."""
    counted = fact_rows(facts).filter(
        F.col("country_code").isNotNull() & F.col("temp_category").isNotNull()
    )
    total = F.count(F.lit(1))
    shares = [
        (F.count_if(F.col("temp_category") == band) / total * 100).alias(f"pct_{band.lower()}")
        for band in TEMPERATURE_BANDS
    ]
    return counted.groupBy("country_code").agg(*shares)


TEMP_CATEGORY_MIX_SQL = f"""WITH {_FACTS_SQL}
SELECT country_code,
  count(*) FILTER (WHERE temp_category = 'Cold') / count(*) * 100 AS pct_cold,
  count(*) FILTER (WHERE temp_category = 'Cool') / count(*) * 100 AS pct_cool,
  count(*) FILTER (WHERE temp_category = 'Warm') / count(*) * 100 AS pct_warm,
  count(*) FILTER (WHERE temp_category = 'Hot') / count(*) * 100 AS pct_hot
FROM facts WHERE country_code IS NOT NULL AND temp_category IS NOT NULL GROUP BY country_code"""


HISTOGRAM_BINS = 20


def temperature_histogram(facts: DataFrame) -> DataFrame:
    """Counts of temperatures in 20 equal-width bins from min to max (last bin closed), with
    the overall mean on every row; empty bins included, no rows when no temperature is known.

    The range comes from one aggregate pass; binning is then a narrow expression and a
    20-key aggregation.
    """
    temps = fact_rows(facts).select("temp_celsius").filter(F.col("temp_celsius").isNotNull())
    stats = temps.agg(
        F.min("temp_celsius").alias("lo"),
        F.max("temp_celsius").alias("hi"),
        F.avg("temp_celsius").alias("mean"),
    ).first()
    spark = facts.sparkSession
    schema = "bin int, bin_start double, bin_end double, observations bigint, mean_temp double"
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi, mean = stats["lo"], stats["hi"], stats["mean"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / HISTOGRAM_BINS
    edges = [lo + i * width for i in range(HISTOGRAM_BINS)] + [hi]
    value = F.col("temp_celsius")
    bin_index = sum(
        (F.when(F.lit(edges[i]) <= value, 1).otherwise(0) for i in range(1, HISTOGRAM_BINS)),
        F.lit(0),
    )
    counts = temps.groupBy(bin_index.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("observations")
    )
    spine = spark.createDataFrame(
        [(i, float(edges[i]), float(edges[i + 1])) for i in range(HISTOGRAM_BINS)],
        "bin int, bin_start double, bin_end double",
    )
    # The spine has exactly 20 rows, so broadcasting it is bounded.
    joined = counts.join(F.broadcast(spine), "bin", "right")
    return joined.select(
        "bin",
        "bin_start",
        "bin_end",
        F.coalesce(F.col("observations"), F.lit(0)).cast("bigint").alias("observations"),
        F.lit(mean).cast("double").alias("mean_temp"),
    ).orderBy("bin")


TEMPERATURE_HISTOGRAM_SQL = f"""WITH {_FACTS_SQL},
t AS (SELECT temp_celsius AS v FROM facts WHERE temp_celsius IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
             avg(v) AS mean FROM t HAVING count(*) > 0),
e AS (SELECT i, CASE WHEN i = 20 THEN hi ELSE lo + i * ((hi - lo) / 20) END AS edge
      FROM r, range(0, 21) g(i)),
b AS (SELECT (SELECT count(*) FROM e WHERE e.i BETWEEN 1 AND 19 AND e.edge <= t.v) AS bin FROM t),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(s.i AS INTEGER) AS bin, s.edge AS bin_start, x.edge AS bin_end,
  coalesce(c.n, 0) AS observations, (SELECT mean FROM r) AS mean_temp
FROM e s JOIN e x ON x.i = s.i + 1 LEFT JOIN c ON c.bin = s.i
WHERE s.i < 20 ORDER BY bin"""


# ---------------------------------------------------------------------------------------------
# Row rankings and chart data


def hottest_observations(facts: DataFrame) -> DataFrame:
    """Top five rows by temperature (null first), with country, feels-like, humidity and
    condition; a city may appear several times."""
    ranked = fact_rows(facts).orderBy(*_latest_first(F.col("temp_celsius").desc_nulls_first()))
    return ranked.limit(5).select(
        "city_name", "country_code", "temp_celsius", "feels_like_celsius", "humidity_percent",
        "weather_main",
    )


HOTTEST_OBSERVATIONS_SQL = f"""WITH {_FACTS_SQL}
SELECT city_name, country_code, temp_celsius, feels_like_celsius, humidity_percent, weather_main
FROM facts ORDER BY temp_celsius DESC NULLS FIRST, dt_datetime DESC NULLS LAST, city_id,
  extracted_at LIMIT 5"""


def top_hottest_cities(facts: DataFrame) -> DataFrame:
    """Top ten rows with a known temperature, hottest first: city and temperature."""
    known = fact_rows(facts).filter(F.col("temp_celsius").isNotNull())
    ranked = known.orderBy(*_latest_first(F.col("temp_celsius").desc()))
    return ranked.limit(10).select("city_name", "temp_celsius")


TOP_HOTTEST_CITIES_SQL = f"""WITH {_FACTS_SQL}
SELECT city_name, temp_celsius FROM facts WHERE temp_celsius IS NOT NULL
ORDER BY temp_celsius DESC, dt_datetime DESC NULLS LAST, city_id, extracted_at LIMIT 10"""


def rainy_observations(facts: DataFrame) -> DataFrame:
    """Every raining row with its rain amounts and description, heaviest 1 h rain first."""
    raining = fact_rows(facts).filter(F.col("is_raining"))
    ranked = raining.orderBy(*_latest_first(F.col("rain_1h_mm").desc_nulls_first()))
    return ranked.select(
        "city_name", "country_code", "rain_1h_mm", "rain_3h_mm", "weather_description"
    )


RAINY_OBSERVATIONS_SQL = f"""WITH {_FACTS_SQL}
SELECT city_name, country_code, rain_1h_mm, rain_3h_mm, weather_description FROM facts
WHERE is_raining ORDER BY rain_1h_mm DESC NULLS FIRST, dt_datetime DESC NULLS LAST, city_id,
  extracted_at"""


def severe_warm_observations(facts: DataFrame) -> DataFrame:
    """Ten rows above 25 degrees with the highest severity (unknown severity first)."""
    # On the stored column, so that the scan can skip what is colder; NaN counts as above every number.
    warm = fact_rows(facts.filter((F.col("temp_celsius") > 25) & ~F.isnan("temp_celsius")))
    ranked = warm.orderBy(*_latest_first(F.col("weather_severity").desc_nulls_first()))
    return ranked.limit(10).select(
        "city_name", "country_code", "temp_celsius", "humidity_percent", "wind_speed_mps",
        "weather_main", "weather_severity",
    )


SEVERE_WARM_OBSERVATIONS_SQL = f"""WITH {_FACTS_SQL}
SELECT city_name, country_code, temp_celsius, humidity_percent, wind_speed_mps, weather_main,
  weather_severity FROM facts WHERE temp_celsius > 25
ORDER BY weather_severity DESC NULLS FIRST, dt_datetime DESC NULLS LAST, city_id, extracted_at
LIMIT 10"""


def temperature_comparison(facts: DataFrame) -> DataFrame:
    """Every row's measured and felt temperature with one-decimal labels (ties to even)."""
    rows = fact_rows(facts).select(
        "city_name",
        "temp_celsius",
        "feels_like_celsius",
        round_half_even(F.col("temp_celsius"), 1).alias("temp_label"),
        round_half_even(F.col("feels_like_celsius"), 1).alias("feels_like_label"),
    )
    return rows.orderBy(F.col("temp_celsius").desc_nulls_last())


TEMPERATURE_COMPARISON_SQL = f"""WITH {_FACTS_SQL}
SELECT city_name, temp_celsius, feels_like_celsius,
  round_even(temp_celsius * 10, 0) / 10 AS temp_label,
  round_even(feels_like_celsius * 10, 0) / 10 AS feels_like_label
FROM facts ORDER BY temp_celsius DESC NULLS LAST"""


SCAN_COLUMNS = [
    "city_name", "country_code", "temp_celsius", "feels_like_celsius", "temp_category",
    "humidity_percent", "humidity_category", "pressure_hpa", "wind_speed_mps", "wind_strength",
    "cloudiness_percent", "visibility_meters", "weather_main", "weather_description",
    "is_raining", "is_snowing", "weather_severity", "daylight_hours", "heat_index_diff",
    "dt_datetime", "extracted_at_datetime", "date", "hour", "day_of_week", "month", "longitude",
    "latitude",
]
MAP_POINT_COLUMNS = [
    "city_name", "latitude", "longitude", "temp_celsius", "humidity_percent", "weather_main",
]
HUMIDITY_WIND_COLUMNS = [
    "city_name", "humidity_percent", "wind_speed_mps", "temp_celsius", "weather_main",
    "cloudiness_percent",
]
TEMP_HUMIDITY_COLUMNS = ["temp_celsius", "humidity_percent", "wind_speed_mps"]
INSPECTION_COLUMNS = [
    "city_name", "temp_celsius", "temp_category", "feels_like_celsius", "wind_speed_mps",
    "wind_strength", "humidity_percent", "humidity_category", "weather_main",
    "weather_description", "cloudiness_percent", "weather_severity", "daylight_hours",
    "is_raining",
]
# The four printed inspection views, as column subsets of the inspection table.
INSPECTION_VIEWS = {
    "temperature": ["city_name", "temp_celsius", "temp_category", "feels_like_celsius"],
    "wind_humidity": [
        "city_name", "wind_speed_mps", "wind_strength", "humidity_percent", "humidity_category",
    ],
    "conditions": ["city_name", "weather_main", "weather_description", "cloudiness_percent"],
    "derived": ["city_name", "weather_severity", "daylight_hours", "is_raining"],
}


def scan_facts(facts: DataFrame) -> DataFrame:
    """The 27 columns the reports use, from every fact row, values as stored."""
    return facts.select(*SCAN_COLUMNS)


def temperature_map_points(facts: DataFrame) -> DataFrame:
    """Per-reading map points: place, coordinates, temperature, humidity and condition."""
    return facts.select(*MAP_POINT_COLUMNS)


def humidity_wind_points(facts: DataFrame) -> DataFrame:
    """Per-reading points of the humidity against wind scatter chart."""
    return facts.select(*HUMIDITY_WIND_COLUMNS)


def temp_humidity_points(facts: DataFrame) -> DataFrame:
    """Per-reading temperature, humidity and wind of the summary scatter plot."""
    return facts.select(*TEMP_HUMIDITY_COLUMNS)


def inspection_views(facts: DataFrame) -> DataFrame:
    """The per-reading inspection table; :data:`INSPECTION_VIEWS` are its printed subsets."""
    return facts.select(*INSPECTION_COLUMNS)


def inspection_view(facts: DataFrame, view: str) -> DataFrame:
    """One printed inspection view by name (temperature, wind_humidity, conditions, derived)."""
    return facts.select(*INSPECTION_VIEWS[view])


def _select_sql(columns: list) -> str:
    return f"SELECT {', '.join(columns)} FROM weather_fact"


SCAN_FACTS_SQL = _select_sql(SCAN_COLUMNS)
TEMPERATURE_MAP_POINTS_SQL = _select_sql(MAP_POINT_COLUMNS)
HUMIDITY_WIND_POINTS_SQL = _select_sql(HUMIDITY_WIND_COLUMNS)
TEMP_HUMIDITY_POINTS_SQL = _select_sql(TEMP_HUMIDITY_COLUMNS)
INSPECTION_VIEWS_SQL = _select_sql(INSPECTION_COLUMNS)


def daily_city_weather(facts: DataFrame) -> DataFrame:
    """One row per city and day, each observation counted once however often it was loaded.

    Facts of a city with the same observation time are one observation, the latest loaded one.
    """
    measures = ["temp_celsius", "humidity_percent", "wind_speed_mps"]
    columns = ["city_name", "weather_main", "is_raining", *measures]
    known = nan_as_null(facts.where("dt_datetime IS NOT NULL").select("city_id", "dt_datetime", "loaded_at", "id", *columns))
    latest = known.groupBy("city_id", "dt_datetime").agg(F.max_by(F.struct(*columns), F.struct("loaded_at", "id")).alias("row"))
    day = [F.col("city_id"), F.to_date("dt_datetime").alias("date")]
    rows = latest.select(*day, "dt_datetime", "row.*")
    conditions = rows.where("weather_main IS NOT NULL").groupBy("city_id", "date", "weather_main").agg(F.count("*").alias("times"))
    main = conditions.groupBy("city_id", "date").agg(F.min_by("weather_main", F.struct(-F.col("times"), F.col("weather_main"))).alias("main_condition"))
    days = rows.groupBy("city_id", "date").agg(
        F.max_by(F.struct("city_name"), "dt_datetime")["city_name"].alias("city_name"), F.count("*").alias("observations"),
        F.min("temp_celsius").alias("min_temp"), F.avg("temp_celsius").alias("avg_temp"), F.max("temp_celsius").alias("max_temp"),
        F.avg("humidity_percent").alias("avg_humidity"), F.max("wind_speed_mps").alias("max_wind"),
        F.count_if("is_raining").alias("rainy_observations"),
    )
    return days.join(main, ["city_id", "date"], "left")


DAILY_CITY_WEATHER_SQL = """WITH f AS (
  SELECT city_id, dt_datetime, CAST(dt_datetime AS DATE) AS date, city_name, weather_main, is_raining,
    CASE WHEN isnan(temp_celsius) THEN NULL ELSE temp_celsius END AS t,
    CASE WHEN isnan(humidity_percent) THEN NULL ELSE humidity_percent END AS h,
    CASE WHEN isnan(wind_speed_mps) THEN NULL ELSE wind_speed_mps END AS w
  FROM weather_fact WHERE dt_datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city_id, dt_datetime ORDER BY loaded_at DESC, id DESC) = 1),
c AS (SELECT city_id, date, weather_main FROM f WHERE weather_main IS NOT NULL GROUP BY city_id, date, weather_main
  QUALIFY row_number() OVER (PARTITION BY city_id, date ORDER BY count(*) DESC, weather_main) = 1)
SELECT city_id, date, arg_max(city_name, dt_datetime) AS city_name, count(*) AS observations, min(t) AS min_temp,
  avg(t) AS avg_temp, max(t) AS max_temp, avg(h) AS avg_humidity, max(w) AS max_wind,
  count(*) FILTER (is_raining) AS rainy_observations, any_value(c.weather_main) AS main_condition
FROM f LEFT JOIN c USING (city_id, date) GROUP BY city_id, date"""
