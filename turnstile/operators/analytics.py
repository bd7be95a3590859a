"""Ridership and network analyses over the star.

Passenger measures are pre-aggregated per station id (and year) before the join
to stations, so the fact is combined map-side and a hot station never moves as
raw rows; the join then carries one row per station. Top-k reports end with
orderBy().limit(), which Spark runs as a distributed take-ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import round_ratio
from turnstile.operators.common import current, named, periods, sorted_join, station_years
from turnstile.operators.sqltext import exact_round
from turnstile.star import Star

SERVICE_FLAGS = ("has_london_underground", "has_elizabeth_line", "has_overground", "has_dlr",
                 "has_night_tube")


# ---------------------------------------------------------------- top stations

def top_stations(star: Star, year: int | None = 2019, n: int = 10) -> DataFrame:
    """Station names with the most passengers in a year (all periods when year is None)."""
    per_station = station_years(star, F.sum("total_entry_exit").alias("t"), year=year, by_year=False)
    totals = named(per_station, star).groupBy("station_name").agg(F.sum("t").alias("total_passengers"))
    return totals.orderBy(F.desc("total_passengers"), F.asc("station_name")).limit(n)

TOP_STATIONS_ALL_TIME_SQL = """
SELECT s.station_name, CAST(sum(f.total_entry_exit) AS BIGINT) AS total_passengers
FROM fact_passenger_entry_exit f
JOIN dim_stations s ON f.station_id = s.station_id
JOIN dim_date d ON f.date_id = d.date_id
GROUP BY s.station_name
ORDER BY total_passengers DESC, s.station_name
LIMIT 10
"""


def top_fact_rows(star: Star, year: int = 2019, n: int = 10) -> DataFrame:
    """The largest single passenger records of a year, same-named stations kept apart."""
    rows = named(star.facts.join(periods(star, year), "date_id"), star)
    top = rows.orderBy(F.desc("total_entry_exit"), F.asc("entry_exit_id")).limit(n)
    return top.select("station_name", F.col("total_entry_exit").alias("passengers"))


TOP_FACT_ROWS_SQL = """
SELECT s.station_name, f.total_entry_exit AS passengers
FROM fact_passenger_entry_exit f
JOIN dim_stations s ON f.station_id = s.station_id
JOIN dim_date d ON f.date_id = d.date_id
WHERE d.year = 2019
ORDER BY f.total_entry_exit DESC, f.entry_exit_id
LIMIT 10
"""


def top_station_years(star: Star, n: int = 10) -> DataFrame:
    """The busiest (station name, year) pairs over all periods, with total and mean record."""
    per = station_years(star, F.sum("total_entry_exit").alias("t"), F.count(F.lit(1)).alias("c"))
    groups = named(per, star).groupBy("station_name", "year").agg(
        F.sum("t").alias("total_passengers"), F.sum("c").alias("_c"))
    groups = groups.withColumn("avg_passengers", F.col("total_passengers").cast("double") / F.col("_c"))
    top = groups.orderBy(F.desc("total_passengers"), "station_name", "year").limit(n)
    return top.select("station_name", "year", "total_passengers", "avg_passengers")


TOP_STATION_YEARS_SQL = """
SELECT s.station_name, d.year, CAST(sum(f.total_entry_exit) AS BIGINT) AS total_passengers,
       avg(f.total_entry_exit) AS avg_passengers
FROM fact_passenger_entry_exit f
JOIN dim_stations s ON f.station_id = s.station_id
JOIN dim_date d ON f.date_id = d.date_id
GROUP BY s.station_name, d.year
ORDER BY total_passengers DESC, s.station_name, d.year
LIMIT 10
"""


def _year_name_totals(star: Star, annual_only: bool) -> DataFrame:
    per = station_years(star, F.sum("total_entry_exit").alias("t"), annual_only=annual_only)
    return named(per, star).groupBy("year", "station_name").agg(F.sum("t").alias("total"))


def top_stations_per_year(star: Star, n: int = 10) -> DataFrame:
    """Station names ranked n or better in each year by total passengers, ties kept."""
    totals = _year_name_totals(star, annual_only=False)
    ranked = totals.withColumn("rank", F.rank().over(
        Window.partitionBy("year").orderBy(F.desc("total"))).cast("int"))
    out = ranked.where(F.col("rank") <= n)
    return out.select("year", "station_name", F.col("total").alias("passengers"), "rank") \
              .orderBy(F.desc("year"), "rank", "station_name")


TOP_STATIONS_PER_YEAR_SQL = """
SELECT year, station_name, passengers, rank FROM (
  SELECT d.year, s.station_name, CAST(sum(f.total_entry_exit) AS BIGINT) AS passengers,
         CAST(rank() OVER (PARTITION BY d.year ORDER BY sum(f.total_entry_exit) DESC) AS INTEGER) AS rank
  FROM fact_passenger_entry_exit f
  JOIN dim_stations s ON f.station_id = s.station_id
  JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY d.year, s.station_name) t
WHERE rank <= 10
"""

# ---------------------------------------------------------------- yearly totals and growth


def yearly_totals(star: Star, annual_only: bool = True) -> DataFrame:
    """Total passengers per year, also in millions to two places."""
    rows = star.facts.join(periods(star, annual_only=annual_only), "date_id")
    totals = rows.groupBy("year").agg(F.sum("total_entry_exit").alias("total_passengers"))
    return totals.select("year", "total_passengers",
                         round_ratio(F.col("total_passengers"), F.lit(1_000_000), 2).alias("passengers_millions")) \
                 .orderBy("year")


YEARLY_TOTALS_SQL = f"""
SELECT year, CAST(total AS BIGINT) AS total_passengers,
       {exact_round('total', '1000000', 2)} AS passengers_millions
FROM (SELECT d.year, sum(f.total_entry_exit) AS total
      FROM fact_passenger_entry_exit f JOIN dim_date d ON f.date_id = d.date_id
      WHERE d.is_annual GROUP BY d.year) t
ORDER BY year
"""


def yearly_growth(star: Star, annual_only: bool = False) -> DataFrame:
    """Network total per year with the previous present year's total and percent growth.

    The window runs over one row per year, so its single partition is bounded by the
    number of periods, not by the fact.
    """
    rows = star.facts.join(periods(star, annual_only=annual_only), "date_id")
    totals = rows.groupBy("year").agg(F.sum("total_entry_exit").alias("total_passengers"))
    prev = F.lag("total_passengers").over(Window.orderBy("year"))
    out = totals.withColumn("prev_year_passengers", prev)
    growth = (F.col("total_passengers") - F.col("prev_year_passengers")) * 100
    return out.withColumn("growth_rate", round_ratio(growth, F.col("prev_year_passengers"), 2)).orderBy("year")


YEARLY_GROWTH_SQL = f"""
SELECT year, total_passengers, prev_year_passengers,
       {exact_round('(total_passengers - prev_year_passengers) * 100', 'prev_year_passengers', 2)} AS growth_rate
FROM (SELECT year, total_passengers,
             lag(total_passengers) OVER (ORDER BY year) AS prev_year_passengers
      FROM (SELECT d.year, CAST(sum(f.total_entry_exit) AS BIGINT) AS total_passengers
            FROM fact_passenger_entry_exit f JOIN dim_date d ON f.date_id = d.date_id
            GROUP BY d.year) a) b
ORDER BY year
"""


def station_growth(star: Star, station: str | None = None, from_year: int | None = None,
                   annual_only: bool = True) -> DataFrame:
    """Per station id and year: passengers, the previous present year's, and growth.

    The window is partitioned by station id over one row per (station, year), so each
    window partition holds at most one row per period.
    """
    per = station_years(star, F.sum("total_entry_exit").alias("passengers"), annual_only=annual_only)
    rows = named(per, star)
    if station is not None:
        rows = rows.where(F.col("station_name") == station)
    if from_year is not None:
        rows = rows.where(F.col("year") >= from_year)
    prev = F.lag("passengers").over(Window.partitionBy("station_id").orderBy("year"))
    rows = rows.withColumn("prev_year", prev)
    rows = rows.withColumn("growth", F.col("passengers") - F.col("prev_year"))
    rows = rows.withColumn("growth_pct", round_ratio(F.col("growth") * 100, F.col("prev_year"), 2))
    return rows.select("station_id", "station_name", "year", "passengers", "prev_year", "growth",
                       "growth_pct").orderBy("station_name", "year", "station_id")


STATION_GROWTH_SQL = f"""
SELECT station_id, station_name, year, passengers, prev_year, passengers - prev_year AS growth,
       {exact_round('(passengers - prev_year) * 100', 'prev_year', 2)} AS growth_pct
FROM (SELECT station_id, station_name, year, passengers,
             lag(passengers) OVER (PARTITION BY station_id ORDER BY year) AS prev_year
      FROM (SELECT s.station_id, s.station_name, d.year, CAST(sum(f.total_entry_exit) AS BIGINT) AS passengers
            FROM fact_passenger_entry_exit f
            JOIN dim_stations s ON f.station_id = s.station_id
            JOIN dim_date d ON f.date_id = d.date_id
            WHERE d.is_annual
            GROUP BY s.station_id, s.station_name, d.year) a) b
"""


def growth_between(star: Star, base: int = 2017, target: int = 2019, n: int = 20,
                   combine: str = "sum") -> DataFrame:
    """Two years side by side per station name, with growth; top n by absolute growth.

    combine='sum' adds same-named stations and needs both years present;
    combine='max' takes each name's largest record and needs both above 0.
    """
    if combine not in ("sum", "max"):
        raise ValueError("combine must be 'sum' or 'max'")
    agg = F.sum if combine == "sum" else F.max
    per = station_years(star, agg("total_entry_exit").alias("v"), years=(base, target))
    by_name = named(per, star)
    b, t = f"passengers_{base}", f"passengers_{target}"
    wide = by_name.groupBy("station_name").agg(
        agg(F.when(F.col("year") == base, F.col("v"))).alias(b),
        agg(F.when(F.col("year") == target, F.col("v"))).alias(t))
    if combine == "sum":
        wide = wide.where(F.col(b).isNotNull() & F.col(t).isNotNull())
        pct_name = "growth_percentage"
    else:
        wide = wide.where((F.col(b) > 0) & (F.col(t) > 0))
        pct_name = "growth_pct"
    wide = wide.withColumn("growth", F.col(t) - F.col(b))
    wide = wide.withColumn(pct_name, round_ratio(F.col("growth") * 100, F.col(b), 2))
    return wide.orderBy(F.desc("growth"), "station_name").limit(n) \
               .select("station_name", b, t, "growth", pct_name)


GROWTH_BETWEEN_SQL = f"""
SELECT station_name, passengers_2017, passengers_2019, passengers_2019 - passengers_2017 AS growth,
       {exact_round('(passengers_2019 - passengers_2017) * 100', 'passengers_2017', 2)} AS growth_percentage
FROM (SELECT s.station_name,
             CAST(sum(CASE WHEN d.year = 2017 THEN f.total_entry_exit END) AS BIGINT) AS passengers_2017,
             CAST(sum(CASE WHEN d.year = 2019 THEN f.total_entry_exit END) AS BIGINT) AS passengers_2019
      FROM fact_passenger_entry_exit f
      JOIN dim_stations s ON f.station_id = s.station_id
      JOIN dim_date d ON f.date_id = d.date_id
      WHERE d.year IN (2017, 2019)
      GROUP BY s.station_name) t
WHERE passengers_2017 IS NOT NULL AND passengers_2019 IS NOT NULL
ORDER BY growth DESC, station_name
LIMIT 20
"""

GROWTH_BETWEEN_MAX_SQL = f"""
SELECT station_name, passengers_2017, passengers_2019, passengers_2019 - passengers_2017 AS growth,
       {exact_round('(passengers_2019 - passengers_2017) * 100', 'passengers_2017', 2)} AS growth_pct
FROM (SELECT s.station_name,
             max(CASE WHEN d.year = 2017 THEN f.total_entry_exit END) AS passengers_2017,
             max(CASE WHEN d.year = 2019 THEN f.total_entry_exit END) AS passengers_2019
      FROM fact_passenger_entry_exit f
      JOIN dim_stations s ON f.station_id = s.station_id
      JOIN dim_date d ON f.date_id = d.date_id
      WHERE d.year IN (2017, 2019)
      GROUP BY s.station_name) t
WHERE passengers_2017 > 0 AND passengers_2019 > 0
ORDER BY growth DESC, station_name
LIMIT 10
"""


def average_per_station(star: Star) -> DataFrame:
    """Per annual year: reporting stations, total, and total per reporting station."""
    rows = star.facts.join(periods(star, annual_only=True), "date_id")
    agg = rows.groupBy("year").agg(F.countDistinct("station_id").alias("station_count"),
                                   F.sum("total_entry_exit").alias("total_passengers"))
    return agg.withColumn("avg_per_station",
                          round_ratio(F.col("total_passengers"), F.col("station_count"), 0)).orderBy("year")


AVERAGE_PER_STATION_SQL = f"""
SELECT year, station_count, CAST(total AS BIGINT) AS total_passengers,
       {exact_round('total', 'station_count', 0)} AS avg_per_station
FROM (SELECT d.year, count(DISTINCT f.station_id) AS station_count, sum(f.total_entry_exit) AS total
      FROM fact_passenger_entry_exit f JOIN dim_date d ON f.date_id = d.date_id
      WHERE d.is_annual GROUP BY d.year) t
ORDER BY year
"""


def station_performance(star: Star) -> DataFrame:
    """Per station name over all periods: total, mean, peak, lowest and record count."""
    per = station_years(star, F.sum("total_entry_exit").alias("t"), F.count(F.lit(1)).alias("c"),
                         F.max("total_entry_exit").alias("hi"), F.min("total_entry_exit").alias("lo"),
                         by_year=False)
    names = named(per, star).groupBy("station_name").agg(
        F.sum("t").alias("total_passengers"), F.sum("c").alias("years_recorded"),
        F.max("hi").alias("peak_year_passengers"), F.min("lo").alias("min_year_passengers"))
    names = names.withColumn("avg_annual_passengers",
                             F.col("total_passengers").cast("double") / F.col("years_recorded"))
    names = names.withColumn("avg_annual", round_ratio(F.col("total_passengers"), F.col("years_recorded"), 0))
    return names.select("station_name", "total_passengers", "avg_annual_passengers", "peak_year_passengers",
                        "min_year_passengers", "years_recorded", "avg_annual") \
                .orderBy(F.desc("total_passengers"), "station_name")


STATION_PERFORMANCE_SQL = f"""
SELECT station_name, CAST(total AS BIGINT) AS total_passengers, avg_annual_passengers,
       peak_year_passengers, min_year_passengers, years_recorded,
       {exact_round('total', 'years_recorded', 0)} AS avg_annual
FROM (SELECT s.station_name, sum(f.total_entry_exit) AS total, avg(f.total_entry_exit) AS avg_annual_passengers,
             max(f.total_entry_exit) AS peak_year_passengers, min(f.total_entry_exit) AS min_year_passengers,
             count(*) AS years_recorded
      FROM fact_passenger_entry_exit f
      JOIN dim_stations s ON f.station_id = s.station_id
      JOIN dim_date d ON f.date_id = d.date_id
      GROUP BY s.station_name) t
"""


def consistent_stations(star: Star, min_periods: int = 10, min_avg: float = 1_000_000,
                        n: int = 20) -> DataFrame:
    """Busy station names whose annual ridership varies least (population coefficient of variation)."""
    rows = named(star.facts.join(periods(star, annual_only=True), "date_id"), star)
    stats = rows.groupBy("station_name").agg(
        F.sum("total_entry_exit").alias("_sum"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("total_entry_exit").cast("decimal(19,0)") * F.col("total_entry_exit").cast("decimal(19,0)")).alias("_squares"))
    # From exact sums, so that stations with equal figures tie whatever the order of their rows.
    total = F.col("_sum").cast("decimal(19,0)")
    spread = F.col("_squares") * F.col("_n").cast("decimal(10,0)") - total * total
    stats = stats.withColumn("_sd", F.sqrt(spread.cast("double")) / F.col("_n"))
    stats = stats.withColumn("_mean", F.col("_sum").cast("double") / F.col("_n"))
    stats = stats.where((F.col("_n") >= min_periods) & (F.col("_mean") > min_avg))
    stats = stats.withColumn("_cv", F.col("_sd") * 100 / F.col("_mean"))
    top = stats.orderBy("_cv", "station_name").limit(n)
    return top.select("station_name",
                      round_ratio(F.col("_sum"), F.col("_n"), 0).alias("avg_passengers"),
                      F.round("_sd", 0).alias("stddev_passengers"),
                      F.round("_cv", 2).alias("coefficient_of_variation"))


CONSISTENT_STATIONS_SQL = f"""
SELECT station_name, {exact_round('s', 'n', 0)} AS avg_passengers, round(sd, 0) AS stddev_passengers,
       round(sd * 100 / (s / n), 2) AS coefficient_of_variation
FROM (SELECT st.station_name, sum(f.total_entry_exit) AS s, count(*) AS n,
             stddev_pop(f.total_entry_exit) AS sd
      FROM fact_passenger_entry_exit f
      JOIN dim_stations st ON f.station_id = st.station_id
      JOIN dim_date d ON f.date_id = d.date_id
      WHERE d.is_annual
      GROUP BY st.station_name) t
WHERE n >= 10 AND s / n > 1000000
ORDER BY sd * 100 / (s / n), station_name
LIMIT 20
"""

# ---------------------------------------------------------------- lines and links


def line_coverage(star: Star) -> DataFrame:
    """Per used line and colour: link rows and distinct stations."""
    links = star.links.join(star.lines.select("line_id", "line_name", "line_color"), "line_id")
    out = links.groupBy("line_name", "line_color").agg(
        F.count(F.lit(1)).alias("number_of_stations"), F.countDistinct("station_id").alias("unique_stations"))
    return out.orderBy(F.desc("number_of_stations"), "line_name")


LINE_COVERAGE_SQL = """
SELECT l.line_name, l.line_color, count(*) AS number_of_stations, count(DISTINCT fl.station_id) AS unique_stations
FROM fact_station_lines fl JOIN dim_lines l ON fl.line_id = l.line_id
GROUP BY l.line_name, l.line_color
"""


def line_roster(star: Star) -> DataFrame:
    """Per line over current links: distinct stations and their sorted names, repeats kept.

    Links are first combined per (line, station), so the list is built from one entry
    per station with its link count rather than from raw link rows.
    """
    links = current(star.links).join(star.lines.select("line_id", "line_name"), "line_id") \
                                .join(star.stations.select("station_id", "station_name"), "station_id")
    per = links.groupBy("line_name", "station_id", "station_name").agg(F.count(F.lit(1)).alias("_links"))
    out = per.groupBy("line_name").agg(F.count(F.lit(1)).alias("station_count"),
                                       sorted_join(F.col("station_name"), F.col("_links")).alias("stations"))
    return out.orderBy(F.desc("station_count"), "line_name")


LINE_ROSTER_SQL = """
SELECT l.line_name, count(DISTINCT s.station_id) AS station_count,
       string_agg(s.station_name, ', ' ORDER BY s.station_name) AS stations
FROM fact_station_lines fl
JOIN dim_lines l ON fl.line_id = l.line_id
JOIN dim_stations s ON fl.station_id = s.station_id
WHERE fl.effective_to IS NULL
GROUP BY l.line_name
"""


def interchange_hubs(star: Star, min_lines: int = 3, n: int = 20) -> DataFrame:
    """Station names with at least `min_lines` distinct lines on interchange links."""
    links = star.links.where(F.col("is_interchange")).select("station_id", "line_id").distinct()
    per = named(links, star).groupBy("station_name").agg(F.countDistinct("line_id").alias("number_of_lines"))
    return per.where(F.col("number_of_lines") >= min_lines) \
              .orderBy(F.desc("number_of_lines"), "station_name").limit(n)


def interchange_lines(star: Star) -> DataFrame:
    """Every interchange station name with its distinct line count and sorted line names."""
    links = star.links.where(F.col("is_interchange")) \
                      .join(star.lines.select("line_id", "line_name"), "line_id")
    per = named(links, star).groupBy("station_name", "line_id", "line_name") \
                             .agg(F.count(F.lit(1)).alias("_links"))
    out = per.groupBy("station_name").agg(F.count(F.lit(1)).alias("number_of_lines"),
                                          sorted_join(F.col("line_name"), F.col("_links")).alias("lines"))
    return out.orderBy(F.desc("number_of_lines"), "station_name")


INTERCHANGE_LINES_SQL = """
SELECT s.station_name, count(DISTINCT fl.line_id) AS number_of_lines,
       string_agg(l.line_name, ', ' ORDER BY l.line_name) AS lines
FROM fact_station_lines fl
JOIN dim_stations s ON fl.station_id = s.station_id
JOIN dim_lines l ON fl.line_id = l.line_id
WHERE fl.is_interchange
GROUP BY s.station_name
"""


def _linked(star: Star) -> DataFrame:
    """Links joined to their line and their station (both inner), expired links included."""
    return star.links.join(star.lines.select("line_id", "line_name", "line_color"), "line_id") \
                     .join(star.stations.select("station_id", "has_night_tube"), "station_id")


def night_coverage(star: Star, distinct: bool = False) -> DataFrame:
    """Per line: stations, night-service stations and percent.

    distinct=False counts night link rows (so the percent can pass 100);
    distinct=True counts distinct night stations.
    """
    night = F.coalesce(F.col("has_night_tube"), F.lit(False))
    if distinct:
        night_count = F.countDistinct(F.when(night, F.col("station_id")))
        pct_name = "coverage_pct"
    else:
        night_count = F.count_if(night)
        pct_name = "coverage_percentage"
    out = _linked(star).groupBy("line_name").agg(F.countDistinct("station_id").alias("total_stations"),
                                                 night_count.alias("night_tube_stations"))
    out = out.withColumn(pct_name, round_ratio(F.col("night_tube_stations") * 100, F.col("total_stations"), 2))
    return out.orderBy(F.desc(pct_name), "line_name")


NIGHT_COVERAGE_SQL = f"""
SELECT line_name, total_stations, night_tube_stations,
       {exact_round('night_tube_stations * 100', 'total_stations', 2)} AS coverage_percentage
FROM (SELECT l.line_name, count(DISTINCT fl.station_id) AS total_stations,
             count(*) FILTER (WHERE s.has_night_tube) AS night_tube_stations
      FROM fact_station_lines fl
      JOIN dim_lines l ON fl.line_id = l.line_id
      JOIN dim_stations s ON fl.station_id = s.station_id
      GROUP BY l.line_name) t
"""

NIGHT_COVERAGE_DISTINCT_SQL = f"""
SELECT line_name, total_stations, night_tube_stations,
       {exact_round('night_tube_stations * 100', 'total_stations', 2)} AS coverage_pct
FROM (SELECT l.line_name, count(DISTINCT fl.station_id) AS total_stations,
             count(DISTINCT CASE WHEN s.has_night_tube THEN fl.station_id END) AS night_tube_stations
      FROM fact_station_lines fl
      JOIN dim_lines l ON fl.line_id = l.line_id
      JOIN dim_stations s ON fl.station_id = s.station_id
      GROUP BY l.line_name) t
"""


def line_service_profile(star: Star) -> DataFrame:
    """Per used line and colour: distinct stations, interchanges, night stations and percent."""
    night = F.coalesce(F.col("has_night_tube"), F.lit(False))
    out = _linked(star).groupBy("line_name", "line_color").agg(
        F.countDistinct("station_id").alias("total_stations"),
        F.countDistinct(F.when(F.col("is_interchange"), F.col("station_id"))).alias("interchange_count"),
        F.countDistinct(F.when(night, F.col("station_id"))).alias("night_tube_count"))
    out = out.withColumn("night_tube_coverage_pct",
                         round_ratio(F.col("night_tube_count") * 100, F.col("total_stations"), 2))
    return out.orderBy(F.desc("total_stations"), "line_name")


LINE_SERVICE_PROFILE_SQL = f"""
SELECT line_name, line_color, total_stations, interchange_count, night_tube_count,
       {exact_round('night_tube_count * 100', 'total_stations', 2)} AS night_tube_coverage_pct
FROM (SELECT l.line_name, l.line_color, count(DISTINCT fl.station_id) AS total_stations,
             count(DISTINCT CASE WHEN fl.is_interchange THEN fl.station_id END) AS interchange_count,
             count(DISTINCT CASE WHEN s.has_night_tube THEN fl.station_id END) AS night_tube_count
      FROM fact_station_lines fl
      JOIN dim_lines l ON fl.line_id = l.line_id
      JOIN dim_stations s ON fl.station_id = s.station_id
      GROUP BY l.line_name, l.line_color) t
"""

# Service label -> station flag, in report order.
SERVICE_TYPES = (
    ("London Underground", "has_london_underground"),
    ("Elizabeth Line", "has_elizabeth_line"),
    ("London Overground", "has_overground"),
    ("DLR", "has_dlr"),
    ("Night Tube", "has_night_tube"),
)


def service_distribution(star: Star) -> DataFrame:
    """Stations per service flag in one scan; a station can count under several."""
    counts = star.stations.agg(*[F.count_if(F.col(flag)).alias(flag) for _, flag in SERVICE_TYPES])
    pairs = F.array(*[F.struct(F.lit(label).alias("service_type"), F.col(flag).alias("station_count"))
                      for label, flag in SERVICE_TYPES])
    return counts.select(F.inline(pairs))


SERVICE_DISTRIBUTION_SQL = """
SELECT 'London Underground' AS service_type, count(*) FILTER (WHERE has_london_underground) AS station_count FROM dim_stations
UNION ALL SELECT 'Elizabeth Line', count(*) FILTER (WHERE has_elizabeth_line) FROM dim_stations
UNION ALL SELECT 'London Overground', count(*) FILTER (WHERE has_overground) FROM dim_stations
UNION ALL SELECT 'DLR', count(*) FILTER (WHERE has_dlr) FROM dim_stations
UNION ALL SELECT 'Night Tube', count(*) FILTER (WHERE has_night_tube) FROM dim_stations
"""


def stations_on_line(star: Star, line: str = "Outer Circle") -> DataFrame:
    """Stations with at least one link (any validity) to the named line, by name."""
    line_ids = star.lines.where(F.col("line_name") == line).select("line_id")
    linked = star.links.join(line_ids, "line_id", "left_semi").select("station_id")
    return star.stations.join(linked, "station_id", "left_semi").select("station_name").orderBy("station_name")


STATIONS_ON_LINE_SQL = """
SELECT s.station_name FROM dim_stations s
WHERE EXISTS (SELECT 1 FROM fact_station_lines fl JOIN dim_lines l ON fl.line_id = l.line_id
              WHERE fl.station_id = s.station_id AND l.line_name = 'Outer Circle')
ORDER BY s.station_name
"""


def stations_with_service(star: Star, flag: str = "has_night_tube") -> DataFrame:
    """Stations with a service flag set, with the other four flags as stored, by name."""
    if flag not in SERVICE_FLAGS:
        raise ValueError(f"unknown service flag {flag!r}")
    others = [f for f in SERVICE_FLAGS if f != flag]
    return star.stations.where(F.col(flag)).select("station_name", *others).orderBy("station_name")


STATIONS_WITH_SERVICE_SQL = """
SELECT station_name, has_london_underground, has_elizabeth_line, has_overground, has_dlr
FROM dim_stations WHERE has_night_tube ORDER BY station_name
"""


def network_line_counts(star: Star) -> DataFrame:
    """Distinct stations per (network, line); stations without a known network group as NULL."""
    links = star.links.join(star.lines.select("line_id", "line_name"), "line_id").select("station_id", "line_name")
    stations = star.stations.select("station_id", "network_id") \
                            .join(star.networks.select("network_id", "network_name"), "network_id", "left")
    rows = stations.join(links, "station_id")
    return rows.groupBy("network_name", "line_name").agg(F.countDistinct("station_id").alias("station_count"))


NETWORK_LINE_COUNTS_SQL = """
SELECT n.network_name, l.line_name, count(DISTINCT s.station_id) AS station_count
FROM dim_stations s
JOIN fact_station_lines fl ON fl.station_id = s.station_id
JOIN dim_lines l ON fl.line_id = l.line_id
LEFT JOIN dim_networks n ON s.network_id = n.network_id
GROUP BY n.network_name, l.line_name
"""


def passenger_series(star: Star, year: int | None = None) -> DataFrame:
    """The fact denormalised with station name and year, one row per joined record."""
    rows = named(star.facts.join(periods(star, year), "date_id"), star)
    return rows.select("entry_exit_id", "station_id", "station_name", "year", "total_entry_exit",
                       "estimated_entries", "estimated_exits")


PASSENGER_SERIES_SQL = """
SELECT f.entry_exit_id, f.station_id, s.station_name, d.year, f.total_entry_exit,
       f.estimated_entries, f.estimated_exits
FROM fact_passenger_entry_exit f
JOIN dim_stations s ON f.station_id = s.station_id
JOIN dim_date d ON f.date_id = d.date_id
"""
