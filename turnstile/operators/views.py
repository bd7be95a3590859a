"""The warehouse's four standing views, as DataFrame functions and as catalog views.

A catalog view lasts and is open to every session, so it has to be stated in SQL. The statements combine
records per station first and rank within bands of similar totals, as the functions do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.ranks import rank_desc
from turnstile.operators.analytics import SERVICE_FLAGS
from turnstile.operators.common import named, station_years
from turnstile.star import Star


def station_summary(star: Star, as_of: dt.date | str | None = None) -> DataFrame:
    """Every station with its network, flags, line count and sorted line names.

    Counts current links (no end date), or with `as_of` the links valid on that day
    (started on or before it and not ended before it). Links are reduced per station
    first (distinct line ids and the distinct names of lines that exist), then joined
    to the stations, so no station's links are ever gathered twice.
    """
    if as_of is None:
        valid = F.col("effective_to").isNull()
    else:
        day = F.lit(dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)
        valid = (F.col("effective_from") <= day) & (F.col("effective_to").isNull() | (F.col("effective_to") >= day))
    current = star.links.where(valid).select("station_id", "line_id")
    named = current.join(star.lines.select("line_id", "line_name"), "line_id", "left")
    per = named.groupBy("station_id").agg(
        F.countDistinct("line_id").alias("number_of_lines"),
        F.array_sort(F.collect_set("line_name")).alias("_names"))
    per = per.select("station_id", "number_of_lines",
                     F.when(F.size("_names") > 0, F.array_join("_names", ", ")).alias("lines_served"))
    nets = star.networks.select("network_id", "network_name", "network_type")
    rows = star.stations.join(nets, "network_id", "left").join(per, "station_id", "left")
    return rows.select("station_id", "station_name", "nlc_code", "network_name", "network_type",
                       *SERVICE_FLAGS, "is_active",
                       F.coalesce(F.col("number_of_lines"), F.lit(0)).alias("number_of_lines"),
                       "lines_served")


def annual_passenger_stats(star: Star) -> DataFrame:
    """Sum, mean, max and min of annual records per (year, station name, line name).

    Each record pairs with every link of its station (expired links too), as the
    view's joins do; a station without links pairs with a NULL line. The records are
    combined per (station, year) before the fan-out, so the fan-out multiplies one
    row per station-year instead of every record. Totals must not be added across lines.
    """
    per = station_years(star, F.sum("total_entry_exit").alias("_s"), F.count(F.lit(1)).alias("_c"),
                         F.max("total_entry_exit").alias("_hi"), F.min("total_entry_exit").alias("_lo"),
                         annual_only=True)
    per = named(per, star)
    links = star.links.select("station_id", "line_id") \
                      .join(star.lines.select("line_id", "line_name"), "line_id", "left")
    fan = per.join(links.select("station_id", "line_name"), "station_id", "left")
    out = fan.groupBy("year", "station_name", "line_name").agg(
        F.sum("_s").alias("total_passengers"), F.sum("_c").alias("_n"),
        F.max("_hi").alias("max_passengers"), F.min("_lo").alias("min_passengers"))
    return out.select("year", "station_name", "line_name", "total_passengers",
                      (F.col("total_passengers").cast("double") / F.col("_n")).alias("avg_passengers"),
                      "max_passengers", "min_passengers")


def busiest_stations(star: Star) -> DataFrame:
    """Annual total per (year, station name) with its rank in the year; ties share a rank."""
    per = station_years(star, F.sum("total_entry_exit").alias("t"), annual_only=True)
    totals = named(per, star).groupBy("year", "station_name").agg(F.sum("t").alias("total_passengers"))
    return rank_desc(totals, ["year"], "total_passengers", "rank_by_year") \
        .select("year", "station_name", "total_passengers", "rank_by_year")


def line_stats(star: Star) -> DataFrame:
    """Every line and colour with distinct linked, night-service and interchange stations."""
    night = star.stations.where(F.col("has_night_tube")).select("station_id", F.lit(True).alias("_night"))
    links = star.links.select("line_id", "station_id", "is_interchange").join(night, "station_id", "left")
    # Inner, so that the many links of a few lines can meet the small line table without a shuffle.
    used = links.join(star.lines.select("line_id", "line_name", "line_color"), "line_id").groupBy(
        F.col("line_name").alias("_name"), F.col("line_color").alias("_color")).agg(
        F.countDistinct("station_id").alias("number_of_stations"),
        F.countDistinct(F.when(F.col("_night"), F.col("station_id"))).alias("night_tube_stations"),
        F.countDistinct(F.when(F.col("is_interchange"), F.col("station_id"))).alias("interchange_stations"))
    same = F.col("line_name").eqNullSafe(F.col("_name")) & F.col("line_color").eqNullSafe(F.col("_color"))
    return star.lines.select("line_name", "line_color").distinct().join(used, same, "left").drop("_name", "_color").fillna(0)


_STATION_YEARS = """
  SELECT f.station_id, d.year, sum(f.total_entry_exit) AS total, count(*) AS records,
         max(f.total_entry_exit) AS highest, min(f.total_entry_exit) AS lowest
  FROM {db}.fact_passenger_entry_exit f JOIN {db}.dim_date d ON d.date_id = f.date_id AND d.is_annual
  GROUP BY f.station_id, d.year
"""

CATALOG_VIEWS = {
    "vw_station_summary": """
WITH served AS (
  SELECT link.station_id, count(DISTINCT link.line_id) AS lines, array_sort(collect_set(line.line_name)) AS names
  FROM {db}.fact_station_lines link LEFT JOIN {db}.dim_lines line ON line.line_id = link.line_id
  WHERE link.effective_to IS NULL
  GROUP BY link.station_id)
SELECT station_id, station_name, nlc_code, network_name, network_type, has_london_underground, has_elizabeth_line,
       has_overground, has_dlr, has_night_tube, is_active, coalesce(lines, 0) AS number_of_lines,
       CASE WHEN size(names) > 0 THEN array_join(names, ', ') END AS lines_served
FROM {db}.dim_stations
LEFT JOIN (SELECT network_id, network_name, network_type FROM {db}.dim_networks) USING (network_id)
LEFT JOIN served USING (station_id)
""",
    "vw_annual_passenger_stats": f"""
WITH station_years AS ({_STATION_YEARS}),
served AS (
  SELECT link.station_id, line.line_name
  FROM {{db}}.fact_station_lines link LEFT JOIN {{db}}.dim_lines line ON line.line_id = link.line_id)
SELECT year, station_name, line_name, sum(total) AS total_passengers,
       CAST(sum(total) AS DOUBLE) / sum(records) AS avg_passengers,
       max(highest) AS max_passengers, min(lowest) AS min_passengers
FROM station_years
JOIN (SELECT station_id, station_name FROM {{db}}.dim_stations) USING (station_id)
LEFT JOIN served USING (station_id)
GROUP BY year, station_name, line_name
""",
    "vw_busiest_stations": f"""
WITH station_years AS ({_STATION_YEARS}),
totals AS (
  SELECT year, station_name, sum(total) AS total
  FROM station_years JOIN (SELECT station_id, station_name FROM {{db}}.dim_stations) USING (station_id)
  GROUP BY year, station_name),
ties AS (
  SELECT year, total, count(*) AS names, floor(16 * log2(abs(total) + 1)) * sign(total) AS band
  FROM totals GROUP BY year, total),
bands AS (
  SELECT year, band, sum(sum(names)) OVER (PARTITION BY year ORDER BY band DESC) - sum(names) AS above
  FROM ties GROUP BY year, band),
ranks AS (
  SELECT year, total, above + 1 + sum(names) OVER (PARTITION BY year, band ORDER BY total DESC) - names AS place
  FROM ties JOIN bands USING (year, band))
SELECT year, station_name, total AS total_passengers, CAST(place AS INT) AS rank_by_year
FROM totals JOIN ranks USING (year, total)
""",
    "vw_line_stats": """
WITH used AS (
  SELECT line_name AS name, line_color AS color, count(DISTINCT station_id) AS stations,
         count(DISTINCT station_id) FILTER (WHERE has_night_tube) AS night,
         count(DISTINCT station_id) FILTER (WHERE is_interchange) AS interchange
  FROM {db}.fact_station_lines JOIN (SELECT line_id, line_name, line_color FROM {db}.dim_lines) USING (line_id)
  LEFT JOIN (SELECT station_id, has_night_tube FROM {db}.dim_stations) USING (station_id)
  GROUP BY line_name, line_color)
SELECT line_name, line_color, coalesce(stations, 0) AS number_of_stations, coalesce(night, 0) AS night_tube_stations,
       coalesce(interchange, 0) AS interchange_stations
FROM (SELECT DISTINCT line_name, line_color FROM {db}.dim_lines)
LEFT JOIN used ON name <=> line_name AND color <=> line_color
""",
}
