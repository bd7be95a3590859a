"""Expected annual passengers per station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.star import Star

#: Weight of "no growth" against a station's own trend. Twelve yearly figures in a row weigh 143, two weigh 0.5.
STEADINESS = 10.0


def ridership_forecast(star: Star, year: int) -> DataFrame:
    """Per station with a figure before `year`: its `forecast` for that year and the `actual` one, if recorded.

    The forecast continues the station's growth rate: a straight line through the logarithms of its
    earlier figures, drawn towards no growth where there are few. Figures of 0 have no logarithm and are
    left out; a station that has no others is expected to stay at 0. Only annual records count, and copies
    of a record count once. One aggregate per station-year, one per station.
    """
    periods = star.dates.where("is_annual").where(F.col("year") <= year).select("date_id", "year")
    records = star.facts.select("entry_exit_id", "station_id", "date_id", "total_entry_exit").distinct()
    figures = (records.join(periods, "date_id").join(star.stations.select("station_id"), "station_id")
               .groupBy("station_id", "year").agg(F.sum("total_entry_exit").alias("total")))

    before = F.col("year") < year
    # Decimals add up to the same sum in any order, so a forecast never depends on how rows were dealt out.
    level = F.when(before & (F.col("total") > 0), F.ln(F.col("total").cast("double")).cast("decimal(18,12)"))
    ahead = F.when(level.isNotNull(), F.col("year") - year)  # years up to the forecast, below 0
    sums = figures.groupBy("station_id").agg(
        F.count_if(before).alias("figures"), F.count(level).alias("n"), F.sum(level).cast("double").alias("y"),
        F.sum(ahead).alias("x"), F.sum(ahead * ahead).alias("xx"), F.sum(level * ahead).cast("double").alias("xy"),
        F.max(F.when(F.col("year") == year, F.col("total"))).alias("actual"))
    trends = sums.where("figures > 0").withColumns({
        "n": F.nullif("n", F.lit(0)), "growth": F.expr(f"(xy - x * y / nullif(n, 0)) / (xx - x * x / nullif(n, 0) + {STEADINESS})")})
    forecast = F.coalesce(F.exp((F.col("y") - F.col("growth") * F.col("x")) / F.col("n")), F.lit(0.0))
    return trends.select("station_id", forecast.alias("forecast"), "actual")
