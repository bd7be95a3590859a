"""Building blocks shared by the views and analyses: period filters, per-station
pre-aggregation, the station-name join and sorted name lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.star import Star


def periods(star: Star, year: int | None = None, years=None, annual_only: bool = False) -> DataFrame:
    """(date_id, year) of the periods kept: one year, a set of years, annual only, or all."""
    d = star.dates.select("date_id", "year", "is_annual")
    if annual_only:
        d = d.where(F.col("is_annual"))
    if year is not None:
        d = d.where(F.col("year") == year)
    if years is not None:
        d = d.where(F.col("year").isin(list(years)))
    return d.select("date_id", "year")


def station_years(star: Star, *aggs: Column, year=None, years=None, annual_only=False,
                  by_year: bool = True) -> DataFrame:
    """Fact rows joined to their period, combined per station id (and year)."""
    keys = ["station_id", "year"] if by_year else ["station_id"]
    joined = star.facts.join(periods(star, year, years, annual_only), "date_id")
    return joined.groupBy(*keys).agg(*aggs)


def named(df: DataFrame, star: Star) -> DataFrame:
    """Attach station_name; unknown and NULL station ids drop out (inner join)."""
    return df.join(star.stations.select("station_id", "station_name"), "station_id")


def current(links: DataFrame) -> DataFrame:
    """Links still valid (no end date)."""
    return links.where(F.col("effective_to").isNull())


def sorted_join(values: Column, counts: Column) -> Column:
    """', '-joined values in code-point order, each repeated `counts` times; NULL when empty."""
    pairs = F.array_sort(F.collect_list(F.struct(values.alias("v"), counts.alias("n"))))
    flat = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return F.when(F.size(flat) > 0, F.array_join(flat, ", "))
