"""Report jobs over the warehouse tables stored as Parquet under a root folder.

Each function takes (spark, root) and returns a lazy DataFrame; the warehouse's
parameters (year 2019, top 10, the 2017-2019 growth window, ...) are the defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import analytics as A
from turnstile.operators import forecast, history, network
from turnstile.operators import quality as Q
from turnstile.operators import text as T
from turnstile.operators import views as V
from turnstile.star import read_star, read_table


def station_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every station with its network, service flags, current line count and sorted line names."""
    return V.station_summary(read_star(spark, root))


def station_summary_as_of(spark: SparkSession, root: str, as_of: str = "2022-06-30") -> DataFrame:
    """The station summary over the links valid on `as_of` rather than only current links."""
    return V.station_summary(read_star(spark, root), as_of=as_of)


def annual_passenger_stats(spark: SparkSession, root: str) -> DataFrame:
    """Annual sum, mean, max and min per (year, station name, line name), fanned out over links."""
    return V.annual_passenger_stats(read_star(spark, root))


def busiest_stations(spark: SparkSession, root: str) -> DataFrame:
    """Annual total per (year, station name) with its rank in the year; ties share a rank."""
    return V.busiest_stations(read_star(spark, root))


def line_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every line with distinct linked, night-service and interchange station counts."""
    return V.line_stats(read_star(spark, root))


def top_stations(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest station names of 2019: the warehouse's flagship question."""
    return A.top_stations(read_star(spark, root), year=2019, n=10)


def top_stations_all_time(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest station names over every period on record."""
    return A.top_stations(read_star(spark, root), year=None, n=10)


def top_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest single passenger records of 2019, same-named stations kept apart."""
    return A.top_fact_rows(read_star(spark, root), year=2019, n=10)


def top_station_years(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest (station name, year) pairs with total and mean record."""
    return A.top_station_years(read_star(spark, root), n=10)


def top_stations_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the station names ranked ten or better, ties kept."""
    return A.top_stations_per_year(read_star(spark, root), n=10)


def yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Annual passengers per year, also in millions to two places."""
    return A.yearly_totals(read_star(spark, root), annual_only=True)


def yearly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Network total per year with the previous present year's and percent growth."""
    return A.yearly_growth(read_star(spark, root), annual_only=False)


def station_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per station id and annual year: passengers, previous present year, absolute and percent growth."""
    return A.station_growth(read_star(spark, root))


def growth_between(spark: SparkSession, root: str) -> DataFrame:
    """The twenty names with the largest 2017-2019 growth, summing same-named stations."""
    return A.growth_between(read_star(spark, root), base=2017, target=2019, n=20, combine="sum")


def growth_between_max(spark: SparkSession, root: str) -> DataFrame:
    """The ten names with the largest 2017-2019 growth of their largest single record."""
    return A.growth_between(read_star(spark, root), base=2017, target=2019, n=10, combine="max")


def average_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Per annual year: reporting stations, total and total per reporting station."""
    return A.average_per_station(read_star(spark, root))


def station_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per station name: total, mean, peak, lowest record and record count."""
    return A.station_performance(read_star(spark, root))


def consistent_stations(spark: SparkSession, root: str) -> DataFrame:
    """The twenty busy names whose annual ridership varies least."""
    return A.consistent_stations(read_star(spark, root), min_periods=10, min_avg=1_000_000, n=20)


def line_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per used line and colour: link rows and distinct stations."""
    return A.line_coverage(read_star(spark, root))


def line_roster(spark: SparkSession, root: str) -> DataFrame:
    """Per line over current links: distinct stations and their sorted names."""
    return A.line_roster(read_star(spark, root))


def interchange_hubs(spark: SparkSession, root: str) -> DataFrame:
    """The twenty names with at least three distinct lines on interchange links."""
    return A.interchange_hubs(read_star(spark, root), min_lines=3, n=20)


def interchange_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every interchange station name with its distinct line count and sorted lines."""
    return A.interchange_lines(read_star(spark, root))


def night_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per line: stations, night-service link rows and coverage percent."""
    return A.night_coverage(read_star(spark, root), distinct=False)


def night_coverage_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Per line: distinct stations, distinct night-service stations and percent."""
    return A.night_coverage(read_star(spark, root), distinct=True)


def line_service_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per used line and colour: stations, interchanges, night stations and percent."""
    return A.line_service_profile(read_star(spark, root))


def service_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Station count for each of the five services."""
    return A.service_distribution(read_star(spark, root))


def stations_on_line(spark: SparkSession, root: str) -> DataFrame:
    """Stations linked to the line 'Outer Circle', by name."""
    return A.stations_on_line(read_star(spark, root), line="Outer Circle")


def stations_with_service(spark: SparkSession, root: str) -> DataFrame:
    """Stations with night service and their other four flags, by name."""
    return A.stations_with_service(read_star(spark, root), flag="has_night_tube")


def network_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stations per (network, line); stations without a known network form their own group."""
    return A.network_line_counts(read_star(spark, root))


def passenger_series(spark: SparkSession, root: str) -> DataFrame:
    """The passenger fact with station name and year, one row per joined record."""
    return A.passenger_series(read_star(spark, root))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each warehouse table."""
    return Q.row_counts(read_star(spark, root).tables())


def quality_issues(spark: SparkSession, root: str) -> DataFrame:
    """Four labelled counts of known data problems."""
    return Q.quality_issues(read_star(spark, root))


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Passenger records and station links that point at no station."""
    return Q.orphan_counts(read_star(spark, root))


def stations_without_facts(spark: SparkSession, root: str) -> DataFrame:
    """Stations with no passenger record at all."""
    return Q.stations_without_facts(read_star(spark, root))


def yearly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per year: sum, mean, smallest and largest record, every period type."""
    return Q.yearly_profile(read_star(spark, root))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each key, not-null, unique, length and reference rule."""
    return Q.constraint_violations(read_star(spark, root).tables())


def word_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences in the text lines containing 'station' (case-sensitive)."""
    return T.word_mentions(read_table(spark, root, "text_lines"), needle="station")


def word_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total and distinct words and the most frequent word over the text lines."""
    return T.word_summary(read_table(spark, root, "text_lines"))


def monthly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly period: record count, sum, mean, smallest and largest record."""
    return Q.monthly_profile(read_star(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows repeated in every column and their extra copies."""
    return Q.duplicate_rows(read_star(spark, root).tables())


def station_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each station with the time it was valid."""
    return history.station_history(read_table(spark, root, "dim_stations"), read_table(spark, root, "station_updates"))


def ridership_forecast(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Each station's expected passengers of `year`, from earlier years only, beside the recorded figure."""
    return forecast.ridership_forecast(read_star(spark, root), year)


def records_as_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Every passenger record with its station's details as they stood when the record was loaded."""
    star = read_star(spark, root)
    return history.records_as_loaded(star.facts, history.station_history(star.stations, read_table(spark, root, "station_updates")))


def fewest_changes(spark: SparkSession, root: str) -> DataFrame:
    """How many changes of line a passenger needs from the largest interchange to every station."""
    return network.fewest_changes(read_star(spark, root))
