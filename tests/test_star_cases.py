"""Report semantics on a small hand-built star: shared names, expired links, unused lines, gaps."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import types as T

from turnstile.operators import analytics as A
from turnstile.operators import views as V
from turnstile.schemas import DATES, LINES, NETWORKS, PASSENGERS, STATION_LINES, STATIONS
from turnstile.star import Star

NOW = dt.datetime(2026, 1, 1)
D = dt.date


@pytest.fixture()
def star(spark):
    nets = spark.createDataFrame([(1, "Varrow Underground", "Underground", NOW, NOW)], NETWORKS.schema())
    lines = spark.createDataFrame([(1, "Outer Circle", "#FFD300", False, NOW, NOW),
                                   (2, "Night Owl", "#Gray", True, NOW, NOW),
                                   (3, "Unused Line", "#Gray", False, NOW, NOW)], LINES.schema())
    stations = spark.createDataFrame([
        (1, "500", "Twin", 1, True, False, False, False, True, True, NOW, NOW),
        (2, "501", "Twin", None, True, False, False, False, False, True, NOW, NOW),
        (3, None, "Solo", 99, False, False, False, False, None, True, NOW, NOW),
    ], STATIONS.schema())
    dates = spark.createDataFrame(
        [(y - 2006, y, None, None, True, f"{y} Annual", D(y, 1, 1), D(y, 12, 31), NOW) for y in (2017, 2018, 2019)]
        + [(40, 2019, 1, 6, False, "2019-06 Monthly", D(2019, 6, 1), D(2019, 6, 30), NOW)], DATES.schema())
    links = spark.createDataFrame([
        (1, 1, 1, True, D(2017, 1, 1), D(2022, 6, 30), NOW),   # expired
        (2, 1, 1, True, D(2022, 7, 1), None, NOW),
        (3, 1, 2, True, D(2017, 1, 1), None, NOW),
        (4, 2, 1, False, D(2017, 1, 1), None, NOW),
    ], STATION_LINES.schema())
    facts = spark.createDataFrame([
        (1, 1, 11, 100, 50, 50, "Annual", "Official Counts", NOW),    # station 1, 2017
        (2, 1, 13, 300, 150, 150, "Annual", "Official Counts", NOW),  # station 1, 2019 (2018 missing)
        (3, 2, 11, 0, 0, 0, "Annual", None, NOW),                     # station 2, zero base in 2017
        (4, 2, 13, 50, 25, 25, "Annual", None, NOW),
        (5, 2, 40, 7, 3, 3, "Monthly", None, NOW),                    # a monthly period of 2019
        (6, 3, 12, 1, 0, 0, "Annual", None, NOW),
        (7, 3, 13, 3, 1, 1, "Annual", None, NOW),
        (8, 9, 13, 1000, 500, 500, "Annual", None, NOW),              # an unknown station
    ], PASSENGERS.schema())
    return Star(nets, lines, stations, dates, links, facts)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_same_names_merge_in_top_stations_but_not_in_top_records_or_growth(star):
    assert [tuple(r) for r in A.top_stations(star, year=2019).collect()] == [("Twin", 357), ("Solo", 3)]
    assert [tuple(r) for r in A.top_fact_rows(star, year=2019, n=2).collect()] == [("Twin", 300), ("Twin", 50)]
    growth = {(r["station_id"], r["year"]): (r["prev_year"], r["growth"], r["growth_pct"])
              for r in A.station_growth(star).collect()}
    assert growth[(1, 2019)] == (100, 200, 200.0)      # against the last year present, not 2018
    assert growth[(2, 2019)] == (0, 50, None)          # a zero base gives no percentage
    assert growth[(1, 2017)] == (None, None, None)


def test_growth_between_forms_differ_on_shared_names(star):
    summed = [tuple(r) for r in A.growth_between(star, 2017, 2019, combine="sum").collect()]
    assert summed == [("Twin", 100, 357, 257, 257.0)]  # every period of the two years, monthly included
    largest = [tuple(r) for r in A.growth_between(star, 2017, 2019, combine="max").collect()]
    assert largest == [("Twin", 100, 300, 200, 200.0)]


def test_current_links_only_in_the_summary_and_roster_but_all_links_fan_out(star):
    summary = {r["station_id"]: (r["number_of_lines"], r["lines_served"], r["network_name"])
               for r in V.station_summary(star).collect()}
    assert summary == {1: (2, "Night Owl, Outer Circle", "Varrow Underground"), 2: (1, "Outer Circle", None),
                       3: (0, None, None)}
    roster = {r["line_name"]: (r["station_count"], r["stations"]) for r in A.line_roster(star).collect()}
    assert roster == {"Outer Circle": (2, "Twin, Twin"), "Night Owl": (1, "Twin")}
    fan = {(r["year"], r["line_name"]): r["total_passengers"]
           for r in V.annual_passenger_stats(star).collect() if r["station_name"] == "Twin"}
    assert fan[(2019, "Outer Circle")] == 300 * 2 + 50 and fan[(2019, "Night Owl")] == 300
    assert (2019, None) not in fan


def test_an_unused_line_gives_zeros_in_line_stats_and_no_row_in_coverage(star):
    stats = {r["line_name"]: tuple(r)[2:] for r in V.line_stats(star).collect()}
    assert stats["Unused Line"] == (0, 0, 0) and stats["Outer Circle"] == (2, 1, 1)
    assert "Unused Line" not in {r["line_name"] for r in A.line_coverage(star).collect()}


def test_monthly_rows_count_only_where_periods_are_not_filtered(star):
    annual = {r["year"]: r["total_passengers"] for r in A.yearly_totals(star).collect()}
    every = {r["year"]: r["total_passengers"] for r in A.yearly_growth(star).collect()}
    assert annual[2019] == 1353 and every[2019] == 1360


def test_population_standard_deviation(star):
    out = A.consistent_stations(star, min_periods=2, min_avg=0, n=5).collect()
    solo = [r for r in out if r["station_name"] == "Solo"][0]
    assert solo["stddev_passengers"] == 1.0 and solo["avg_passengers"] == 2.0 and solo["coefficient_of_variation"] == 50.0


def test_views_row_by_row(star):
    """Worked out by hand: a station's records count once per link, expired links too."""
    third = 650 / 3
    assert rows(V.annual_passenger_stats(star)) == [
        (2017, "Twin", "Night Owl", 100, 100.0, 100, 100), (2017, "Twin", "Outer Circle", 200, 200 / 3, 100, 0),
        (2018, "Solo", None, 1, 1.0, 1, 1), (2019, "Solo", None, 3, 3.0, 3, 3),
        (2019, "Twin", "Night Owl", 300, 300.0, 300, 300), (2019, "Twin", "Outer Circle", 650, third, 300, 50)]
    assert rows(V.busiest_stations(star)) == [
        (2017, "Twin", 100, 1), (2018, "Solo", 1, 1), (2019, "Solo", 3, 2), (2019, "Twin", 350, 1)]
    assert rows(V.line_stats(star)) == [
        ("Night Owl", "#Gray", 1, 1, 1), ("Outer Circle", "#FFD300", 2, 1, 1), ("Unused Line", "#Gray", 0, 0, 0)]


@pytest.mark.parametrize("as_of", [None, "2022-06-30"])
def test_station_summary_row_by_row(star, as_of):
    found = {r["station_id"]: r for r in V.station_summary(star, as_of).collect()}
    assert [(found[k]["network_name"], found[k]["number_of_lines"], found[k]["lines_served"]) for k in (1, 2, 3)] == [
        ("Varrow Underground", 2, "Night Owl, Outer Circle"), (None, 1, "Outer Circle"), (None, 0, None)]


def test_hubs_need_distinct_lines(star):
    assert rows(A.interchange_hubs(star)) == []
    assert rows(A.interchange_hubs(star, min_lines=2)) == [("Twin", 2)]
