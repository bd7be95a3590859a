"""Records with their station as loaded, fewest changes of line and percentiles per range of years, against plain versions."""

import bisect
import datetime as dt
import random

from turnstile.operators import history, network, percentiles
from turnstile.plans import reports, warehouse
from turnstile.schemas import LINES, PASSENGERS, STATION_LINES, STATIONS
from turnstile.star import read_star
from tests.test_upkeep import NOW, fact, small_star, station

DAY = [dt.datetime(2025, 1, d) for d in range(1, 8)]


def loaded(key, station_id, at):
    return *fact(key, station_id, 15, 5)[:-1], at


def test_records_meet_the_version_of_their_load_time(spark):
    stations = spark.createDataFrame([station(1, "Old", updated=DAY[1]), station(2, "Always", updated=None)], STATIONS.schema())
    updates = spark.createDataFrame([station(1, "New", updated=DAY[3]), station(1, "Newest", updated=DAY[5])], STATIONS.schema())
    rows = [loaded(1, 1, DAY[0]), loaded(2, 1, DAY[1]), loaded(3, 1, DAY[3] - dt.timedelta(microseconds=1)), loaded(4, 1, DAY[3]),
            loaded(5, 1, DAY[6]), loaded(5, 1, DAY[6]), loaded(6, 2, dt.datetime(1970, 1, 1)), loaded(7, 2, None), loaded(8, None, DAY[3]),
            loaded(9, 77, DAY[3])]
    records = spark.createDataFrame(rows, PASSENGERS.schema())

    def names(changes):
        found = history.records_as_loaded(records, history.station_history(stations, changes)).collect()
        assert len(found) == 9
        return {r["entry_exit_id"]: (r["station_name"], r["valid_from"]) for r in found}

    want = {1: (None, None), 2: ("Old", DAY[1]), 3: ("Old", DAY[1]), 4: ("New", DAY[3]), 5: ("Newest", DAY[5]), 6: ("Always", None),
            7: (None, None), 8: (None, None), 9: (None, None)}
    assert names(updates) == want
    later = spark.createDataFrame([station(1, "After", updated=NOW)], STATIONS.schema())
    assert names(updates.union(later)) == want


def plain_changes(stations, links):
    lines = {s: {line for other, line in links if other == s} for s in stations}
    start = min(stations, key=lambda s: (-len(lines[s]), s))
    reached, frontier, changes = {}, lines[start], 0
    while frontier:
        for s in stations:
            if lines[s] & frontier:
                reached.setdefault(s, changes)
        frontier = {line for s in reached for line in lines[s]} - {line for s in reached if reached[s] < changes for line in lines[s]} - frontier
        changes += 1
    return {s: reached.get(s) for s in stations}


def network_of(spark, stations, links, lines):
    day = dt.date(2020, 1, 1)
    star = small_star(spark, [station(s) for s in stations], [fact(1, 1, 15, 5)],
                      [(k, s, line, False, day, ended, NOW) for k, (s, line, ended) in enumerate(links)])
    star.lines = spark.createDataFrame([(line, f"Line {line}", None, False, NOW, NOW) for line in lines], LINES.schema())
    return star


def test_changes_along_a_chain(spark):
    ended = dt.date(2021, 1, 1)
    links = [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3), (4, 3), (4, 3), (5, 3), (5, 4), (6, 4), (8, 9), (2, 99)]
    star = network_of(spark, range(1, 10), [(*link, None) for link in links] + [(7, 1, ended), (7, 8, ended)], [1, 2, 3, 4, 8, 9])
    found = {r["station_id"]: r["changes"] for r in network.fewest_changes(star).collect()}
    assert found == {1: 0, 2: 0, 3: 0, 4: 1, 5: 1, 6: 2, 7: None, 8: None, 9: None}
    start = star.stations.where("station_id = 6").select("station_id")
    assert {r["station_id"]: r["changes"] for r in network.fewest_changes(star, start).collect()}[1] == 3


def test_changes_equal_a_plain_search(spark):
    rng = random.Random(2)
    links = [(rng.randrange(60), rng.randrange(45)) for _ in range(100)]
    found = network.fewest_changes(network_of(spark, range(60), [(*link, None) for link in links], range(45))).collect()
    want = plain_changes(range(60), links)
    assert {r["station_id"]: r["changes"] for r in found} == want and max(c for c in want.values() if c is not None) >= 3


def test_no_links_reach_nobody(spark):
    star = network_of(spark, [1, 2], [(1, 1, dt.date(2021, 1, 1))], [1])
    assert [r["changes"] for r in network.fewest_changes(star).collect()] == [None, None]


def within_one_percent(values, percent, value):
    return (bisect.bisect_left(values, value) <= (percent + 1) / 100 * len(values)
            and bisect.bisect_right(values, value) >= (percent - 1) / 100 * len(values))


def test_percentiles_of_merged_years_stay_within_one_percent(spark):
    rng = random.Random(7)
    values = {year: [int(rng.lognormvariate(year - 2012, 2)) for _ in range(9000 * (year - 2014))] for year in (2015, 2016, 2018)}
    facts = [fact(year * 100_000 + k, 1, year - 2000, v) for year, own in values.items() for k, v in enumerate(own)]
    star = small_star(spark, [station(1)], facts + facts[:5000] + [fact(1, 1, 99, 7)])
    found = percentiles.range_percentiles(percentiles.yearly_summaries(star)).collect()
    assert sorted((r["from_year"], r["to_year"]) for r in found) == [
        (2015, 2015), (2015, 2016), (2015, 2018), (2016, 2016), (2016, 2018), (2018, 2018)]
    for r in found:
        own = sorted(v for year, all_values in values.items() if r["from_year"] <= year <= r["to_year"] for v in all_values)
        assert r["records"] == len(own)
        given = [r[f"p{p}"] for p in percentiles.PERCENTILES]
        assert given == sorted(given) and all(within_one_percent(own, p, v) for p, v in zip(percentiles.PERCENTILES, given))


def test_ranges_are_answered_from_the_written_summaries(spark, sf_dir, tmp_out):
    found = warehouse.ridership_percentiles(spark, sf_dir, tmp_out)
    assert all("fact_passenger" not in name for name in found.inputFiles())
    years = {r["from_year"] for r in found.collect()}
    assert found.count() == len(years) * (len(years) + 1) // 2 > 0
    assert reports.records_as_loaded(spark, sf_dir).count() == read_star(spark, sf_dir).facts.select("entry_exit_id").distinct().count()
