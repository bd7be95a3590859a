"""Quarantine, station versions, forecasts, catalog views and statistics, and the newer arrival jobs, on made-up rows."""

import datetime as dt
import json
import os
import uuid

import pytest

from turnstile.operators import forecast, history
from turnstile.operators import views as V
from turnstile.plans import streams, warehouse
from turnstile.schemas import DATES, LINES, MESSAGE_SCHEMA, NETWORKS, PASSENGERS, STATION_LINES, STATIONS
from turnstile.star import Star, read_star
from turnstile.streaming.topics import read_messages
from tests.oracle import assert_same

NOW = dt.datetime(2026, 1, 1)
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def station(key, name="Solo", network=None, updated=NOW, active=True):
    return key, None, name, network, True, False, False, False, None, active, NOW, updated


def annual(date_id, year):
    return date_id, year, None, None, True, f"{year} Annual", dt.date(year, 1, 1), dt.date(year, 12, 31), NOW


def fact(key, station_id, date_id, total, kind="Annual"):
    return key, station_id, date_id, total, None, None, kind, None, NOW


def small_star(spark, stations, facts, links=(), years=range(2015, 2020)):
    return Star(spark.createDataFrame([(1, "Rail A", "Rail", NOW, NOW), (2, "Rail A", "Rail", NOW, NOW)], NETWORKS.schema()),
                spark.createDataFrame([(1, "Outer", "#FFD300", False, NOW, NOW)], LINES.schema()),
                spark.createDataFrame(stations, STATIONS.schema()),
                spark.createDataFrame([annual(y - 2000, y) for y in years], DATES.schema()),
                spark.createDataFrame(list(links), STATION_LINES.schema()),
                spark.createDataFrame(facts, PASSENGERS.schema()))


def test_station_versions_start_only_where_something_changed(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    stations = spark.createDataFrame([station(1, "Old", updated=day[1]), station(2, "Only")], STATIONS.schema())
    changes = [station(1, "Older", updated=day[0]), station(1, "Loses", updated=day[2]), station(1, "New", updated=day[2]),
               station(1, "New", updated=day[3]), station(1, "Wins", updated=day[1]), station(3, "Late"),
               station(3, "First", updated=None)]
    updates = spark.createDataFrame(changes + changes, STATIONS.schema())
    got = [(r["station_id"], r["station_name"], r["valid_from"], r["valid_to"], r["is_current"])
           for r in history.station_history(stations, updates).orderBy("station_id", "valid_from").collect()]
    assert got == [(1, "Older", day[0], day[1], False), (1, "Wins", day[1], day[2], False), (1, "New", day[2], None, True),
                   (2, "Only", NOW, None, True), (3, "First", None, NOW, False), (3, "Late", NOW, None, True)]


def test_forecast_follows_growth_and_ignores_later_years(spark):
    facts = [fact(10 * s + k, s, 15 + k, total) for s, totals in (
        (1, [1000, 1100, 1210, 1331]), (2, [0, 0]), (3, [500]), (4, [None, None, None, None, 9])) for k, total in enumerate(totals)
        if total is not None]
    star = small_star(spark, [station(s) for s in (1, 2, 3, 4)], facts + facts[:1] + [fact(99, 1, 19, 7)])
    got = {r["station_id"]: (r["forecast"], r["actual"]) for r in forecast.ridership_forecast(star, 2019).collect()}
    assert set(got) == {1, 2, 3} and got[2] == (0.0, None) and got[3] == (pytest.approx(500), None)
    assert 1150 < got[1][0] < 1465 and got[1][1] == 7
    star.facts = star.facts.where("date_id < 19")
    assert {r["station_id"]: r["forecast"] for r in forecast.ridership_forecast(star, 2019).collect()} == {k: v for k, (v, _) in got.items()}


def test_forecast_beats_the_newest_figure(spark, data_dir):
    star = read_star(spark, os.path.join(data_dir, "sf0.01"))
    rows = forecast.ridership_forecast(star, 2019).where("actual is not null").toPandas()
    star.facts = star.facts.distinct()
    yearly = star.facts.join(star.dates.where("is_annual and year < 2019"), "date_id").groupBy("station_id", "year") \
        .sum("total_entry_exit").toPandas().sort_values("year").groupby("station_id").last()["sum(total_entry_exit)"]
    newest = rows["station_id"].map(yearly)
    assert (rows["forecast"] - rows["actual"]).abs().sum() < (newest - rows["actual"]).abs().sum()


def test_catalog_views_return_what_the_functions_do_and_follow_their_tables(spark, sf_dir):
    database = f"views_{uuid.uuid4().hex[:8]}"
    counts = {r["view_name"]: r["row_count"] for r in warehouse.warehouse_views(spark, sf_dir, database).collect()}
    star = read_star(spark, sf_dir)
    other = spark.newSession()
    for name, build in (("station_summary", V.station_summary), ("annual_passenger_stats", V.annual_passenger_stats),
                        ("busiest_stations", V.busiest_stations), ("line_stats", V.line_stats)):
        expected = build(star)
        seen = other.table(f"{database}.vw_{name}")
        assert seen.dtypes == expected.dtypes
        assert_same(seen, expected.toPandas())
        assert counts[f"vw_{name}"] == expected.count()


def message(offset, minute, partition=0, **fields):
    value = json.dumps(fields).encode() if fields else b"<html>"
    return None, value, "arrivals", partition, offset, dt.datetime(2026, 3, 2, 5, minute)


def test_arrival_jobs_count_trains_and_replacements_once(spark, tmp_out):
    def train(key, expected, platform="P1", at="t1"):
        return dict(id=key, stationName="S", lineName="L", platformName=platform, expectedArrival=expected, vehicleId="v", timestamp=at)

    first = [message(1, 1, **train("a", "2026-03-02T05:10:00Z")), message(2, 2, **train("a", "2026-03-02T05:12:00Z")),
             message(3, 2, **train("b", "2026-03-02T05:22:00Z")), message(4, 3, **train("", "2026-03-02T05:32:00Z")),
             message(5, 3, **train("c", "2026-03-02T06:00:00Z", at="t2")), message(6, 4)]
    later = [message(3, 2, **train("b", "2026-03-02T05:22:00Z")),  # the same message, landed again
             message(7, 5, **train("b", "2026-03-02 05:59:00")), message(8, 5, **train("b", "2026-13-02T05:59:00Z")),
             message(9, 0, **train("a", "2026-03-02T09:00:00Z", at="t2"))]  # reached the topic out of order
    topic = f"{tmp_out}/topic"
    for batch in (first, later):
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        calls = streams.platform_service(read_messages(spark, "parquet", "earliest", path=topic), f"{tmp_out}/calls")
        keys = streams.key_replacements(read_messages(spark, "parquet", "earliest", path=topic), f"{tmp_out}/keys")
    hour = dt.datetime(2026, 3, 2, 5)
    assert sorted(tuple(r) for r in calls.collect()) == [(hour, "S", "L", "P1", 3, 600.0), (hour + dt.timedelta(hours=1), "S", "L", "P1", 1, None)]
    assert {tuple(r) for r in keys.collect()} == {("S_v_t1", 5), ("S_v_t2", 1)}
