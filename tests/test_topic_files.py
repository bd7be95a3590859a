"""Jobs on an arrivals topic that is landed as a folder of several files."""

import datetime as dt
import json

import pytest

from turnstile.plans import streams
from turnstile.schemas import MESSAGE_SCHEMA

HOUR = dt.datetime(2026, 3, 2, 5)
A, B = "A_7_2026-03-02T05:00:00Z", "B_7_2026-03-02T05:01:00Z"


def at(minute):
    return HOUR + dt.timedelta(minutes=minute)


def written(minute):
    return at(minute).strftime("%Y-%m-%dT%H:%M:%SZ")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Three messages about one train, made up for the test, in a file each; the second one replaces the first."""
    folder = str(tmp_path_factory.mktemp("landed"))
    for offset, (key, station, made, expected) in enumerate([("a", "A", 0, 10), ("a", "A", 0, 12), ("b", "B", 1, 15)]):
        value = json.dumps({"id": key, "stationName": station, "lineName": "L", "vehicleId": "7", "platformName": "P",
                            "direction": "in", "timestamp": written(made), "expectedArrival": written(expected)})
        row = (None, value.encode(), "arrivals", 0, offset, at(offset))
        spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/arrival_messages.parquet")
    return folder


CASES = {
    "arrivals_to_files": (["id", "expectedArrival"], [("a", written(10)), ("a", written(12)), ("b", written(15))]),
    "arrivals_to_keyed_store": (["rowkey", "arrival"], [(A, written(12)), (B, written(15))]),
    "consumer_keyed_cells": (["rowkey", "expectedArrival"], [(f"A_L_in_{written(0)}", written(12)), (f"B_L_in_{written(1)}", written(15))]),
    "keyed_store_history": (["rowkey", "replacements"], [(A, 1), (B, 0)]),
    "keyed_store_scan": (["rowkey", "arrival", "total_rows"], [(A, written(12), 2), (B, written(15), 2)]),
    "prediction_accuracy": (["line", "lead_minutes", "predictions", "average_error_seconds"], [("L", 10, 1, -120.0)]),
    "service_frequency": (["service_hour", "station", "trains"], [(HOUR, "A", 1), (HOUR, "B", 1)]),
    "stream_batch_counts": (["batch_id", "count"], [(0, 3)]),
    "trains_in_service": (["window_start", "line", "trains"], [(HOUR, "L", 1)]),
    "vehicle_journeys": (["stop_number", "station", "arrival", "running_seconds"], [(1, "A", at(12), None), (2, "B", at(15), 180)]),
}


@pytest.mark.parametrize("job", CASES)
def test_every_file_of_the_topic_is_read(spark, root, tmp_out, job):
    columns, rows = CASES[job]
    assert sorted(map(tuple, getattr(streams, job)(spark, root, out=tmp_out).select(*columns).collect())) == rows
