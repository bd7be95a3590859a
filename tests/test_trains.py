"""Journeys, trains in service and prediction errors: hand-worked rows, plain versions, and streams cut in other ways."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from turnstile.functions.sessions import sessions
from turnstile.plans import streams
from turnstile.schemas import MESSAGE_SCHEMA
from turnstile.streaming import trains
from turnstile.streaming.topics import read_messages

START = dt.datetime(2026, 3, 2, 5)


def written(seconds):
    return (START + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def message(offset, reached, **fields):
    """One message that reached the topic ``reached`` seconds after the start; times are made up for the test."""
    return None, json.dumps(fields).encode(), "arrivals", offset % 2, offset, START + dt.timedelta(seconds=reached)


def streamed(spark, job, rows, folder, files=1):
    """What a job holds after the rows came in ``files`` batches with a restart after each."""
    topic = f"{folder}/topic"
    for k in range(files):
        spark.createDataFrame(rows[k::files], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        result = job(read_messages(spark, "parquet", "earliest", path=topic), f"{folder}/out")
    return sorted(map(tuple, result.collect()), key=str)


def both_ways(spark, job, rows, tmp_out):
    """The result, after checking that order, repeats, restarts and batches don't change it."""
    once = streamed(spark, job, rows, f"{tmp_out}/once")
    mixed = rows + rows[::3]
    random.Random(1).shuffle(mixed)
    assert streamed(spark, job, mixed, f"{tmp_out}/often", files=3) == once
    return once


def test_journeys_split_at_long_gaps_and_follow_the_latest_word(spark, tmp_out):
    def stop(offset, reached, key, station, expected, line="L", vehicle="7"):
        return message(offset, reached, id=key, stationName=station, lineName=line, vehicleId=vehicle,
                       expectedArrival=expected if isinstance(expected, str) else written(expected))

    rows = [stop(1, 0, "a", "A", 600), stop(2, 60, "b", "B", 700), stop(3, 90, "b", "B", 720), stop(4, 90, "c", "C", 720 + 1800),
            stop(5, 95, "d", "D", 720 + 3601), stop(6, 95, "e", "E", 720 + 3601), stop(7, 96, "f", "A", 650, vehicle="8"),
            stop(8, 500, "a", "A", "soon"), stop(9, 500, "a", None, 900), stop(10, 1, "g", "G", 720 + 3601 + 1801)]
    at = [START + dt.timedelta(seconds=s) for s in (600, 720, 2520, 4321, 6122, 650)]
    assert both_ways(spark, streams.train_journeys, rows, tmp_out) == sorted([
        ("L", "7", at[0], 1, "A", at[0], None), ("L", "7", at[0], 2, "B", at[1], 120), ("L", "7", at[0], 3, "C", at[2], 1800),
        ("L", "7", at[3], 1, "D", at[3], None), ("L", "7", at[3], 2, "E", at[3], 0),
        ("L", "7", at[4], 1, "G", at[4], None), ("L", "8", at[5], 1, "A", at[5], None)], key=str)


@pytest.mark.parametrize("span", [7, 100, 100_000])
def test_sessions_equal_a_plain_walk_whatever_the_span(spark, span):
    rng = random.Random(span)
    events = [(rng.choice("xyz"), rng.randrange(3000) - 500, f"{k:03d}") for k in range(400)]
    want, before = [], {}
    for key, time, tie in sorted(events):
        last, start, place = before.get(key, (None, None, 0))
        fresh = last is None or time - last > 20
        start, place = (time, 1) if fresh else (start, place + 1)
        want.append((key, time, tie, start, place, None if fresh else time - last))
        before[key] = time, start, place
    found = sessions(spark.createDataFrame(events, "k string, t long, tie string"), ["k"], "t", "tie", 20, span)
    assert sorted(map(tuple, found.collect()))== sorted(want)


def test_trains_count_once_a_window_and_late_messages_are_set_aside(spark, tmp_out):
    def seen(offset, made, delay, vehicle="1", line="L"):
        return message(offset, made + delay, lineName=line, vehicleId=vehicle, timestamp=written(made))

    rows = [seen(1, 0, 5), seen(2, 30, 5), seen(3, 899, 3599, "2"), seen(4, 899, 3600, "3"), seen(5, 900, 1, "1"), seen(6, 10, -500, "4"),
            seen(7, 10, 5, None), seen(8, 10, 90_000, "5"), seen(9, 10, 5, "1", "M"), message(10, 5, lineName="L", vehicleId="9", timestamp="now"),
            message(11, 5, lineName="L", vehicleId="6", timestamp=written(20)[:-1] + ".75Z")]
    later = START + dt.timedelta(minutes=15)
    assert both_ways(spark, streams.service_windows, rows, tmp_out) == sorted([(START, "L", 4), (START, "M", 1), (later, "L", 1)], key=str)
    for folder in ("once", "often"):
        late = spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_out}/{folder}/out/late").collect()
        assert sorted((r["topic_offset"], r["vehicle"]) for r in late) == [(4, "3"), (8, "5")]


def test_state_of_closed_windows_goes(spark, tmp_out):
    rows = [message(k, k * 86_400, lineName="L", vehicleId="1", timestamp=written(k * 86_400)) for k in range(100)]
    for k in range(4):
        spark.createDataFrame(rows[k * 25:k * 25 + 25], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_out}/topic")
    seen = trains.trains_seen(trains.sightings(read_messages(spark, "parquet", "earliest", path=f"{tmp_out}/topic", maxFilesPerTrigger=1)), "10 days")
    query = seen.writeStream.format("parquet").option("path", f"{tmp_out}/t").option("checkpointLocation", f"{tmp_out}/c").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_out}/t").count() == 100
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 36


def test_predictions_are_measured_against_the_last_word(spark, tmp_out):
    rng = random.Random(6)
    rows, plain = [], defaultdict(list)
    for k in range(60):
        words = [(rng.randrange(3000), 3000 + rng.randrange(-400, 400), rng.choice("LM")) for _ in range(5)]
        start = len(rows)
        rows += [message(start + j, made + rng.choice([1, 200_000]), id=f"t{k}", lineName=line, timestamp=written(made),
                         expectedArrival=written(expected)) for j, (made, expected, line) in enumerate(words)]
        place = [(made, rows[start + j][5], rows[start + j][3], rows[start + j][4]) for j, (made, *_) in enumerate(words)]
        last = max(range(5), key=place.__getitem__)
        arrival = words[last][1]
        for j, (made, expected, line) in enumerate(words):
            if j != last and made <= arrival:
                plain[line, (arrival - made) // 300 * 5].append(expected - arrival)
    rows += [message(900, 1, id="x", lineName=None, timestamp=written(1), expectedArrival=written(2)),
             message(901, 1, id="x", lineName="L", timestamp=written(1), expectedArrival="late")]
    found = both_ways(spark, streams.prediction_errors, rows, tmp_out)
    want = {key: (len(e), sum(e) / len(e), sum(map(abs, e)) / len(e)) for key, e in plain.items()}
    assert len(found) == len(want)
    for line, lead, count, error, size in found:
        assert (count, error, size) == (want[line, lead][0], pytest.approx(want[line, lead][1]), pytest.approx(want[line, lead][2]))


def test_all_jobs_take_an_empty_topic(spark, tmp_out):
    for job in (streams.train_journeys, streams.service_windows, streams.prediction_errors):
        assert streamed(spark, job, [], f"{tmp_out}/{job.__name__}") == []
