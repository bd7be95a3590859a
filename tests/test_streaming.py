"""Arrival transforms and sinks on made-up messages: round trips, replays, restarts, stream = batch."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from turnstile.functions.latest import latest_per_key
from turnstile.streaming import arrivals as R
from turnstile.streaming import sinks, topics

# Made-up arrival-service responses for the test.
GOOD = [{"$type": "Prediction", "id": "a1", "stationName": "Kingsmere Cross", "lineName": "Outer Circle",
         "vehicleId": "7", "timestamp": "2026-03-02T05:00:00Z", "timeToStation": 872, "naptanId": "X1",
         "towards": "Über Halt", "direction": "inbound"},
        {"id": None, "stationName": "Kingsmere Cross", "vehicleId": None, "timestamp": "2026-03-02T05:00:00Z",
         "timeToStation": 12}]
RESPONSES = [
    (1, dt.datetime(2026, 3, 2, 5), json.dumps(GOOD, ensure_ascii=False)),
    (2, dt.datetime(2026, 3, 2, 5, 1), '{"$type": "Error", "httpStatusCode": 429}'),
    (3, dt.datetime(2026, 3, 2, 5, 2), None),
    (4, dt.datetime(2026, 3, 2, 5, 3), '[{"id": "cut", "stationName": "Nol'),
    (5, dt.datetime(2026, 3, 2, 5, 4), "[]"),
]


def test_payloads_become_keyed_messages_whose_value_parses_back(spark):
    df = spark.createDataFrame(RESPONSES, "response_id long, requested_at timestamp_ntz, body string")
    rows = R.explode_payloads(df, keep=("response_id",)).orderBy("response_id", "pos").collect()
    assert [(r["response_id"], r["pos"], r["id"]) for r in rows] == [(1, 0, "a1"), (1, 1, None)]
    assert rows[0]["timeToStation"] == "872" and rows[0]["towards"] == "Über Halt"
    msgs = R.encode_messages(R.explode_payloads(df)).collect()
    assert [m["key"] for m in msgs] == ["a1", None]
    first = json.loads(msgs[0]["value"])
    assert first == {"id": "a1", "stationName": "Kingsmere Cross", "lineName": "Outer Circle", "vehicleId": "7",
                     "timestamp": "2026-03-02T05:00:00Z", "timeToStation": "872", "towards": "Über Halt",
                     "direction": "inbound"}
    assert "id" not in json.loads(msgs[1]["value"])


def message_rows(values, start=0, ts=dt.datetime(2026, 3, 2, 6)):
    return [(None if v is None else v.encode(), "arrivals", 0, start + i, ts) for i, v in enumerate(values)]


def messages(spark, values, start=0, ts=dt.datetime(2026, 3, 2, 6)):
    return spark.createDataFrame(message_rows(values, start, ts),
                                 "value binary, topic string, partition int, offset long, timestamp timestamp_ntz")


def test_decode_gives_all_nulls_for_anything_but_an_object(spark):
    # Made-up messages, some deliberately broken, for the test.
    df = messages(spark, ['{"id": "x", "timeToStation": 5, "extra": 1}', "<html>503</html>", '[{"id": "y"}]',
                          '{"id": "cut', None])
    rows = R.decode_arrivals(df, keep=("offset",)).orderBy("offset").collect()
    assert rows[0]["id"] == "x" and rows[0]["timeToStation"] == "5"
    assert all(all(r[f] is None for f in R.ARRIVAL_FIELDS) for r in rows[1:])


def test_direction_cells_skip_junk_and_fill_defaults(spark):
    # Made-up messages, some deliberately broken, for the test.
    df = R.topic_position(messages(spark, ['{"stationName": "A", "lineName": null, "vehicleId": "9"}',
                                           "not json", '[{"stationName": "B"}]', None]))
    rows = R.direction_keyed_cells(df, now="1772409600").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["rowkey"] == "A_unknown_unknown_1772409600"
    assert (r["stationName"], r["lineName"], r["towards"], r["vehicleId"]) == ("A", "", "", "9")


def _keyed(spark, values, start, ts):
    rows = R.vehicle_keyed_rows(R.decode_arrivals(R.topic_position(messages(spark, values, start, ts)),
                                                  keep=R.TOPIC_POSITION), keep=R.TOPIC_POSITION)
    return rows.select("rowkey", *R.TOPIC_POSITION, *[c for c, _ in R.VEHICLE_COLUMNS])


def _arrival(station, vehicle, when, tts):
    return json.dumps({"stationName": station, "vehicleId": vehicle, "timestamp": when, "timeToStation": tts})


def _land(rows, path):
    """One file of keyed rows, as a stream reads them."""
    rows.coalesce(1).write.mode("append").parquet(path)


def _upsert(spark, rows, path, out):
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(path)
    sinks.run(sinks.stream_upsert(stream, f"{out}/table", f"{out}/checkpoint"))
    return {r["rowkey"]: r["time_to_station"] for r in sinks.read_latest(spark, f"{out}/table", rows.schema).collect()}


def test_latest_row_wins_across_batches_and_replays_change_nothing(spark, tmp_out):
    first = _keyed(spark, [_arrival("A", "1", "t1", 50), _arrival("A", "1", "t1", 40),
                           _arrival(None, None, None, 1), _arrival("B", None, "t1", 9)], 0, dt.datetime(2026, 3, 2, 6))
    _land(first, f"{tmp_out}/in")
    assert _upsert(spark, first, f"{tmp_out}/in", tmp_out) == {"A_1_t1": "40", "B_t1": "9"}
    late = _keyed(spark, [_arrival("A", "1", "t1", 99)], 10, dt.datetime(2026, 3, 2, 5))
    newer = _keyed(spark, [_arrival("B", None, "t1", 3)], 20, dt.datetime(2026, 3, 2, 7))
    for rows in (newer, late, newer):  # out of order, and one landed again
        _land(rows, f"{tmp_out}/in")
    for _ in range(2):
        assert _upsert(spark, first, f"{tmp_out}/in", tmp_out) == {"A_1_t1": "40", "B_t1": "3"}


def _write_topic_file(spark, path, values, start):
    topics_schema = topics.MESSAGE_SCHEMA
    rows = [(None, v, t, p, o, ts) for v, t, p, o, ts in message_rows(values, start)]
    spark.createDataFrame(rows, topics_schema).coalesce(1).write.mode("append").parquet(path)


def test_stream_restart_neither_loses_nor_repeats_messages(spark, tmp_out):
    topic, out, ck = f"{tmp_out}/topic", f"{tmp_out}/csv", f"{tmp_out}/ck"
    counts, ck2 = f"{tmp_out}/counts", f"{tmp_out}/ck2"
    _write_topic_file(spark, topic, [_arrival("A", str(i), "t", i) for i in range(5)], 0)
    _write_topic_file(spark, topic, [_arrival("B", str(i), "t", i) for i in range(3)], 5)

    def run_once():
        stream = topics.read_messages(spark, format="parquet", starting="earliest", path=topic,
                                      maxFilesPerTrigger=1)
        sinks.run(sinks.stream_to_csv(R.decode_arrivals(stream), out, ck))
        stream = topics.read_messages(spark, format="parquet", starting="earliest", path=topic,
                                      maxFilesPerTrigger=1)
        sinks.run(sinks.batch_counts(R.decode_arrivals(stream), counts, ck2))

    run_once()
    run_once()
    _write_topic_file(spark, topic, [_arrival("C", "1", "t", 1), '{"bad', None], 8)
    run_once()
    landed = sinks.read_csv_sink(spark, out, R.ARRIVAL_SCHEMA)
    assert landed.count() == 11
    assert sorted(r["vehicleId"] for r in landed.where("stationName = 'A'").collect()) == ["0", "1", "2", "3", "4"]
    recorded = sinks.read_counts(spark, counts).collect()
    assert len({r["batch_id"] for r in recorded}) == len(recorded) == 3
    assert sum(r["count"] for r in recorded) == 11 and all(r["count"] > 0 for r in recorded)


def test_stream_upsert_equals_the_batch_latest_per_key(spark, tmp_out):
    topic = f"{tmp_out}/topic"
    values = [_arrival("A", str(i % 3), "t", i) for i in range(9)] + [_arrival("B", None, "t", 1), "junk"]
    _write_topic_file(spark, topic, values[:5], 0)
    _write_topic_file(spark, topic, values[5:], 5)
    stream = topics.read_messages(spark, format="parquet", starting="earliest", path=topic, maxFilesPerTrigger=1)
    rows = R.vehicle_keyed_rows(R.decode_arrivals(R.topic_position(stream), keep=R.TOPIC_POSITION),
                                keep=R.TOPIC_POSITION)
    rows = rows.select("rowkey", *R.TOPIC_POSITION, *[c for c, _ in R.VEHICLE_COLUMNS])
    sinks.run(sinks.stream_upsert(rows, f"{tmp_out}/store", f"{tmp_out}/ck"))
    got = {tuple(r) for r in sinks.read_latest(spark, f"{tmp_out}/store", rows.schema).collect()}
    batch = topics.read_topic(spark, topic)
    brows = R.vehicle_keyed_rows(R.decode_arrivals(R.topic_position(batch), keep=R.TOPIC_POSITION),
                                 keep=R.TOPIC_POSITION)
    brows = brows.select("rowkey", *R.TOPIC_POSITION, *[c for c, _ in R.VEHICLE_COLUMNS]).where("rowkey <> ''")
    want = {tuple(r) for r in latest_per_key(brows, "rowkey", R.TOPIC_POSITION).collect()}
    assert got == want and len(got) == 4


def test_messages_in_files_keep_their_order_and_bytes(spark, tmp_out):
    when = dt.datetime(2026, 3, 2, 6)
    df = spark.createDataFrame([("k2", "v2", 2, when), ("k1", "é", 1, when), (None, "v3", 3, when)],
                               "key string, value string, offset long, timestamp timestamp_ntz")
    for _ in range(2):
        topics.publish_messages(df, format="parquet", path=f"{tmp_out}/t")
    got = topics.read_topic(spark, f"{tmp_out}/t").orderBy("offset").collect()
    assert [(r["key"], r["value"], r["offset"]) for r in got[::2]] == [(b"k1", "é".encode(), 1), (b"k2", b"v2", 2), (None, b"v3", 3)]
    assert len(got) == 6


def test_kafka_gets_each_keys_messages_from_one_task_in_order(spark):
    rows = [(k, f"{k}{n}", n) for n in range(20) for k in ("a", "b", None)]
    frame = spark.createDataFrame(rows, "key string, value string, n int").repartition(5, "n")
    sent = topics.in_key_order(frame, ["n"]).withColumn("task", F.spark_partition_id()).collect()
    for key in "ab":
        mine = [r for r in sent if r["key"] == key]
        assert len({r["task"] for r in mine}) == 1 and [r["n"] for r in mine] == list(range(20))
    assert len(sent) == len(rows)


def test_arrival_latency_counts_each_message_once_and_flags_late_ones(spark):
    base = dt.datetime(2026, 3, 2, 6)
    rows = [
        (_arrival("A", "1", "2026-03-02T06:00:00Z", 1).encode(), "arrivals", 0, 0, base),
        (_arrival("A", "1", "2026-03-02T04:59:59.5Z", 1).encode(), "arrivals", 0, 1, base),
        (_arrival("A", "1", "2026-03-02T04:59:59.5Z", 1).encode(), "arrivals", 0, 1, base),  # a replayed copy
        (_arrival("A", "2", "2026-03-01T06:00:00Z", 1).encode(), "arrivals", 1, 0, base),
        (_arrival("B", "1", "not a time", 1).encode(), "arrivals", 1, 1, base),
        (b"<html>503</html>", "arrivals", 1, 2, base),  # made-up junk message for the test
    ]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp_ntz")
    got = [tuple(r) for r in R.arrival_latency(df).collect()]
    assert got == [("A", None, 3, 2, 66.67, 86400)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [tuple(r) for r in R.arrival_latency(df).collect()] == got
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_scan_without_a_limit_returns_every_row_in_key_order(spark, tmp_out):
    rows = _keyed(spark, [_arrival("B", "2", "t", 1), _arrival("A", "1", "t", 2), _arrival("Ä", "3", "t", 3)], 0,
                  dt.datetime(2026, 3, 2, 6))
    got = sinks.scan_keyed(rows.select("rowkey", "station")).collect()
    assert [r["rowkey"] for r in got] == ["A_1_t", "B_2_t", "Ä_3_t"] and {r["total_rows"] for r in got} == {3}
    with pytest.raises(ValueError):
        topics.read_messages(spark, format="parquet", starting="latest", path=tmp_out)
