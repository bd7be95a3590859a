"""Values and orders of events that are easy to lose: line ends in text, junk after JSON, new checkpoints, ties."""

import random

import pytest
from pyspark.sql import functions as F

from turnstile.operators.analytics import consistent_stations
from turnstile.operators.text import word_summary
from turnstile.streaming.arrivals import decode_arrivals, direction_keyed_cells, explode_payloads
from turnstile.streaming.sinks import read_latest, read_csv_sink, run, stream_to_csv, stream_upsert

#: Values with line ends, quotes and null markers of other formats; the first record holds the worst one.
VALUES = ["a\rb", "a\r\nb", "a\nb", 'say "x", y', "\\N", "", None, "\\", "NULL", " x "]
KEYED = "rowkey string, topic_timestamp long, topic_partition int, topic_offset long, value string"


#: Made-up values of the arrivals topic; only the first two are one complete object.
MESSAGES = ['{"id":"1"}', ' {"id":"2","extra":[1]} ', '{"id":"3"} junk', '{"id":"4"}] junk', '{"id":"5"},{"id":"6"}',
            '[{"id":"7"}]', '{"id":"8"', "null", "5", "", None]


def test_only_complete_objects_are_decoded(spark):
    topic = spark.createDataFrame([(v,) for v in MESSAGES], "value string")
    assert sorted(r.id for r in decode_arrivals(topic).collect() if r.id) == ["1", "2"]
    assert decode_arrivals(topic).count() == len(MESSAGES)
    assert direction_keyed_cells(topic, "now", keep=()).count() == 2


def test_only_complete_arrays_give_messages(spark):
    bodies = ['[{"id":"1"},{"id":"2"}]', "[]", '[{"id":"3"}] junk', '[{"id":"4"}', '{"id":"5"}', '[{"id":"6"}],[{"id":"7"}]', None]
    found = explode_payloads(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert [(r.pos, r.id) for r in found] == [(0, "1"), (1, "2")]


def test_csv_sink_keeps_empty_apart_from_null(spark, tmp_out):
    df = spark.createDataFrame([("a", ""), ("b", None)], "id string, value string")
    df.write.parquet(f"{tmp_out}/in")
    stream = spark.readStream.schema(df.schema).parquet(f"{tmp_out}/in")
    run(stream_to_csv(stream, f"{tmp_out}/out", f"{tmp_out}/checkpoint"))
    assert sorted(map(tuple, read_csv_sink(spark, f"{tmp_out}/out", df.schema).collect())) == [("a", ""), ("b", None)]


def test_new_checkpoint_adds_to_the_keyed_table(spark, tmp_out):
    for n in (1, 2):
        df = spark.createDataFrame([("k", n, 0, n, f"v{n}"), (f"own{n}", n, 0, n, "x")], KEYED)
        df.write.parquet(f"{tmp_out}/in{n}")
        stream = spark.readStream.schema(df.schema).parquet(f"{tmp_out}/in{n}")
        for _ in range(2):  # a restart with the same checkpoint changes nothing
            run(stream_upsert(stream, f"{tmp_out}/table", f"{tmp_out}/checkpoint{n}"))
    found = {r.rowkey: r.value for r in read_latest(spark, f"{tmp_out}/table", df.schema).collect()}
    assert found == {"k": "v2", "own1": "x", "own2": "x"}


def test_no_words(spark):
    assert tuple(word_summary(spark.createDataFrame([(None,)], "text string")).first()) == (0, 0, None, None)


def test_equal_stations_tie_by_name(spark):
    """Two stations with the same yearly figures in another row order."""
    from turnstile.star import Star
    figures = [random.Random(3).randrange(2_000_000, 9_000_000) for _ in range(11)]
    rows = [(s, y, v) for s in (1, 2) for y, v in enumerate(figures if s == 1 else figures[::-1])]
    facts = spark.createDataFrame(rows, "station_id long, date_id long, total_entry_exit long").withColumn("record_type", F.lit("Annual"))
    stations = spark.createDataFrame([(1, "B"), (2, "A")], "station_id long, station_name string")
    dates = spark.createDataFrame([(y, 2000 + y, True) for y in range(11)], "date_id long, year int, is_annual boolean")
    none = spark.range(0)
    star = Star.from_tables({"dim_networks": none, "dim_lines": none, "dim_stations": stations, "dim_date": dates,
                             "fact_station_lines": none, "fact_passenger_entry_exit": facts})
    found = consistent_stations(star).collect()
    assert [r.station_name for r in found] == ["A", "B"]
    assert found[0].coefficient_of_variation == found[1].coefficient_of_variation
