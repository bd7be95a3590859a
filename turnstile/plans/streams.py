"""Arrival stream jobs: publish landed responses, and consume the arrivals topic into sinks.

Each job takes (spark, root) where root holds the landed tables, writes under a
fresh folder (an argument, or one under the session's checkpoint folder), and
returns what its sink holds once the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators.sqltext import exact_round
from turnstile.session import scratch_path
from turnstile.star import read_table
from turnstile.streaming import arrivals as R
from turnstile.streaming import sinks, topics, trains

VEHICLE_SCHEMA = T.StructType([T.StructField("rowkey", T.StringType())]
                              + [T.StructField(c, T.StringType()) for c, _ in R.VEHICLE_COLUMNS])
CELLS_SCHEMA = T.StructType([T.StructField("rowkey", T.StringType())]
                            + [T.StructField(c, T.StringType()) for c in R.CELL_FIELDS])
ORDER_SCHEMA = [T.StructField("topic_timestamp", T.TimestampNTZType()),
                T.StructField("topic_partition", T.IntegerType()), T.StructField("topic_offset", T.LongType())]
CALLS_SCHEMA = T.StructType([T.StructField("call", T.StringType()),
                             *[T.StructField(c, T.StringType()) for c in ("station", "line", "platform")],
                             T.StructField("expected", T.LongType())])
NOW = "1772409600"
#: More arrivals than a response can hold.
RESPONSE_ARRIVALS = 1 << 24


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or scratch_path(spark, name)


def arrival_messages_stream(spark: SparkSession, root: str, **options) -> DataFrame:
    """The landed arrivals topic, one file or a folder of files, subscribed from its earliest message."""
    # A pattern, since a stream takes a path without one for a folder.
    return topics.read_messages(spark, format="parquet", starting="earliest", path=f"{root}/arrival_messages.parque[t]",
                                **options)


def publish_responses(spark: SparkSession, responses: DataFrame, topic_path: str) -> None:
    """Each complete response array becomes keyed messages that keep the order of polls, responses and array places."""
    arrivals = R.explode_payloads(responses, "body", keep=("requested_at", "response_id"))
    place = F.col("response_id") * RESPONSE_ARRIVALS + F.col("pos")
    messages = R.encode_messages(arrivals.withColumn("offset", place), keep=("offset", "requested_at"))
    topics.publish_messages(messages.withColumnRenamed("requested_at", "timestamp"), format="parquet", path=topic_path)


def arrivals_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish one keyed JSON message per arrival of each complete response; returns the topic's messages."""
    topic = _out(spark, out, "arrivals-topic")
    publish_responses(spark, read_table(spark, root, "arrival_responses"), topic)
    return topics.read_topic(spark, topic).select(F.col("key").cast("string").alias("key"),
                                                  F.col("value").cast("string").alias("value"))


def arrivals_to_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the arrivals topic into CSV files with headers; returns what the sink committed."""
    base = _out(spark, out, "arrivals-files")
    decoded = R.decode_arrivals(arrival_messages_stream(spark, root))
    sinks.run(sinks.stream_to_csv(decoded, f"{base}/csv", f"{base}/checkpoint"))
    return sinks.read_csv_sink(spark, f"{base}/csv", R.ARRIVAL_SCHEMA)


def keep_latest(rows: DataFrame, base: str, view: T.StructType) -> DataFrame:
    """Stream keyed rows with their place in the topic into a table under `base`; returns the latest row of each key."""
    schema = T.StructType([view.fields[0], *ORDER_SCHEMA, *view.fields[1:]])
    sinks.run(sinks.stream_upsert(rows.select(*schema.names), f"{base}/table", f"{base}/checkpoint", key=schema.names[0]))
    return sinks.read_latest(rows.sparkSession, f"{base}/table", schema, schema.names[0]).select(*view.names)


def vehicle_table(stream: DataFrame, base: str) -> DataFrame:
    """Decode arrival messages into station-vehicle-time rows and keep the latest of each key."""
    decoded = R.decode_arrivals(R.topic_position(stream), keep=R.TOPIC_POSITION)
    return keep_latest(R.vehicle_keyed_rows(decoded, keep=R.TOPIC_POSITION), base, VEHICLE_SCHEMA)


def arrivals_to_keyed_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the arrivals topic into the station-vehicle-time keyed table; returns its rows."""
    return vehicle_table(arrival_messages_stream(spark, root), _out(spark, out, "arrivals-keyed"))


def consumer_keyed_cells(spark: SparkSession, root: str, out: str | None = None, now: str = NOW) -> DataFrame:
    """Stream the arrivals topic into the station-line-direction-time cells table; returns its rows."""
    cells = R.direction_keyed_cells(R.topic_position(arrival_messages_stream(spark, root)), now)
    return keep_latest(cells, _out(spark, out, "arrivals-cells"), CELLS_SCHEMA)


def responses_to_keyed_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish landed responses to a topic, then stream it into the keyed table; returns its rows."""
    base = _out(spark, out, "responses-keyed")
    publish_responses(spark, read_table(spark, root, "arrival_responses"), f"{base}/topic")
    return vehicle_table(topics.read_messages(spark, format="parquet", starting="earliest", path=f"{base}/topic"), base)


def stream_batch_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the arrivals topic, recording the decoded row count of every micro-batch."""
    base = _out(spark, out, "arrivals-counts")
    decoded = R.decode_arrivals(arrival_messages_stream(spark, root))
    sinks.run(sinks.batch_counts(decoded, f"{base}/counts", f"{base}/checkpoint"))
    return sinks.read_counts(spark, f"{base}/counts")


def keyed_store_scan(spark: SparkSession, root: str, out: str | None = None, limit: int = 20) -> DataFrame:
    """Build the keyed table, then scan its first rows in row-key order with the total row count."""
    return sinks.scan_keyed(arrivals_to_keyed_store(spark, root, out), limit)


def platform_service(stream: DataFrame, base: str) -> DataFrame:
    """Keep the latest word on every train in a table under `base`; returns trains per platform and hour."""
    decoded = R.decode_arrivals(R.topic_position(stream), keep=R.TOPIC_POSITION)
    return R.service_frequency(keep_latest(R.platform_calls(decoded), base, CALLS_SCHEMA))


def service_frequency(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the arrivals topic; returns how many trains each platform gets per hour and how far apart."""
    return platform_service(arrival_messages_stream(spark, root), _out(spark, out, "platform-calls"))


def append_log(rows: DataFrame, base: str, name: str) -> DataFrame:
    """Stream rows into the table `name` under `base`; returns all that it holds."""
    sinks.run(sinks.stream_to_parquet(rows, f"{base}/{name}", f"{base}/{name}-checkpoint"))
    return sinks.read_appended(rows.sparkSession, f"{base}/{name}", rows.schema)


def key_replacements(stream: DataFrame, base: str) -> DataFrame:
    """Log which message wrote which row key under `base`; returns how many messages replaced each key's first one.

    The log keeps every message's place in the topic, so copies and replays of a message count once.
    """
    place = ("topic", *R.TOPIC_POSITION[1:])
    decoded = R.decode_arrivals(R.topic_position(stream), keep=place)
    rows = R.vehicle_keyed_rows(decoded, keep=place).where("rowkey <> ''").select("rowkey", *place)
    return append_log(rows, base, "log").distinct().groupBy("rowkey").agg((F.count(F.lit(1)) - 1).alias("replacements"))


def keyed_store_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the arrivals topic; returns how often each row key of the keyed table was replaced."""
    return key_replacements(arrival_messages_stream(spark, root), _out(spark, out, "arrivals-history"))


def train_journeys(stream: DataFrame, base: str) -> DataFrame:
    """Log every word on a train's stops under `base`; returns the journeys they add up to."""
    return trains.journeys(append_log(trains.stops(stream), base, "stops"))


def vehicle_journeys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the arrivals topic; returns each train's journeys with its stops in order."""
    return train_journeys(arrival_messages_stream(spark, root), _out(spark, out, "journeys"))


def service_windows(stream: DataFrame, base: str) -> DataFrame:
    """Log under `base` which trains are in service, and late messages apart; returns trains per quarter of an hour and line."""
    seen = trains.sightings(stream)
    append_log(trains.late_messages(seen), base, "late")
    return trains.trains_in_service(append_log(trains.trains_seen(seen), base, "trains"))


def trains_in_service(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the arrivals topic; returns how many trains ran on each line in every quarter of an hour."""
    return service_windows(arrival_messages_stream(spark, root), _out(spark, out, "trains-in-service"))


def prediction_errors(stream: DataFrame, base: str) -> DataFrame:
    """Log every prediction under `base`; returns how far they were off by line and lead time."""
    return trains.prediction_accuracy(append_log(trains.predictions(stream), base, "predictions"))


def prediction_accuracy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the arrivals topic; returns how far arrival predictions were off by line and lead time."""
    return prediction_errors(arrival_messages_stream(spark, root), _out(spark, out, "predictions"))


def arrival_latency(spark: SparkSession, root: str) -> DataFrame:
    """How late arrival messages reached the landed topic, per station and line."""
    return R.arrival_latency(read_table(spark, root, "arrival_messages"))


# DuckDB statements of what the stream jobs hold at the end, over the landed tables.
_DECODED = """
WITH m AS (SELECT *, decode(value) AS v FROM arrival_messages),
k AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN json_type(v) END AS kind FROM m)
SELECT "timestamp" AS topic_timestamp, "partition" AS topic_partition, "offset" AS topic_offset, kind,
""" + ",\n".join(f"CASE WHEN kind = 'OBJECT' THEN json_extract_string(v, '$.{f}') END AS \"{f}\""
                 for f in R.ARRIVAL_FIELDS) + "\nFROM k"

ARRIVALS_TO_FILES_SQL = "SELECT " + ", ".join(f'"{f}"' for f in R.ARRIVAL_FIELDS) + f" FROM ({_DECODED}) d"

_VEHICLE_ROWS = f"""
SELECT concat_ws('_', "stationName", "vehicleId", "timestamp") AS rowkey, topic_timestamp, topic_partition,
       topic_offset, "stationName" AS station, "lineName" AS line, towards, "expectedArrival" AS arrival,
       "vehicleId" AS vehicle, "platformName" AS platform, direction, "destinationName" AS destination,
       "timeToStation" AS time_to_station
FROM ({_DECODED}) d
"""

_VIEW = "rowkey, station, line, towards, arrival, vehicle, platform, direction, destination, time_to_station"

ARRIVALS_TO_KEYED_STORE_SQL = f"""
SELECT {_VIEW} FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey
                               ORDER BY topic_timestamp DESC, topic_partition DESC, topic_offset DESC) AS rn
  FROM ({_VEHICLE_ROWS}) r WHERE rowkey <> '') t
WHERE rn = 1
"""

KEYED_STORE_SCAN_SQL = f"""
SELECT {_VIEW}, (SELECT count(*) FROM ({ARRIVALS_TO_KEYED_STORE_SQL}) a) AS total_rows
FROM ({ARRIVALS_TO_KEYED_STORE_SQL}) b ORDER BY rowkey LIMIT 20
"""

_CELLS = ", ".join(f"coalesce(\"{f}\", '') AS \"{f}\"" for f in R.CELL_FIELDS)

CONSUMER_KEYED_CELLS_SQL = f"""
SELECT rowkey, {", ".join(f'"{f}"' for f in R.CELL_FIELDS)} FROM (
  SELECT concat_ws('_', coalesce("stationName", 'unknown'), coalesce("lineName", 'unknown'),
                   coalesce(direction, 'unknown'), coalesce("timestamp", '{NOW}')) AS rowkey, {_CELLS},
         row_number() OVER (PARTITION BY concat_ws('_', coalesce("stationName", 'unknown'),
                                 coalesce("lineName", 'unknown'), coalesce(direction, 'unknown'),
                                 coalesce("timestamp", '{NOW}'))
                            ORDER BY topic_timestamp DESC, topic_partition DESC, topic_offset DESC) AS rn
  FROM ({_DECODED}) d WHERE kind = 'OBJECT') t
WHERE rn = 1
"""

RESPONSES_TO_KEYED_STORE_SQL = f"""
WITH r AS (SELECT response_id, requested_at, body FROM arrival_responses
           WHERE body IS NOT NULL AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
e AS (SELECT response_id, requested_at, pos, json_extract(body, '$[' || pos || ']') AS a
      FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM r) x),
f AS (SELECT response_id, requested_at, pos,
             json_extract_string(a, '$.stationName') AS s, json_extract_string(a, '$.lineName') AS l,
             json_extract_string(a, '$.towards') AS tw, json_extract_string(a, '$.expectedArrival') AS ea,
             json_extract_string(a, '$.vehicleId') AS vh, json_extract_string(a, '$.platformName') AS pl,
             json_extract_string(a, '$.direction') AS dr, json_extract_string(a, '$.destinationName') AS ds,
             json_extract_string(a, '$.timestamp') AS ts, json_extract_string(a, '$.timeToStation') AS tt
      FROM e)
SELECT rowkey, station, line, towards, arrival, vehicle, platform, direction, destination, time_to_station FROM (
  SELECT concat_ws('_', s, vh, ts) AS rowkey, s AS station, l AS line, tw AS towards, ea AS arrival,
         vh AS vehicle, pl AS platform, dr AS direction, ds AS destination, tt AS time_to_station,
         row_number() OVER (PARTITION BY concat_ws('_', s, vh, ts)
                            ORDER BY requested_at DESC, response_id DESC, pos DESC) AS rn
  FROM f) t
WHERE rn = 1 AND rowkey <> ''
"""

_LATE = "count(*) FILTER (WHERE delay >= 3600000000)"

ARRIVAL_LATENCY_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM arrival_messages),
k AS (SELECT "timestamp" AS topic_ts, decode(value) AS v FROM m),
o AS (SELECT topic_ts, v, CASE WHEN v IS NOT NULL AND json_valid(v) THEN json_type(v) END AS kind FROM k),
d AS (SELECT json_extract_string(v, '$.stationName') AS station, json_extract_string(v, '$.lineName') AS line,
             epoch_us(topic_ts) - epoch_us(try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ)) AS delay
      FROM o WHERE kind = 'OBJECT')
SELECT station, line, count(*) AS messages, {_LATE} AS late_messages,
       {exact_round(_LATE + " * 100", "count(*)", 2)} AS late_pct,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d WHERE delay IS NOT NULL
GROUP BY station, line
"""
