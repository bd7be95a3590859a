"""Pure transforms of arrival data; each works on batch and streaming DataFrames alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions import round_ratio

# The 13 arrival fields kept from each service object, in message order.
ARRIVAL_FIELDS = ("id", "stationName", "lineName", "towards", "expectedArrival", "vehicleId", "platformName",
                  "direction", "destinationName", "timestamp", "timeToStation", "currentLocation", "timeToLive")

ARRIVAL_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in ARRIVAL_FIELDS])

# Keyed-row columns and the arrival field each one holds.
VEHICLE_COLUMNS = (
    ("station", "stationName"),
    ("line", "lineName"),
    ("towards", "towards"),
    ("arrival", "expectedArrival"),
    ("vehicle", "vehicleId"),
    ("platform", "platformName"),
    ("direction", "direction"),
    ("destination", "destinationName"),
    ("time_to_station", "timeToStation"),
)

# Cells of the station-line-direction table.
CELL_FIELDS = ("stationName", "lineName", "towards", "expectedArrival", "platformName", "direction",
               "timeToStation", "vehicleId")

# A message's place in the topic, under names that do not clash with the arrival's own fields.
TOPIC_POSITION = ("topic_timestamp", "topic_partition", "topic_offset")
_END = "end of value"


def _complete(value: Column, schema: T.DataType, end: str) -> Column:
    """The parsed value if the whole text is one JSON value of the schema, else NULL.

    The parser stops at the end of the first value and ignores what follows. So the text is
    parsed as the first of two elements, and only counts when the second one is found.
    """
    pair = F.from_json(F.concat(F.lit("["), value, F.lit(f",{end}]")), T.ArrayType(schema))
    last = pair[1] if isinstance(schema, T.StructType) else pair[1][0]
    return F.when((F.size(pair) == 2) & (last["id"] == _END), pair[0])


def _object(value: Column) -> Column:
    return _complete(value, ARRIVAL_SCHEMA, f'{{"id":"{_END}"}}')


def topic_position(messages: DataFrame) -> DataFrame:
    """Rename the topic's timestamp, partition and offset to their TOPIC_POSITION names."""
    return messages.withColumnsRenamed({"timestamp": "topic_timestamp", "partition": "topic_partition",
                                        "offset": "topic_offset"})


def explode_payloads(df: DataFrame, column: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per arrival of each response that is a complete JSON array.

    Error objects, NULL and cut-off bodies give nothing. Numbers in string fields
    become their decimal text; `pos` is the arrival's position in its array.
    """
    body = F.col(column)
    parsed = _complete(body, T.ArrayType(ARRIVAL_SCHEMA), f'[{{"id":"{_END}"}}]')
    arrays = df.where(body.rlike(r"^\s*\[")).select(*keep, parsed.alias("_arr")).where(F.col("_arr").isNotNull())
    rows = arrays.select(*keep, F.posexplode("_arr").alias("pos", "_a"))
    return rows.select(*keep, "pos", *[F.col(f"_a.{f}").alias(f) for f in ARRIVAL_FIELDS])


def encode_messages(df: DataFrame, key: str = "id", missing_key: str | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed messages: key is the id as text; value is the row's non-NULL arrival fields as JSON."""
    k = F.col(key).cast("string")
    if missing_key is not None:
        k = F.coalesce(k, F.lit(missing_key))
    value = F.to_json(F.struct(*[F.col(f) for f in ARRIVAL_FIELDS]))
    return df.select(*keep, k.alias("key"), value.alias("value"))


def _value_text(col: str = "value") -> Column:
    return F.col(col).cast("string")


def decode_arrivals(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 13 arrival fields of each message as text; a value that is not a JSON object gives all NULLs.

    Extra fields are dropped. `keep` carries message columns such as the topic
    position used to order messages.
    """
    data = _object(_value_text())
    return messages.select(*keep, data.alias("_d")).select(*keep, *[F.col(f"_d.{f}").alias(f)
                                                                     for f in ARRIVAL_FIELDS])


def vehicle_keyed_rows(arrivals: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows keyed by station, vehicle and time joined with '_' (NULL parts skipped)."""
    rowkey = F.concat_ws("_", "stationName", "vehicleId", "timestamp")
    return arrivals.select(*keep, rowkey.alias("rowkey"), *[F.col(src).alias(dst) for dst, src in VEHICLE_COLUMNS])


def _field_or(f: str, default: str) -> Column:
    return F.coalesce(F.col(f"_d.{f}"), F.lit(default))


def direction_keyed_cells(messages: DataFrame, now: str, keep: tuple[str, ...] = TOPIC_POSITION) -> DataFrame:
    """Cells keyed by station, line, direction and time; messages that are not JSON objects are skipped.

    An absent station, line or direction is 'unknown' and an absent time is `now`;
    absent cells hold ''. Different trains sharing a key overwrite each other.
    """
    objects = messages.select(*keep, _object(_value_text()).alias("_d")).where(F.col("_d").isNotNull())
    rowkey = F.concat_ws("_", _field_or("stationName", "unknown"), _field_or("lineName", "unknown"),
                         _field_or("direction", "unknown"), _field_or("timestamp", now))
    return objects.select(*keep, rowkey.alias("rowkey"), *[_field_or(f, "").alias(f) for f in CELL_FIELDS])


LATE_AFTER_SECONDS = 3600


def arrival_latency(messages: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per station and line: distinct messages, how many reached the topic late, and the largest delay.

    The delay is the topic timestamp minus the arrival's own timestamp. Copies of a
    message (same topic, partition and offset) count once; messages that are not
    JSON objects or whose own timestamp does not parse are left out.
    """
    distinct = messages.dropDuplicates(["topic", "partition", "offset"])
    decoded = decode_arrivals(topic_position(distinct), keep=("topic_timestamp",))
    own = F.expr("try_cast(`timestamp` AS TIMESTAMP)")
    # The topic time is a zone-less UTC wall time; turn it into an instant whatever the session zone.
    topic_time = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("topic_timestamp")).cast("timestamp")
    delay = F.unix_micros(topic_time) - F.unix_micros(own)
    rows = decoded.select("stationName", "lineName", delay.alias("_delay")).where(F.col("_delay").isNotNull())
    per = rows.groupBy(F.col("stationName").alias("station"), F.col("lineName").alias("line")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_delay") >= late_after_seconds * 1_000_000).alias("late_messages"),
        F.max("_delay").alias("_max"))
    return per.select("station", "line", "messages", "late_messages",
                      round_ratio(F.col("late_messages") * 100, F.col("messages"), 2).alias("late_pct"),
                      F.floor(F.col("_max") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"))


def platform_calls(arrivals: DataFrame, keep: tuple[str, ...] = TOPIC_POSITION) -> DataFrame:
    """Trains expected at a platform: `call` (the arrival's id), station, line, platform and `expected` in epoch seconds.

    Rows without an id, station, line, platform or a valid expected time are left out.
    """
    written = F.col("expectedArrival").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")
    expected = F.when(written, F.unix_seconds(F.expr("try_cast(expectedArrival AS TIMESTAMP)")))
    calls = arrivals.select(F.concat(F.lit("call "), F.col("id")).alias("call"), *keep, F.col("stationName").alias("station"),
                            F.col("lineName").alias("line"), F.col("platformName").alias("platform"), expected.alias("expected"))
    return calls.dropna(subset=["call", "station", "line", "platform", "expected"])


def service_frequency(calls: DataFrame) -> DataFrame:
    """Per UTC hour and platform: the number of trains and the mean seconds between them, NULL for a single one."""
    hour = F.floor(F.col("expected") / 3600).cast("int")
    per = calls.groupBy(hour.alias("_hour"), "station", "line", "platform").agg(
        F.count(F.lit(1)).alias("trains"), (F.max("expected") - F.min("expected")).cast("double").alias("_span"))
    return per.select(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, _hour)").alias("service_hour"),
                      "station", "line", "platform", "trains",
                      F.when(F.col("trains") > 1, F.col("_span") / (F.col("trains") - 1)).alias("average_gap_seconds"))
