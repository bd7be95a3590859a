"""What the arrivals topic tells about trains: journeys, trains in service and how good predictions are.

The streams decode messages and append them to Parquet tables; Spark's file sink and checkpoint make that free of loss
and repeats. What a message means never depends on the batch it came in, so reports read from the tables are the same
however the stream was cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.latest import latest_per_key
from turnstile.functions.sessions import sessions
from turnstile.streaming.arrivals import TOPIC_POSITION, decode_arrivals, topic_position

MESSAGE = ("topic", *TOPIC_POSITION)
JOURNEY_GAP_SECONDS = 30 * 60
LATE_AFTER = "1 hour"
SERVICE_WINDOW_SECONDS = 15 * 60
#: How far topic times may fall back behind the newest one. State is kept as long.
DISORDER = "30 days"
LEAD_STEP_SECONDS = 5 * 60


def written_time(text: str, fraction: bool = False) -> Column:
    """Microseconds since 1970 of a time written like 2026-03-02T05:10:00Z; NULL for anything else."""
    pattern = rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d{r'(\.\d+)?' if fraction else ''}Z\z"
    return F.when(F.col(text).rlike(pattern), F.unix_micros(F.expr(f"try_cast(`{text}` AS TIMESTAMP)")))


def utc(seconds: str) -> Column:
    """The zone-less UTC timestamp of seconds since 1970."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds})")


def _whole_seconds(micros: Column) -> Column:
    return F.floor(micros / 1_000_000).cast("long")


def _decoded(messages: DataFrame) -> DataFrame:
    return decode_arrivals(topic_position(messages), keep=MESSAGE)


def stops(messages: DataFrame) -> DataFrame:
    """Every complete word on a train's stop: `id`, its place in the topic, `line`, `vehicle`, `station`, `expected` (seconds)."""
    rows = _decoded(messages).select("id", *TOPIC_POSITION, F.col("lineName").alias("line"), F.col("vehicleId").alias("vehicle"),
                                     F.col("stationName").alias("station"), _whole_seconds(written_time("expectedArrival")).alias("expected"))
    return rows.dropna(subset=["id", "line", "vehicle", "station", "expected"])


def journeys(stop_log: DataFrame, gap_seconds: int = JOURNEY_GAP_SECONDS) -> DataFrame:
    """The stops of every train in order, cut into journeys where the train wasn't seen for `gap_seconds`.

    The latest message on a stop counts. `running_seconds` is the time since the stop before, NULL for a journey's first.
    """
    final = latest_per_key(stop_log, "id", TOPIC_POSITION)
    return sessions(final, ["line", "vehicle"], "expected", "id", gap_seconds).select(
        "line", "vehicle", utc("session_start").alias("journey_start"), F.col("place").alias("stop_number"), "station",
        utc("expected").alias("arrival"), F.col("since_last").alias("running_seconds"))


def sightings(messages: DataFrame) -> DataFrame:
    """Every word on a train at work: the message's place, `line`, `vehicle`, the `window_start` it was made in, and whether it is `late`."""
    made = _whole_seconds(written_time("timestamp", fraction=True))
    rows = _decoded(messages).select(*MESSAGE, F.col("lineName").alias("line"), F.col("vehicleId").alias("vehicle"), made.alias("made"))
    late = F.col("topic_timestamp").cast("timestamp_ntz") >= utc("made") + F.expr(f"INTERVAL {LATE_AFTER}")
    start = F.col("made") - F.pmod("made", F.lit(SERVICE_WINDOW_SECONDS))
    return (rows.dropna(subset=["line", "vehicle", "made"]).withColumn("start", start)
            .select(*MESSAGE, "line", "vehicle", utc("start").alias("window_start"), late.alias("late"),
                    F.col("topic_timestamp").cast("timestamp").alias("clock")))


def trains_seen(seen: DataFrame, disorder: str = DISORDER) -> DataFrame:
    """Each train once per window, as soon as it is seen; late messages don't count.

    A message made in a window is late from an hour after it, so the window closes then. The topic's own clock, not
    the trains', tells when state can go: after `disorder`, by which topic times may be out of order.
    """
    return (seen.where("not late").withWatermark("clock", disorder)
            .dropDuplicatesWithinWatermark(["window_start", "line", "vehicle"]).select("window_start", "line", "vehicle"))


def late_messages(seen: DataFrame, disorder: str = DISORDER) -> DataFrame:
    """Each late message once, however often the topic repeats it."""
    return seen.where("late").withWatermark("clock", disorder).dropDuplicatesWithinWatermark(
        ["topic", *TOPIC_POSITION[1:]]).drop("late", "clock")


def trains_in_service(seen: DataFrame) -> DataFrame:
    """Trains per window and line, from what `trains_seen` has written so far."""
    return seen.distinct().groupBy("window_start", "line").agg(F.count(F.lit(1)).alias("trains"))


def predictions(messages: DataFrame) -> DataFrame:
    """Every dated prediction: the message's place, `id`, `line`, when it was `made` (seconds) and what it `expected` (microseconds)."""
    rows = _decoded(messages).select(*MESSAGE, "id", F.col("lineName").alias("line"),
                                     _whole_seconds(written_time("timestamp", fraction=True)).alias("made"),
                                     written_time("expectedArrival", fraction=True).alias("expected"))
    return rows.dropna(subset=["id", "line", "made", "expected"])


def prediction_accuracy(prediction_log: DataFrame) -> DataFrame:
    """How far predictions were off, per `line` and by how many minutes before the arrival they were made (steps of five).

    The last message on a train's stop tells when it arrived; the earlier ones are the predictions. Errors are above 0
    where a train came earlier than predicted.
    """
    order = ["made", *TOPIC_POSITION, "topic"]
    distinct = prediction_log.dropDuplicates(["topic", *TOPIC_POSITION[1:]])
    last = distinct.groupBy("id").agg(F.max(F.struct(*order, "expected")).alias("last"))
    place = F.struct(*order)
    earlier = distinct.join(last, "id").where(place < F.struct(*[F.col(f"last.{c}").alias(c) for c in order]))
    lead, error = F.col("last.expected") - F.col("made") * 1_000_000, F.col("expected") - F.col("last.expected")
    step = (F.floor(lead / (LEAD_STEP_SECONDS * 1_000_000)) * (LEAD_STEP_SECONDS // 60)).cast("long")
    return earlier.where(lead >= 0).groupBy("line", step.alias("lead_minutes")).agg(
        F.count(F.lit(1)).alias("predictions"), (F.sum(error) / F.count(F.lit(1)) / 1_000_000).alias("average_error_seconds"),
        (F.sum(F.abs(error)) / F.count(F.lit(1)) / 1_000_000).alias("average_absolute_error_seconds"))
