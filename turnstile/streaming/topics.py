"""Topics: publish keyed messages and subscribe to them.

Kafka is the production transport. Where there is no broker, messages are plain files
with Kafka's columns, read as a stream of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.schemas import MESSAGE_SCHEMA

def in_key_order(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Give all messages of a key to one task, in order, since Kafka keeps the order in which a producer sends a key.

    Messages without a key have no order in Kafka and are spread by value.
    """
    return messages.repartition(F.coalesce("key", "value")).sortWithinPartitions(*order_by) if order_by else messages


def publish_messages(df: DataFrame, format: str = "kafka", topic: str = "arrivals", path: str | None = None,
                     order_by: Sequence[str] = (), **options) -> None:
    """Write messages with a `key` and a `value` to a topic, as UTF-8 bytes.

    format='kafka' hands them to the Kafka sink (options carry the brokers), each key's in `order_by` order. Any
    other format appends them to files at `path`. There the messages' order is what their `timestamp` and `offset`
    say, which `df` must then have.
    """
    binary = [F.col(c).cast("binary").alias(c) for c in ("key", "value")]
    if format == "kafka":
        messages = df.select(*binary, *[c for c in order_by if c not in ("key", "value")])
        in_key_order(messages, order_by).select("key", "value").write.format("kafka").option("topic", topic).options(**options).save()
        return
    if path is None:
        raise ValueError("messages in files need a path")
    rows = df.select(*binary, F.lit(topic).alias("topic"), F.lit(0).alias("partition"), "offset", "timestamp")
    rows.write.mode("append").format(format).options(**options).save(path)


def read_messages(spark: SparkSession, format: str = "kafka", starting: str = "latest", topic: str = "arrivals",
                  path: str | None = None, **options) -> DataFrame:
    """Subscribe to a topic as a stream of Kafka-shaped messages.

    Files are always read from the earliest message; their options (such as
    maxFilesPerTrigger) pass through.
    """
    if format == "kafka":
        return spark.readStream.format("kafka").option("subscribe", topic) \
            .option("startingOffsets", starting).options(**options).load()
    if path is None:
        raise ValueError("messages in files need a path")
    if starting != "earliest":
        raise ValueError("files can only be read from the earliest message")
    return spark.readStream.schema(MESSAGE_SCHEMA).format(format).options(**options).load(path)


def read_topic(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Messages in files, as a batch."""
    return spark.read.schema(MESSAGE_SCHEMA).format(format).load(path)
