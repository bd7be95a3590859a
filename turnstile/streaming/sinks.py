"""Stream sinks: CSV and Parquet files, a keyed table where the latest row wins, and per-batch counts.

Every sink keeps its progress in a checkpoint folder, so a restarted query resumes
where it stopped. The file sink's own commit log gives exactly-once files, and a batch
replayed by the counting sink overwrites its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from turnstile.functions.latest import latest_per_key
from turnstile.sources.files import CSV, NULL_MARK

SINK_CSV = dict(CSV, nullValue=NULL_MARK)  # an empty field stays apart from NULL


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
    return query


def stream_to_csv(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Append each micro-batch to CSV files with a header; resumes from its checkpoint."""
    writer = stream.writeStream.format("csv").outputMode("append").options(**SINK_CSV).option("header", True) \
        .option("path", path).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time)


def stream_to_parquet(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Append each micro-batch to Parquet files; resumes from its checkpoint.

    A batch has its own folder, which a replay overwrites. Folders are named after the query as well, so a query with
    a new checkpoint adds to the table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # the id that Spark gave the query when it made the checkpoint; restarts keep it
        query_id = batch.sparkSession.read.json(f"{checkpoint}/metadata").first()["id"]
        batch.write.mode("overwrite").parquet(f"{path}/{query_id}/{batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows that `stream_to_parquet` has written to `path`."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def read_csv_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a CSV sink has committed, read back with its header."""
    return spark.read.schema(schema).options(**SINK_CSV).option("header", True).option("multiLine", True).csv(path)


def stream_upsert(stream: DataFrame, path: str, checkpoint: str, key: str = "rowkey", available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Append the rows of a keyed table; rows with a NULL or empty key are rejected.

    Appending costs a batch its own size. Which row of a key is the latest is decided on reading, by columns that
    say so, so neither repeats nor the order of batches matter. See `read_latest`.
    """
    return stream_to_parquet(stream.where(F.col(key) != ""), path, checkpoint, available_now, processing_time)


def read_latest(spark: SparkSession, path: str, schema: T.StructType, key: str = "rowkey",
                order_by: Sequence[str] = ("topic_timestamp", "topic_partition", "topic_offset")) -> DataFrame:
    """The keyed table at `path`: of each key the row that is greatest by `order_by`."""
    return latest_per_key(read_appended(spark, path, schema), key, order_by).select(*schema.names)


COUNT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("count", T.LongType())])


def batch_counts(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Record (batch_id, count) for every non-empty micro-batch.

    Each batch writes its own folder, replaced on a replay, so a batch is never
    recorded twice.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        counted = batch.agg(F.count(F.lit(1)).alias("count")) \
            .select(F.lit(batch_id).cast("long").alias("batch_id"), "count").where(F.col("count") > 0)
        counted.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The recorded (batch_id, count) rows."""
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{path}/batch=*").select("batch_id", "count")


def scan_keyed(table: DataFrame, limit: int | None = None, key: str = "rowkey") -> DataFrame:
    """A keyed table in key order (UTF-8 byte order), optionally its first `limit` rows, with its full row count on every row."""
    total = table.count()
    ordered = table.orderBy(key)
    return (ordered if limit is None else ordered.limit(limit)).withColumn("total_rows", F.lit(total).cast("long"))
