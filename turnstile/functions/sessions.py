"""Sessions: runs of events with no long gap between one and the next.

A window over all events of a key puts them into one task, and one key can hold a third of all events. So events are
numbered within short spans of time instead. A summary with one row per key and span says what each span takes over
from the spans before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_SECONDS = 3600


def sessions(events: DataFrame, keys: Sequence[str], time: str, tie: str, gap_seconds: int,
             span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Add `session_start`, the event's `place` in its session (from 1) and the seconds `since_last` event, NULL for the first.

    `time` is in whole seconds. Events of a key are ordered by it, then by `tie`. One that comes more than
    `gap_seconds` after the one before starts a session. Keys and times must not be NULL.
    """
    group = [*keys, "_span"]
    events = events.withColumn("_span", F.floor(F.col(time) / span_seconds))
    inside, earlier = Window.partitionBy(*group).orderBy(time, tie), Window.partitionBy(*keys).orderBy("_span")
    spans = events.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"), F.max(time).alias("_end")).select(
        *group, F.lag("_end").over(earlier).alias("_end_before"), (F.sum("_size").over(earlier) - F.col("_size")).alias("_before"))
    numbered = events.withColumns({"_row": F.row_number().over(inside), "_last": F.lag(time).over(inside)}).join(spans, group)
    since = F.col(time) - F.coalesce("_last", "_end_before")
    starts = F.when(since.isNull() | (since > gap_seconds), F.struct((F.col("_before") + F.col("_row")).alias("number"), F.col(time).alias("at")))
    marked = numbered.withColumns({"_since": since, "_start": starts})
    carried = marked.groupBy(*group).agg(F.max("_start").alias("_newest")).select(
        *group, F.last("_newest", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    own = F.coalesce(F.last("_start", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)), F.col("_carried"))
    found = marked.join(carried, group).withColumn("_own", own)
    columns = [c for c in events.columns if c != "_span"]
    return found.select(*columns, F.col("_own.at").alias("session_start"),
                        (F.col("_before") + F.col("_row") - F.col("_own.number") + 1).alias("place"),
                        F.when(F.col("_start").isNull(), F.col("_since")).alias("since_last"))
