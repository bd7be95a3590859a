"""Travel over the network of stations and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.common import current
from turnstile.session import ensure_checkpoint_dir
from turnstile.star import Star


def largest_interchange(links: DataFrame) -> DataFrame:
    """The station with the most lines, as one row; on a tie the one with the smallest id."""
    lines = links.groupBy("station_id").agg(F.countDistinct("line_id").alias("lines"))
    return lines.orderBy(F.desc("lines"), "station_id").limit(1).select("station_id")


def fewest_changes(star: Star, start: DataFrame | None = None) -> DataFrame:
    """Every station with the fewest changes of line needed to reach it: `station_id`, `station_name`, `changes`.

    Travel begins at the stations in `start` (default: the largest interchange) and uses current links whose station
    and line exist. `changes` is NULL for stations out of reach. The search moves outwards one change at a time: from
    the lines reached last to their stations, and from there to lines not reached yet. Each step costs a pass over the
    links, and only lines are remembered, so there are as many steps as the farthest station needs changes.
    """
    ensure_checkpoint_dir(star.stations.sparkSession)
    links = (current(star.links).join(star.stations.select("station_id"), "station_id", "left_semi")
             .join(star.lines.select("line_id"), "line_id", "left_semi").select("station_id", "line_id").distinct().checkpoint())
    stations = largest_interchange(links) if start is None else start.select("station_id")
    reached = links.join(stations, "station_id", "left_semi").select("line_id").distinct().withColumn("changes", F.lit(0).cast("long"))
    reached = reached.checkpoint()
    changes = 0
    while not (newest := reached.where(F.col("changes") == changes)).isEmpty():
        changes += 1
        on_them = links.join(newest, "line_id", "left_semi").select("station_id").distinct()
        more = links.join(on_them, "station_id", "left_semi").select("line_id").distinct().join(reached, "line_id", "left_anti")
        reached = reached.union(more.withColumn("changes", F.lit(changes).cast("long"))).checkpoint()
    fewest = links.join(reached, "line_id").groupBy("station_id").agg(F.min("changes").alias("changes"))
    return star.stations.select("station_id", "station_name").join(fewest, "station_id", "left")
