"""Every version of a station, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.schemas import AUDIT_COLUMNS


def station_history(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """The station's columns as they were from `valid_from` up to `valid_to` (NULL: until now).

    Both tables say how a station looked from `updated_at` on; NULL comes before all times. Where
    several rows share a station and time, an update beats the station table, then the row that sorts
    last on all columns wins. A row that changes nothing but audit times starts no version. Repeated
    rows are combined before the shuffle, so applying updates again changes nothing.
    """
    columns = stations.columns
    rows = stations.withColumn("_source", F.lit(0)).unionByName(updates.select(*columns, F.lit(1).alias("_source")))
    newest = (rows.groupBy("station_id", "updated_at")
              .agg(F.max(F.struct("_source", *columns)).alias("_row")).select("_row.*"))

    by_time = Window.partitionBy("station_id").orderBy(F.asc_nulls_first("updated_at"))
    state = F.struct(*[c for c in columns if c not in AUDIT_COLUMNS])
    starts = newest.withColumn("_changed", ~F.lag(state).over(by_time).eqNullSafe(state)).where("_changed")
    last = F.lead(F.lit(True)).over(by_time).isNull()
    return starts.select(*[c for c in columns if c not in AUDIT_COLUMNS], F.col("updated_at").alias("valid_from"),
                         F.lead("updated_at").over(by_time).alias("valid_to"), last.alias("is_current"))


def records_as_loaded(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Every passenger record with its station's details as they stood when the record was loaded.

    `versions` are those of `station_history`. A record meets the one version valid at its `created_at`, so changes
    made later never alter its row. Its station columns are NULL where the station or the time is unknown, or
    comes before the station's first version. Copies of a record count once.

    The join key is the station; the validity range only picks among its versions. So a station with very many
    records can be split over tasks, and no record is copied.
    """
    details = versions.select(F.col("station_id").alias("_station"), "station_name", "network_id", "is_active", "valid_from",
                              "valid_to")
    valid = ((F.col("station_id") == F.col("_station")) & F.col("created_at").isNotNull()
             & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("created_at")))
             & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))))
    return records.dropDuplicates(["entry_exit_id"]).join(details, valid, "left").select(
        "entry_exit_id", "station_id", "date_id", "total_entry_exit", "station_name", "network_id", "is_active", "valid_from")
