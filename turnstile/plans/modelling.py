"""Jobs that model the raw station sheet into the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import model as M
from turnstile.star import read_table


def _sheet(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_sheet")


def model_networks(spark: SparkSession, root: str) -> DataFrame:
    """The network dimension modelled from the station sheet."""
    return M.build_networks(_sheet(spark, root))


def model_lines(spark: SparkSession, root: str) -> DataFrame:
    """The line dimension modelled from the sheet's comma lists."""
    return M.build_lines(_sheet(spark, root))


def model_stations(spark: SparkSession, root: str) -> DataFrame:
    """The station dimension: one row per sheet row."""
    raw = _sheet(spark, root)
    return M.build_stations(M.number_sheet(raw), M.build_networks(raw))


def model_station_lines(spark: SparkSession, root: str) -> DataFrame:
    """The station-line bridge: one link per listed line token."""
    raw = _sheet(spark, root)
    return M.build_station_lines(M.number_sheet(raw), M.build_lines(raw), effective_from="2017-01-01")


def model_passenger_facts(spark: SparkSession, root: str) -> DataFrame:
    """Annual passenger facts unpivoted from the sheet's yearly columns."""
    raw = _sheet(spark, root)
    return M.build_facts(M.number_sheet(raw), M.build_dates(spark, 2007, 2021),
                         data_source="Official Counts", first=2007, last=2021)
