"""The warehouse star: four dimensions, the station-line bridge and the passenger fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from turnstile.schemas import READ_SCHEMAS

TABLES = ("dim_networks", "dim_lines", "dim_stations", "dim_date",
          "fact_station_lines", "fact_passenger_entry_exit")


@dataclass
class Star:
    networks: DataFrame
    lines: DataFrame
    stations: DataFrame
    dates: DataFrame
    links: DataFrame
    facts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The six tables under their warehouse names, parents first."""
        return dict(zip(TABLES, (self.networks, self.lines, self.stations, self.dates,
                                 self.links, self.facts)))

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Star":
        return cls(*(tables[t] for t in TABLES))


def read_table(spark: SparkSession, root: str, name: str, suffix: str = ".parquet",
               declared: bool = True) -> DataFrame:
    """Read `<root>/<name><suffix>` as Parquet.

    Known tables are read with their declared schema: the files' footers need not be
    read while planning, and a file whose types differ fails loudly instead of
    changing the plan.
    """
    reader = spark.read
    if declared and name in READ_SCHEMAS:
        reader = reader.schema(READ_SCHEMAS[name])
    return reader.parquet(f"{root}/{name}{suffix}")


def read_star(spark: SparkSession, root: str, suffix: str = ".parquet", declared: bool = True) -> Star:
    """Read the six tables stored as Parquet at `<root>/<table><suffix>`."""
    return Star.from_tables({t: read_table(spark, root, t, suffix, declared) for t in TABLES})
