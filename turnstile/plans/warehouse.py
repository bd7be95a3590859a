"""Warehouse jobs that write: model the sheet, export and snapshot tables, catalog reports, ETL.

Outputs go under `out`, or under a fresh folder in the session's checkpoint folder
when none is given. Each job returns a small DataFrame describing what it wrote,
read back from storage, or the rows it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import analytics as A
from turnstile.operators import model as M
from turnstile.operators import percentiles
from turnstile.operators import quality as Q
from turnstile.operators import text as T
from turnstile.operators import views as V
from turnstile.operators.quarantine import BROKEN_RULE, quarantine, quarantine_counts
from turnstile.concurrent import run_all
from turnstile.schemas import BY_NAME, WAREHOUSE
from turnstile.session import ensure_checkpoint_dir, scratch_path
from turnstile.sources import catalog, files, jdbc
from turnstile.star import TABLES, Star, read_star, read_table


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or scratch_path(spark, name)


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def write_star(tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write each table as Parquet under `out`, replacing earlier versions; count what landed."""
    spark = next(iter(tables.values())).sparkSession
    run_all({name: (lambda df=df, name=name: df.write.mode("overwrite").parquet(f"{out}/{name}"))
             for name, df in tables.items()})
    return Q.row_counts({name: spark.read.parquet(f"{out}/{name}") for name in tables})


def sheet_to_star(spark: SparkSession, root: str, out: str | None = None, first: int = 2007, last: int = 2021,
                  effective_from: str = "2017-01-01", data_source: str = "Official Counts") -> DataFrame:
    """Model the station sheet into the six warehouse tables and write them."""
    raw = read_table(spark, root, "station_sheet")
    tables = M.build_star(raw, first, last, effective_from, data_source)
    return write_star(tables, _out(spark, out, "star"))


def word_count_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word counts, most frequent first, written as one CSV file with a header.

    The counts (one row per distinct word) are checkpointed once, so the file and the
    returned rows come from one pass over the text.
    """
    ensure_checkpoint_dir(spark)
    counts = T.word_counts(read_table(spark, root, "text_lines")).checkpoint(eager=True)
    files.write_csv(counts, _out(spark, out, "word-counts"), header=True, single_file=True)
    return counts.orderBy(F.desc("count"), F.asc("word"))


def partitioned_fact_write(spark: SparkSession, root: str, database: str = "warehouse",
                           table: str = "fact_passenger_by_year", location: str | None = None) -> DataFrame:
    """The passenger fact in a catalog table partitioned by its period's year."""
    star = read_star(spark, root)
    catalog.create_database(spark, database, location or scratch_path(spark, f"{database}.db"))
    return catalog.write_partitioned(star.facts, star.dates, f"`{database}`.`{table}`", by="year")


def incremental_merge(spark: SparkSession, root: str, out: str | None = None,
                      last_value: str = "2025-12-01 00:00:00") -> DataFrame:
    """Merge station changes since `last_value` into the station snapshot as a new version."""
    snapshot = read_table(spark, root, "dim_stations")
    extract = read_table(spark, root, "station_updates")
    merged, _ = jdbc.import_merge(_out(spark, out, "stations-snapshot"), extract, "updated_at", last_value,
                                  "station_id", initial=snapshot)
    return merged


def export_verified(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Snapshot the six tables as CSV with headers and verify the landed counts."""
    return jdbc.export_verified(read_star(spark, root).tables(), _out(spark, out, "export"))


def register_star_files(spark: SparkSession, root: str, database: str, location: str | None = None) -> None:
    """Expose the Parquet files of the six tables as external catalog tables."""
    catalog.create_database(spark, database, location or scratch_path(spark, f"{database}.db"))
    catalog.register_files(spark, database, {t: f"{root}/{t}.parquet" for t in TABLES})


def ridership_reports(star: Star) -> dict[str, DataFrame]:
    """The four ridership results: busiest station-years, station performance, line coverage, growth."""
    return {
        "top_station_years": A.top_station_years(star),
        "station_performance": A.station_performance(star),
        "line_coverage": A.line_coverage(star),
        "yearly_growth": A.yearly_growth(star),
    }


def sample_queries(star: Star) -> dict[str, DataFrame]:
    """The warehouse's ten report queries."""
    return {
        "top_stations": A.top_stations(star, year=2019, n=10),
        "line_coverage": A.line_coverage(star),
        "yearly_totals": A.yearly_totals(star),
        "interchange_hubs": A.interchange_hubs(star),
        "night_coverage": A.night_coverage(star),
        "growth_between": A.growth_between(star),
        "service_distribution": A.service_distribution(star),
        "average_per_station": A.average_per_station(star),
        "consistent_stations": A.consistent_stations(star),
        "quality_issues": Q.quality_issues(star),
    }


def save_reports(spark: SparkSession, reports: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write each result as Parquet and return (report, path, rows) read back from storage."""
    run_all({name: (lambda df=df, name=name: files.save_result(df, f"{out}/{name}"))
             for name, df in reports.items()})
    return _union([spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("report"), F.lit(f"{out}/{name}").alias("path"), "rows")
                   for name in reports])


def ridership_report(spark: SparkSession, root: str, out: str | None = None,
                     database: str = "ridership") -> DataFrame:
    """Load the star through the catalog and write the four ridership results as Parquet."""
    register_star_files(spark, root, database)
    star = catalog.load_star(spark, database)
    return save_reports(spark, ridership_reports(star), _out(spark, out, "ridership-report"))


def sample_query_report(spark: SparkSession, root: str, out: str | None = None,
                        database: str = "warehouse_reports") -> DataFrame:
    """Run the ten report queries against the catalog tables in one batch and keep each result."""
    register_star_files(spark, root, database)
    star = catalog.load_star(spark, database)
    return save_reports(spark, sample_queries(star), _out(spark, out, "sample-queries"))


def warehouse_views(spark: SparkSession, root: str, database: str = "warehouse_views") -> DataFrame:
    """Publish the four standing views beside the six catalog tables; returns their row counts, read by name."""
    register_star_files(spark, root, database)
    catalog.create_views(spark, database, V.CATALOG_VIEWS)
    return catalog.catalog_counts(spark, database, tuple(V.CATALOG_VIEWS)).select(
        F.col("table_name").alias("view_name"), F.col("record_count").alias("row_count"))


def warehouse_statistics(spark: SparkSession, root: str, database: str = "warehouse_statistics") -> DataFrame:
    """Refresh the planner's statistics of the six catalog tables; returns them per column."""
    register_star_files(spark, root, database)
    return catalog.refresh_statistics(spark, database)


def ridership_percentiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one summary per year, then answer every range of years from the summaries alone."""
    target = _out(spark, out, "yearly-summaries")
    percentiles.yearly_summaries(read_star(spark, root)).write.mode("overwrite").partitionBy("year").parquet(target)
    return percentiles.range_percentiles(spark.read.schema("records long, summary binary, year int").parquet(target))


def warehouse_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each table split into rows that satisfy the database rules and rows that don't; returns the counts."""
    return quarantine_counts(quarantine(read_star(spark, root).tables(), _out(spark, out, "quarantine")))


def register_landed(spark: SparkSession, database: str, folders: Mapping[str, str],
                    location: str | None = None) -> DataFrame:
    """Create the database if missing, replace the six external text tables, count through the catalog."""
    catalog.create_database(spark, database, location or scratch_path(spark, f"{database}.db"))
    catalog.register_warehouse(spark, database, folders)
    return catalog.catalog_counts(spark, database, [t for t in TABLES if t in folders])


def copy_fact_as_parquet(spark: SparkSession, text_table: str, new_table: str) -> DataFrame:
    """The landed text fact copied into a snappy Parquet catalog table."""
    return catalog.copy_as_parquet(spark, text_table, new_table, codec="snappy")


def add_station_location(spark: SparkSession, table: str) -> DataFrame:
    """Add nullable latitude, longitude and zone columns to the station table (schema change only)."""
    return catalog.extend_table(spark, table, {"latitude": "DECIMAL(10,8)", "longitude": "DECIMAL(11,8)",
                                               "zone_id": "INT"})


def complete_etl(spark: SparkSession, db: jdbc.Database, landing: str, database: str,
                 reports_out: str, splits: int = 4) -> DataFrame:
    """Import every table from the database as text, register them, verify counts, run the reports.

    Fails when a catalog count differs from the database count.
    """
    imported = jdbc.import_all(spark, db, landing, splits=splits)
    names = [r[0] for r in imported.select("table_name").collect()]
    counts = register_landed(spark, database, {t: f"{landing}/{t}" for t in names if t in TABLES})
    compared = imported.select("table_name", "source_count").join(
        counts.withColumnRenamed("record_count", "catalog_count"), "table_name")
    compared = compared.withColumn("matches", F.col("source_count") == F.col("catalog_count"))
    rows = compared.collect()
    bad = [r["table_name"] for r in rows if not r["matches"]]
    if bad:
        raise RuntimeError(f"catalog counts differ from the database for: {', '.join(bad)}")
    save_reports(spark, sample_queries(catalog.load_star(spark, database)), reports_out).collect()
    return spark.createDataFrame(rows, compared.schema)


# The 2019 passenger rows with station names and years, joined and filtered in the database.
PASSENGERS_2019_QUERY = (
    'SELECT f."entry_exit_id", f."station_id", s."station_name", d."year", f."total_entry_exit", '
    'f."estimated_entries", f."estimated_exits" '
    'FROM fact_passenger_entry_exit f '
    'JOIN dim_stations s ON f."station_id" = s."station_id" '
    'JOIN dim_date d ON f."date_id" = d."date_id" '
    'WHERE d."year" = 2019')

# Fact rows whose period belongs to 2019, as a predicate the database evaluates.
PERIOD_2019_PREDICATE = '"date_id" IN (SELECT "date_id" FROM dim_date WHERE "year" = 2019)'


def star_to_database(spark: SparkSession, root: str, db: jdbc.Database) -> DataFrame:
    """Recreate the six tables with their rules in the database and load them parents first."""
    return jdbc.load_jdbc(read_star(spark, root).tables(), db)


def sheet_to_database(spark: SparkSession, root: str, db: jdbc.Database, out: str | None = None) -> DataFrame:
    """Model the station sheet, set aside rows that break a database rule, and load and index the others.

    Returns per table the rows modelled, loaded and quarantined; the latter stay under `out`.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    modelled = M.build_star(read_table(spark, root, "station_sheet"))
    tables = {name: M.apply_defaults(df, BY_NAME[name], now) for name, df in modelled.items()}
    written = quarantine(tables, _out(spark, out, "sheet-to-database"))
    jdbc.create_tables(spark, db)
    loaded = [(s.name, jdbc.load_table(written[s.name].where("accepted").drop("accepted", BROKEN_RULE), db, s))
              for s in WAREHOUSE]
    jdbc.create_indexes(spark, db)
    counts = quarantine_counts(written).withColumnRenamed("source_count", "modelled_count")
    return counts.join(spark.createDataFrame(loaded, "table_name string, loaded_count bigint"), "table_name") \
        .select("table_name", "modelled_count", "loaded_count", "quarantined_count")


def import_passengers_2019(spark: SparkSession, db: jdbc.Database, target: str) -> DataFrame:
    """Land the database's join of 2019 facts to stations and years, split on the fact id."""
    return jdbc.import_query(spark, db, PASSENGERS_2019_QUERY, "entry_exit_id", target, splits=2)


def import_periods_2019(spark: SparkSession, db: jdbc.Database, target: str) -> DataFrame:
    """Land the fact rows whose period is in 2019, filtered by the database."""
    return jdbc.import_where(spark, db, "fact_passenger_entry_exit", PERIOD_2019_PREDICATE, target)


# DuckDB statements of what the jobs return, over the landed tables.
SHEET_TO_STAR_SQL = f"""
SELECT 'dim_networks' AS table_name, count(*) AS record_count FROM ({M.MODEL_NETWORKS_SQL}) a
UNION ALL SELECT 'dim_lines', count(*) FROM ({M.MODEL_LINES_SQL}) b
UNION ALL SELECT 'dim_stations', count(*) FROM ({M.MODEL_STATIONS_SQL}) c
UNION ALL SELECT 'dim_date', count(*) FROM range(2007, 2022) d
UNION ALL SELECT 'fact_station_lines', count(*) FROM ({M.MODEL_STATION_LINES_SQL}) e
UNION ALL SELECT 'fact_passenger_entry_exit', count(*) FROM ({M.MODEL_PASSENGER_FACTS_SQL}) f
"""

PARTITIONED_FACT_WRITE_SQL = """
SELECT f.entry_exit_id, f.station_id, f.date_id, f.total_entry_exit, f.estimated_entries, f.estimated_exits,
       f.record_type, f.data_source, f.created_at, d.year
FROM fact_passenger_entry_exit f JOIN dim_date d ON f.date_id = d.date_id
"""

_STATION_COLUMNS = ("station_id, nlc_code, station_name, network_id, has_london_underground, has_elizabeth_line, "
                    "has_overground, has_dlr, has_night_tube, is_active, created_at, updated_at")

INCREMENTAL_MERGE_SQL = f"""
SELECT {_STATION_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY updated_at DESC NULLS LAST, src DESC,
           nlc_code DESC NULLS LAST, station_name DESC NULLS LAST, network_id DESC NULLS LAST,
           has_london_underground DESC NULLS LAST, has_elizabeth_line DESC NULLS LAST,
           has_overground DESC NULLS LAST, has_dlr DESC NULLS LAST, has_night_tube DESC NULLS LAST,
           is_active DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM (SELECT {_STATION_COLUMNS}, 0 AS src FROM dim_stations
        UNION ALL
        SELECT {_STATION_COLUMNS}, 1 AS src FROM station_updates
        WHERE updated_at >= TIMESTAMP '2025-12-01 00:00:00') u) t
WHERE rn = 1
"""

EXPORT_VERIFIED_SQL = """
SELECT table_name, record_count AS source_count, record_count AS landed_count, true AS matches FROM (
  SELECT 'dim_networks' AS table_name, count(*) AS record_count FROM dim_networks
  UNION ALL SELECT 'dim_lines', count(*) FROM dim_lines
  UNION ALL SELECT 'dim_stations', count(*) FROM dim_stations
  UNION ALL SELECT 'dim_date', count(*) FROM dim_date
  UNION ALL SELECT 'fact_station_lines', count(*) FROM fact_station_lines
  UNION ALL SELECT 'fact_passenger_entry_exit', count(*) FROM fact_passenger_entry_exit) c
"""
