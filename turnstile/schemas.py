"""Table specifications of the warehouse: columns, types, defaults and rules.

One place states the database rules (keys, not-null columns, text lengths,
references) that the quality report checks, the database loader declares and the
text readers apply by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_length: int | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    # (child columns, parent table, parent columns)
    foreign_keys: tuple[tuple[tuple[str, ...], str, tuple[str, ...]], ...] = ()
    indexes: tuple[tuple[str, ...], ...] = ()
    comment: str = ""

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def schema(self, audit: bool = True) -> T.StructType:
        cols = [c for c in self.columns if audit or c.name not in AUDIT_COLUMNS]
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in cols])


AUDIT_COLUMNS = ("created_at", "updated_at")

LONG, INT, STR, BOOL, DATE = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType()
TS = T.TimestampNTZType()

NETWORKS = TableSpec(
    "dim_networks",
    (Column("network_id", LONG, True),
     Column("network_name", STR, True, 100),
     Column("network_type", STR, True, 50),
     Column("created_at", TS, default="now"),
     Column("updated_at", TS, default="now")),
    primary_key=("network_id",),
    unique=(("network_name",),),
    comment="Rail networks; type is Underground or Rail",
)

LINES = TableSpec(
    "dim_lines",
    (Column("line_id", LONG, True),
     Column("line_name", STR, True, 100),
     Column("line_color", STR, False, 7),
     Column("is_night_service", BOOL, default=False),
     Column("created_at", TS, default="now"),
     Column("updated_at", TS, default="now")),
    primary_key=("line_id",),
    unique=(("line_name",),),
    indexes=(("line_name",),),
    comment="Lines with their colour and night service flag",
)

STATIONS = TableSpec(
    "dim_stations",
    (Column("station_id", LONG, True),
     Column("nlc_code", STR, False, 20),
     Column("station_name", STR, True, 200),
     Column("network_id", LONG),
     Column("has_london_underground", BOOL, default=False),
     Column("has_elizabeth_line", BOOL, default=False),
     Column("has_overground", BOOL, default=False),
     Column("has_dlr", BOOL, default=False),
     Column("has_night_tube", BOOL, default=False),
     Column("is_active", BOOL, default=True),
     Column("created_at", TS, default="now"),
     Column("updated_at", TS, default="now")),
    primary_key=("station_id",),
    foreign_keys=((("network_id",), "dim_networks", ("network_id",)),),
    indexes=(("network_id",), ("station_name",)),
    comment="Stations with their network and five service flags",
)

DATES = TableSpec(
    "dim_date",
    (Column("date_id", LONG, True),
     Column("year", INT, True),
     Column("quarter", INT),
     Column("month", INT),
     Column("is_annual", BOOL, default=False),
     Column("period_label", STR, True, 50),
     Column("period_start", DATE, True),
     Column("period_end", DATE, True),
     Column("created_at", TS, default="now")),
    primary_key=("date_id",),
    indexes=(("year",),),
    comment="Reporting periods, annual and monthly",
)

STATION_LINES = TableSpec(
    "fact_station_lines",
    (Column("station_line_id", LONG, True),
     Column("station_id", LONG, True),
     Column("line_id", LONG, True),
     Column("is_interchange", BOOL, default=False),
     Column("effective_from", DATE, True),
     Column("effective_to", DATE),
     Column("created_at", TS, default="now")),
    primary_key=("station_line_id",),
    unique=(("station_id", "line_id", "effective_from"),),
    foreign_keys=((("station_id",), "dim_stations", ("station_id",)),
                  (("line_id",), "dim_lines", ("line_id",))),
    indexes=(("station_id",), ("line_id",), ("effective_from", "effective_to")),
    comment="Station to line links with validity dates; NULL effective_to is current",
)

PASSENGERS = TableSpec(
    "fact_passenger_entry_exit",
    (Column("entry_exit_id", LONG, True),
     Column("station_id", LONG, True),
     Column("date_id", LONG, True),
     Column("total_entry_exit", LONG, True),
     Column("estimated_entries", LONG),
     Column("estimated_exits", LONG),
     Column("record_type", STR, True, 20),
     Column("data_source", STR, False, 50),
     Column("created_at", TS, default="now")),
    primary_key=("entry_exit_id",),
    unique=(("station_id", "date_id", "record_type"),),
    foreign_keys=((("station_id",), "dim_stations", ("station_id",)),
                  (("date_id",), "dim_date", ("date_id",))),
    indexes=(("station_id",), ("date_id",), ("station_id", "date_id"), ("date_id", "station_id")),
    comment="Entries plus exits per station and period",
)

# Parents before children: the order tables are created and loaded in.
WAREHOUSE = (NETWORKS, LINES, STATIONS, DATES, STATION_LINES, PASSENGERS)
BY_NAME = {t.name: t for t in WAREHOUSE}

STATION_SHEET_TEXT = ("nlc", "station_name", "network_name", "line_list", "london_underground",
                      "elizabeth_line", "london_overground", "dlr", "night_tube")


def station_sheet_schema(first_year: int = 2007, last_year: int = 2021) -> T.StructType:
    """The delivered sheet: a file position, nine text columns, one double per year."""
    fields = [T.StructField("source_row", LONG, True)]
    fields += [T.StructField(c, STR, True) for c in STATION_SHEET_TEXT]
    fields += [T.StructField(f"en_ex_{y}", T.DoubleType(), True) for y in range(first_year, last_year + 1)]
    return T.StructType(fields)


# Landed inputs besides the star.
STATION_UPDATES_SCHEMA = STATIONS.schema()

TEXT_LINES_SCHEMA = T.StructType([T.StructField("line_no", LONG, True), T.StructField("text", STR, True)])

ARRIVAL_RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", LONG, True),
    T.StructField("requested_at", TS, True),
    T.StructField("request_path", STR, True),
    T.StructField("http_status", INT, True),
    T.StructField("body", STR, True),
])

# A topic's messages, with Kafka's columns.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", STR, True),
    T.StructField("partition", INT, True),
    T.StructField("offset", LONG, True),
    T.StructField("timestamp", TS, True),
])

# Declared read schemas by table name; tables not listed (the station sheet, whose year
# columns are part of the input) are read with the schema stored in their files.
READ_SCHEMAS = {
    **{t.name: t.schema() for t in WAREHOUSE},
    "station_updates": STATION_UPDATES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "arrival_responses": ARRIVAL_RESPONSES_SCHEMA,
    "arrival_messages": MESSAGE_SCHEMA,
}
