"""Column lists, types and contracts shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
BOOLEAN = T.BooleanType()
TIMESTAMP = T.TimestampNTZType()

# The 46 columns of an accident record, in export order, with their types.
ACCIDENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", STRING),
    ("source", STRING),
    ("severity", INT),
    ("start_time", TIMESTAMP),
    ("end_time", TIMESTAMP),
    ("start_lat", DOUBLE),
    ("start_lng", DOUBLE),
    ("end_lat", DOUBLE),
    ("end_lng", DOUBLE),
    ("distance_mi", DOUBLE),
    ("description", STRING),
    ("street", STRING),
    ("city", STRING),
    ("county", STRING),
    ("state", STRING),
    ("zipcode", STRING),
    ("country", STRING),
    ("timezone", STRING),
    ("airport_code", STRING),
    ("weather_timestamp", TIMESTAMP),
    ("temperature_f", DOUBLE),
    ("wind_chill_f", DOUBLE),
    ("humidity_pct", DOUBLE),
    ("pressure_in", DOUBLE),
    ("visibility_mi", DOUBLE),
    ("wind_direction", STRING),
    ("wind_speed_mph", DOUBLE),
    ("precipitation_in", DOUBLE),
    ("weather_condition", STRING),
    ("amenity", BOOLEAN),
    ("bump", BOOLEAN),
    ("crossing", BOOLEAN),
    ("give_way", BOOLEAN),
    ("junction", BOOLEAN),
    ("no_exit", BOOLEAN),
    ("railway", BOOLEAN),
    ("roundabout", BOOLEAN),
    ("station", BOOLEAN),
    ("stop", BOOLEAN),
    ("traffic_calming", BOOLEAN),
    ("traffic_signal", BOOLEAN),
    ("turning_loop", BOOLEAN),
    ("sunrise_sunset", STRING),
    ("civil_twilight", STRING),
    ("nautical_twilight", STRING),
    ("astronomical_twilight", STRING),
]

ACCIDENT_COLUMNS: list[str] = [name for name, _ in ACCIDENT_FIELDS]
ACCIDENTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACCIDENT_FIELDS])

# The 13 road-feature flags, in export order.
FLAG_COLUMNS: list[str] = [n for n, t in ACCIDENT_FIELDS if t == BOOLEAN]

# The 11 flags the location summary counts, mapped to their published names.
# amenity and bump are loaded but never counted.
COUNTED_FLAGS: dict[str, str] = {
    "crossing": "Crossing",
    "give_way": "Give_Way",
    "junction": "Junction",
    "no_exit": "No_Exit",
    "railway": "Railway",
    "roundabout": "Roundabout",
    "station": "Station",
    "stop": "Stop",
    "traffic_calming": "Traffic_Calming",
    "traffic_signal": "Traffic_Signal",
    "turning_loop": "Turning_Loop",
}
LOCATION_NAMES: list[str] = list(COUNTED_FLAGS.values())

TIME_COLUMNS: list[str] = ["start_time", "end_time", "weather_timestamp"]

# Columns carried by a change-feed delivery: bookkeeping, then new values.
FEED_VALUE_FIELDS: list[tuple[str, T.DataType]] = [
    (n, t)
    for n, t in ACCIDENT_FIELDS
    if n in {"severity", "start_time", "end_time", "start_lat", "start_lng", "city", "state", "weather_condition"}
    or t == BOOLEAN
]
FEED_VALUE_COLUMNS: list[str] = [n for n, _ in FEED_VALUE_FIELDS]
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("feed_seq", LONG),
    ("received_at", TIMESTAMP),
    ("op", STRING),
    ("revision", INT),
    ("id", STRING),
    *FEED_VALUE_FIELDS,
]
FEED_COLUMNS: list[str] = [n for n, _ in FEED_FIELDS]
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

CENTROIDS_SCHEMA = T.StructType().add("state", STRING).add("lat", DOUBLE).add("lon", DOUBLE)
CSV_LINES_SCHEMA = T.StructType().add("file_name", STRING).add("line_no", LONG).add("line", STRING)

# The merged accidents table kept up to date from the feed.
MERGED_FIELDS: list[tuple[str, T.DataType]] = [("id", STRING), ("revision", INT), *FEED_VALUE_FIELDS]
MERGED_COLUMNS: list[str] = [n for n, _ in MERGED_FIELDS]


class Contract:
    """What a stored summary table must hold.

    ``required`` columns must exist and be non-null, ``types`` fixes exact types
    (an int does not pass as a long), and ``enums`` limits a column to a set of
    values. Columns the contract does not name are allowed.
    """

    def __init__(
        self,
        name: str,
        required: list[str],
        types: dict[str, T.DataType],
        enums: dict[str, list[str]] | None = None,
    ):
        self.name = name
        self.required = required
        self.types = types
        self.enums = enums or {}

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def __repr__(self) -> str:
        return f"Contract({self.name!r})"


TOTALS_CONTRACT = Contract("totals", ["year", "count"], {"year": LONG, "count": LONG})
LOCATION_CONTRACT = Contract(
    "location",
    ["year", "location", "count"],
    {"year": LONG, "location": STRING, "count": LONG, "perc": DOUBLE},
    {"location": LOCATION_NAMES},
)
STATES_CONTRACT = Contract(
    "states", ["year", "lat", "lon", "count"], {"year": LONG, "lat": DOUBLE, "lon": DOUBLE, "count": LONG}
)
WEATHER_CONTRACT = Contract(
    "weather",
    ["year", "condition", "count", "perc"],
    {"year": LONG, "condition": STRING, "count": LONG, "perc": DOUBLE},
)
SUMMARY_CONTRACTS: dict[str, Contract] = {
    c.name: c for c in (TOTALS_CONTRACT, LOCATION_CONTRACT, STATES_CONTRACT, WEATHER_CONTRACT)
}
