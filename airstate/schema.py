"""Declared schemas and fixed constants of the state-vector data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 positional slots of one state in a feed payload, in payload order, with their types.
STATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("sensors", T.ArrayType(T.IntegerType())),
    ("geo_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
    ("spi", T.BooleanType()),
    ("position_source", T.IntegerType()),
]
STATE_COLUMNS: list[str] = [name for name, _ in STATE_FIELDS]
STATE_WIDTH = len(STATE_FIELDS)

# Raw table: snapshot key, position in the payload, then the 17 slots.
KEY_COLUMNS = ["snapshot_id", "state_pos"]
RAW_COLUMNS: list[str] = KEY_COLUMNS + STATE_COLUMNS
RAW_SCHEMA = T.StructType(
    [T.StructField("snapshot_id", T.StringType()), T.StructField("state_pos", T.IntegerType())]
    + [T.StructField(n, t) for n, t in STATE_FIELDS]
)

# Processed table: the raw columns plus the derived speed in km/h, last.
PROCESSED_COLUMNS: list[str] = RAW_COLUMNS + ["velocity_kmh"]
PROCESSED_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("velocity_kmh", T.DoubleType())])

# Landed feed responses.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

THRESHOLDS_TYPE = T.StructType(
    [
        T.StructField("max_velocity_kmh", T.DoubleType()),
        T.StructField("max_baro_altitude", T.DoubleType()),
        T.StructField("min_rows", T.LongType()),
    ]
)

# Transponder address that many faulty transponders report at once.
PLACEHOLDER_ICAO24 = "000000"

# Mean Earth radius in km used for every great-circle distance.
EARTH_RADIUS_KM = 6371.0088

# Extractor's default number of states kept per snapshot, in payload order.
DEFAULT_ROW_CAP = 200
