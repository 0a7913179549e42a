"""Schemas of the raw inputs and the four normalised tables, and their declared widths."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_LOG_FIELDS = ["user_key", "played_text", "artist_key", "artist_name", "track_key", "track_name"]
RAW_PROFILE_FIELDS = ["user_key", "gender", "age_text", "country", "signup_text"]

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)
ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.LongType()),
        T.StructField("artist_key", T.StringType()),
        T.StructField("artist_name", T.StringType()),
    ]
)
TRACKS = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("track_key", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_id", T.LongType()),
    ]
)
PLAYS = T.StructType(
    [
        T.StructField("play_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("played_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {"users": USERS, "artists": ARTISTS, "tracks": TRACKS, "plays": PLAYS}
# Load order: parents before children.
TABLE_ORDER = ["users", "artists", "tracks", "plays"]
PRIMARY_KEYS = {"users": "user_id", "artists": "artist_id", "tracks": "track_id", "plays": "play_id"}
# (child table, column, parent table, parent column)
FOREIGN_KEYS = [
    ("plays", "user_id", "users", "user_id"),
    ("plays", "track_id", "tracks", "track_id"),
    ("tracks", "artist_id", "artists", "artist_id"),
]
# Declared column widths in characters (code points) of the published tables.
WIDTH_LIMITS = {
    "users": {"gender": 1, "country": 40},
    "artists": {"artist_key": 36, "artist_name": 100},
    "tracks": {"track_key": 36, "track_name": 140},
}

FEED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),  # UTC wall-clock
    ]
)
