"""Ready-to-run queries over a data folder.

Each function takes a session and a folder holding the raw Parquet tables
(``scrobbles``, ``profiles``, ``scrobble_feed``, ``profile_changes``,
``erasures``), derives what it needs with Spark and returns a lazy DataFrame.
The normalised tables are rebuilt from the raw log on each call; to query
published tables instead, call the functions of :mod:`tunelog.plans` with a
:class:`~tunelog.model.ListeningTables` read from the catalog.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tunelog.functions.times import utc_instant
from tunelog.operators import  integrity
from tunelog.operators.ordered import DEFAULT_WIDTH, fitting_chunks
from tunelog.plans import audience, audience_script, log_quality, privacy, repair, reports, returning
from tunelog.session import fresh_dir, materialise, shared_dir
from tunelog.sources.tables import read_table

# Artist names used as defaults by the single-artist questions; any name works.
DEFAULT_ARTIST = "Glass Collective"
DEFAULT_GENDER_ARTIST = "Glass Collective"
DEFAULT_COUNTRY = "Spain"
DEFAULT_COUNTRY_ARTIST = "Winter Horses"
# The catalog database that jobs publish to.
DATABASE = "listening"


# --- normalised tables -------------------------------------------------------


# --- the nine audience questions --------------------------------------------


# --- reports -------------------------------------------------------------------


# --- raw log and profile checks ------------------------------------------------

def log_line_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_quality.log_line_summary(read_table(spark, base_dir, "scrobbles"))


def repeated_scrobbles(spark: SparkSession, base_dir: str) -> DataFrame:
    scrobbles = read_table(spark, base_dir, "scrobbles")
    return log_quality.repeated_scrobbles(scrobbles, width=fitting_chunks(scrobbles, "seq"))


def out_of_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    scrobbles = read_table(spark, base_dir, "scrobbles")
    return log_quality.out_of_order_lines(scrobbles, width=fitting_chunks(scrobbles, "seq"))


def unparseable_play_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_quality.unparseable_play_times(read_table(spark, base_dir, "scrobbles"))


def tracks_under_several_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_quality.tracks_under_several_artists(read_table(spark, base_dir, "scrobbles"))


def artist_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_quality.artist_name_variants(read_table(spark, base_dir, "scrobbles"))


def malformed_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_quality.malformed_profiles(read_table(spark, base_dir, "profiles"))


# --- delivered log files ---------------------------------------------------------

def _as_instants(df: DataFrame, *columns: str) -> DataFrame:
    """Delivery and change times as timestamps; the raw tables hold them as zone-less UTC."""
    return df.withColumns({c: utc_instant(c) for c in columns})


# --- profile versions ----------------------------------------------------------------

def _database_folder(spark: SparkSession) -> str:
    """Where a database is created if there is none yet."""
    return f"{fresh_dir(spark, 'published')}/db"


# --- erasures ------------------------------------------------------------------------


# --- integrity -----------------------------------------------------------------------


# --- approximate answers ---------------------------------------------------------------


# --- jobs: staging, publishing -----------------------------------------------------------


# --- listening behaviour ------------------------------------------------------------


# --- upkeep of the published tables -----------------------------------------------------


# --- people -------------------------------------------------------------------------------

def purge_people_from_sources(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the source tables to a new folder without the people who asked to be deleted; returns the counts."""
    return privacy.purge_people(spark, base_dir, target or fresh_dir(spark, "purged"))
