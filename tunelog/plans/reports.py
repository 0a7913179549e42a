"""Audience reports over the normalised tables: per-artist, per-track, per-user and per-profile views.

They generalise the single-answer questions (one artist, one country) to every
group at once. The play fact is reduced before each join: to one row per user
or per (track, user) pair, so skewed users are pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tunelog.functions import fold_name
from tunelog.model import ListeningTables
from tunelog.functions import utc_micros
from tunelog.operators.ordered import previous_within
from tunelog.plans.common import (
    artist_of_track,
    label_or_unknown,
    plays_per_track_user,
    plays_per_user,
)


def listeners_per_artist(t: ListeningTables) -> DataFrame:
    """Distinct listeners and plays per artist name (case- and accent-insensitive)."""
    pairs = plays_per_track_user(t.plays).join(artist_of_track(t), "track_id", "inner")
    return pairs.groupBy("name_key").agg(
        F.min("artist_name").alias("artist_name"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum("plays").alias("plays"),
    ).select("artist_name", "listeners", "plays")


def top_artists_by_listeners(t: ListeningTables, k: int = 15) -> DataFrame:
    """The ``k`` artist names with the most distinct listeners, ties by name."""
    return listeners_per_artist(t).orderBy(F.desc("listeners"), F.asc_nulls_last("artist_name")).limit(k)


def listeners_per_artist_and_gender(t: ListeningTables) -> DataFrame:
    """Distinct listeners and plays per artist name and listener gender (lower case)."""
    users = t.distinct_users().select("user_id", F.lower("gender").alias("gender"))
    pairs = (
        plays_per_track_user(t.plays)
        .join(users, "user_id", "inner")
        .join(artist_of_track(t), "track_id", "inner")
    )
    return pairs.groupBy("name_key", "gender").agg(
        F.min("artist_name").alias("artist_name"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum("plays").alias("plays"),
    ).select("artist_name", "gender", "listeners", "plays")


def plays_per_user_summary(t: ListeningTables) -> DataFrame:
    """Plays and first/last play time per user id (NULL ids one group)."""
    return t.plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
    )


def top_tracks_by_plays(t: ListeningTables, k: int = 15) -> DataFrame:
    """The ``k`` most played tracks (by track id), with title and artist name."""
    per_track = t.plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    top = per_track.orderBy(F.desc("plays"), F.asc("track_id")).limit(k)
    named = (
        top.join(t.tracks, "track_id", "inner")
        .join(t.artists.select("artist_id", "artist_name"), "artist_id", "left")
    )
    return named.orderBy(F.desc("plays"), F.asc("track_id")).select(
        "track_id", "track_key", "track_name", "artist_name", "plays"
    )


def _per_user_with_profile(t: ListeningTables) -> DataFrame:
    return plays_per_user(t.plays).join(t.distinct_users(), "user_id", "inner")


def plays_by_country_and_gender(t: ListeningTables) -> DataFrame:
    """Plays and listeners per (country, gender); NULL country labelled 'UNKNOWN' after grouping."""
    joined = _per_user_with_profile(t)
    grouped = joined.groupBy(fold_name("country").alias("__k"), F.lower("gender").alias("gender")).agg(
        F.min("country").alias("__label"),
        F.sum("plays").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
    )
    # One spelling per country, whatever the gender.
    label = F.min("__label").over(W.partitionBy("__k"))
    return grouped.select(label_or_unknown(F.col("__k").isNull(), label).alias("country"), "gender", "plays", "listeners")


def users_per_country(t: ListeningTables) -> DataFrame:
    """Registered users per country, players or not."""
    grouped = t.users.groupBy(fold_name("country").alias("__k")).agg(
        F.min("country").alias("__label"), F.count_distinct("user_id").alias("users")
    )
    return grouped.select(label_or_unknown(F.col("__k").isNull(), F.col("__label")).alias("country"), "users")


def mean_user_age(t: ListeningTables) -> DataFrame:
    """Mean of known ages (not 0, not NULL) over distinct users rows, and how many it averages."""
    known = t.distinct_users().where(F.col("age").isNotNull() & (F.col("age") != 0))
    return known.agg(F.avg("age").alias("mean_age"), F.count(F.lit(1)).alias("users"))


def plays_by_age_band(t: ListeningTables) -> DataFrame:
    """Plays and listeners per ten-year age band; ages 0 and NULL give a NULL band."""
    joined = _per_user_with_profile(t)
    band = F.when(F.col("age") != 0, (F.floor(F.col("age") / 10) * 10).cast("int"))
    return joined.groupBy(band.alias("age_band")).agg(
        F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def plays_by_signup_year(t: ListeningTables) -> DataFrame:
    """Plays and listeners per signup year of the listener."""
    joined = _per_user_with_profile(t)
    return joined.groupBy(F.year("signup_date").alias("signup_year")).agg(
        F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def idle_users(t: ListeningTables) -> DataFrame:
    """Distinct users rows with an id that never occurs in plays."""
    players = t.plays.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return t.distinct_users().where(F.col("user_id").isNotNull()).join(players, "user_id", "left_anti")


def track_audience(t: ListeningTables) -> DataFrame:
    """Plays and distinct listeners of every track."""
    per_track = plays_per_track_user(t.plays).groupBy("track_id").agg(
        F.sum("plays").alias("plays"), F.count("user_id").alias("listeners")
    )
    return t.tracks.select("track_id", "track_name").join(per_track, "track_id", "left").select(
        "track_id",
        "track_name",
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"),
    )


def artist_play_counts(t: ListeningTables) -> DataFrame:
    """Tracks, plays and listeners of every artist row, zeros for artists without tracks."""
    tracks_per_artist = t.tracks.groupBy("artist_id").agg(F.count(F.lit(1)).alias("tracks"))
    per_artist = (
        plays_per_track_user(t.plays)
        .join(t.tracks.select("track_id", "artist_id"), "track_id", "inner")
        .groupBy("artist_id")
        .agg(F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners"))
    )
    return (
        t.artists.join(tracks_per_artist, "artist_id", "left")
        .join(per_artist, "artist_id", "left")
        .select(
            "artist_id",
            "artist_key",
            "artist_name",
            F.coalesce("tracks", F.lit(0)).cast("long").alias("tracks"),
            F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
            F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"),
        )
    )


def artists_without_tracks(t: ListeningTables) -> DataFrame:
    """Artist rows that own no track."""
    return t.artists.join(t.tracks.select("artist_id").distinct(), "artist_id", "left_anti")


def shared_artist_names(t: ListeningTables) -> DataFrame:
    """Names (up to case and accents) that two or more artist rows share."""
    named = t.artists.where(F.col("artist_name").isNotNull())
    grouped = named.groupBy(fold_name("artist_name").alias("__k")).agg(
        F.min("artist_name").alias("artist_name"),
        F.count(F.lit(1)).alias("artists"),
        F.count_distinct("artist_name").alias("spellings"),
    )
    return grouped.where(F.col("artists") >= 2).select("artist_name", "artists", "spellings")


def shared_track_titles(t: ListeningTables) -> DataFrame:
    """Titles (up to case and accents) carried by two or more tracks."""
    named = t.tracks.where(F.col("track_name").isNotNull())
    grouped = named.groupBy(fold_name("track_name").alias("__k")).agg(
        F.min("track_name").alias("track_name"),
        F.count(F.lit(1)).alias("tracks"),
        F.count_distinct("artist_id").alias("artists"),
    )
    return grouped.where(F.col("tracks") >= 2).select("track_name", "tracks", "artists")


def plays_by_weekday_and_hour(t: ListeningTables) -> DataFrame:
    """Listening rhythm: plays and listeners per ISO weekday (1 = Monday) and hour of the UTC play time."""
    timed = t.plays.where(F.col("played_at").isNotNull())
    return timed.groupBy(
        (F.weekday("played_at") + 1).cast("int").alias("weekday"), F.hour("played_at").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def user_sessions(t: ListeningTables, gap_minutes: int = 30, chunk_hours: int = 24) -> DataFrame:
    """Listening sessions per user: a play more than ``gap_minutes`` after the user's previous play starts one.

    Plays are ordered by (played_at, play_id) within each user; plays without a
    time are left out. The look-back runs over time chunks, so a user with a
    third of all plays is spread over many tasks.
    """

    timed = t.plays.where(F.col("played_at").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", "play_id", "played_at", utc_micros("played_at").alias("__at")
    )
    chunk = F.floor(F.col("__at") / F.lit(chunk_hours * 3_600_000_000)).cast("long")
    linked = previous_within(timed, ["user_id"], ["__at", "play_id"], [], prefix="__prev_", chunk=chunk)
    starts = F.col("__prev___at").isNull() | (F.col("__at") - F.col("__prev___at") > F.lit(gap_minutes * 60_000_000))
    per_user = linked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count(F.when(starts, 1)).alias("sessions")
    )
    return per_user.select(
        "user_id", "plays", "sessions", F.round(F.col("plays") / F.col("sessions"), 4).alias("plays_per_session")
    )


def artist_chart_history(t: ListeningTables, k: int = 15) -> DataFrame:
    """How artists fared in the monthly charts of the ``k`` names with the most distinct listeners.

    Names compare up to case and accents and go by one spelling for the whole log.
    The longest run counts successive calendar months on the chart.
    """
    owners = artist_of_track(t)
    labels = owners.groupBy("name_key").agg(F.min("artist_name").alias("artist_name"))
    monthly = (
        t.plays.where(F.col("played_at").isNotNull())
        .select("track_id", "user_id", F.trunc("played_at", "month").alias("month"))
        .distinct()
        .join(owners.select("track_id", "name_key"), "track_id")
        .groupBy("month", "name_key")
        .agg(F.count_distinct("user_id").alias("listeners"))
    )
    named = monthly.join(labels, monthly["name_key"].eqNullSafe(labels["name_key"])).select("month", "artist_name", "listeners")
    chart = W.partitionBy("month").orderBy(F.desc("listeners"), F.asc_nulls_last("artist_name"))
    charted = named.withColumn("position", F.row_number().over(chart)).where(F.col("position") <= k)
    # Successive months keep the same distance to their number in the artist's own list.
    number = F.year("month") * 12 + F.month("month")
    run = number - F.row_number().over(W.partitionBy("artist_name").orderBy("month"))
    runs = charted.withColumn("run", run).groupBy("artist_name", "run").agg(
        F.count("*").alias("months"), F.min("position").alias("best"), F.min("month").alias("first")
    )
    return runs.groupBy("artist_name").agg(
        F.sum("months").alias("chart_months"),
        F.min("best").alias("best_position"),
        F.min("first").alias("first_month"),
        F.max("months").alias("longest_run"),
    )


def artist_first_listen(t: ListeningTables) -> DataFrame:
    """When each user first played each artist: the earliest play time, NULL if none is known."""
    firsts = (
        t.plays.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "track_id")
        .agg(F.min("played_at").alias("first_played"))
    )
    per_artist = (
        firsts.join(t.tracks.select("track_id", "artist_id"), "track_id")
        .groupBy("user_id", "artist_id")
        .agg(F.min("first_played").alias("first_played"))
    )
    names = t.artists.select("artist_id", "artist_name")
    return per_artist.join(names, "artist_id").select("user_id", "artist_id", "artist_name", "first_played")


def listener_retention_by_signup_year(t: ListeningTables) -> DataFrame:
    """How many of the users who signed up in a year played in each later year of the log."""
    cohorts = (
        t.users.where(F.col("user_id").isNotNull() & F.col("signup_date").isNotNull())
        .select("user_id", F.year("signup_date").alias("signup_year"))
        .distinct()
    )
    active = (
        t.plays.where(F.col("played_at").isNotNull()).select("user_id", F.year("played_at").alias("play_year")).distinct()
    )
    sizes = cohorts.groupBy("signup_year").agg(F.count("*").alias("users"))
    # A row per signup year and later play year: both sides are a handful of calendar years.
    grid = sizes.join(active.select("play_year").distinct(), F.col("play_year") > F.col("signup_year"))
    played = cohorts.join(active, "user_id").groupBy("signup_year", "play_year").agg(F.count("*").alias("active_users"))
    found = grid.join(played, ["signup_year", "play_year"], "left").withColumn(
        "active_users", F.coalesce("active_users", F.lit(0)).cast("long")
    )
    share = 100.0 * F.col("active_users") / F.col("users")
    return found.select("signup_year", "play_year", "users", "active_users", share.alias("share_pct"))
