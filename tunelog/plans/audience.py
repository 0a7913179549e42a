"""The nine audience questions over the normalised tables.

Each takes a :class:`~tunelog.model.ListeningTables` bundle and returns a lazy
DataFrame. Names, countries and genders compare case- and accent-insensitively
(:func:`tunelog.functions.fold_name`); the questions that match or group by a
name take ``compare``, and :func:`tunelog.plans.common.exact` gives binary
comparison instead. A play belongs to its *track's* artist, not the artist
written on its log line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog.functions import fold_name
from tunelog.model import ListeningTables
from tunelog.plans.common import (
    half_up_share,
    half_up_units,
    label_or_unknown,
    play_count,
    plays_per_user,
    tracks_of_artist_named,
)


def _listeners(plays: DataFrame) -> DataFrame:
    return plays.agg(F.count_distinct("user_id").alias("listeners"))


def artist_listeners(t: ListeningTables, artist: str, compare=fold_name) -> DataFrame:
    """Distinct users who played any track of the artist(s) named ``artist``."""
    tracks = tracks_of_artist_named(t, artist, compare)
    return _listeners(t.plays.join(tracks, "track_id", "left_semi"))


def artist_listeners_by_gender(t: ListeningTables, artist: str, gender: str = "f", compare=fold_name) -> DataFrame:
    """As :func:`artist_listeners`, counting only users of ``gender``."""
    tracks = tracks_of_artist_named(t, artist, compare)
    users = t.users.where(compare(F.col("gender")) == compare(F.lit(gender))).select("user_id")
    plays = t.plays.join(tracks, "track_id", "left_semi").join(users, "user_id", "left_semi")
    return _listeners(plays)


def country_or_artist_users(
    t: ListeningTables, country: str = "Spain", artist: str = "Red Hot Chili Peppers", compare=fold_name
) -> DataFrame:
    """Distinct users living in ``country`` or having played ``artist``; a NULL id counts once."""
    residents = t.users.where(compare(F.col("country")) == compare(F.lit(country))).select("user_id")
    listeners = t.plays.join(tracks_of_artist_named(t, artist, compare), "track_id", "left_semi").select("user_id")
    return residents.union(listeners).distinct().agg(F.count(F.lit(1)).alias("users"))


def mean_plays_per_user(t: ListeningTables) -> DataFrame:
    """Mean plays per playing user (NULL ids one group), rounded half away from zero."""
    per_user = plays_per_user(t.plays)
    return per_user.agg(F.round(F.avg("plays"), 0).cast("long").alias("mean_plays"))


def users_above_mean_plays(t: ListeningTables) -> DataFrame:
    """Users whose play count is strictly above the exact mean of play counts per user."""
    per_user = plays_per_user(t.plays)
    totals = per_user.agg(F.sum("plays").alias("__sum"), F.count(F.lit(1)).alias("__groups"))
    # plays > sum / groups, compared exactly as plays * groups > sum.
    return (
        per_user.crossJoin(F.broadcast(totals))
        .where(F.col("plays").cast("decimal(19,0)") * F.col("__groups").cast("decimal(19,0)") > F.col("__sum"))
        .select("user_id", "plays")
    )


def plays_by_country(t: ListeningTables, compare=fold_name) -> DataFrame:
    """Plays per user country; NULL countries labelled 'UNKNOWN' after grouping."""
    joined = plays_per_user(t.plays).join(t.distinct_users().select("user_id", "country"), "user_id", "inner")
    grouped = joined.groupBy(compare(F.col("country")).alias("__k")).agg(
        F.min("country").alias("__label"), F.sum("plays").alias("plays")
    )
    return grouped.select(label_or_unknown(F.col("__k").isNull(), F.col("__label")).alias("country"), "plays")


def top_tracks_by_listeners(t: ListeningTables, k: int = 15, compare=fold_name) -> DataFrame:
    """The ``k`` titles with the most distinct listeners, titles merged across tracks."""
    pairs = t.plays.select("track_id", "user_id").distinct()
    titles = t.tracks.select("track_id", "track_name", compare(F.col("track_name")).alias("__k"))
    joined = pairs.join(titles, "track_id", "inner")
    grouped = joined.groupBy("__k").agg(
        F.min("track_name").alias("track_name"), F.count_distinct("user_id").alias("listeners")
    )
    return (
        grouped.orderBy(F.desc("listeners"), F.asc_nulls_last("track_name"))
        .limit(k)
        .select("track_name", "listeners")
    )


def _older_user_plays(t: ListeningTables) -> tuple[DataFrame, DataFrame]:
    """(qualifying users' play counts, total play count as a one-row frame)."""
    users = t.distinct_users()
    known = users.where(F.col("age").isNotNull() & (F.col("age") != 0))
    stats = known.agg(F.sum(F.col("age").cast("long")).alias("__age_sum"), F.count(F.lit(1)).alias("__age_n"))
    # age > mean_age, compared exactly as age * n > sum of ages.
    older = (
        users.crossJoin(F.broadcast(stats))
        .where(F.col("age").cast("decimal(19,0)") * F.col("__age_n").cast("decimal(19,0)") > F.col("__age_sum"))
        .select("user_id")
    )
    per_user = plays_per_user(t.plays).join(older, "user_id", "left_semi")
    total = t.plays.agg(play_count(t.plays).alias("__total"))
    return per_user, total


def older_user_shares(t: ListeningTables) -> DataFrame:
    """Each user older than the mean known age: their percentage of all plays."""
    per_user, total = _older_user_plays(t)
    return per_user.crossJoin(F.broadcast(total)).select("user_id", half_up_share(F.col("plays"), F.col("__total")))


def older_users_total_share(t: ListeningTables, round_parts: bool = False) -> DataFrame:
    """Percentage of all plays made by users older than the mean known age."""
    per_user, total = _older_user_plays(t)
    joined = per_user.crossJoin(F.broadcast(total))
    if round_parts:
        summed = joined.agg(F.sum(half_up_units(F.col("plays"), F.col("__total"))).alias("__units"))
        return summed.select((F.col("__units").cast("double") / F.lit(10_000.0)).alias("share_pct"))
    summed = joined.agg(F.sum("plays").alias("__plays"), F.max("__total").alias("__total"))
    return summed.select(half_up_share(F.col("__plays"), F.col("__total")))
