"""Building blocks shared by the audience questions.

Most questions join the play fact to a dimension and then group. The fact is
always reduced first: plays are counted per ``user_id`` (or per ``track_id``
and ``user_id``) with a partial, map-side aggregate, so a user who holds a
third of all plays becomes one row before any join or shuffle on user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelog.functions import fold_name
from tunelog.model import ListeningTables


def play_count(plays: DataFrame) -> Column:
    """How many plays there are in a group of ``plays``: one per row, or the sum of ``plays`` where rows were counted before."""
    return F.coalesce(F.sum("plays"), F.lit(0)) if "plays" in plays.columns else F.count(F.lit(1))


def plays_per_user(plays: DataFrame) -> DataFrame:
    """(user_id, plays): one row per user id, NULL ids forming one row."""
    return plays.groupBy("user_id").agg(play_count(plays).alias("plays"))


def plays_per_track_user(plays: DataFrame) -> DataFrame:
    """(track_id, user_id, plays): distinct listener pairs with their play counts."""
    return plays.groupBy("track_id", "user_id").agg(F.count(F.lit(1)).alias("plays"))


def artist_of_track(t: ListeningTables) -> DataFrame:
    """(track_id, artist_id, artist_name, name_key): each track's owning artist."""
    return t.tracks.select("track_id", "artist_id").join(
        t.artists.select("artist_id", "artist_name", fold_name("artist_name").alias("name_key")),
        "artist_id",
        "inner",
    )


def exact(c: Column) -> Column:
    """Binary comparison key: names equal only when identical."""
    return c


def artists_named(artists: DataFrame, name: str, compare=fold_name) -> DataFrame:
    """Artists whose name equals ``name`` under ``compare``. If they have a stored ``name_key``, the scan looks for it."""
    if compare is fold_name and "name_key" in artists.columns:
        # Folded beforehand, the name is a constant, and Spark passes the comparison on to the files.
        key = artists.sparkSession.range(1).select(fold_name(F.lit(name))).first()[0]
        return artists.where(F.col("name_key") == F.lit(key))
    return artists.where(compare(F.col("artist_name")) == compare(F.lit(name)))


def tracks_of_artist_named(t: ListeningTables, artist: str, compare=fold_name) -> DataFrame:
    """(track_id) of every track whose artist's name equals ``artist`` under ``compare``
    (by default up to case and accents; pass :func:`exact` for binary comparison)."""
    matching = artists_named(t.artists, artist, compare).select("artist_id")
    return t.tracks.join(matching, "artist_id", "left_semi").select("track_id")


def label_or_unknown(group_is_null: Column, label: Column) -> Column:
    """A NULL group is labelled 'UNKNOWN' after grouping; other groups keep their label."""
    return F.when(group_is_null, F.lit("UNKNOWN")).otherwise(label)


def half_up_units(part: Column, total: Column) -> Column:
    """100 * part / total in units of 1/10,000 percent, rounded half up (a long).

    Whole-number decimal arithmetic, so it is exact for counts of any size; NULL if the total is 0.
    """
    part, total = (c.cast("decimal(25,0)") for c in (part, total))
    total = F.nullif(total, F.lit(0))
    return F.call_function("div", part * 2_000_000 + total, total * 2)


def half_up_share(part: Column, total: Column) -> Column:
    """The percentage 100 * part / total, rounded half up to 4 decimals."""
    return (half_up_units(part, total).cast("double") / F.lit(10_000.0)).alias("share_pct")
