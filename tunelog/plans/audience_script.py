"""The whole question script: the nine audience questions run together over one set of tables."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog import session
from tunelog.model import ListeningTables
from tunelog.plans import audience
from tunelog.plans.common import plays_per_user, tracks_of_artist_named

DEFAULT_ARTIST = "Glass Collective"


def answers(t: ListeningTables, artist: str, gender_artist: str, country: str, country_artist: str) -> dict[str, DataFrame]:
    """The answer to each question, by its name: one number, or rows of an item and its number.

    Questions that count a user's plays share one stored count, and those about artists the stored listeners of these artists,
    so plays are read three times for all nine.
    """
    counted = replace(t, plays=session.materialise(plays_per_user(t.plays), "plays-per-user"))
    named = [tracks_of_artist_named(t, name) for name in dict.fromkeys((artist, gender_artist, country_artist))]
    heard = t.plays.join(reduce(DataFrame.union, named), "track_id", "left_semi").select("track_id", "user_id").distinct()
    of_artists = replace(t, plays=session.materialise(heard, "artist-listeners"))
    return {
        "artist_listeners": audience.artist_listeners(of_artists, artist),
        "artist_listeners_by_gender": audience.artist_listeners_by_gender(of_artists, gender_artist, "f"),
        "country_or_artist_users": audience.country_or_artist_users(of_artists, country, country_artist),
        "mean_plays_per_user": audience.mean_plays_per_user(counted),
        "users_above_mean_plays": audience.users_above_mean_plays(counted),
        "plays_by_country": audience.plays_by_country(counted),
        "top_tracks_by_listeners": audience.top_tracks_by_listeners(t),
        "older_user_shares": audience.older_user_shares(counted),
        "older_users_total_share": audience.older_users_total_share(counted),
    }


def answer_all(t: ListeningTables, artist: str = DEFAULT_ARTIST, gender_artist: str = "Glass Collective",
               country: str = "Spain", country_artist: str = "Winter Horses") -> DataFrame:
    """(question, answer) rows; each answer row of each question rendered as JSON."""
    parts = [
        df.select(F.lit(name).alias("question"), F.to_json(F.struct(*df.columns)).alias("answer"))
        for name, df in answers(t, artist, gender_artist, country, country_artist).items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def compare_answers(before: ListeningTables, after: ListeningTables, artist: str, country: str = "Spain") -> DataFrame:
    """(question, item, before, after): every answer over two versions of the tables, side by side.

    ``item`` is the user id, country or title that a number belongs to, as text; NULL for single numbers. A side that
    lacks the item has NULL. Countries may have two rows labelled UNKNOWN; they are added up.
    """
    sides = []
    for side, tables in (("before", before), ("after", after)):
        for name, df in answers(tables, artist, artist, country, artist).items():
            *item, number = df.columns
            sides.append(
                df.select(
                    F.lit(name).alias("question"),
                    (F.col(item[0]) if item else F.lit(None)).cast("string").alias("item"),
                    *[(F.col(number) if s == side else F.lit(None)).cast("double").alias(s) for s in ("before", "after")],
                )
            )
    rows = reduce(lambda a, b: a.unionByName(b), sides)
    return rows.groupBy("question", "item").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
