"""Repairs of the published tables that the cleaning cannot make line by line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog import session
from tunelog.functions import blank_to_null, fold_name, is_missing, log_user_id, parse_play_time
from tunelog.model import ListeningTables, first_lines, kept_lines
from tunelog.operators.ordered import DEFAULT_WIDTH, Spans, number_rows


@dataclass(frozen=True)
class CreditedTracks:
    """``credits`` has a row per track that had no artist key; the tables are the corrected ones."""

    credits: DataFrame
    artists: DataFrame
    tracks: DataFrame


def credit_keyless_tracks(t: ListeningTables, kept: DataFrame) -> CreditedTracks:
    """Give the tracks of the artist without a key back to artists by name.

    The cleaning registers all lines without an artist key as one artist. The
    name on a track's first line says whose it is: the first artist with a key
    that has this name (up to case and accents), or else a new artist for all
    tracks of the name. Tracks without a name stay where they are. ``kept`` are
    the kept log lines.
    """
    pooled = t.artists.where(F.col("artist_key").isNull()).select(F.col("artist_id").alias("pooled_id"))
    names = first_lines(kept, "track_key", "artist_name").drop("first_seq")
    loose = (
        t.tracks.join(pooled, F.col("artist_id") == F.col("pooled_id"))
        .join(names, "track_key")
        .select("track_id", "pooled_id", "artist_name", fold_name("artist_name").alias("name_key"))
    )
    loose = session.materialise(loose, "keyless-tracks")
    keyed = (
        t.artists.where(F.col("artist_key").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy(fold_name("artist_name").alias("name_key"))
        .agg(F.min(F.struct("artist_id", "artist_name")).alias("artist"))
        .select("name_key", "artist.*")
    )
    unknown = (
        loose.where(F.col("name_key").isNotNull())
        .join(keyed, "name_key", "left_anti")
        .groupBy("name_key")
        .agg(F.min(F.struct("track_id", "artist_name")).alias("first"))
        .select("name_key", "first.*")
    )
    highest = t.artists.agg(F.max("artist_id")).first()[0] or 0
    new = number_rows(unknown, "track_id", "artist_id", DEFAULT_WIDTH, start=highest + 1)
    new = session.materialise(new.select("name_key", "artist_id", "artist_name"), "named-artists")
    owners = keyed.unionByName(new).withColumnRenamed("artist_name", "owner_name")
    credits = session.materialise(
        loose.join(owners, "name_key", "left").select(
            "track_id", F.coalesce("artist_id", "pooled_id").alias("artist_id"), F.col("owner_name").alias("artist_name")
        ),
        "credits",
    )
    artists = t.artists.unionByName(new.select("artist_id", F.lit(None).cast("string").alias("artist_key"), "artist_name"))
    moved = credits.select("track_id", F.col("artist_id").alias("credited_id"))
    tracks = t.tracks.join(moved, "track_id", "left").select(
        "track_id", "track_key", "track_name", F.coalesce("credited_id", "artist_id").alias("artist_id")
    )
    return CreditedTracks(credits, artists, tracks)


@dataclass(frozen=True)
class RecoveredPlays:
    """``recovered`` has a row per line won back; the tables include them. ``lost`` lines have no artist or no title."""

    recovered: DataFrame
    tables: ListeningTables
    lost: int


def recover_keyless_plays(
    t: ListeningTables, scrobbles: DataFrame, width: int | Spans = DEFAULT_WIDTH, told: DataFrame | None = None
) -> RecoveredPlays:
    """Win back the log lines without a track key, which the cleaning drops, by their artist and title.

    A line gets the track whose first kept line has the same names (up to case and accents), the smallest id of several.
    Lines that match none share a new track per pair of names, numbered on by first line; its artist is the first with that name,
    or a new one. Existing rows keep their ids and values. Play ids go on in log order.
    ``told`` are the :func:`~tunelog.model.told_names` of the kept lines, if they are stored.
    """
    names = [fold_name(blank_to_null(c)).alias(f"{c}_key") for c in ("artist_name", "track_name")]
    pair = ["artist_name_key", "track_name_key"]
    known = (
        first_lines(kept_lines(scrobbles) if told is None else told, "track_key", "artist_name", "track_name").select("track_key", *names)
        .join(t.tracks.select("track_key", "track_id"), "track_key")
        .groupBy(*pair).agg(F.min("track_id").alias("known_id"))
    )
    keyless = scrobbles.where(is_missing("track_key")).select("seq", "user_key", "played_text", "artist_name", "track_name", *names)
    keyless = session.materialise(keyless, "keyless-lines")
    nameless = is_missing("artist_name") | is_missing("track_name")
    lines = keyless.where(~nameless)
    # Tracks are looked up per pair of names, so that few rows meet the known ones.
    pairs = lines.groupBy(*pair).agg(F.min(F.struct("seq", "artist_name", "track_name")).alias("first"))
    pairs = session.materialise(pairs.select(*pair, "first.*").join(known, pair, "left"), "keyless-titles")

    def following(df: DataFrame, order: str, column: str, existing: DataFrame, counted: DataFrame | None = None) -> DataFrame:
        return number_rows(df, order, column, width, start=(existing.agg(F.max(column)).first()[0] or 0) + 1, counted=counted)

    unknown = pairs.where("known_id IS NULL").drop("known_id")
    new_tracks = session.materialise(following(unknown, "seq", "track_id", t.tracks), "new-tracks")
    owners = t.artists.groupBy(fold_name("artist_name").alias("artist_name_key")).agg(F.min("artist_id").alias("artist_id"))
    unowned = new_tracks.join(owners, "artist_name_key", "left_anti").groupBy("artist_name_key")
    new_artists = following(unowned.agg(F.min(F.struct("seq", "artist_name")).alias("first")).select("artist_name_key", "first.*"), "seq", "artist_id", t.artists)
    new_artists = session.materialise(new_artists, "new-artists")
    owners = owners.unionByName(new_artists.select("artist_name_key", "artist_id"))

    found = pairs.select(*pair, "known_id").join(new_tracks.select(*pair, F.col("track_id").alias("new_id")), pair, "left")
    numbered = following(lines.join(found, pair, "left"), "seq", "play_id", t.plays, counted=lines)
    recovered = session.materialise(
        numbered.select(
            "seq", "play_id", log_user_id("user_key").alias("user_id"), F.coalesce("known_id", "new_id").alias("track_id"),
            parse_play_time("played_text").alias("played_at"), F.col("new_id").isNotNull().alias("is_new"),
        ),
        "recovered",
    )
    no_key = F.lit(None).cast("string")
    tables = ListeningTables(
        t.users,
        t.artists.unionByName(new_artists.select("artist_id", no_key.alias("artist_key"), "artist_name")),
        t.tracks.unionByName(new_tracks.join(owners, "artist_name_key").select("track_id", no_key.alias("track_key"), "track_name", "artist_id")),
        t.plays.unionByName(recovered.select("play_id", "user_id", "track_id", "played_at")),
    )
    return RecoveredPlays(recovered, tables, keyless.where(nameless).count())
