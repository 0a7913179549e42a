"""Reports on the raw log and profile file: what the cleaning keeps, drops and cannot read.

These read the raw tables directly. Order-dependent reports (repeated lines,
out-of-order times) use :func:`tunelog.operators.ordered.previous_within`,
which looks back across ``seq`` chunks instead of sorting a whole user's (or
the whole log's) lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog.functions import (
    age_unreadable,
    blank_to_null,
    is_missing,
    log_user_id,
    parse_play_time,
    play_time_unreadable,
    profile_user_id,
    signup_date_unreadable,
)
from tunelog.operators.ordered import DEFAULT_WIDTH, Spans, previous_within
from tunelog.schemas import RAW_LOG_FIELDS


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def log_line_summary(scrobbles: DataFrame) -> DataFrame:
    """Lines read, kept, dropped, and kept lines missing time, user or artist key."""
    kept = ~is_missing("track_key")
    return scrobbles.agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(kept).alias("kept_lines"),
        _count_if(~kept).alias("dropped_lines"),
        _count_if(kept & is_missing("played_text")).alias("missing_time"),
        _count_if(kept & is_missing("user_key")).alias("missing_user"),
        _count_if(kept & is_missing("artist_key")).alias("missing_artist_key"),
    )


def repeated_scrobbles(scrobbles: DataFrame, width: int | Spans = DEFAULT_WIDTH) -> DataFrame:
    """Lines whose six fields equal those of the line just before them in ``seq`` order."""
    # Neighbours are compared by digest, so that short rows are put in order. No field holds a tab or a line break, which stands for NULL.
    content = F.concat_ws("\t", *[F.coalesce(c, F.lit("\n")) for c in RAW_LOG_FIELDS])
    lines = scrobbles.select("seq", F.unhex(F.sha2(content, 256)).alias("digest"))
    with_prev = previous_within(lines, [], "seq", ["digest"], prefix="previous_", width=width)
    return with_prev.where(F.col("digest") == F.col("previous_digest")).select("seq", "previous_seq")


def out_of_order_lines(scrobbles: DataFrame, width: int | Spans = DEFAULT_WIDTH) -> DataFrame:
    """Lines whose play time is later than the same user's preceding readable line."""
    timed = scrobbles.where(~is_missing("user_key")).select(
        "seq", "user_key", parse_play_time("played_text").alias("played_at")
    ).where(F.col("played_at").isNotNull())
    with_prev = previous_within(timed, ["user_key"], "seq", ["played_at"], prefix="previous_", width=width)
    return with_prev.where(F.col("played_at") > F.col("previous_played_at")).select(
        "seq", "user_key", "played_at", "previous_played_at"
    )


def unparseable_play_times(scrobbles: DataFrame) -> DataFrame:
    """Kept lines (with a track key) whose non-empty time text does not read."""
    return scrobbles.where(~is_missing("track_key") & play_time_unreadable("played_text")).select(
        "seq", "played_text"
    )


def tracks_under_several_artists(scrobbles: DataFrame) -> DataFrame:
    """Track keys whose kept lines carry two or more artist keys (missing counting as one)."""
    kept = scrobbles.where(~is_missing("track_key")).select(
        "seq", "track_key", blank_to_null("artist_key").alias("artist_key")
    )
    grouped = kept.groupBy("track_key").agg(
        (F.count_distinct("artist_key") + F.max(F.when(F.col("artist_key").isNull(), 1).otherwise(0)))
        .cast("long")
        .alias("artist_keys"),
        F.min(F.struct("seq", "artist_key")).alias("__first"),
    )
    return grouped.where(F.col("artist_keys") >= 2).select(
        "track_key", "artist_keys", F.col("__first.artist_key").alias("first_artist_key")
    )


def artist_name_variants(scrobbles: DataFrame) -> DataFrame:
    """Artist keys whose kept lines spell the name two or more ways, with the winning spelling."""
    kept = scrobbles.where(~is_missing("track_key")).select(
        "seq",
        blank_to_null("artist_key").alias("artist_key"),
        F.coalesce("artist_name", F.lit("")).alias("artist_name"),
    )
    grouped = kept.groupBy("artist_key").agg(
        F.count_distinct("artist_name").alias("names"),
        F.min(F.struct("seq", "artist_name")).alias("__first"),
    )
    return grouped.where(F.col("names") >= 2).select(
        "artist_key", "names", blank_to_null(F.col("__first.artist_name")).alias("first_name")
    )


def malformed_profiles(profiles: DataFrame) -> DataFrame:
    """Distinct profile rows with an unreadable age, or else an unreadable signup date."""
    rows = profiles.distinct()
    bad_age = age_unreadable("age_text")
    bad_signup = signup_date_unreadable("signup_text")
    return rows.where(bad_age | bad_signup).select(
        "user_key",
        F.when(bad_age, F.lit("bad_age")).otherwise(F.lit("bad_signup")).alias("reason"),
        F.when(bad_age, F.col("age_text")).otherwise(F.col("signup_text")).alias("value"),
    )


def user_id_rule_conflicts(scrobbles: DataFrame, profiles: DataFrame) -> DataFrame:
    """User keys for which the log's and the profile file's id rules disagree."""
    keys = (
        scrobbles.select("user_key")
        .union(profiles.select("user_key"))
        .where(~is_missing("user_key"))
        .distinct()
    )
    ids = keys.select("user_key", log_user_id("user_key").alias("log_rule_id"), profile_user_id("user_key").alias("profile_rule_id"))
    return ids.where(~F.col("log_rule_id").eqNullSafe(F.col("profile_rule_id")))
