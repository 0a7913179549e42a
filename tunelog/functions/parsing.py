"""Typed readings of the raw text fields.

The raw tables hold every field as text, with the empty string for a missing
value. These expressions turn that text into ids, times, dates and ages. They
are plain JVM column expressions (no Python UDF), read nothing from the
session time zone and never raise under ANSI mode: unreadable text gives NULL,
and the matching ``*_unreadable`` predicate reports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Play times are written as 2009-05-04T23:08:57Z; the Z is a literal letter.
PLAY_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
# Signup dates are written as 'Aug 3, 2006': month abbreviation, day, year.
SIGNUP_SHAPE = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}$"
# Ages are an optionally signed run of decimal digits.
AGE_SHAPE = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a raw text field is empty or NULL."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """The raw empty string becomes NULL; every other value is kept unchanged."""
    return F.nullif(_col(c), F.lit(""))


def _digits_to_long(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("long"))


def log_user_id(user_key: Column | str) -> Column:
    """User id as the play log derives it: the integer value of the last six characters."""
    key = blank_to_null(user_key)
    return _digits_to_long(F.substring(key, -6, 6))


def profile_user_id(user_key: Column | str) -> Column:
    """User id as the profile file derives it: the integer value after the first five characters."""
    key = blank_to_null(user_key)
    return _digits_to_long(F.substr(key, F.lit(6)))


def parse_play_time(played_text: Column | str) -> Column:
    """Zone-less play time; NULL when the text is empty or not a real date-time of the log's form."""
    text = _col(played_text)
    return F.when(
        text.rlike(PLAY_TIME_SHAPE),
        F.substr(text, F.lit(1), F.lit(19)).try_cast("timestamp_ntz"),
    )


def play_time_unreadable(played_text: Column | str) -> Column:
    """True for non-empty time text that does not read as a real date-time."""
    text = _col(played_text)
    return ~is_missing(text) & parse_play_time(text).isNull()


def parse_signup_date(signup_text: Column | str) -> Column:
    """Signup date from text such as 'Aug 3, 2006'; NULL when empty or not a real date."""
    text = _col(signup_text)
    return F.when(text.rlike(SIGNUP_SHAPE), F.try_to_date(text, "MMM d, yyyy"))


def signup_date_unreadable(signup_text: Column | str) -> Column:
    text = _col(signup_text)
    return ~is_missing(text) & parse_signup_date(text).isNull()


def parse_age(age_text: Column | str) -> Column:
    """Integer age; NULL when empty or unreadable. 0 (unknown) stays 0."""
    text = _col(age_text)
    return F.when(text.rlike(AGE_SHAPE), text.try_cast("int"))


def age_unreadable(age_text: Column | str) -> Column:
    text = _col(age_text)
    return ~is_missing(text) & ~F.coalesce(text.rlike(AGE_SHAPE), F.lit(False))
