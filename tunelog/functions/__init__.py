"""Column expressions shared by the cleaning job and the queries."""

from tunelog.functions.parsing import (
    blank_to_null,
    is_missing,
    log_user_id,
    parse_age,
    parse_play_time,
    parse_signup_date,
    play_time_unreadable,
    profile_user_id,
    signup_date_unreadable,
    age_unreadable,
)
from tunelog.functions.text import fold_name
from tunelog.functions.times import hour_of, utc_instant, utc_micros

__all__ = [
    "age_unreadable",
    "blank_to_null",
    "fold_name",
    "is_missing",
    "log_user_id",
    "parse_age",
    "parse_play_time",
    "parse_signup_date",
    "play_time_unreadable",
    "profile_user_id",
    "signup_date_unreadable",
    "hour_of",
    "utc_instant",
    "utc_micros",
]
