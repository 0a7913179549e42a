"""The small hand-written play log and profile file used by the golden tests.

All rows are made up for the tests. Each line plants one rule: a line without
a track key, exact duplicates, an empty time, an unbalanced quote, a later
spelling of a known artist, a known track under a new artist, empty artist
keys, and a name that differs only by case.
"""

from __future__ import annotations

LOG = [
    ("user_000001", "2009-05-04T23:08:57Z", "a-x", "Nobody", "", "Untagged"),
    ("user_000001", "2009-05-04T13:54:10Z", "a-z", "Led Zeppelin", "t-9", "Intro"),
    ("user_000001", "2009-05-04T13:54:10Z", "a-z", "Led Zeppelin", "t-9", "Intro"),
    ("user_000002", "", "a-m", "Madonna", "t-5", '"Canción'),
    ("user_000002", "2009-03-29T02:30:00Z", "a-z", "Zeppelin, Led", "t-7", "intro"),
    ("user_000003", "2008-01-01T00:00:00Z", "a-r", "Red Hot Chili Peppers", "t-3", "Intro"),
    ("user_000003", "2008-02-29T12:00:00Z", "a-c", "Cover Band", "t-5", "Other Title"),
    ("user_000004", "2007-06-01T08:00:00Z", "", "Anon One", "t-2", "Demo"),
    ("user_000004", "2007-06-01T08:05:00Z", "", "Anon Two", "t-1", ""),
    ("user_000001", "2006-12-31T23:59:59Z", "a-r", "Red Hot Chili Peppers", "t-3", "Intro"),
    ("user_000004", "2007-06-02T09:00:00Z", "a-l", "LED ZEPPELIN", "t-4", "Live"),
]

PROFILES = [
    ("user_000001", "m", "40", "Spain", "Aug 13, 2006"),
    ("user_000002", "f", "30", "Japan", "Feb 4, 2006"),
    ("user_000003", "f", "0", "", ""),
    ("user_000004", "", "35", "UNKNOWN", "Dec 1, 2007"),
    ("user_000005", "f", "15", "Spain", "Jan 9, 2008"),
    ("user_000006", "m", "", "Peru", "Mar 30, 2005"),
]

LOG_SCHEMA = "seq long, user_key string, played_text string, artist_key string, artist_name string, track_key string, track_name string"
PROFILE_SCHEMA = "user_key string, gender string, age_text string, country string, signup_text string"
