"""tunelog: a Spark-native pipeline for music listening logs.

It cleans a raw scrobble log and a profile file into four normalised tables
(users, artists, tracks, plays), checks their integrity, publishes them to
files, catalog tables or a JDBC database, merges later log deliveries (in
batch or as a Structured Streaming job) and answers audience questions over
them. Every step is a DataFrame transformation that the caller's session plans
and runs; nothing passes table rows through the driver.
"""

__all__ = []
