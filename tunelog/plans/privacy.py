"""People's data: removing those who asked for it from the source files, and a release in which nobody stands out."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelog import session
from tunelog.functions import log_user_id, profile_user_id
from tunelog.model import ListeningTables
from tunelog.operators.ordered import number_rows
from tunelog.plans.common import plays_per_user
from tunelog.sources.tables import read_table, table_path

#: How each source table names a person, and the rule that makes an id of the name.
PEOPLE: dict[str, tuple[Column | str, Callable]] = {
    "scrobbles": ("user_key", log_user_id),
    "profiles": ("user_key", profile_user_id),
    "scrobble_feed": ("line", log_user_id),
    "profile_changes": ("user_key", profile_user_id),
}


def without_people(rows: DataFrame, key: Column, user_id: Callable, people: DataFrame) -> DataFrame:
    """The rows whose ``key`` is nobody's of ``people`` (target_key): neither the same text nor the same user id.

    The different keys of the table are compared first, so a person with very many rows costs no more than another.
    """
    wanted = people.where("target_key <> ''").select("target_key").distinct()
    ids = wanted.select(profile_user_id("target_key").alias("gone_id")).where("gone_id IS NOT NULL").distinct()
    keys = rows.select(key.alias("gone_key")).where("gone_key <> ''").distinct()
    same_key = keys.join(wanted, F.col("gone_key") == F.col("target_key"), "left_semi")
    same_id = keys.join(ids, user_id("gone_key") == F.col("gone_id"), "left_semi")
    return rows.join(same_key.union(same_id).distinct(), key == F.col("gone_key"), "left_anti")


def purge_people(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Write the four source tables to the new folder ``target`` without the people who asked to be deleted.

    Every copy of a line counts, malformed ones too. What remains keeps its values. The old folder is not touched, so it serves until all
    of the new one is there. Returns (table_name, removed, remaining).
    """
    erasures = read_table(spark, base_dir, "erasures")
    people = session.materialise(erasures.where("target_kind = 'user'").select("target_key"), "people")
    report = []
    for name, (column, user_id) in PEOPLE.items():
        rows = read_table(spark, base_dir, name)
        key = F.substring_index(column, "\t", 1) if name == "scrobble_feed" else F.col(column)
        without_people(rows, key, user_id, people).write.mode("errorifexists").parquet(table_path(target, name))
        remaining = read_table(spark, target, name).count()
        report.append((name, rows.count() - remaining, remaining))
    erasures.write.mode("errorifexists").parquet(table_path(target, "erasures"))
    return spark.createDataFrame(report, "table_name string, removed long, remaining long")


TRAITS = ("gender", "age_band", "country")


def hide_in_groups(users: DataFrame, k: int, traits: tuple[str, ...] = TRAITS) -> DataFrame:
    """``users`` with values of ``traits`` withheld (NULL) until every combination is shared by ``k`` rows at least.

    Rows whose own combination is common keep all of it. The others try to keep two values, then one: a combination counts once the
    rows that would take it and those that have it already are ``k``. Whoever is left keeps none.
    """
    settled, open_rows = None, users
    for size in range(len(traits), 0, -1):
        for kept in combinations(traits, size):
            shown = [F.col(t).alias(f"shown_{t}") if t in kept else F.lit(None).cast(users.schema[t].dataType).alias(f"shown_{t}") for t in traits]
            names = [f"shown_{t}" for t in traits]
            tried = open_rows.select("*", *shown)
            sizes = tried.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
            if settled is not None:
                sizes = sizes.unionByName(settled.groupBy(*names).agg(F.count(F.lit(1)).alias("n")))
            common = sizes.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= k)
            same = F.lit(True)
            for n in names:
                same = same & tried[n].eqNullSafe(common[n])
            moved = session.materialise(tried.join(common, same, "left").select(tried["*"], F.col("n").isNotNull().alias("hidden")), "groups")
            done = moved.where("hidden").drop("hidden")
            settled = done if settled is None else settled.unionByName(done)
            open_rows = moved.where("NOT hidden").select(*users.columns)
    nothing = [F.lit(None).cast(users.schema[t].dataType).alias(f"shown_{t}") for t in traits]
    every = settled.unionByName(open_rows.select("*", *nothing))
    others = [c for c in users.columns if c not in traits]
    return every.select(*others, *[F.col(f"shown_{t}").alias(t) for t in traits])


def anonymise_log(t: ListeningTables, target: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Write users and plays for release under ``target``, and return the table that links user ids to release ids.

    Release ids follow the order of a keyed hash. Its key is drawn anew for every release unless ``secret`` is given, so an id tells nothing
    about the user. The returned table stays at home: the release holds no user id.
    """
    spark, key = t.users.sparkSession, secret or secrets.token_hex(32)
    one_each = t.users.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min(F.struct("gender", "age", "country")).alias("first"))
    age = F.col("first.age")
    traits = one_each.select(
        "user_id",
        F.lower("first.gender").alias("gender"),
        F.when(age != 0, F.floor(age / 10) * 10).cast("int").alias("age_band"),
        "first.country",
        F.sha2(F.concat(F.lit(key), F.col("user_id").cast("string")), 256).alias("order"),
    )
    numbered = number_rows(traits, ["order", "user_id"], "release_id", chunk=F.substring("order", 1, 3)).drop("order")
    hidden = session.materialise(hide_in_groups(session.materialise(numbered, "release-ids"), k), "release")
    counted = plays_per_user(t.plays).withColumnRenamed("user_id", "player")
    table = hidden.join(counted, F.col("user_id") == F.col("player"), "left").select(
        "user_id", "release_id", *TRAITS, F.coalesce("plays", F.lit(0)).cast("long").alias("plays")
    )
    table = session.materialise(table, "release-links")
    table.drop("user_id").write.mode("errorifexists").parquet(f"{target}/users")
    links = table.select("user_id", "release_id")
    t.plays.join(links, "user_id").select("release_id", "track_id", "played_at").write.mode("errorifexists").parquet(f"{target}/plays")
    for name in ("artists", "tracks"):
        t.as_dict()[name].write.mode("errorifexists").parquet(f"{target}/{name}")
    return table
