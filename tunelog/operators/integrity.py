"""Integrity checks of the four normalised tables.

Spark does not enforce primary keys, foreign keys or column widths on files,
so each rule is a query that returns the violating rows; an empty result
means the rule holds. The checks are aggregates and anti joins: they partition
by key and never collect table rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog.model import ListeningTables
from tunelog.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TABLE_ORDER, WIDTH_LIMITS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(t: ListeningTables) -> DataFrame:
    """(table_name, key_value, copies) for every non-NULL id held by two or more rows."""
    tables = t.as_dict()
    return _union(
        [
            tables[name]
            .where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(name).alias("table_name"), "key_value", "copies")
            for name, key in PRIMARY_KEYS.items()
        ]
    )


def null_keys(t: ListeningTables) -> DataFrame:
    """(table_name, null_rows) for every table with rows whose id is NULL."""
    tables = t.as_dict()
    return _union(
        [
            tables[name]
            .where(F.col(key).isNull())
            .agg(F.count(F.lit(1)).alias("null_rows"))
            .where(F.col("null_rows") > 0)
            .select(F.lit(name).alias("table_name"), "null_rows")
            for name, key in PRIMARY_KEYS.items()
        ]
    )


def orphan_references(t: ListeningTables) -> DataFrame:
    """(table_name, column_name, key_value, rows) for non-NULL foreign keys with no parent."""
    tables = t.as_dict()
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
        per_value = (
            tables[child].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        )
        parts.append(
            per_value.join(parents, col, "left_anti").select(
                F.lit(child).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(col).cast("long").alias("key_value"),
                "rows",
            )
        )
    return _union(parts)


def overlong_values(t: ListeningTables) -> DataFrame:
    """(table_name, column_name, row_id, length) for values longer than their declared width."""
    tables = t.as_dict()
    parts = []
    for name, limits in WIDTH_LIMITS.items():
        key = PRIMARY_KEYS[name]
        for col, limit in limits.items():
            parts.append(
                tables[name]
                .where(F.char_length(col) > F.lit(limit))
                .select(
                    F.lit(name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.col(key).alias("row_id"),
                    F.char_length(col).cast("int").alias("length"),
                )
            )
    return _union(parts)


def violation_report(t: ListeningTables, malformed_users: DataFrame, malformed_plays: DataFrame) -> DataFrame:
    """Violating row counts per (table, check): 4 tables x 5 checks = 20 rows.

    ``malformed_users`` and ``malformed_plays`` are the numbers of users and
    plays rows built from unreadable input, each a one-column (n) frame.
    """
    tables = t.as_dict()
    counts = []
    for name in TABLE_ORDER:
        df = tables[name]
        key = PRIMARY_KEYS[name]
        # Rows are counted per id, NULL among them, which answers both checks in one pass over the table.
        per_id = df.groupBy(key).agg(F.count(F.lit(1)).alias("__c"))
        found = per_id.agg(
            F.sum(F.when(F.col(key).isNotNull() & (F.col("__c") > 1), F.col("__c"))).alias("duplicate_key"),
            F.sum(F.when(F.col(key).isNull(), F.col("__c"))).alias("null_key"),
        ).unpivot([], ["duplicate_key", "null_key"], "check", "violations")
        counts.append(found.select(F.lit(name).alias("table_name"), "check", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))
        refs = [(c, p, pc) for ch, c, p, pc in FOREIGN_KEYS if ch == name]
        if refs:
            dangling = F.lit(False)
            # Counted per combination of references first, so that few rows are joined.
            joined = df.groupBy(*[c for c, _, _ in refs]).agg(F.count(F.lit(1)).alias("__n"))
            for i, (c, parent, pcol) in enumerate(refs):
                ids = tables[parent].select(F.col(pcol).alias(f"__p{i}")).where(F.col(f"__p{i}").isNotNull()).distinct()
                joined = joined.join(ids, joined[c] == ids[f"__p{i}"], "left")
                dangling = dangling | (F.col(c).isNotNull() & F.col(f"__p{i}").isNull())
            orphan = joined.agg(F.coalesce(F.sum(F.when(dangling, F.col("__n"))), F.lit(0)).cast("long").alias("violations"))
        else:
            orphan = df.sparkSession.range(1).select(F.lit(0).cast("long").alias("violations"))
        counts.append(orphan.select(F.lit(name).alias("table_name"), F.lit("orphan").alias("check"), "violations"))
        limits = WIDTH_LIMITS.get(name, {})
        if limits:
            too_long = reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c) > F.lit(n), F.lit(False)) for c, n in limits.items()])
            tl = df.agg(F.count(F.when(too_long, 1)).cast("long").alias("violations"))
        else:
            tl = df.sparkSession.range(1).select(F.lit(0).cast("long").alias("violations"))
        counts.append(tl.select(F.lit(name).alias("table_name"), F.lit("too_long").alias("check"), "violations"))
        if name == "users":
            mal = malformed_users
        elif name == "plays":
            mal = malformed_plays
        else:
            mal = df.sparkSession.range(1).select(F.lit(0).cast("long").alias("n"))
        counts.append(mal.select(F.lit(name).alias("table_name"), F.lit("malformed").alias("check"), F.col("n").cast("long").alias("violations")))
    return _union(counts)
