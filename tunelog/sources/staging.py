"""Staged tables: tab-separated text with a header, and a manifest that marks a complete stage.

The staged text has no quoting or escaping (names may hold unbalanced double
quotes), writes NULL as an empty field, times as 'yyyy-MM-dd HH:mm:ss' and
dates as 'yyyy-MM-dd'. Zone-less times are written and read as text, so the
session time zone never shifts them.

Each staging run writes into its own new sub-folder and writes its manifest
last. A stop in the middle leaves a folder without a manifest, which is never
reused; no earlier output is deleted or overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelog import session
from tunelog.model import ListeningTables
from tunelog.schemas import TABLE_ORDER, TABLE_SCHEMAS

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": "",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
MANIFEST = "_manifest"


def write_staged(df: DataFrame, path: str) -> None:
    """Write one table as unquoted tab-separated text with a header line."""
    df.write.mode("errorifexists").options(**TSV_OPTIONS).csv(path)


def read_staged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read staged text back by position: header skipped, empty field is NULL.

    Lines are cut at their tabs, so a row whose values are all NULL comes back too.
    A header line cannot be mistaken for a row: ids are numbers.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("value") != "\t".join(schema.fieldNames()))
    parts = F.split("value", "\t", -1)
    return lines.select(
        *[F.nullif(F.get(parts, i), F.lit("")).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def input_fingerprint(spark: SparkSession, inputs: dict[str, str], limit: int | None) -> dict:
    """What a stage was built from: each input's path, size and modification time, and the limit."""
    files = {}
    for name, path in sorted(inputs.items()):
        size, mtime = session.footprint(spark, path)
        files[name] = {"path": path, "bytes": size, "modified_ms": mtime}
    return {"inputs": files, "limit": limit}


def _write_manifest(spark: SparkSession, run_dir: str, fingerprint: dict, rows: dict[str, int]) -> None:
    doc = json.dumps({**fingerprint, "rows": rows}, sort_keys=True)
    spark.createDataFrame([(doc,)], "manifest string").coalesce(1).write.mode("errorifexists").text(
        f"{run_dir}/{MANIFEST}"
    )


def _read_manifest(spark: SparkSession, run_dir: str) -> dict | None:
    if not session.exists(spark, f"{run_dir}/{MANIFEST}/_SUCCESS"):
        return None
    rows = spark.read.text(f"{run_dir}/{MANIFEST}").collect()
    return json.loads(rows[0][0]) if rows else None


def stage_tables(
    spark: SparkSession,
    t: ListeningTables,
    staged_root: str,
    fingerprint: dict,
    reports: dict[str, DataFrame] | None = None,
) -> tuple[str, dict[str, int]]:
    """Write the four tables (and any reports) into a new run folder, then its manifest.

    Returns (run folder, row counts).
    """
    run_dir = f"{staged_root.rstrip('/')}/run-{uuid.uuid4().hex}"
    for name, report in (reports or {}).items():
        report.write.mode("errorifexists").parquet(f"{run_dir}/reports/{name}")
    rows = {}
    for name in TABLE_ORDER:
        write_staged(t.as_dict()[name], f"{run_dir}/{name}")
        rows[name] = read_staged(spark, f"{run_dir}/{name}", TABLE_SCHEMAS[name]).count()
    _write_manifest(spark, run_dir, fingerprint, rows)
    return run_dir, rows


def find_complete_stage(spark: SparkSession, staged_root: str, fingerprint: dict) -> tuple[str, dict] | None:
    """The newest run folder whose manifest matches ``fingerprint``, or None."""
    best = None
    for name in session.list_dirs(spark, staged_root):
        if not name.startswith("run-"):
            continue
        run_dir = f"{staged_root.rstrip('/')}/{name}"
        manifest = _read_manifest(spark, run_dir)
        if manifest is None:
            continue
        if manifest.get("inputs") == fingerprint["inputs"] and manifest.get("limit") == fingerprint["limit"]:
            if all(session.exists(spark, f"{run_dir}/{t}/_SUCCESS") for t in TABLE_ORDER):
                _, mtime = session.footprint(spark, f"{run_dir}/{MANIFEST}")
                if best is None or mtime > best[2]:
                    best = (run_dir, manifest, mtime)
    return None if best is None else (best[0], best[1])


def read_reports(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """The reports that were stored with a stage, by name."""
    return {name: spark.read.parquet(f"{run_dir}/reports/{name}") for name in session.list_dirs(spark, f"{run_dir}/reports")}


def read_stage(spark: SparkSession, run_dir: str) -> ListeningTables:
    return ListeningTables(**{n: read_staged(spark, f"{run_dir}/{n}", TABLE_SCHEMAS[n]) for n in TABLE_ORDER})
