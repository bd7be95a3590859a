"""Versioned tables on plain Parquet: write a new version, then publish it.

Parquet has no MERGE, and a path being read must never be overwritten. Each change
is written to a new version folder; only after the data is complete is a one-row
entry appended to the table's manifest, and readers take the latest published
version. An unpublished folder from a failed attempt is ignored and may be
rewritten by the retry. The manifest is small metadata, one row per publish.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"


def manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """All publish entries of the table, or None before the first publish."""
    try:
        return spark.read.json(f"{root}/{MANIFEST}/*")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def latest_entry(spark: SparkSession, root: str) -> dict | None:
    """The newest published version's manifest entry, or None."""
    m = manifest(spark, root)
    if m is None:
        return None
    row = m.orderBy(F.desc("version")).select(F.to_json(F.struct("*")).alias("j")).first()
    return json.loads(row["j"]) if row else None


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The latest published version, or None (or an empty frame given a schema) if none."""
    entry = latest_entry(spark, root)
    if entry is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(entry["path"])


def publish(df: DataFrame, root: str, meta: dict | None = None) -> dict:
    """Write `df` as the next version and publish it last; returns the manifest entry."""
    spark = df.sparkSession
    prev = latest_entry(spark, root)
    version = (prev["version"] + 1) if prev else 1
    path = f"{root}/version={version:08d}"
    df.write.mode("overwrite").parquet(path)
    entry = {"version": version, "path": path, **(meta or {})}
    spark.createDataFrame([json.dumps(entry)], "string").coalesce(1).write.mode("overwrite") \
        .text(f"{root}/{MANIFEST}/version={version:08d}")
    return entry
