"""Exact duplicates by content sort.

Texts are range-partitioned by their first characters, length and last characters, at splitters that
Spark samples. Each partition is sorted by whole normalised text on disk where memory runs out, so equal
texts stand next to each other, and comparing neighbours in full finds the groups.

A text that fills more than one partition's share of the rows would make one long task. Such texts are
counted first (there can be no more of them than partitions), spread over several runs of the sort, and
their runs are added up afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.textnorm import lower_ascii
from turnstile.session import ensure_checkpoint_dir

EDGE_CHARS = 40


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same after lower-casing A-Z only; null counts as an empty text. Of
    equal texts the row with the smallest (or ``keep="largest"``) id stays. When whole rows repeat, one
    of the repeats stays. Rows without an id lose against any other. Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    edges = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", lower_ascii(F.substring("text", 1, EDGE_CHARS)).alias("head"),
        F.octet_length("text").alias("bytes"), lower_ascii(F.substring("text", -EDGE_CHARS, EDGE_CHARS)).alias("tail"))
    place = ["head", "bytes", "tail"]

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, docs.count() // partitions)
    crowded = (edges.groupBy(*place).count().where(F.col("count") > share)
               .select(*place, F.ceil(F.col("count") / share).alias("runs")))
    spread = (edges.join(F.broadcast(crowded), place, "left")  # at most one row per partition
              .withColumn("run", F.when(F.col("runs").isNull(), -1)
                          .otherwise(F.pmod(F.xxhash64("id"), "runs"))).drop("runs"))

    order = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    equal = Window.partitionBy(*place, "run", "content").orderBy(order)
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = (spread.repartitionByRange(*place, "run").withColumn("content", lower_ascii(F.col("text")))
            .select("id", "run", F.sha2("content", 256).alias("text_sha256"), F.first("id").over(whole).alias("keep_id"),
                    F.count(F.lit(1)).over(whole).alias("group_size"), F.row_number().over(equal).alias("place"))
            .checkpoint())

    best = F.min("keep_id") if keep == "smallest" else F.max("keep_id")
    totals = (runs.where("run >= 0 and place = 1").groupBy("text_sha256")
              .agg(best.alias("all_keep_id"), F.sum("group_size").alias("all_size")))
    keep_id = F.coalesce("all_keep_id", "keep_id")
    first = (F.col("place") == 1) & F.col("keep_id").eqNullSafe(keep_id)
    return runs.join(totals, "text_sha256", "left").select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), F.coalesce("all_size", "group_size").alias("group_size"),
        first.alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, one with the smallest id.

    Rows are told apart by id and text, so ids may repeat or be null. Of rows that repeat both, any one stays.
    """
    content = F.sha2(lower_ascii(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), 256)
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")  # its columns can have any name
    rows = docs.select(row, F.col(id_col).alias("id"), content.alias("content"))
    marked = (duplicate_groups(docs, id_col, text_col)
              .groupBy(F.col(id_col).alias("marked_id"), F.col("text_sha256").alias("marked_content"))
              .agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("not kept or rows > 1").checkpoint())
    same = F.col("id").eqNullSafe(F.col("marked_id")) & (F.col("content") == F.col("marked_content"))
    left = rows.join(marked, same, "left_anti")
    repeated = marked.where("kept")
    if not repeated.isEmpty():
        left = left.union(rows.join(repeated, same, "left_semi").dropDuplicates(["id", "content"]))
    return left.select("row.*")


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for its text: of equal texts, that with the largest doc_id."""
    return duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), keep="largest")
