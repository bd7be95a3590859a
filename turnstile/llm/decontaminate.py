"""Find benchmark passages in training documents.

A passage is any window of ten consecutive words of a benchmark item. Every stretch of ten document words
holds one whole block of five words that starts at a multiple of five. So documents are first cut into
such blocks, a fifth as many as there are windows, and each is looked up in a table of the benchmark's
five-word sequences. Only windows around a block that was found are then compared word for word.

The documents are read once, whatever the benchmark's size. Its table is sent to every task if it is small
enough, else both sides are shuffled. Everything runs in built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.textnorm import words
from turnstile.session import ensure_checkpoint_dir

WINDOW_WORDS = 10
BROADCAST_BLOCKS = 2_000_000


def _benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Each window of each item: ``item``, ``span`` (its words; fewer than ``size`` for a short item), ``window``."""
    items = (benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words"))
             .where(F.size("words") > 0).withColumn("span", F.least(F.size("words"), F.lit(size))))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("span") + 1)
    return (items.withColumn("start", F.explode(starts))
            .select("item", "span", F.slice("words", F.col("start"), F.col("span")).alias("words"))
            .withColumn("window", F.array_join("words", " ")))


def _block(span: int) -> int:
    """Block length that fits whole, at a multiple of itself, into any stretch of ``span`` words."""
    return (span + 1) // 2


def _benchmark_blocks(passages: DataFrame, spans: list[int]) -> DataFrame:
    """Hash of each sequence of words that a document block can equal, and the ``spans`` of the windows it is from."""
    def of_span(span: int) -> DataFrame:
        size = _block(span)
        starts = F.sequence(F.lit(1), F.lit(span - size + 1))
        return passages.where(F.col("span") == span).select(
            "span", F.explode_outer(F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, size)))).alias("block"))

    return reduce(DataFrame.union, map(of_span, spans)).groupBy("block").agg(F.collect_set("span").alias("spans"))


def _document_blocks(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Blocks of each text: hash ``block``, first word ``at``, and ``near``, its words with those around from ``low`` on.

    ``near`` holds every window that the block can be in, so later steps don't need the text. One more
    row for each text has ``at`` 0.
    """
    n = F.size("words")

    def blocks(size: int) -> Column:
        def block(at: Column) -> Column:
            low = F.greatest(at - size, F.lit(1))
            return F.struct(F.xxhash64(F.slice("words", at, size)).alias("block"), at.alias("at"), F.lit(size).alias("size"),
                            low.alias("low"), F.array_join(F.slice("words", low, at + 2 * size - low), " ").alias("near"))
        starts = F.when(n >= size, F.sequence(F.lit(1), n - size + 1, F.lit(size))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, block)

    text = F.array(F.struct(F.xxhash64("id", "digest").alias("block"), F.lit(0).alias("at"), F.lit(0).alias("size"),
                            F.lit(0).alias("low"), F.lit("").alias("near")))
    # the outer form, as the plain one would build all blocks a second time to look for texts without any
    return texts.select("id", "digest", n.cast("long").alias("n_words"), F.inline_outer(F.concat(text, *map(blocks, sizes))))


def _windows(found: DataFrame) -> DataFrame:
    """Windows around the blocks that were found: ``start`` from 1, ``span`` and the words as ``window``."""
    near = F.split("near", " ")

    def of_span(span: Column) -> Column:
        first = F.greatest(F.col("at") - span + F.col("size"), F.lit(1))
        last = F.least(F.col("at"), F.col("low") + F.size(near) - span)
        starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda start: F.struct(
            start.alias("start"), span.alias("span"),
            F.array_join(F.slice(near, start - F.col("low") + 1, span), " ").alias("window")))

    return found.select("id", "digest", F.inline_outer(F.flatten(F.transform("spans", of_span)))).where("start > 0").distinct()


def _merged(hits: DataFrame) -> DataFrame:
    """``spans`` of each text, (first word, number of words) from word 0, with overlapping and adjoining ones merged."""
    before = Window.partitionBy("id", "digest").orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(F.col("first") <= F.col("reached"), 0).otherwise(1)).over(
        before.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranges = hits.select("id", "digest", (F.col("start") - 1).alias("first"), (F.col("start") - 1 + F.col("span")).alias("last"))
    joined = (ranges.withColumn("reached", reached).withColumn("stretch", stretch)
              .groupBy("id", "digest", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return joined.groupBy("id", "digest").agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"),
        F.sum(F.col("last") - F.col("first")).alias("n_hit"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                  broadcast_blocks: int = BROADCAST_BLOCKS) -> DataFrame:
    """One row per document: ``n_words``, ``spans`` found, ``n_hit`` words inside them, and the ``items`` they are from.

    Words are compared after lower-casing A-Z. An item of fewer than ``window`` words counts as one
    window; an item or document without words (null, empty) matches nothing. ``spans`` are (first word,
    number of words), words counted from 0, overlapping ones merged. ``items`` are sorted as strings.
    Rows that repeat an id and a text get the same result each. Other columns are ignored.
    """
    return _marked(docs, benchmark, id_col, text_col, item_col, item_text_col, window, broadcast_blocks).drop("digest")


def _marked(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str = "item_id",
            item_text_col: str = "text", window: int = WINDOW_WORDS, broadcast_blocks: int = BROADCAST_BLOCKS) -> DataFrame:
    """``contamination`` with a ``digest`` of each row's text."""
    ensure_checkpoint_dir(docs.sparkSession)
    passages = _benchmark_windows(benchmark, item_col, item_text_col, window).checkpoint()
    spans = [r.span for r in passages.select("span").distinct().orderBy("span").collect()]  # 1 to window
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), words(F.col(text_col)).alias("words"))
    none = F.array().cast("array<int>")
    if spans:
        wanted = _benchmark_blocks(passages, spans).checkpoint()
        small = wanted.count() <= broadcast_blocks
        blocks = _document_blocks(texts, sorted({_block(span) for span in spans}))
        found = blocks.join(F.broadcast(wanted) if small else wanted, "block", "left").where("at = 0 or spans is not null")
    else:
        found = _document_blocks(texts, []).withColumn("spans", none)
    found = found.checkpoint()

    near = _windows(found.where("at > 0"))
    hits = near.join(passages.select("window").distinct(), "window", "left_semi").checkpoint()
    items = (hits.select("id", "digest", "window").distinct().join(passages.select("window", "item").distinct(), "window")
             .groupBy("id", "digest").agg(F.array_sort(F.collect_set("item")).alias("items")))
    rows = found.where("at = 0").select("id", "digest", "n_words")
    for part in (_merged(hits), items):
        part = part.withColumnsRenamed({"id": "hit_id", "digest": "hit_digest"})
        same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest"))
        rows = rows.join(part, same, "left").drop("hit_id", "hit_digest")
    return rows.select(
        F.col("id").alias(id_col), "digest", "n_words",
        F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage. Rows are told apart by id and text, so ids may repeat or be null."""
    hit = (_marked(docs, benchmark, id_col, text_col).where(F.col("n_hit") > 0)
           .select(F.col(id_col).alias("hit_id"), F.col("digest").alias("hit_digest")))
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")  # its columns can have any name
    rows = docs.select(row, F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    return rows.join(hit, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest")), "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the number of its words inside benchmark passages and a digest of the items found."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
