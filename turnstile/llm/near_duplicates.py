"""Documents that share most of their five-word sequences.

Texts with the same words count as one. Each of the rest gets a MinHash signature, cut into the paths of
several prefix trees (an LSH forest): texts under one prefix are candidates. Prefixes are short enough that even
a pair that is just similar enough is found with the wanted probability, whatever other texts there are.
Candidates are then compared by their whole sets of word sequences.

A crowded prefix or a large family of near copies is cut into blocks, and every pair of blocks is compared
in a task of its own. Such a comparison returns a row per text, not a row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from turnstile.llm.arrow import map_texts
from turnstile.llm.components import components
from turnstile.llm.wordhash import mix, shingle_hashes
from turnstile.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 7
RECALL = 0.995
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 2_000_000
BROADCAST_IDS = 1_000_000

#: Errors of the similarity estimated from signatures that are still looked into, in standard deviations.
SLACK = 4


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of TREES x DEPTH MinHash values (two bytes each) for every text; none may be empty."""
    factors = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
    found = [np.minimum.reduceat(shingles * factor, starts).astype(np.uint16) for factor in factors]
    return np.stack(found, axis=1)


def _fingerprints(docs: DataFrame) -> DataFrame:
    """Per row its ``id``, number of ``shingles``, two ``words`` hashes of the word sequence, and ``signature``."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("shingles", T.LongType()),
                           T.StructField("words1", T.LongType()), T.StructField("words2", T.LongType()),
                           T.StructField("signature", T.BinaryType())])

    def start():
        def columns(part: pa.RecordBatch) -> list:
            shingles, rows = shingle_hashes(part.column("text"), SHINGLE_WORDS)
            counts = np.diff(rows)
            full = np.flatnonzero(counts)
            begin = rows[:-1][full]
            place = (np.arange(len(shingles)) - np.repeat(rows[:-1], counts)).astype(np.uint64)
            words = np.zeros((2, len(counts)), dtype=np.int64)
            signature: list[bytes | None] = [None] * len(counts)
            if len(full):
                for k in range(2):
                    mixed = mix(shingles + (place + np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15 + 2 * k))
                    words[k, full] = np.add.reduceat(mixed, begin).view(np.int64)
                for row, values in zip(full.tolist(), signatures(shingles, begin)):
                    signature[row] = values.tobytes()
            return [part.column("id"), pa.array(counts), pa.array(words[0]), pa.array(words[1]), signature]
        return columns

    return map_texts(docs, "text", schema, start, part_bytes=1 << 19)


def _in_blocks(members: DataFrame, blocks: Column) -> DataFrame:
    """Copy the members of every ``family`` to all pairs of blocks (``left`` <= ``right``) their own ``block`` is in."""
    own = members.withColumn("blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    return (own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
            .drop("other", "blocks"))


def _compare(members: DataFrame, schema: T.StructType,
             compare: Callable[[pa.Table, np.ndarray, np.ndarray], list]) -> DataFrame:
    """Run ``compare(texts, rows of the left block, rows of the right block)`` on every pair of blocks.

    Within one block both lists hold all its rows. Pairs of blocks stream by in sorted order, one in
    memory at a time.
    """
    group = ["family", "left", "right"]

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy() for name in group], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if held and tuple(keys[start]) != current:
                    yield pa.Table.from_batches(held)
                    held = []
                current = tuple(keys[start])
                held.append(batch.slice(start, stop - start))
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(schema)
        for texts in groups(batches):
            block = texts.column("block").to_numpy()
            left, right = texts.column("left")[0].as_py(), texts.column("right")[0].as_py()
            found = compare(texts, np.flatnonzero(block == left), np.flatnonzero(block == right))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, arrow_schema)], schema=arrow_schema)

    return members.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, schema)


def _joined(ids: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For every text the smallest id that it hangs together with through ``linked`` (left x right)."""
    smallest = ids.copy()
    none = np.iinfo(np.int64).max
    while True:
        before = smallest.copy()
        if linked.size:
            to_right = np.where(linked, smallest[right][None, :], none).min(axis=1)
            smallest[left] = np.minimum(smallest[left], to_right)
            to_left = np.where(linked, smallest[left][:, None], none).min(axis=0)
            smallest[right] = np.minimum(smallest[right], to_left)
        if (smallest == before).all():
            return smallest


def prefix_depth(similarity: float, recall: float) -> int:
    """The longest prefix by which a pair of just this similarity is found with probability ``recall``.

    The pair shares a prefix of ``depth`` values in at least one tree with probability
    1 - (1 - similarity**depth)**TREES; more similar pairs are found more often.
    """
    for depth in range(DEPTH, 0, -1):
        if 1 - (1 - similarity ** depth) ** TREES >= recall:
            return depth
    raise ValueError(f"{TREES} trees can't find pairs of similarity {similarity} with probability {recall}")


def _candidates(texts: DataFrame, depth: int, similarity: float) -> DataFrame:
    """Edges between texts that share a prefix of ``depth`` values and whose signatures look similar enough."""
    prefix = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.xxhash64(
        tree, F.substring(F.col("signature"), tree * (2 * DEPTH) + 1, F.lit(2 * depth))))
    paths = texts.select("id", F.explode(prefix).alias("family"))
    shared = paths.groupBy("family").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = paths.join(shared, "family").join(texts.select("id", "signature"), "id")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    least = similarity - SLACK * (similarity * (1 - similarity) / (TREES * DEPTH)) ** 0.5

    def compare(group: pa.Table, left: np.ndarray, right: np.ndarray) -> list:
        ids = group.column("id").to_numpy()
        values = np.frombuffer(b"".join(group.column("signature").to_pylist()), dtype=np.uint16).reshape(len(ids), TREES * DEPTH)
        alike = np.empty((len(left), len(right)))
        for k, row in enumerate(left):
            alike[k] = (values[right] == values[row]).mean(axis=1)
        return [ids, _joined(ids, left, right, alike >= least)]

    compared = _compare(_in_blocks(members, F.ceil(F.col("size") / BLOCK_TEXTS)), schema, compare)
    return compared.where("a <> b").checkpoint()


def _links(docs: DataFrame, texts: DataFrame, families: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts of every family in full: ``id``, ``links`` to similar documents, ``b`` linked to ``id``."""
    members = families.join(texts.select("id", "copies", "shingles"), "id").withColumnRenamed("component", "family")
    sizes = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).alias("size"))
    members = members.join(sizes, "family").select("id", "family", "size", "copies").checkpoint()
    small = members.count() <= BROADCAST_IDS
    with_text = docs.join(F.broadcast(members) if small else members, "id")
    names = members.columns
    schema = T.StructType([*members.schema.fields, T.StructField("set", T.BinaryType())])

    def start():
        def columns(part: pa.RecordBatch) -> list:
            shingles, rows = shingle_hashes(part.column("text"), SHINGLE_WORDS)
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(rows, rows[1:])]
            return [*(part.column(name) for name in names), sets]
        return columns

    def compare(group: pa.Table, left: np.ndarray, right: np.ndarray) -> list:
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group.column("set").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        repeated = count[place] > 1  # a sequence that one text has alone adds to no intersection
        column = (np.cumsum(count > 1) - 1)[place[repeated]]
        owner = owner[repeated]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((len(left), len(right)), dtype=np.float32)
        width = 4096
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            some = slice(*np.searchsorted(column, [low, low + width]))
            holds = np.zeros((len(sets), width), dtype=np.float32)
            holds[owner[some], column[some] - low] = 1
            common += holds[left] @ holds[right].T
        either = sizes[left][:, None] + sizes[right][None, :] - common
        linked = (common >= similarity * either) & (left[:, None] != right[None, :])
        links = np.zeros(len(ids), dtype=np.int64)
        links[left] = linked @ copies[right]
        if not np.array_equal(left, right):
            links[right] = copies[left] @ linked
        return [ids, links, _joined(ids, left, right, linked)]

    sets = map_texts(with_text.select(*names, "text"), "text", schema, start)
    result = T.StructType([T.StructField(name, T.LongType()) for name in ("id", "links", "b")])
    return _compare(_in_blocks(sets, F.col("size")), result, compare)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                    recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: ``class_id``, ``n_links`` and ``copy_of``.

    Two documents are linked when the Jaccard similarity of their sets of five consecutive words (a
    shorter text: all its words) is at least ``similarity``. ``n_links`` counts the other documents that
    a document is linked to, copies included; ``class_id`` is the smallest id it hangs together with
    through links; ``copy_of`` the smallest id with exactly its words. A text without words, and a row
    without an id, is linked to nothing. Ids are integers; rows that share one count as copies of one
    document, each with its own text. Other columns are ignored. Each similar pair becomes a candidate with
    a probability of at least ``recall``, which doesn't depend on other documents.
    """
    depth = prefix_depth(similarity, recall)
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = _fingerprints(texts).checkpoint()
    same = ["words1", "words2", "shingles"]
    distinct = (prints.where("shingles > 0 and id is not null").groupBy(*same)
                .agg(F.min(F.struct("id", "signature")).alias("first"), F.count(F.lit(1)).alias("copies"))
                .select("first.*", "copies", *same).checkpoint())

    edges = _candidates(distinct, depth, similarity)
    links = _links(texts, distinct, components(edges), similarity).checkpoint()
    classes = components(links.select(F.col("id").alias("a"), "b"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (distinct.join(counts, "id", "left").join(classes, "id", "left")
             .select(*same, F.col("id").alias("copy_of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("class_id")))
    return prints.join(found, same, "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("copy_of", "id")).alias("copy_of"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class, that with the smallest id.

    Rows are told apart by id and text, so ids may repeat or be null. Rows that repeat both stay or go together.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")  # its columns can have any name
    rows = docs.select(row, F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("place"), F.col(text_col).alias("text"))
    classes = near_duplicates(rows.select("place", "text"), "place").where("n_links > 0").select("place", "class_id").distinct().checkpoint()
    members = classes.join(rows.select("place", "id"), "place")
    first = members.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "place"))["place"].alias("place"))
    dropped = classes.join(first, ["class_id", "place"], "left_anti").select("place")
    return rows.join(dropped, "place", "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates and the number of documents it is linked to."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
