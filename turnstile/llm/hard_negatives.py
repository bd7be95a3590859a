"""Hard negatives: for every anchor and positive, the most similar vectors of other labels that stay clearly below it.

Vectors are rounded to integers, and similarity is their inner product. It is computed exactly by the method of the
Four Russians. A candidate's components are written as bits, and the same bit of eight components makes a byte. For
an anchor, the sums of all 256 subsets of eight of its components are computed once. A byte then looks up what it
adds to the score, and adding these up, shifted by the bit's place, gives the whole inner product.

The candidates are dealt into blocks, and every anchor visits every block once to find its positives and once to find
negatives between the bounds that its positives set. A task holds one block and one batch of anchors at a time, and
returns only the best few per anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from turnstile.session import ensure_checkpoint_dir

#: Steps per unit when components become integers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
LOWEST_PERCENT, HIGHEST_PERCENT = 30, 90
#: Integers beyond this bound are taken as the bound, so that scores of up to 127 components fit 64 bits.
LARGEST = 1 << 28

#: Candidates are dealt into BLOCKS blocks, or more where a block would hold over BLOCK_ROWS of them.
BLOCKS, BLOCK_ROWS = 32, 1 << 21
#: Each block is copied for at most so many groups of anchors, which spreads the work over more tasks.
MOST_COPIES = 8
ANCHOR_BATCH, CANDIDATE_BATCH = 128, 4096
#: Below every score.
NOTHING = -(1 << 62)


def integers(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label``, ``asks`` (is an anchor) and integer ``vector``: the floor of SCALE times each component.

    Rows without an id, label or vector, or with a component that is null or not finite, are left out.
    """
    finite = F.forall("vector", lambda c: F.coalesce(F.abs(c) < math.inf, F.lit(False)))  # NaN is above all numbers
    whole = F.transform("vector", lambda c: F.least(F.greatest(F.floor(c * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                           F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.col(vector_col).cast("array<double>").alias("vector"))
            .dropna().where(finite).withColumn("vector", whole))


def matrix(column: pa.ListArray, multiple: int = 8, fill: int = 0) -> np.ndarray:
    """The lists as rows, filled up to a common length that is a ``multiple``."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.full((len(column), max(1, -(-int(sizes.max(initial=0)) // multiple)) * multiple), fill, dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes (plane, row, group of eight components) of numbers in two's complement; the last plane is the sign."""
    planes = int(max(values.max(initial=0), -values.min(initial=0) - 1)).bit_length() + 1
    return np.stack([np.packbits((values >> p & 1).astype(np.uint8), axis=1, bitorder="little") for p in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per group of eight components and byte: the sum of the anchors' components whose bit is set, one column each."""
    groups = anchors.shape[1] // 8
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0))
    kind = np.int16 if largest < 1 << 15 else np.int32 if largest < 1 << 31 else np.int64
    tables = np.zeros((groups, 256, len(anchors)), dtype=kind)
    for g in range(groups):
        for bit in range(8):
            tables[g, 1 << bit:2 << bit] = tables[g, :1 << bit] + anchors[:, 8 * g + bit].astype(kind)
    return tables


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) and anchors (columns)."""
    groups = min(planes.shape[2], len(tables))
    bound = int(np.abs(tables).max(axis=(1, 2), initial=0).astype(object).sum()) << len(planes)
    total = np.zeros((planes.shape[1], tables.shape[2]), dtype=np.int32 if bound < 1 << 31 else np.int64)
    for p, plane in enumerate(planes):
        part = tables[0][plane[:, 0]]
        for g in range(1, groups):
            part += tables[g][plane[:, g]]
        part = part.astype(total.dtype) << p
        total = total - part if p == len(planes) - 1 else total + part
    return total


def best_below(found: np.ndarray, upper: np.ndarray, lower: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Per anchor (column) and bound the rows of the ``count`` highest allowed scores from lower to upper; -1 is none.

    ``upper`` and ``lower`` have a row per anchor and a column per bound. Of equal scores the first rows count.
    """
    limits = np.iinfo(found.dtype)
    highest, lowest = (x.clip(limits.min, limits.max).astype(found.dtype) for x in (upper.max(axis=1), lower.min(axis=1)))
    inside = allowed & (found <= highest) & (found >= lowest)
    anchor, row = np.nonzero(inside.T)
    score = found[row, anchor].astype(np.int64)
    order = np.lexsort((row, -score, anchor))
    anchor, row, score = anchor[order], row[order], score[order]
    out = np.full((*upper.shape, count), -1, dtype=np.int64)
    ends = np.searchsorted(anchor, np.arange(len(upper) + 1))
    for k in range(len(upper)):
        own, falling = row[ends[k]:ends[k + 1]], -score[ends[k]:ends[k + 1]]
        first = np.searchsorted(falling, -upper[k], side="left")
        last = np.minimum(np.searchsorted(falling, -lower[k], side="right"), first + count)
        for b, (start, stop) in enumerate(zip(first.tolist(), last.tolist())):
            out[k, b, :max(0, stop - start)] = own[start:stop]
    return out


def _best_in_block(ids: np.ndarray, labels: np.ndarray, planes: np.ndarray, anchors: pa.Table, own_labels: np.ndarray,
                   count: int, same_label: bool) -> list[np.ndarray]:
    """Columns anchor id, place of the bound, candidate id and score of the best ``count`` candidates per anchor and bound."""
    own_ids = anchors.column("id").to_numpy()
    upper = matrix(anchors.column("upper").combine_chunks(), 1, NOTHING)  # no score is that low
    lower = matrix(anchors.column("lower").combine_chunks(), 1, -NOTHING)
    tables = subset_sums(matrix(anchors.column("vector").combine_chunks()))
    chosen = np.full((*upper.shape, count), -1, dtype=np.int64)
    reached = np.full(chosen.shape, NOTHING)
    for start in range(0, len(ids), CANDIDATE_BATCH):
        part = slice(start, start + CANDIDATE_BATCH)
        allowed = (labels[part, None] == own_labels) == same_label
        rows = np.flatnonzero(allowed.any(axis=1))  # a batch of anchors has few labels
        if not len(rows):
            continue
        allowed = allowed[rows] & (ids[part][rows, None] != own_ids)
        found = scores(planes[:, part][:, rows], tables)
        new = best_below(found, upper, lower, allowed, count)
        score = np.where(new >= 0, found[new, np.arange(len(own_ids))[:, None, None]], NOTHING)
        both, both_scores = np.concatenate([chosen, rows[new] + start], axis=2), np.concatenate([reached, score], axis=2)
        order = np.argsort(-both_scores, axis=2, kind="stable")[:, :, :count]
        chosen, reached = np.take_along_axis(both, order, axis=2), np.take_along_axis(both_scores, order, axis=2)
    anchor, bound, place = np.nonzero(reached > NOTHING)
    return [own_ids[anchor], bound, ids[chosen[anchor, bound, place]], reached[anchor, bound, place]]


def _batches(stream: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.Table]]:
    """Cut sorted rows into whole blocks of candidates (False) and batches of anchors that visit them (True)."""
    held: list[pa.RecordBatch] = []
    current: tuple | None = None
    for batch in stream:
        keys = np.stack([batch.column(name).to_numpy() for name in ("block", "copy", "asks")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts, cuts[1:]):
            if start == stop:
                continue
            if held and tuple(keys[start]) != current:
                yield bool(current[2]), pa.Table.from_batches(held)
                held = []
            current = tuple(keys[start])
            for at in range(start, stop, ANCHOR_BATCH) if current[2] else [start]:
                held.append(batch.slice(at, min(stop - at, ANCHOR_BATCH) if current[2] else stop - at))
                if current[2] and sum(map(len, held)) >= ANCHOR_BATCH:
                    yield True, pa.Table.from_batches(held)
                    held = []
    if held:
        yield bool(current[2]), pa.Table.from_batches(held)


def _visit(candidates: DataFrame, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
    """Let every anchor meet every candidate: ``anchor_id``, ``bound``, ``id`` and ``score`` of the best ``count``.

    Anchors carry lists of ``upper`` and ``lower`` scores; the place in the lists is the bound. Candidates
    have the anchor's label or, without ``same_label``, another one.
    """
    blocks = max(BLOCKS, -(-candidates.count() // BLOCK_ROWS))
    copies = min(MOST_COPIES, max(1, int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")) // blocks))
    bounds = F.lit(None).cast("array<long>")
    held = candidates.select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"), F.lit(0).alias("asks"), "id", "label", "vector",
        bounds.alias("upper"), bounds.alias("lower"))
    asking = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("id"), F.lit(copies)).cast("int").alias("copy"),
        F.lit(1).alias("asks"), "id", "label", "vector", "upper", "lower")
    schema = T.StructType([T.StructField("anchor_id", T.LongType()), T.StructField("bound", T.IntegerType()),
                           T.StructField("id", T.LongType()), T.StructField("score", T.LongType())])

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema, place, block = to_arrow_schema(schema), None, None
        for asks, table in _batches(stream):
            own = table.column("block")[0].as_py(), table.column("copy")[0].as_py()
            if not asks:
                known = pc.unique(table.column("label"))
                place, block = own, (table.column("id").to_numpy(), pc.index_in(table.column("label"), value_set=known).to_numpy(),
                                     bit_planes(matrix(table.column("vector").combine_chunks())))
            elif place == own:  # else the block has no candidates
                labels = pc.fill_null(pc.index_in(table.column("label"), value_set=known), -1).to_numpy()
                best = _best_in_block(*block, table, labels, count, same_label)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(best, arrow_schema)], schema=arrow_schema)

    group = ["block", "copy"]
    met = held.union(asking).repartition(blocks * copies, *group)
    order = [*group, "asks", F.when(F.col("asks") == 1, F.col("label")), "id"]  # anchors of one label come together
    best = met.sortWithinPartitions(*order).mapInArrow(run, schema)
    first = Window.partitionBy("anchor_id", "bound").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest_percent: int = LOWEST_PERCENT, highest_percent: int = HIGHEST_PERCENT) -> DataFrame:
    """Rows ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, ranks from 1.

    Anchors are the rows where ``is_anchor`` holds. The positives of one are the ``positives`` other rows of its
    label with the highest scores. The negatives of a pair are the ``negatives`` rows of other labels with the
    highest scores among those from ``lowest_percent`` to ``highest_percent`` of the positive's score. Of equal
    scores the smaller id comes first. Anchors without a positive, and pairs without a negative, give no row.

    Rows without an id, label or vector, or with a null or infinite component, take no part. Shorter vectors are
    filled up with 0. Of anchors that share an id one asks, and rows with its id are no positives of it. Other
    columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = integers(vectors, is_anchor, id_col, vector_col, label_col).checkpoint()
    asking = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    everything = asking.select("*", F.array(F.lit(-NOTHING)).alias("upper"), F.array(F.lit(NOTHING)).alias("lower"))
    near = (_visit(rows, everything, positives, same_label=True).where("score >= 0")  # no score is between those of a negative one
            .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint())

    limits = (near.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))  # at most `positives`
              .select(F.col("anchor_id").alias("id"), "scores",
                      F.expr(f"transform(scores, s -> s * {highest_percent} div 100)").alias("upper"),
                      F.expr(f"transform(scores, s -> (s * {lowest_percent} + 99) div 100)").alias("lower")))
    found = _visit(rows, asking.join(limits.drop("scores"), "id"), negatives, same_label=False)
    pairs = near.join(limits.select(F.col("id").alias("anchor_id"), F.posexplode("scores").alias("bound", "positive_score")),
                      ["anchor_id", "positive_score"])
    return pairs.join(found, ["anchor_id", "bound"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
