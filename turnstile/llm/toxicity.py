"""Toxicity scores by logistic regression over hashed words, word pairs and skip-grams.

The model is trained by FTRL-proximal: every coordinate has its own learning rate, and the L1 term keeps
almost all weights at exactly zero, so the few that remain travel to every task. Training reads a bounded
sample of labelled documents as a stream in one task; scoring reads whole texts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.arrow import map_texts
from turnstile.llm.wordhash import mix, slices, word_hashes

FEATURE_BITS = 20
TRAINING_ROWS = 20_000
EPOCHS = 2


@dataclass(frozen=True)
class FtrlSettings:
    """Learning rate ``alpha / (beta + sqrt(sum of squared gradients))`` per coordinate, and the two penalties."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features at every word of every row, and the index of each row's first word (n rows + 1).

    A row of the first array holds a word, the word with its successor, and with the one after that;
    pairs that would reach past the text are -1.
    """
    words, rows = word_hashes(column)
    found = np.full((len(words), 3), -1, dtype=np.int32)
    shift = np.uint64(64 - FEATURE_BITS)
    found[:, 0] = words >> shift
    left = np.repeat(rows[1:], np.diff(rows)) - np.arange(len(words))  # words from here to the text's end
    for gap in (1, 2):
        pair = mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])
        found[:-gap, gap] = np.where(left[:-gap] > gap, (pair >> shift).astype(np.int32), -1)
    return found, rows


class Ftrl:
    """FTRL-proximal logistic regression on sparse presence features; coordinate 0 of ``z`` and ``n`` is the bias."""

    def __init__(self, settings: FtrlSettings = FtrlSettings()) -> None:
        self.settings = settings
        self.z = np.zeros((1 << FEATURE_BITS) + 1)
        self.n = np.zeros((1 << FEATURE_BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        s, z = self.settings, self.z[at]
        w = -(z - np.sign(z) * s.l1) / ((s.beta + np.sqrt(self.n[at])) / s.alpha + s.l2)
        return np.where(np.abs(z) <= s.l1, 0.0, w)

    def learn(self, at: np.ndarray, label: float) -> None:
        """One step on a row whose present coordinates are ``at``."""
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient * gradient) - np.sqrt(n)) / self.settings.alpha * w
        self.n[at] = n + gradient * gradient


def train(docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings(), rows: int = TRAINING_ROWS,
          epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """Fit on ``docs`` (``id``, ``text``) and ``labels`` (``id``, ``label`` 0 or 1); returns places and values of weights.

    At most ``rows`` labels are used, the first by a hash of their id. Null labels, and labels without a
    document, are left out. Without any rows, all scores are 0.5.
    """
    chosen = labels.where(F.col("label").isNotNull()).orderBy(F.xxhash64("id"), "id").limit(rows)
    order = F.xxhash64("id", F.lit(1))
    sample = (docs.join(F.broadcast(chosen), "id")  # at most `rows` rows
              .repartition(1).sortWithinPartitions(order, "id").select("text", F.col("label").cast("double")))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[tuple[np.ndarray, float]] = []
        for batch in batches:
            for part in slices(batch, "text"):
                found, bounds = features(part.column("text"))
                for k, label in enumerate(part.column("label").to_pylist()):
                    at = np.unique(found[bounds[k]:bounds[k + 1]])
                    seen.append((np.append(at[at >= 0] + 1, 0).astype(np.int32), label))
        model = Ftrl(settings)
        for _ in range(epochs):
            for at, label in seen:
                model.learn(at, label)
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["place", "weight"])

    model = sample.mapInArrow(fit, "place long, weight double").toPandas()
    return model["place"].to_numpy(), model["weight"].to_numpy()


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], *keep: str, text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every row and its ``score``: the probability of label 1, read from the whole text.

    A null or empty text gets the probability of a text without any known feature.
    """
    kept = docs.select(*keep).schema.fields
    schema = T.StructType([*kept, T.StructField("score", T.DoubleType())])
    source = "_text"

    def start():
        weights = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.float32)
        weights[model[0]] = model[1]
        bias, known = float(weights[0]), np.append(weights[1:], np.float32(0))  # the last one is for place -1

        def columns(part: pa.RecordBatch) -> list:
            found, bounds = features(part.column(source))
            heavy = np.flatnonzero(known[found].any(axis=1))
            rows = np.searchsorted(bounds, heavy, side="right") - 1
            total = np.full(part.num_rows, bias)
            pairs = np.unique(np.repeat(rows, 3).astype(np.int64) << 32 | (found[heavy].ravel().astype(np.int64) & 0xFFFFFFFF))
            places = (pairs & 0xFFFFFFFF).astype(np.uint32).astype(np.int32)
            np.add.at(total, pairs >> 32, known[places])
            return [*(part.column(k) for k in range(len(kept))), pa.array(1 / (1 + np.exp(-total)))]
        return columns

    return map_texts(docs.select(*keep, F.col(text_col).cast("string").alias(source)), source, schema, start)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is left out of training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    model = train(docs.select(F.col("doc_id").alias("id"), "text"),
                  labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")))
    scored = score(docs, model, "doc_id")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
