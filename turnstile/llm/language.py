"""Language identification with string kernels.

The kernel of two texts is the cosine of their blended spectra: which byte sequences of one to four
letters each holds, no matter how often. Kernel values against a few landmark texts (Nyström) stand in for
the full kernel matrix, and one ridge regression per language is solved on them. A landmark's spectrum
and the solution multiply out to one weight per sequence and language, so texts are scored in batches by
a single matrix product.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.arrow import map_texts
from turnstile.llm.wordhash import text_buffer

LONGEST = 4
SPECTRUM_BITS = 16
TRAINING_ROWS = 3_000
LANDMARKS = 128
RIDGE = 0.1
BATCH_ROWS = 64
UNDETERMINED = "und"
#: Regression value of the best language from which a text counts as written in it: 1 is typical, other languages reach 0.27.
LEAST_FIT = 0.3


def _letters() -> np.ndarray:
    """Per byte: ASCII letters in lower case, bytes of other characters as they are, a blank for the rest."""
    table = np.full(256, 0x20, dtype=np.uint32)
    table[128:] = np.arange(128, 256)
    for b in range(128):
        if chr(b).isalpha():
            table[b] = ord(chr(b).lower())
    return table


LETTERS = _letters()


def spectra(column: pa.Array) -> np.ndarray:
    """A row of flags for every text: which sequences of one to LONGEST letters it holds, by hash."""
    data, offsets = text_buffer(column)
    flags = np.zeros((len(column), 1 << SPECTRUM_BITS), dtype=bool)
    shift = np.uint32(32 - SPECTRUM_BITS)
    for row, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        for at in range(start, end, 1 << 16):  # a long text in steps, so its codes stay in the cache
            letters = LETTERS[data[at:min(end, at + (1 << 16) + LONGEST - 1)]]
            code = letters
            for length in range(1, LONGEST + 1):
                if length > 1:
                    code = (code[:-1] << np.uint32(8)) | letters[length - 1:]
                if not len(code):
                    break
                flags[row, (code * np.uint32(0x9E3779B1) + np.uint32(length * 0x3C6EF372)) >> shift] = True
    return flags


@dataclass(frozen=True)
class LanguageModel:
    """The languages and, per sequence hash, a weight for each."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, flags: np.ndarray) -> np.ndarray:
        """Regression values of a batch of spectra, one column per language."""
        sizes = np.sqrt(np.maximum(1, flags.sum(axis=1, dtype=np.int64)))
        return flags.astype(np.float32) @ self.weights / sizes[:, None]


def fit(flags: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Solve the regressions; ``flags`` are packed spectra, of which the first of each language are landmarks."""
    languages = sorted(set(labels))
    target = np.array([[label == language for language in languages] for label in labels], dtype=np.float64)
    share = max(1, landmarks // max(1, len(languages)))
    chosen = np.sort(np.concatenate([np.flatnonzero(column)[:share] for column in target.T]))

    def unit(packed: np.ndarray) -> np.ndarray:
        rows = np.unpackbits(packed, axis=1).astype(np.float32)
        return rows / np.sqrt(np.maximum(1, rows.sum(axis=1, keepdims=True)))

    marks = unit(flags[chosen])
    kernel = np.concatenate([unit(flags[k:k + 256]) @ marks.T for k in range(0, len(flags), 256)]).astype(np.float64)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    mapped = kernel @ root
    solved = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ target)
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def train(labelled: DataFrame, rows: int = TRAINING_ROWS, landmarks: int = LANDMARKS) -> LanguageModel | None:
    """Fit on columns ``id``, ``text`` and ``lang``; None if no row has a language and a text.

    At most ``rows`` rows are used, the first by a hash of their id. Their spectra (8 KB each) are
    computed where the texts are and solved on the driver.
    """
    usable = labelled.where("lang is not null and text is not null")
    chosen = usable.select("id").orderBy(F.xxhash64("id"), "id").limit(rows)
    sample = usable.join(F.broadcast(chosen), "id")  # at most `rows` ids
    schema = T.StructType([T.StructField("id", labelled.schema["id"].dataType), T.StructField("lang", T.StringType()),
                           T.StructField("spectrum", T.BinaryType())])

    def start():
        def columns(part: pa.RecordBatch) -> list:
            packed = [np.packbits(spectra(part.column("text").slice(k, BATCH_ROWS)), axis=1)
                      for k in range(0, part.num_rows, BATCH_ROWS)]
            return [part.column("id"), part.column("lang"), [row.tobytes() for rows in packed for row in rows]]
        return columns

    found = map_texts(sample.select("id", "lang", "text"), "text", schema, start).toPandas()
    if found.empty:
        return None
    found = found.sort_values(["id", "lang", "spectrum"], kind="stable")
    flags = np.frombuffer(b"".join(found["spectrum"]), dtype=np.uint8).reshape(len(found), -1)
    return fit(flags, found["lang"].tolist(), landmarks)


def predict(docs: DataFrame, model: LanguageModel | None, *keep: str, text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every row, its language ``lang_pred``, a ``score`` from 0 to 1 and how well the language ``fits``.

    The whole text is read. A null text and one without any letter are ``und`` with score 0, as is every
    text when there is no model. The score is the best language's share of all positive values, ``fits`` its own value.
    """
    kept = docs.select(*keep).schema.fields
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("fits", T.DoubleType())])
    source = "_text"

    def start():
        def label(texts: pa.Array) -> tuple[list[str], list[float], list[float]]:
            if model is None:
                return [UNDETERMINED] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
            values = np.clip(model.scores(spectra(texts)), 0, None)
            best, total = values.argmax(axis=1), values.sum(axis=1)
            shares = values.max(axis=1) / np.where(total > 0, total, 1)
            lettered = [text is not None and any(map(str.isalpha, text)) for text in texts.to_pylist()]
            return ([model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)],
                    [float(s) if ok else 0.0 for s, ok in zip(shares, lettered)],
                    [float(v) if ok else 0.0 for v, ok in zip(values.max(axis=1), lettered)])

        def columns(part: pa.RecordBatch) -> list:
            found = [label(part.column(source).slice(k, BATCH_ROWS)) for k in range(0, part.num_rows, BATCH_ROWS)]
            return [*(part.column(k) for k in range(len(kept))), *([x for some in column for x in some] for column in zip(*found))]
        return columns

    return map_texts(docs.select(*keep, F.col(text_col).cast("string").alias(source)), source, schema, start)


def keep_languages(docs: DataFrame, languages: Sequence[str] | None = None, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", least_fit: float = LEAST_FIT) -> DataFrame:
    """``docs`` written in one of ``languages``, by default any that ``lang_col`` has; the model is learned from that column.

    Texts go that the model finds to be in another language, or that fit none of those it knows: null texts, those
    without a letter, and foreign ones. Where no text has a language to learn from, all texts with a letter stay.
    """
    model = train(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))
    if model is None:
        return docs.where(F.col(text_col).cast("string").rlike(r"\p{L}"))
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")  # its columns can have any name
    predicted = predict(docs.select(row, F.col(text_col).alias("text")), model, "row").where(F.col("fits") >= least_fit)
    wanted = model.languages if languages is None else list(languages)
    return predicted.where(F.col("lang_pred").isin(wanted)).select("row.*")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is left out of training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def train_on_documents(docs: DataFrame) -> LanguageModel | None:
    """The model learned from the documents that aren't held out."""
    return train(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return predict(docs, train_on_documents(docs), "doc_id").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
