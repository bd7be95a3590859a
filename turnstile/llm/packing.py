"""Pack tokenised documents into training sequences of several context sizes, without padding.

Every document goes to the tier of the smallest context that holds it (what is longer than the largest
context is first cut into full windows). Tiers are packed from the largest down: a document opens a
window of its tier, whole documents of shorter tiers fill the gap while they fit, and one more is cut to
close it exactly. Sequences of one size are dealt into step groups that all hold the same number of ids.

Each Spark task packs the documents of its own partition as they stream by, so there is no shuffle, a
source with many documents spreads over all tasks, and a lost task is simply run again. A task holds at
most ``pool_ids`` ids beside the batch it reads.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from turnstile.llm.tokens import Encoder
from turnstile.llm.wordhash import slices

CONTEXTS = (1024, 512, 256, 128, 64)
POOL_IDS = 1 << 20
STEP_IDS = 1 << 16
END_OF_TEXT = 0

#: A stretch of one document: the document's id and number of token ids, where the stretch starts, its ids.
Stretch = tuple[object, int, int, np.ndarray]


class WindowPacker:
    """Turns documents into full windows; ``sequences`` yields each as (context, stretches in order)."""

    def __init__(self, contexts: tuple[int, ...]) -> None:
        self.contexts = tuple(sorted(contexts, reverse=True))
        if any(c & (c - 1) for c in self.contexts):
            raise ValueError("context sizes must be powers of two")
        self.tiers: dict[int, deque[Stretch]] = {c: deque() for c in self.contexts}
        self.held = 0

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[tuple[int, list[Stretch]]]:
        """Route one document to its tier; the full windows of a long one come out at once."""
        largest, start = self.contexts[0], 0
        while len(ids) - start >= largest:
            yield largest, [(doc_id, len(ids), start, ids[start:start + largest])]
            start += largest
        if start < len(ids):
            self._route((doc_id, len(ids), start, ids[start:].copy()))  # don't keep a long document for its tail
            self.held += len(ids) - start

    def _route(self, stretch: Stretch) -> None:
        self.tiers[min(c for c in self.contexts if c >= len(stretch[3]))].append(stretch)

    def _fill(self, window: list[Stretch], gap: int, tiers: tuple[int, ...]) -> int:
        """Close the gap from these tiers, longest whole documents first, then a cut one; returns what is left."""
        for tier in tiers:
            while tier <= gap and self.tiers[tier]:
                window.append(self.tiers[tier].popleft())
                gap -= len(window[-1][3])
        for tier in reversed(tiers):
            while gap and self.tiers[tier]:
                doc_id, total, start, ids = self.tiers[tier].popleft()
                window.append((doc_id, total, start, ids[:gap]))
                if len(ids) > gap:
                    self._route((doc_id, total, start + gap, ids[gap:]))
                gap -= len(window[-1][3])
        return gap

    def pack(self) -> Iterator[tuple[int, list[Stretch]]]:
        """Full windows from all tiers; what can't fill one more window stays for the next call."""
        for k, context in enumerate(self.contexts):
            tier = self.tiers[context]
            while tier:
                window = [tier.popleft()]
                if self._fill(window, context - len(window[0][3]), self.contexts[k:]):
                    for stretch in window:
                        self._route(stretch)
                    break
                self.held -= context
                yield context, window

    def finish(self) -> Iterator[tuple[int, list[Stretch]]]:
        """Everything that is left, in windows of falling powers of two, so that these need no padding either."""
        yield from self.pack()
        while self.held:
            context = min(self.contexts[0], 1 << (self.held.bit_length() - 1))
            window: list[Stretch] = []
            self._fill(window, context, self.contexts)
            self.held -= context
            yield context, window


def _schema(id_field: T.StructField) -> T.StructType:
    long = T.LongType()
    return T.StructType([
        T.StructField("doc_id", id_field.dataType), T.StructField("start", long), T.StructField("length", long),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", long), T.StructField("sequence_id", long),
        T.StructField("offset", long), T.StructField("context", T.IntegerType()), T.StructField("step_group", long)])


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   contexts: tuple[int, ...] = CONTEXTS, pool_ids: int = POOL_IDS,
                   step_ids: int = STEP_IDS) -> DataFrame:
    """One row per piece of a document in a training sequence.

    A document is its token ids and one end-of-text id 0; a null or empty text is that id alone, and a
    repeated row is packed as often as it comes. Columns: ``doc_id``; ``start`` and ``length`` of the
    piece in its document, ``ids`` (unsigned 32-bit, little-endian), ``doc_tokens``; ``sequence_id``,
    ``offset`` in the sequence, ``context`` (the sequence's size, always a power of two and always full)
    and ``step_group`` (sequences of one context, ``step_ids`` ids in all, that make up one step; the last
    groups of a task can be smaller). Other columns of ``docs`` are ignored.
    """
    schema = _schema(docs.select(F.col(id_col)).schema[0])
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(schema)
        encoder, packer = Encoder(tokenizer_path), WindowPacker(contexts)
        first_number = TaskContext.get().partitionId() << 40
        made: dict[int, int] = {}
        sequence = first_number

        def rows(windows: Iterator[tuple[int, list[Stretch]]]) -> Iterator[tuple]:
            nonlocal sequence
            for context, window in windows:
                group = made[context] = made.get(context, -1) + 1
                step = first_number + 64 * (group * context // step_ids) + context.bit_length()
                offset = 0
                for doc_id, total, start, ids in window:
                    yield doc_id, start, len(ids), ids.tobytes(), total, sequence, offset, context, step
                    offset += len(ids)
                sequence += 1

        def batch(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [[]] * len(arrow_schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)],
                                              schema=arrow_schema)

        for whole in batches:
            for part in slices(whole, "text"):
                ids, bounds = encoder.encode(part.column("text"))
                found: list[tuple] = []
                for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    document = np.append(ids[bounds[k]:bounds[k + 1]], np.uint32(END_OF_TEXT))
                    found.extend(rows(packer.add(doc_id, document)))
                    if packer.held >= pool_ids:
                        found.extend(rows(packer.pack()))
                yield batch(found)
        yield batch(list(rows(packer.finish())))

    return narrow.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed at up to 1,024 ids a sequence, each piece with the checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path or default_tokenizer())
    return with_checksums(pieces)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32`` in place of the ids themselves."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_group")


def default_tokenizer() -> str:
    """The byte-level BPE file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
