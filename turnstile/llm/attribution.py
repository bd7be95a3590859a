"""How many tokens each section of a document takes.

A document is encoded once and whole. Its tokens' spans follow from the bytes each token stands for, and an
interval join of spans and sections (both in order) finds the section of every token. A token that reaches
over a boundary counts for the section that holds its first byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.arrow import map_texts
from turnstile.llm.packing import default_tokenizer
from turnstile.llm.tokens import Encoder
from turnstile.llm.wordhash import text_buffer


def section_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line of every document, its line feed included.

    ``section`` counts from 0, ``start`` and ``n_chars`` are in characters, ``n_tokens`` sum up to the whole
    document's tokens, ``n_crossing`` of them reach into the next section. A null or empty text has one
    section without tokens. Repeated rows each get their rows. Other columns are ignored.
    """
    names = ("section", "start", "n_chars", "n_tokens", "n_crossing")
    schema = T.StructType([T.StructField("doc_id", docs.select(id_col).schema[0].dataType),
                           *(T.StructField(name, T.LongType()) for name in names)])

    def start():
        encoder = Encoder(tokenizer_path)
        widths = np.array([len(encoder.encoding.decode_single_token_bytes(k)) for k in range(encoder.encoding.max_token_value + 1)])

        def columns(part: pa.RecordBatch) -> list:
            data, offsets = text_buffer(part.column("text"))
            after = np.flatnonzero(data == 0x0A) + 1
            after = after[~np.isin(after, offsets)]  # no empty section after a text's last line feed
            row = np.concatenate([np.arange(part.num_rows), np.searchsorted(offsets, after, side="right") - 1])
            first = np.concatenate([offsets[:-1], after])
            order = np.lexsort((first, row))
            row, first = row[order], first[order]
            last = np.append(first[1:], len(data))

            ids, _ = encoder.encode(part.column("text"))
            ends = np.cumsum(widths[ids])
            section = np.searchsorted(first, ends - widths[ids], side="right") - 1
            crossing = section[ends > last[section]]
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            opening = np.searchsorted(row, row)  # each document's first section
            found = (np.arange(len(row)) - opening, chars[first] - chars[first[opening]], chars[last] - chars[first],
                     np.bincount(section, minlength=len(row)), np.bincount(crossing, minlength=len(row)))
            return [part.column("doc_id").take(pa.array(row)), *map(pa.array, found)]
        return columns

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_texts(narrow, "text", schema, start)


def document_section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer())
