"""Small helpers for functions that map Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from turnstile.llm.wordhash import slices


def map_texts(docs: DataFrame, text_col: str, schema: T.StructType,
              start: Callable[[], Callable[[pa.RecordBatch], Sequence]], part_bytes: int = 1 << 22) -> DataFrame:
    """Map parts of ``docs`` of about ``part_bytes`` of text each to rows of ``schema``.

    ``start`` runs once per task and returns the function that turns a part into its columns. Names in
    ``schema`` must differ, so a column that is carried along can't have the name of a result.
    """
    if len(set(schema.names)) < len(schema.names):
        raise ValueError(f"the result would have two columns of one name: {schema.names}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns_of, arrow_schema = start(), to_arrow_schema(schema)
        for whole in batches:
            for part in slices(whole, text_col, part_bytes):
                columns = [c if isinstance(c, pa.Array) else pa.array(c, f.type)
                           for c, f in zip(columns_of(part), arrow_schema)]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow_schema)],
                                                 schema=arrow_schema)

    return docs.mapInArrow(run, schema)
