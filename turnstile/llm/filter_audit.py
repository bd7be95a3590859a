"""How filters of a corpus interact: what each one removes, and what it would have removed without the others.

One of the filters may be "the same text stands under a smaller id". Such copies are found with radix tries. Texts
are dealt to tasks by prefixes that are just long enough to tell neighbours in a sample apart, so texts that all
start alike still spread. A task inserts whole texts into a compressed trie whose terminals hold the smallest id, and
walks through it afterwards. Each task first does the same with the texts it has read, so that of a text with very
many copies only one per task moves on.

After that a document is a few bits, one per filter. Every order of the filters is worked out from the number of
documents with each combination of bits.
"""

from __future__ import annotations

import string
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import combinations, permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: A task's first trie is emptied when its texts have so many bytes.
TRIE_BYTES = 1 << 26
#: Buckets of texts per task of a shuffle, texts looked at to place each bucket's boundary, and such texts at most.
BUCKETS_PER_TASK, SAMPLE_PER_BUCKET, LARGEST_SAMPLE = 4, 20, 100_000
#: Characters of a sampled text that are compared at first, and where many texts agree in these.
SHORT_PREFIX, LONG_PREFIX = 64, 4096
OUTPUT_BYTES = 1 << 22
NO_ID = 1 << 63

CAPITALS, SYMBOLS = string.ascii_uppercase.encode(), b"#$%&*|"
INNER_BYTES = bytes(range(0x80, 0xC0))  # bytes of a character after its first

#: When a text fails a filter, from its words (split at ASCII blanks) and its UTF-8 bytes.
TEXT_FILTERS: dict[str, Callable[[list[bytes], bytes], bool]] = {
    "A": lambda words, text: len(words) < 50,
    "B": lambda words, text: 100 * len(set(words)) < 65 * len(words),
    "C": lambda words, text: 100 * (len(text) - len(text.translate(None, CAPITALS))) > 5 * len(text.translate(None, INNER_BYTES)),
    "D": lambda words, text: len(text.translate(None, SYMBOLS)) < len(text),
}
COPIES = "E"


class Node:
    """A node of a compressed trie: edges by their first byte, and the rows with the smallest id whose text ends here."""

    __slots__ = ("edges", "least", "rows")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, Node]] = {}
        self.least = NO_ID
        self.rows: list[tuple] = []

    def add(self, key: int, row: tuple) -> list[tuple]:
        """Keep the row if no smaller id is here; returns the rows that have met a smaller id."""
        if self.rows and key > self.least:
            return [row]
        beaten: list[tuple] = []
        if key < self.least:
            beaten, self.rows, self.least = self.rows, [], key
        self.rows.append(row)
        return beaten


def shared_length(a: bytes, b: bytes) -> int:
    """Number of leading bytes that are the same."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Whole texts, each with its smallest id."""

    def __init__(self) -> None:
        self.root, self.bytes = Node(), 0

    def end_of(self, text: bytes) -> Node:
        """The node where this text ends; made if the trie hasn't got it."""
        node, at = self.root, 0
        while at < len(text):
            edge, below = node.edges.get(text[at], (b"", None))
            if below is None:
                below, edge = Node(), text[at:]
                node.edges[text[at]] = edge, below
                self.bytes += len(edge)
            elif not text.startswith(edge, at):  # split the edge where the text leaves it
                shared = shared_length(edge, text[at:at + len(edge)])
                middle = Node()
                middle.edges[edge[shared]] = edge[shared:], below
                edge, below = edge[:shared], middle
                node.edges[text[at]] = edge, below
            node, at = below, at + len(edge)
        return node

    def first_rows(self) -> Iterator[tuple]:
        """All rows with the smallest id of their text."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            yield from node.rows
            waiting += [below for _, below in node.edges.values()]


def boundaries(sample: Sequence[str], buckets: int) -> list[bytes]:
    """Prefixes that cut the sorted sample into ``buckets`` parts; each is just long enough to tell two neighbours apart."""
    texts = sorted({text.encode() for text in sample})
    cuts = sorted({k * len(texts) // buckets for k in range(1, buckets)} - {0})
    return [texts[k][:shared_length(texts[k - 1], texts[k]) + 1] for k in cuts if k < len(texts)]


def _sampled_boundaries(texts: DataFrame, buckets: int) -> tuple[list[bytes], set[bytes]]:
    """Boundaries between buckets, and long prefixes that more than a bucket's share of different texts have.

    The sample has about a given number of rows, chosen by a hash. It only decides which task compares a text.
    """
    rows = min(LARGEST_SAMPLE, SAMPLE_PER_BUCKET * buckets)
    chosen = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(max(1, texts.count() // rows))) == 0)
    crowd = 2 * max(2, rows // buckets)

    def prefixes(text: Column) -> list[str]:
        return [r.prefix for r in chosen.select(text.alias("prefix"), F.xxhash64("text").alias("content")).distinct().collect()]

    def crowded(found: list[str], length: int) -> list[str]:
        return [prefix for prefix, count in Counter(found).items() if count > crowd and len(prefix) == length]

    short = F.substring("text", 1, SHORT_PREFIX)
    found = prefixes(short)
    if not (common := crowded(found, SHORT_PREFIX)):
        return boundaries(found, buckets), set()
    found = prefixes(F.when(short.isin(common), F.substring("text", 1, LONG_PREFIX)).otherwise(short))
    return boundaries(found, buckets), {prefix.encode() for prefix in crowded(found, LONG_PREFIX)}


ROWS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("part", T.StringType()), T.StructField("failed", T.IntegerType()),
    T.StructField("copy", T.BooleanType()), T.StructField("bucket", T.IntegerType()), T.StructField("text", T.BinaryType())])


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of ROWS in batches of bounded size."""
    schema, held, size = to_arrow_schema(ROWS), [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[-1] or b"")
        if size > OUTPUT_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def marked_documents(docs: DataFrame, filters: Mapping[str, Callable[[list[bytes], bytes], bool]], id_col: str = "doc_id",
                     text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Every row's ``id``, ``part``, the filters it has ``failed`` as bits, and whether it is a ``copy``.

    A copy has the text of a row with a smaller id, wherever that stands. Rows without an id come after all others.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    buckets = BUCKETS_PER_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits, crowded = _sampled_boundaries(texts, buckets)
    checks = list(filters.values())

    def bucket_of(text: bytes) -> int:
        if crowded and text.decode()[:LONG_PREFIX].encode() in crowded:
            return zlib.crc32(text) % buckets
        return bisect_right(limits, text)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            trie = TextTrie()
            for batch in batches:
                for key, part, text in zip(*(batch.column(k).to_pylist() for k in range(2)), batch.column(2).cast(pa.large_binary()).to_pylist()):
                    words = text.split()
                    failed = sum(check(words, text) << k for k, check in enumerate(checks))
                    beaten = trie.end_of(text).add(NO_ID if key is None else key, (key, part, failed, text))
                    for own_key, own_part, own_failed, _ in beaten:
                        yield own_key, own_part, own_failed, True, (own_key or 0) % buckets, None
                    if trie.bytes > TRIE_BYTES:
                        yield from rest(trie)
                        trie = TextTrie()
            yield from rest(trie)

        def rest(trie: TextTrie) -> Iterator[tuple]:
            for key, part, failed, text in trie.first_rows():
                yield key, part, failed, False, bucket_of(text), text

        return _batches(rows())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            trie, current = TextTrie(), None
            for batch in batches:
                for key, part, failed, copy, bucket, text in zip(*(column.to_pylist() for column in batch.columns)):
                    if copy:
                        yield key, part, failed, True, bucket, None
                        continue
                    if bucket != current:
                        yield from trie.first_rows()
                        trie, current = TextTrie(), bucket
                    for own_key, own_part, own_failed, *_ in trie.end_of(text).add(
                            NO_ID if key is None else key, (key, part, failed, False, bucket, None)):
                        yield own_key, own_part, own_failed, True, bucket, None
            yield from trie.first_rows()

        return _batches(rows())

    dealt = texts.mapInArrow(read, ROWS).repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(compare, ROWS).drop("text", "bucket")


def interactions(marked: DataFrame, names: Sequence[str]) -> DataFrame:
    """The effect of every filter in every order, per ``part``, for rows with ``failed`` bits, ``good`` and ``toxic``.

    ``filter_order`` is the order, ``step`` the place of ``filter`` in it. Documents are counted: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing this filter but removed earlier), ``unique_fails`` (failing this filter
    only), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, what the filter removes in all orders.
    """
    counts = marked.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # what a filter does depends on which filters came before it, not on their order
    steps = [(1 << k, sum(1 << j for j in before), factorial(len(before)) * factorial(len(names) - 1 - len(before)))
             for k in range(len(names)) for size in range(len(names))
             for before in combinations([j for j in range(len(names)) if j != k], size)]
    every = F.explode(F.array(*(F.struct(*(F.lit(v).alias(name) for v, name in zip(step, ("own", "before", "orders")))) for step in steps)))
    fails, earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    effects = counts.select("*", every.alias("step")).select("*", "step.*").groupBy("part", "own", "before", "orders").agg(
        total("n", ~fails & ~earlier).alias("kept"), total("n", fails & ~earlier).alias("removed"),
        total("n", fails & earlier).alias("redundant"), total("n", F.col("failed") == F.col("own")).alias("unique_fails"),
        total("good", fails & ~earlier).alias("good_lost"), total("toxic", fails & ~earlier).alias("toxic_lost"))
    effects = effects.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "own")))
    orders = [("".join(order), place + 1, order[place], 1 << names.index(order[place]), sum(1 << names.index(x) for x in order[:place]))
              for order in permutations(names) for place in range(len(names))]
    table = marked.sparkSession.createDataFrame(orders, "filter_order string, step int, filter string, own int, before int")
    return effects.join(F.broadcast(table), ["own", "before"]).select(  # one row per order and step
        "part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Callable[[list[bytes], bytes], bool]] | None = None,
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``interactions`` of text filters and the removal of copies (COPIES) for every value of ``part_col``.

    ``labels`` tells by id which documents have ``quality`` 1 and ``toxic`` 1; a document without a label counts as
    neither. A null text is empty, a null part the empty string. Repeated rows count each; rows with the same id are no
    copies of one another. Other columns are ignored. An empty table gives no rows.
    """
    filters = TEXT_FILTERS if filters is None else filters
    known = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = marked_documents(docs, filters, id_col, text_col, part_col)
    failed = F.col("failed") + F.when(F.col("copy"), 1 << len(filters)).otherwise(0)
    return interactions(marked.join(known, "id", "left").withColumn("failed", failed), [*filters, COPIES])


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The interplay of five filters in every order, per source of the documents."""
    return audit_filters(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
