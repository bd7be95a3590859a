"""Licence notices and licence expressions in texts.

One Aho-Corasick pass over a text's words finds all known names, notice phrases and identifier tags. What
follows a tag is read as a licence expression: a shunting-yard parser orders its ``with``, ``and`` and
``or``, and its value is how much the licence asks of whoever reuses the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.arrow import map_texts
from turnstile.llm.wordhash import WORD_BYTES, text_buffer

#: Licence names, as words in lower case, with their labels.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Notices that also tell the version.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "apache license 2 0": "apache-2.0",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "cc0 1 0": "cc0-1.0",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by nd 4 0": "cc-by-nd-4.0",
    "cc by nc sa 4 0": "cc-by-nc-sa-4.0",
    "cc by nc nd 4 0": "cc-by-nc-nd-4.0",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
TAG_START = re.compile(r"spdx-license-identifier:[ \t]*", re.IGNORECASE)
LINE_END = re.compile(r"[\r\n]")

#: What a licence asks, by the start of its identifier: 0 credit only, 1 share changed files, 2 share the whole work, 3 no free reuse.
DEMANDS = {"mit": 0, "apache": 0, "bsd": 0, "isc": 0, "zlib": 0, "unlicense": 0, "cc0": 0, "cc-by-4.0": 0,
           "lgpl": 1, "mpl": 1, "epl": 1, "gpl": 2, "agpl": 2, "cc-by-sa": 2, "cc-by-nc": 3, "cc-by-nd": 3,
           "all-rights-reserved": 3}
#: How sure a tag, a notice and a bare name are to state the text's licence.
CERTAINTY = {"tag": 0.95, "notice": 0.9, "name": 0.7}

PRECEDENCE = {"or": 1, "and": 2, "with": 3}


@dataclass(frozen=True)
class Terms:
    """Value of a licence expression: the licences it names and the demands that can't be avoided."""

    licenses: frozenset[str]
    demand: int | None


def demand_of(license_id: str) -> int | None:
    """Demand of one licence by the longest known start of its identifier, or None."""
    known = [start for start in DEMANDS if license_id.startswith(start)]
    return DEMANDS[max(known, key=len)] if known else None


def _apply(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":  # an exception eases a copyleft licence by one step; it is not a licence
        return Terms(left.licenses, left.demand - 1 if left.demand in (1, 2) else left.demand)
    both = [t.demand for t in (left, right) if t.demand is not None]
    if operator == "or":  # the reader may choose
        return Terms(left.licenses | right.licenses, min(both, default=None))
    return Terms(left.licenses | right.licenses, max(both) if len(both) == 2 else None)


def evaluate(expression: str) -> Terms | None:
    """Value of the licence expression a string starts with; prose after it is ignored. None if there is none.

    Prose has its own "and", "or" and "with". So after one in small letters only known licences and exceptions count.
    """
    values: list[Terms] = []
    operators: list[str] = []

    def reduce_while(least: int) -> None:
        while operators and operators[-1] != "(" and PRECEDENCE[operators[-1]] >= least:
            right, left = values.pop(), values.pop()
            values.append(_apply(operators.pop(), left, right))

    wants_value, prose = True, False
    for match in re.finditer(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*|[^\sA-Za-z0-9()]", expression):
        written = match.group()
        token = written.lower()
        if wants_value and token == "(":
            operators.append(token)
        elif wants_value and token[0].isalnum() and token not in PRECEDENCE:
            name = token.rstrip(".-")
            if prose and demand_of(name) is None and "exception" not in name:
                break
            values.append(Terms(frozenset([name]), demand_of(name)))
            wants_value = False
        elif not wants_value and token in PRECEDENCE:
            reduce_while(PRECEDENCE[token])
            operators.append(token)
            wants_value, prose = True, written == token
        elif not wants_value and token == ")" and "(" in operators:
            reduce_while(0)
            operators.pop()
        else:
            break
    while wants_value and operators and operators.pop() == "(":  # prose such as "MIT and (see below)"
        pass
    operators = [o for o in operators if o != "("]
    if len(values) != len(operators) + 1:
        return None
    reduce_while(0)
    return values[0]


def expressions_after_tags(text: str) -> list[str]:
    """What follows each identifier tag, up to the end of its line or the next tag."""
    tags = list(TAG_START.finditer(text))
    ends = [tag.start() for tag in tags[1:]] + [len(text)]
    found = [LINE_END.split(text[tag.end():end], maxsplit=1)[0] for tag, end in zip(tags, ends)]
    return [expression for expression in found if expression]


def _automaton(phrases: dict[str, tuple[str, str]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, (kind, label) in phrases.items():
        automaton.add_word(f" {phrase} ", (len(phrase) + 1, kind, label))
    automaton.make_automaton()
    return automaton


SCHEMA = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("mentions", T.ArrayType(T.StructType([
        T.StructField("word", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("label", T.StringType())]))),
    T.StructField("expressions", T.ArrayType(T.StringType())),
    T.StructField("licenses", T.ArrayType(T.StringType())),
    T.StructField("demand", T.IntegerType()),
    T.StructField("score", T.DoubleType())])


def license_mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licences it names.

    ``mentions`` holds every place of a name, notice or tag (first word counted from 0, kind, label);
    ``expressions`` the raw text after tags; ``licenses`` all distinct labels and identifiers, sorted;
    ``demand`` the strictest demand among them (see DEMANDS; null if none is known); ``score`` how sure it
    is that a licence is stated. Null and empty texts have no words and score 0. Repeated rows each get
    their row. Other columns are ignored.
    """
    phrases = ({k: ("name", v) for k, v in NAMES.items()} | {k: ("notice", v) for k, v in NOTICES.items()}
               | {TAG: ("tag", "")})
    to_words = bytes(b or 0x20 for b in WORD_BYTES.tolist())
    schema = T.StructType([T.StructField("doc_id", docs.select(id_col).schema[0].dataType), *SCHEMA.fields])

    def start():
        automaton = _automaton(phrases)

        def scan(raw: bytes) -> tuple:
            found = raw.translate(to_words).split()
            line = f" {b' '.join(found).decode('latin-1')} "  # phrases are ASCII; one byte, one character
            places = list(automaton.iter(line))
            if not places:
                return len(found), [], [], [], None, 0.0
            blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 0x20)
            first = np.searchsorted(blanks, [end - size for end, (size, *_) in places]).tolist()
            mentions = [(word, kind, label) for word, (_, (_, kind, label)) in zip(first, places)]
            expressions = expressions_after_tags(raw.decode()) if any(kind == "tag" for _, kind, _ in mentions) else []
            terms = [t for t in map(evaluate, expressions) if t]
            labels = {label for _, kind, label in mentions if kind != "tag"}
            demands = [d for d in (*map(demand_of, labels), *(t.demand for t in terms)) if d is not None]
            doubt = 1.0
            for kind in ["tag"] * len(terms) + [kind for _, kind, _ in mentions if kind != "tag"]:
                doubt *= 1 - CERTAINTY[kind]
            return (len(found), [{"word": w, "kind": k, "label": v} for w, k, v in sorted(mentions)], expressions,
                    sorted(labels.union(*(t.licenses for t in terms))), max(demands, default=None), 1 - doubt)

        def columns(part: pa.RecordBatch) -> list:
            data, offsets = text_buffer(part.column("text"))
            raw, bounds = data.tobytes(), offsets.tolist()
            return [part.column("doc_id"), *zip(*(scan(raw[a:b]) for a, b in zip(bounds, bounds[1:])))]

        return columns

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_texts(narrow, "text", schema, start)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the places of the common licence names in it and all licences it states."""
    found = license_mentions(spark.read.parquet(f"{root}/documents.parquet"))
    named = F.filter("mentions", lambda m: m["kind"] == "name")
    starts = F.transform(named, lambda m: m["word"])
    labels = F.array_sort(F.array_distinct(F.transform(named, lambda m: m["label"])))
    return found.select("doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        F.array_join(labels, ",").alias("base_labels"), F.array_join("licenses", ",").alias("labels"),
                        "score", "demand")
