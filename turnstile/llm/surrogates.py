"""Replace personal data by made-up values of the same kind and format.

A value's digits and letters are shifted by a keyed Feistel cipher: it keeps script, case and punctuation,
and is one-to-one. So the same value gets the same surrogate in every document, and two values of one format
never share one, without any exchange between tasks. Known given names move within their gender's list.
Names are found by the title before them; their words are then replaced wherever else the text has them.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.arrow import map_texts


def _ranges(*categories: str) -> str:
    """All characters of these Unicode categories, as ranges for a regular expression."""
    codes = [k for k in range(0x20000) if unicodedata.category(chr(k)) in categories]
    starts = [k for before, k in zip([-2, *codes], codes) if k != before + 1]
    ends = [k for k, after in zip(codes, [*codes[1:], -2]) if after != k + 1]
    return "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in zip(starts, ends))


LOWER, MARKS = _ranges("Ll"), _ranges("Mn", "Mc")
LETTERS = rf"(?:[^\W\d_][{MARKS}]*)+"
NAME_WORD = rf"{LETTERS}(?:['’-](?![{LOWER}]){LETTERS})*"
ENTITIES = re.compile(rf"""
    (?P<email>\b[\w.+-]{{1,64}}@[\w-]+(?:\.[\w-]+)+)
  | \b(?i:password|passwd|secret|token|api[_-]?key)\s*[=:]\s*(?P<secret>[^\s,;]+)
  | (?P<iban>\b[A-Z]{{2}}\d{{2}}(?:\ ?[A-Z0-9]{{4}}){{2,7}}(?:\ ?[A-Z0-9]{{1,3}})?\b)
  | (?P<key>\b(?=[A-Za-z_-]*\d)[A-Za-z0-9_-]{{20,}}\b)
  | (?P<ip>\b\d{{1,3}}(?:\.\d{{1,3}}){{3}}\b)
  | (?P<number>(?<![\w.])(?:\+|\()?\d(?:[\ ().-]{{0,2}}\d){{6,18}}(?!\w))
  | \b(?:Mr|Mrs|Ms|Miss|Dr)\.?\ (?P<name>{NAME_WORD}(?:\ (?![{LOWER}]|[A-Z]\b(?!['’-])){NAME_WORD}){{0,3}})
""", re.VERBOSE)
#: Numbers and keys by their form that tell nothing about a person: dates, decimal numbers, lists of years, and names of
#: pages or files made of whole words and numbers.
HARMLESS = {
    "number": re.compile(r"""
        \d{4}([-.])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01])(?:\ \d\d?)?
      | (?:0?[1-9]|[12]\d|3[01])([-.])(?:0?[1-9]|[12]\d|3[01])\2(?:19|20)\d\d
      | \d+\.\d+
      | \(?(?:1[5-9]|20)\d\d(?:[\ -]{1,2}(?:1[5-9]|20)\d\d)+\)?
    """, re.VERBOSE),
    "key": re.compile(r"(?:[a-z]+|\d{1,4})(?:[-_]+(?:[a-z]+|\d{1,4}))+"),
}
NAME_BREAK = re.compile(r"([ '’-])")
#: Scripts that write words without blanks between them, or endings right after a name.
JOINED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]{2}")
#: Common given names by gender.
GIVEN_NAMES = (("James", "John", "Robert", "Michael", "David", "Thomas", "Daniel", "Peter", "Paul", "Mark"),
               ("Mary", "Anna", "Linda", "Susan", "Sarah", "Laura", "Emma", "Julia", "Alice", "Helen"))
#: The last one holds letters without a capital of their own.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω", "ßſ")
PLACES = {c: (alphabet, k) for alphabet in ALPHABETS for k, c in enumerate(alphabet)}


def _small(c: str) -> str:
    """The small letter of a capital; a letter whose capital doesn't lead back to it stands for itself."""
    return c.lower() if c.lower().upper() == c else c


@cache
def _other_places() -> dict[str, tuple[str, int]]:
    """Alphabet and place of all letters and digits outside ALPHABETS: each goes with others of its script and kind."""
    groups = defaultdict(list)
    for c in map(chr, range(0x80, 0x110000)):
        if c.isalnum() and c not in PLACES and _small(c) == c:
            script, paired = unicodedata.name(c, "").split(" ")[0], _small(c.upper()) == c != c.upper()
            near = 0 if script in ("CJK", "HANGUL") else ord(c) >> 7
            groups[(script, near) if paired or unicodedata.category(c) == "Lo" else unicodedata.category(c)].append(c)
    single = [c for group in groups.values() if len(group) == 1 for c in group]
    alphabets = ["".join(group) for group in groups.values() if len(group) > 1]
    if len(single) == 1:
        alphabets[0] += single.pop()
    return {c: (alphabet, k) for alphabet in [*alphabets, "".join(single)] for k, c in enumerate(alphabet)}


def _place(c: str) -> tuple[str, int] | None:
    small = _small(c)
    return PLACES.get(small) or (_other_places().get(small) if small > "\x7f" else None)


def _mixed(values: list[int], sizes: list[int], key: bytes, sign: int) -> list[int]:
    """Keyed one-to-one map of lists whose entries are below ``sizes``: each half moves by a hash of the other.

    With ``sign`` -1 it is the way back.
    """
    values = list(values)
    for turn in range(4)[::sign]:
        own = range(turn % 2, len(values), 2)
        other = repr((turn, sizes, values[1 - turn % 2::2])).encode()
        moves = hashlib.shake_256(key + other).digest(8 * len(own) + 8)
        for j, k in enumerate(own):
            values[k] = (values[k] + sign * int.from_bytes(moves[8 * j:8 * j + 8], "big")) % sizes[k]
    return values


def _shift(values: list[int], sizes: list[int], key: bytes) -> list[int]:
    """Keyed one-to-one map that leaves no list as it is: one step between the way there and the way back."""
    if not values:
        return []
    there = _mixed(values, sizes, key, 1)
    step = 1 if len(values) > 1 else 1 + int.from_bytes(key[:2], "big") % (sizes[0] - 1)
    return _mixed([(there[0] + step) % sizes[0], *there[1:]], sizes, key, -1)


def _letters(text: str, key: bytes) -> str:
    places = [(k, *place) for k, c in enumerate(text) if (place := _place(c))]
    out = list(text)
    for (k, alphabet, _), value in zip(places, _shift([v for *_, v in places], [len(a) for _, a, _ in places], key)):
        out[k] = alphabet[value] if text[k] == _small(text[k]) else alphabet[value].upper()
    return "".join(out)


def _name(name: str, key: bytes) -> str:
    for names in GIVEN_NAMES:
        if name in names:
            return names[(names.index(name) + 1 + int.from_bytes(key[:2], "big") % (len(names) - 1)) % len(names)]
    made = _letters(name, key)
    while any(made in names for names in GIVEN_NAMES):  # taken by a listed name: go on to the next free one
        made = _letters(made, key)
    return made


def _mentions(text: str, names: list[str], key: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, end and surrogate of every place of a name's words in the text, also in capitals."""
    words = Counter(word for name in names for word in NAME_BREAK.split(name)[::2] if word and not word[0].islower())
    made = {word: _name(word, key) for word in words if len(word) > 1 or _small(word) == word}
    if not any(text.count(word) > words[word] or word != word.upper() and word.upper() in text for word in made):
        return
    made = {word.upper(): new.upper() for word, new in made.items()} | made
    joined = [re.escape(word) for word in sorted(made, key=len, reverse=True) if JOINED.match(word)]
    spaced = [re.escape(word) for word in made if not JOINED.match(word)]
    patterns = joined + [rf"(?<!\w)(?:{'|'.join(spaced)})(?![\w{MARKS}])"] * bool(spaced)
    for match in re.finditer("|".join(patterns), text):
        yield *match.span(), made[match.group()]


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one value; ``key`` has 16 to 64 bytes."""
    if kind == "ip" and all(int(part) < 256 for part in value.split(".")):
        return ".".join(map(str, _shift([int(part) for part in value.split(".")], [256] * 4, key)))
    if kind == "name":
        return "".join(part if NAME_BREAK.match(part) else _name(part, key) for part in NAME_BREAK.split(value) if part)
    if kind == "email":
        head, _, top = value.rpartition(".")
        return f"{_letters(head, key)}.{top}"
    return _letters(value, key)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``doc_id``, its ``text`` with surrogates, and their ``kinds`` in order.

    Whoever knows ``key`` can link surrogates to values. A null text stays null. Other columns are ignored.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    schema = T.StructType([T.StructField("doc_id", docs.select(id_col).schema[0].dataType),
                           T.StructField("text", T.StringType()), T.StructField("kinds", T.ArrayType(T.StringType()))])

    def start():
        def clean(text: str | None) -> tuple[str | None, list[str]]:
            kinds, pieces, at = [], [], 0
            found = [(*match.span(match.lastgroup), match.lastgroup) for match in ENTITIES.finditer(text or "")]
            found = [(begin, end, kind, surrogate(kind, text[begin:end], secret)) for begin, end, kind in found
                     if kind not in HARMLESS or not HARMLESS[kind].fullmatch(text, begin, end)]
            if names := [text[begin:end] for begin, end, kind, _ in found if kind == "name"]:
                starts = [begin for begin, *_ in found]
                more = [(begin, end, "name", made) for begin, end, made in _mentions(text, names, secret)
                        if not (before := bisect_left(starts, end)) or found[before - 1][1] <= begin]
                found = sorted(found + more)
            for begin, end, kind, made in found:
                pieces += [text[at:begin], made]
                kinds.append(kind)
                at = end
            return (None if text is None else "".join([*pieces, text[at:]])), kinds

        def columns(part: pa.RecordBatch) -> list:
            found = [clean(text) for text in part.column("text").to_pylist()]
            return [part.column("doc_id"), [t for t, _ in found], [k for _, k in found]]
        return columns

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_texts(narrow, "text", schema, start)


def documents_with_surrogates(spark: SparkSession, root: str, key: str = "documents") -> DataFrame:
    """All documents with surrogates for personal data. Pass a secret ``key`` where texts leave the house."""
    return replace_personal_data(spark.read.parquet(f"{root}/documents.parquet"), key)
