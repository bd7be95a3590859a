"""Text rules shared by the operators that stay on DataFrame functions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "".join(chr(c) for c in range(1, 128) if not chr(c).isalnum())


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and every other character as it is; null stays null."""
    plain = F.octet_length(text) == F.length(text)  # only ASCII: the faster built-in does the same
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The text's words in order: runs of ASCII digits, lower-cased ASCII letters and non-ASCII characters."""
    blank = F.translate(F.regexp_replace(text, "\x00", " "), string.ascii_uppercase + SEPARATORS,
                        string.ascii_lowercase + " " * len(SEPARATORS))
    trimmed = F.trim(F.coalesce(blank, F.lit("")))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " +"))
