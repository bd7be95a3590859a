"""Built-in column expressions used across operators (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE = DecimalType(38, 0)

# Unicode white space (the characters str.isspace accepts), as a regex character class:
# tab, line feed, vertical tab, form feed, carriage return, the four information separators,
# space, next line, no-break space, ogham space mark, the en quad to hair space range,
# line and paragraph separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def strip_ws(col: Column) -> Column:
    """Strip leading and trailing white space, Unicode white space included.

    Spark's trim removes only spaces, so tabs and no-break spaces need a regex.
    """
    return F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def yes_flag(col: Column) -> Column:
    """True only for the exact text 'Yes'; anything else, NULL included, is false."""
    return F.coalesce(col == F.lit("Yes"), F.lit(False))


def null_if_tokens(col: Column, tokens: Iterable[str]) -> Column:
    """NULL where the text is one of the null tokens, else the text."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def round_ratio(num: Column, den: Column, places: int = 0) -> Column:
    """num / den rounded half away from zero to `places` decimals, from the exact quotient.

    Works on integers in 38-digit decimals, so no floating-point rounding sneaks in
    before the final step; NULL when the denominator is 0 or NULL.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    scale = 10 ** places
    top = F.abs(n) * F.lit(2 * scale).cast(_WIDE) + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(_WIDE)
    magnitude = ((top - F.pmod(top, bottom)) / bottom).cast(_WIDE)
    signed = magnitude * F.signum(n).cast(_WIDE) * F.signum(d).cast(_WIDE)
    value = (signed / F.lit(scale).cast(_WIDE)).cast("double")
    return F.when(d != 0, value)
