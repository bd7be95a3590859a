"""Rows and plain-Python rules that the text operators are compared with."""

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, id string, kept string, score string"


def words_of(text):
    """The text's words by the documented rule, one at a time."""
    return WORD.findall((text or "").translate(LOWER))


def prose(seed, count, vocabulary=400):
    """``count`` made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


def documents(spark, rows):
    """A documents table of (doc_id, text) rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", None, "y") for i, t in rows], SCHEMA)
