"""Token ids of whole text columns by a byte-level BPE tokenizer, with each distinct word encoded once.

The tokenizer never joins a word with the blank before the next one. So a text can be cut before each
such blank, and the ids of the parts, one after another, are the ids of the text. Words repeat a lot, so
a worker looks most parts up in a table of fixed size and encodes only the rest.

The vocabulary comes from a ``tokenizers`` JSON file. The merging itself is done by ``tiktoken``, which
gives the same ids for such a vocabulary in a quarter of the time. Tokens that the file adds to the
vocabulary, such as an end-of-text tag, keep their own ids wherever a text holds them.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from turnstile.llm.wordhash import span_hashes, text_buffer

SLOTS = 1 << 20
POOL_IDS = 1 << 23
#: Characters of a part from which the ``tokenizers`` library encodes it: ``tiktoken`` gives up on very long white space.
LONG_PART = 1 << 18
BLANK = 0x20

#: How byte-level BPE splits a text before merging: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, with the file's added tokens as special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], {token["content"]: token for token in content.get("added_tokens") or []}
    for text, token in added.items():
        if (len(text.split()) != 1 or text != text.strip() or any(token.get(k) for k in ("single_word", "lstrip", "rstrip"))
                or any(other != text and other.startswith(text) for other in added)):
            raise ValueError(f"{path}: can't cut texts at the added token {text!r}")
    vocabulary, merges = model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(vocabulary[a + b] != 256 + rank for rank, (a, b) in enumerate(merges)):
        raise ValueError(f"{path}: the ids don't follow the order of the merges")
    # the file writes visible bytes as themselves and the others as the characters from 256 on
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): k for token, k in vocabulary.items() if k < 256 + len(merges)}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={text: token["id"] for text, token in added.items()})


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a text can be cut without changing its ids: row starts, and blanks right after a visible character.

    The character before the blank must be visible ASCII, or one of two bytes above the range that holds
    white space; after any other one the text stays whole.
    """
    before = np.concatenate([np.zeros(2, dtype=np.uint8), data])[:len(data) + 1]
    previous = np.concatenate([np.zeros(1, dtype=np.uint8), data])[:len(data)]
    lead = before[:len(data)]
    visible = ((previous > BLANK) & (previous < 0x7F)) | ((previous >= 0x80) & (lead >= 0xC3) & (lead <= 0xDF))
    cut = (data == BLANK) & visible
    cut[offsets[offsets < len(data)]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Ids of text columns by the tokenizer file at ``path``."""

    def __init__(self, path: str) -> None:
        self.encoding = load_encoding(path)
        self.path = path
        self.tokenizer: Tokenizer | None = None
        self.known = np.zeros(SLOTS, dtype=np.uint64)
        self.place = np.zeros(SLOTS, dtype=np.int64)
        self.size = np.zeros(SLOTS, dtype=np.int64)
        self.pool = np.zeros(POOL_IDS, dtype=np.uint32)
        self.used = 0

    def _ids(self, part: str) -> list[int]:
        if len(part) < LONG_PART:
            return self.encoding.encode(part, allowed_special="all")
        self.tokenizer = self.tokenizer or Tokenizer.from_file(self.path)
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def _add(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new parts into the pool; returns the place and number of ids of each."""
        found = [self._ids(part) for part in parts]
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        start, self.used = self.used, self.used + int(size.sum())
        while self.used > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[start:self.used] = np.fromiter(chain.from_iterable(found), dtype=np.uint32)
        return start + np.cumsum(size) - size, size

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column's texts in order, and the index of each row's first id (n rows + 1)."""
        data, offsets = text_buffer(column)
        if not len(data):
            return np.empty(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        if self.used > POOL_IDS // 2:  # forget all and start anew, so memory stays bounded
            self.known[:] = 0
            self.used = 0
        first = part_starts(data, offsets)
        last = np.append(first[1:], len(data))
        keys = span_hashes(data + np.uint8(1), first, last)
        slot = (keys & np.uint64(SLOTS - 1)).astype(np.int64)
        place, size = self.place[slot], self.size[slot]
        missing = np.flatnonzero(self.known[slot] != keys)
        if len(missing):
            new, index, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            spans = missing[index]
            texts = [data[a:b].tobytes().decode() for a, b in zip(first[spans].tolist(), last[spans].tolist())]
            new_place, new_size = self._add(texts)
            place[missing], size[missing] = new_place[inverse], new_size[inverse]
            at = slot[spans]
            # of parts that share a slot one stays; writing through one order keeps its three values together
            at, chosen = np.unique(at, return_index=True)
            self.known[at], self.place[at], self.size[at] = new[chosen], new_place[chosen], new_size[chosen]
        ends = np.cumsum(size)
        ids = self.pool[np.repeat(place - ends + size, size) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.searchsorted(first, offsets)]
