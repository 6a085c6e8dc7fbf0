"""Encoding texts piece by piece, with each distinct piece encoded once.

A tokenizer whose tokens never reach across white space gives the same result
for a text as for its pieces. Words repeat so often that looking pieces up is
many times faster than encoding them anew. The memo belongs to one Python
worker. When it is full, only the pieces met since it was last full stay, so
memory is bounded and frequent words are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from typing import Any

#: Pieces of the newer half of a memo; the older half holds as many at most.
MEMO_PIECES = 500_000
#: Longer pieces are encoded each time, not remembered.
MEMO_PIECE_LENGTH = 64

#: A word of Latin-1 letters, whose normal form is the word itself, and the stops after it.
PLAIN_WORD = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]*)")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer at ``path``, without truncation or padding, single-threaded; one per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def byte_symbols() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printed)
    return {b: 256 + n for n, b in enumerate(others)}


class PieceMemo(dict):
    """Maps pieces of text to what ``encode`` makes of them; a missing piece is encoded when it is looked up."""

    def __init__(self, encode: Callable[[Any], Any]):
        super().__init__()
        self.encode = encode
        self.older: dict[Any, Any] = {}

    def __missing__(self, piece):
        made = self.older.pop(piece, None)
        if made is None:
            made = self.encode(piece)
        if len(piece) <= MEMO_PIECE_LENGTH:
            if len(self) >= MEMO_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = made
        return made

    def look_up(self, pieces: list) -> list[Any]:
        """The encodings of ``pieces``, in order."""
        return list(map(self.__getitem__, pieces))


class WordIds:
    """Token ids of one piece of text.

    A plain word goes straight to the tokenizer's merges, which spares the
    normaliser and splitter that would leave it as it is; everything else
    takes the whole way.
    """

    def __init__(self, tokenizer_path: str, lower_case: bool):
        self.tokenizer = load_tokenizer(tokenizer_path)
        self.merge = self.tokenizer.model.tokenize
        self.lower_case = lower_case
        self.blank = "" if lower_case else chr(byte_symbols()[ord(" ")])
        self.stops = PieceMemo(lambda stops: [t.id for t in self.merge(stops)])

    def __call__(self, piece: str) -> list[int]:
        plain = PLAIN_WORD.fullmatch(piece)
        if not plain:
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        gap, word, stops = plain.groups()
        if self.lower_case:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(byte_symbols())
        if gap:
            word = self.blank + word
        ids = [t.id for t in self.merge(word)]
        return ids + self.stops[stops] if stops else ids
