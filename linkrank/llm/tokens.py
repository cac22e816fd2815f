"""Token ids of words, remembered per worker."""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np

#: Words or pieces whose ids a worker remembers at once, about 200 bytes each.
REMEMBERED = 200_000

_BLANK = re.compile(r"[ \t\n\r]+")
_SEPARATOR = re.compile("[\x1c-\x1f]")


def tokenizer_path(name: str, path: str | None = None) -> str:
    """``path``, or else the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer, without truncation and padding, on one thread per task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for their own byte; the other bytes
    follow in order from U+0100.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PieceIds(dict):
    """Ids of short strings as little-endian 32-bit numbers, encoded when first asked for.

    A plain word, with or without the space before it, goes to the tokenizer's
    merge rules directly, which spares most of a call's cost.  ``lower_case``
    tells whether the tokenizer ignores case.
    """

    def __init__(self, path: str, lower_case: bool, remembered: int = REMEMBERED):
        super().__init__()
        self.remembered = remembered
        self.tokenizer, self.lower_case = load_tokenizer(path), lower_case
        self.merge = self.tokenizer.model.tokenize
        self.characters = byte_characters()

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) >= self.remembered:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, piece: str) -> bytes:
        word = piece[1:] if piece[:1] == " " else piece
        # In lower case, since a few capitals turn into a letter and a mark.
        if word[-1:] in (".", ",") and word[-2:-1].lower().isalpha():
            return self[piece[:-1]] + self[word[-1]]
        if word.isalpha() and unicodedata.is_normalized("NFC", word):
            if not self.lower_case or word.islower():
                ids = [t.id for t in self.merge("".join(map(self.characters.__getitem__, piece.encode("utf-8"))))]
                return np.array(ids, "<u4").tobytes()
            if word.isascii():
                return self[piece.lower()]
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()


class SpacedIds(dict):
    """Ids of strings with a space before them, for tokenizers that keep white space."""

    def __init__(self, ids: PieceIds):
        super().__init__()
        self.ids = ids

    def __missing__(self, piece: str) -> bytes:
        # A line break between two other characters is a piece of its own.
        before, line_break, after = piece.partition("\n")
        ids = self.ids.encode(" " + before)
        if line_break:
            ids += self.ids[line_break] + b"".join(self.ids[x] for x in re.split("(\n)", after) if x)
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = ids
        return ids


class WordEncoder:
    """Encodes with a tokenizer that ignores case and white space, word by word.

    Such a tokenizer never joins characters across white space, so the ids of
    a text are those of its words one after the other.
    """

    def __init__(self, path: str):
        self.ids = PieceIds(path, lower_case=True, remembered=4 * REMEMBERED)

    @staticmethod
    @lru_cache(maxsize=4)
    def of(path: str) -> WordEncoder:
        return WordEncoder(path)

    def __call__(self, text: str) -> bytes:
        # str.split would also drop these four separators, which the tokenizer keeps.
        words = _BLANK.split(text) if _SEPARATOR.search(text) else text.split()
        return b"".join(map(self.ids.__getitem__, words))
