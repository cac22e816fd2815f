"""Byte-pair encoding that encodes repeated content once, and decoding.

A rolling hash cuts texts into chunks where their content says so, so that
documents which share a passage share its chunks.  A chunk's ids are computed
once and reused.  Around the cut between two chunks the ids may differ from
those of the whole text; there the text is encoded again over a window that
grows until both its ends lie where separate encodings agree with the whole:
at a single space between two characters that are not white space.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.text import batch, document_texts, text_rows
from linkrank.llm.tokens import PieceIds, SpacedIds, byte_characters, tokenizer_path

#: Bytes that the rolling hash sees, and a chunk's mean length in bytes (a power of two).
WINDOW, MEAN = 16, 256
#: Chunks whose ids a worker remembers at once.
REMEMBERED = 50_000

# The tokenizer's own split rule starts a new piece at such a space, whatever stands further off.
_AGREES = re.compile(r"(?<=\S) (?=\S)")
_DOUBLE = re.compile(r"\s\s")
_PIECES = re.compile(r"(?<=\S)(?= \S)")


def cuts(raw: bytes) -> list[int]:
    """Where the content-defined chunks of a UTF-8 text end; the text's end comes last."""
    data = np.frombuffer(raw, np.uint8)
    if len(data) <= WINDOW:
        return [len(data)]
    found = []
    for at in range(0, len(data) - WINDOW, 1 << 22):  # bounds the memory for very long texts
        part = data[at : at + (1 << 22) + WINDOW].astype(np.uint32)
        rolling = np.zeros(len(part) - WINDOW, np.uint32)
        for k in range(WINDOW):
            rolling = rolling * np.uint32(0x01000193) + part[k : k + len(rolling)]
        rolling ^= rolling >> np.uint32(15)
        ends = np.flatnonzero((rolling * np.uint32(0x85EBCA6B)) >> np.uint32(32 - MEAN.bit_length() + 1) == 0) + at + WINDOW
        found.append(ends[(data[ends] & 0xC0) != 0x80])  # never inside a character
    ends = np.concatenate(found)
    return [*ends[ends > 0].tolist(), len(data)]


class ChunkEncoder:
    """Encodes whole texts exactly as the tokenizer does, reusing the ids of chunks seen before."""

    def __init__(self, path: str):
        self.ids = PieceIds(path, lower_case=False)
        self.spaced = SpacedIds(self.ids)
        self.chunks: dict[bytes, tuple[str, bytes, str] | str] = {}

    @staticmethod
    @lru_cache(maxsize=4)
    def of(path: str) -> ChunkEncoder:
        return ChunkEncoder(path)

    def window(self, text: str) -> bytes:
        """Ids of a text that starts and ends where separate encodings agree."""
        if _DOUBLE.search(text):
            return b"".join(map(self.ids.__getitem__, _PIECES.split(text)))
        # Without white space side by side, every space starts a piece.
        first, *others = text.split(" ")
        return (self.ids[first] if first else b"") + b"".join(map(self.spaced.__getitem__, others))

    def chunk(self, raw: bytes) -> tuple[str, bytes, str] | str:
        """A chunk's text before its first place of agreement, the ids from there to the last, and the rest.

        A chunk without two such places has no ids of its own and comes back as text.
        """
        known = self.chunks.get(raw)
        if known is None:
            text = raw.decode("utf-8")
            first = _AGREES.search(text)
            last = text.rfind(" ", 0, -1)
            while first and last > first.start() and not _AGREES.match(text, last):
                last = text.rfind(" ", 0, last)
            if first and last > first.start():
                known = text[: first.start()], self.window(text[first.start() : last]), text[last:]
            else:
                known = text
            if len(self.chunks) >= REMEMBERED:
                self.chunks.clear()
            self.chunks[raw] = known
        return known

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers."""
        raw = text.encode("utf-8")
        out, open_text, at = [], "", 0
        for end in cuts(raw):
            found = self.chunk(raw[at:end])
            at = end
            if isinstance(found, str):
                open_text += found
            else:
                head, ids, tail = found
                out += [self.window(open_text + head), ids]
                open_text = tail
        out.append(self.window(open_text))
        return b"".join(out)


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id stands for; added tokens stand for their text."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    added = {t["id"]: t["content"].encode("utf-8") for t in stored["added_tokens"]}
    table = [b""] * (1 + max([*stored["model"]["vocab"].values(), *added]))
    for token, i in stored["model"]["vocab"].items():
        table[i] = added.get(i) or bytes(byte_of[c] for c in token)
    for i, content in added.items():
        table[i] = content
    return table


def decode(ids: bytes, table: list[bytes]) -> str:
    """The text of little-endian 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every whole text as little-endian 32-bit numbers.

    Null texts count as empty and have no ids.  Special tokens written out in a
    text are taken for the tokens, as the tokenizer does by default.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ChunkEncoder.of(tokenizer)
        for b in batches:
            for part in (b.slice(i, 500) for i in range(0, len(b), 500)):
                yield batch({"doc_id": part.column("doc_id"), "ids": pa.array([encode(t.as_py() or "") for t in part.column("text")], pa.binary())})

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids``, to the rows of ``encode_documents``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(tokenizer)
        for b in batches:
            for part in (b.slice(i, 500) for i in range(0, len(b), 500)):
                texts = [decode(i.as_py() or b"", table) for i in part.column("ids")]
                yield batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


def round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    path = tokenizer_path("byte_bpe_50k.json", tokenizer)
    both = decode_documents(encode_documents(document_texts(spark, folder), path), path)
    return both.selectExpr("doc_id", "cast(octet_length(ids) / 4 as long) n_tokens", "sha2(ids, 256) ids_sha256", "sha2(cast(text as binary), 256) decoded_sha256")
