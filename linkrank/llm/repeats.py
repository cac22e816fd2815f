"""Removes long passages that occur more than once, byte for byte, by suffix arrays.

Every string of ``length`` bytes holds an anchor that its content alone
chooses, so equal strings have equal anchors.  The stretch of text whose
strings share an anchor is one snippet.  Snippets that occur twice are repeated
throughout.  Where an anchor has different snippets, these meet in one task,
which finds the strings that they have in common from the Burrows-Wheeler
transform of all its snippets: intervals of equal prefixes are extended
backwards, breadth first, until they reach ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.text import batch, document_texts, free_name, longs, text_rows
from linkrank.session import written_table

LENGTH = 200
#: Bytes of an anchor.
GRAM = 64
#: Bytes per symbol of the transform; LENGTH is a multiple of it.
SYMBOL = 8
#: An anchor with more different snippets than this has its strings compared by digest, spread over all tasks.
TOGETHER = 2_000
#: Bytes of snippets that one transform takes, at least one anchor's.
TRANSFORMED = 1 << 20

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of _BASE and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def anchors(raw: bytes, length: int = LENGTH, gram: int = GRAM) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Deals all strings of ``length`` bytes in ``raw`` to anchors.

    Yields each anchor's hash, the start of its first string and the number of
    strings, which start one byte apart.  The anchor of a string is the part of
    ``gram`` bytes with the smallest hash in it, the leftmost of equal ones.
    """
    strings = len(raw) - length + 1
    for at in range(0, max(0, strings), 1 << 22):
        data = np.frombuffer(raw, np.uint8, min(len(raw) - at, (1 << 22) + length - 1), at).astype(np.uint64) + np.uint64(1)
        powers, inverse = _powers(max(12, len(data).bit_length()))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=sums[1:])
        hashes = (sums[gram:] - sums[:-gram]) * inverse[: len(data) - gram + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(29)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        least = (hashes & ~np.uint64(0xFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, length - gram + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        yield hashes[(least[first] & np.uint64(0xFFFFFF)).astype(np.int64)], first + at, np.diff([*first, len(least)])


def suffix_order(symbols: np.ndarray, following: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` symbols at least, by doubling the sorted length.

    ``following`` is the suffix one symbol later; the last number stands for the end.
    """
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    rank[-1] = 0
    known, ahead = 1, following
    order = np.argsort(rank, kind="stable")
    while known < depth:
        pairs = rank * (len(rank) + 1) + rank[ahead]
        order = np.argsort(pairs)
        ordered = pairs[order]
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        known, ahead = 2 * known, ahead[ahead]
    return order


def repeated_strings(snippets: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For every snippet, whether each of its strings of ``length`` bytes occurs anywhere else in them."""
    data = np.frombuffer(b"".join(snippets) + bytes(SYMBOL), np.uint8)
    size = len(data) - SYMBOL + 1
    ends = np.cumsum([len(s) for s in snippets])
    end = np.repeat(ends, [len(s) for s in snippets])
    # A symbol is SYMBOL bytes; the text is read at all offsets at once, so that a suffix starts at each byte.
    symbols = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, SYMBOL)).view(">u8")[:, 0].astype(np.uint64)
    # Symbols that reach over a snippet's end match nothing: no UTF-8 text holds the byte 0xFF.
    over = np.flatnonzero(np.arange(size - 1) + SYMBOL > end)
    symbols[over] = np.uint64(0xFF << 56) + over.astype(np.uint64)
    following = np.arange(size) + SYMBOL
    following[:-1][following[:-1] >= end] = size - 1
    following[-1] = size - 1
    depth = length // SYMBOL
    order = suffix_order(symbols, following, depth)
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    # Neighbours in the order, and where the suffixes one symbol later stand.  Prepending the
    # transform's symbol to those gives these: a backward extension by that symbol.
    after = place[following[order]]
    differs = symbols[order][1:] != symbols[order][:-1]
    border = np.ones(size, bool)  # where an interval of equal prefixes begins
    border[1:] = differs
    todo = np.flatnonzero(~border)
    for _ in range(depth - 1):
        interval = np.cumsum(border)
        split = interval[after[todo]] != interval[after[todo - 1]]
        border[todo[split]] = True
        todo = todo[~split]
        if not len(todo):
            break
    alone = border & np.concatenate([border[1:], [True]])
    repeated = np.zeros(size, bool)
    repeated[order] = ~alone
    return [repeated[e - len(s) : e - length + 1] for s, e in zip(snippets, ends.tolist())]


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for part in (b.slice(i, 500) for i in range(0, len(b), 500)):
            keys, found, digests = [], [], []
            for key, text in zip(part.column("key").to_pylist(), part.column("text")):
                raw = (text.as_py() or "").encode("utf-8")
                for hashes, starts, counts in anchors(raw):
                    keys.append(np.full(len(hashes), key))
                    found.append((hashes.view(np.int64), starts, counts))
                    digests += [xxhash.xxh3_64_intdigest(raw[s : s + n + LENGTH - 1]) for s, n in zip(starts.tolist(), counts.tolist())]
            if keys:
                hashes, starts, counts = map(np.concatenate, zip(*found))
                yield batch({"anchor": longs(hashes), "snippet": longs(np.array(digests, np.uint64).view(np.int64)), "key": longs(np.concatenate(keys)), "start": longs(starts), "n": pa.array(counts.astype(np.int32))})


def _cut_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for part in (b.slice(i, 200) for i in range(0, len(b), 200)):
            out = []
            for key, text, wanted in zip(part.column("key").to_pylist(), part.column("text"), part.column("wanted").to_pylist()):
                raw = text.as_py().encode("utf-8")
                out += [(w["anchor"], key, w["start"], w["once"], w["many"], raw[w["start"] : w["start"] + w["n"] + LENGTH - 1]) for w in wanted]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary())
            yield batch({n: pa.array(c, k) for n, k, c in zip(("anchor", "key", "start", "once", "many", "bytes"), kinds, zip(*out))})


def _common_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of snippets, which come sorted by anchor."""
    def solve(rows: list[dict]) -> pa.RecordBatch:
        keys, starts, ends = [], [], []
        for row, marked in zip(rows, repeated_strings([r["bytes"] for r in rows])):
            if row["once"]:
                for a, b in zip(*(x.tolist() for x in runs(marked))):
                    keys.append(row["key"])
                    starts.append(row["start"] + a)
                    ends.append(row["start"] + b + LENGTH - 1)
        return batch({"key": longs(keys), "start": longs(starts), "end": longs(ends)})

    rows, size = [], 0
    for b in batches:
        for row in b.to_pylist():
            if size >= TRANSFORMED and row["anchor"] != rows[-1]["anchor"]:
                yield solve(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row["bytes"])
    if rows:
        yield solve(rows)


def _string_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for row in b.to_pylist():
            raw = row["bytes"]
            n = len(raw) - LENGTH + 1
            found = [xxhash.xxh3_128_digest(raw[i : i + LENGTH]) for i in range(n)]
            yield batch({"digest": pa.array(found, pa.binary()), "key": longs(np.full(n, row["key"])), "start": longs(row["start"] + np.arange(n)), "once": pa.array([row["once"]] * n)})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``key``, ``start`` and ``end`` of stretches covered by repeated strings; they may overlap.

    ``texts`` has a long ``key`` for every text.
    """
    found = written_table(texts.mapInArrow(_find_anchors, "anchor long, snippet long, key long, start long, n int"), "anchors")
    shared = found.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("snippet") == F.max("snippet")).alias("alike")).where("times > 1").drop("times")
    shared = written_table(found.join(shared, "anchor"), "shared-anchors")
    end = F.col("start") + F.col("n") + (LENGTH - 1)
    whole = shared.where("alike").select("key", "start", end.alias("end"))

    place = F.struct("key", "start", "n")
    different = written_table(shared.where("not alike").groupBy("anchor", "snippet").agg(F.count("*").alias("times"), F.min(place).alias("place")), "snippets")
    again = different.where("times > 1").select("anchor", "snippet")
    whole = whole.unionByName(shared.where("not alike").join(again, ["anchor", "snippet"]).select("key", "start", end.alias("end")))

    kinds = different.groupBy("anchor").agg((F.count("*") > TOGETHER).alias("many"))
    wanted = different.join(kinds, "anchor").select("place.*", "anchor", (F.col("times") == 1).alias("once"), "many")
    wanted = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "n", "once", "many")).alias("wanted"))
    snippets = written_table(texts.dropDuplicates(["key"]).join(wanted, "key").mapInArrow(_cut_snippets, "anchor long, key long, start long, once boolean, many boolean, bytes binary"), "snippet-texts")
    few = snippets.where("not many").repartition("anchor").sortWithinPartitions("anchor")
    common = few.mapInArrow(_common_strings, "key long, start long, end long")

    strings = snippets.where("many").mapInArrow(_string_digests, "digest binary, key long, start long, once boolean")
    counted = written_table(strings, "strings")
    twice = counted.groupBy("digest").count().where("count > 1").select("digest")
    spread = counted.where("once").join(twice, "digest").select("key", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.unionByName(common).unionByName(spread)


def cut_out(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """``raw`` without the given spans, how many bytes went, and in how many runs."""
    if not len(starts):
        return raw, 0, 0
    edges = np.zeros(len(raw) + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(raw, np.uint8)[~covered].tobytes(), int(covered.sum()), len(runs(covered)[0])


def _with_spans(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """``docs`` with the repeated spans of its texts in a new column, whose name comes second."""
    rows = docs.select("*", F.col(f"`{text_col}`").cast("string").alias(text := free_name(docs, "whole_text")))
    # One key per id and text, so that rows with the same id but other texts stay apart.
    rows = rows.withColumn(key := free_name(rows, "text_key"), F.xxhash64(F.col(f"`{id_col}`"), F.col(text)))
    spans = repeated_spans(rows.select(F.col(key).alias("key"), F.col(text).alias("text")))
    spans = spans.groupBy(F.col("key").alias(key)).agg(F.collect_list(F.struct("start", "end")).alias(name := free_name(rows, "spans")))
    return rows.drop(text).join(spans, key, "left").drop(key), name


def _cut_texts(b: pa.RecordBatch, text_col: str, spans: str) -> list[tuple[int, bytes, int, int]]:
    out = []
    for text, found in zip(b.column(text_col), b.column(spans)):
        raw = (text.as_py() or "").encode("utf-8")
        none = np.zeros(0, np.int64)
        starts, ends = (found.values.field(i).to_numpy() for i in range(2)) if found.is_valid else (none, none)
        out.append((len(raw), *cut_out(raw, starts, ends)))
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Takes out every byte that lies in a string of 200 bytes found anywhere else, in this or another text.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the other bytes.  All copies go, the first included.  Null
    texts count as empty.  Repeated rows are copies of each other.  A cut may
    fall inside a character, as strings are compared byte by byte.
    """
    rows, spans = _with_spans(text_rows(docs, id_col, text_col), "doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in (b.slice(i, 200) for i in range(0, len(b), 200)):
                sizes, kept, removed, n = zip(*_cut_texts(part, "text", spans))
                yield batch({"doc_id": part.column("doc_id"), "n_bytes": longs(sizes), "n_removed": longs(removed), "n_spans": longs(n), "kept": pa.array(kept, pa.binary())})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def strip_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated strings taken out of ``text_col``; characters cut in two go as a whole.

    All other columns and all rows stay; null texts stay null.
    """
    rows, spans = _with_spans(docs, id_col, text_col)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in (b.slice(i, 200) for i in range(0, len(b), 200)):
                texts = [kept.decode("utf-8", "ignore") if text.is_valid else None for text, (_, kept, _, _) in zip(part.column(text_col), _cut_texts(part, text_col, spans))]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == text_col else part.column(c) for c in columns], names=columns)

    return rows.mapInArrow(run, docs.schema)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    return remove_repeats(document_texts(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
