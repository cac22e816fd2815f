"""Near-duplicate documents by SimHash fingerprints, linked through pivot distance tables.

Every fingerprint gets a row of coordinates: its Hamming distances to fixed
reference fingerprints (pivots), taken per group of bits.  Two fingerprints
cannot be closer than the largest difference between their coordinates, so
most pairs are discarded by looking at the table alone; the rest is verified.
The same table deals out the work: fingerprints at most ``max_bits`` apart
leave all but ``max_bits`` bit groups untouched, and so share all coordinates
of the untouched groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.text import batch, document_texts, free_name, longs, lower_words, text_rows
from linkrank.session import written_table

SEED = 42
PIVOTS = 8


def fingerprint(tokens: list[bytes], shingle: int = 3) -> int:
    """The 64-bit SimHash of the shingles of ``tokens``, repeats included."""
    if not tokens:
        return 0
    line = b" ".join(tokens)
    n = max(1, len(tokens) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    first = [0, *ends[: n - 1].tolist()]
    last = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(first, last)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):  # keeps the unpacked bits of very long texts small
        part = hashes[at : at + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document.

    Texts without words, empty and null ones included, have fingerprint 0; a
    text shorter than one shingle is hashed as a whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(lower_words(t.as_py()), shingle) for t in b.column("text")], np.uint64)
            yield batch({"doc_id": b.column("doc_id"), "fingerprint": longs(prints.view(np.int64))})

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _pivots() -> np.ndarray:
    return np.random.default_rng(SEED).integers(0, 2**64, PIVOTS, dtype=np.uint64)


def _bit_groups(max_bits: int) -> np.ndarray:
    """Masks that cut the 64 bits into ``max_bits + 3`` groups."""
    at = np.arange(64) * (max_bits + 3) // 64
    return np.array([sum(1 << int(i) for i in np.flatnonzero(at == g)) for g in range(max_bits + 3)], np.uint64)


def pivot_table(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Distances to every pivot within every bit group: (fingerprints, groups, pivots)."""
    off = prints[:, None] ^ _pivots()[None, :]
    return np.bitwise_count(off[:, None, :] & _bit_groups(max_bits)[None, :, None])


def _cells(max_bits: int):
    """Deals each fingerprint to one cell per choice of untouched bit groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = b.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            table = pivot_table(prints, max_bits).astype(np.uint64)
            # A bit group's coordinates fill seven bits each at most; mixed into one number per group.
            packed = np.zeros(table.shape[:2], np.uint64)
            for p in range(PIVOTS):
                packed = packed * np.uint64(67) + table[:, :, p]
            near = table[:, :, 0].sum(axis=1).astype(np.int32)
            for c, kept in enumerate(combinations(range(max_bits + 3), 3)):
                cell = np.full(len(prints), c + 1, np.uint64)
                for g in kept:
                    cell = (cell ^ packed[:, g]) * np.uint64(0x9E3779B97F4A7C15)
                    cell ^= cell >> np.uint64(29)
                yield batch({"cell": longs(cell.view(np.int64)), "near": pa.array(near), "fingerprint": b.column("fingerprint")})

    return run


def _cell_links(max_bits: int):
    """Links within cells, from rows sorted by cell and distance to the first pivot."""
    def links(cell: np.ndarray, near: np.ndarray, prints: np.ndarray, old: int) -> dict[int, int]:
        """A forest over the linked fingerprints; the first ``old`` rows were compared with each other before."""
        table = pivot_table(prints, max_bits).sum(axis=1, dtype=np.int16)
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.get(x, x)) != x:
                parent[x] = up = parent.get(up, up)
                x = up
            return x

        left = np.arange(len(cell))
        step = 0
        while len(left):
            step += 1
            left = left[left + step < len(cell)]
            right = left + step
            # Sorted by distance to the first pivot: once it differs too much, all later rows do.
            go_on = (cell[left] == cell[right]) & (near[right] - near[left] <= max_bits)
            left, right = left[go_on], right[go_on]
            close = np.abs(table[left] - table[right]).max(axis=1, initial=0) <= max_bits
            a, b = left[close & (right >= old)], right[close & (right >= old)]
            same = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            for x, y in zip(prints[a[same]].tolist(), prints[b[same]].tolist()):
                x, y = root(x), root(y)
                if x != y:
                    parent[max(x, y)] = min(x, y)
        return {x: root(x) for x in parent}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for b in batches:
            new = [b.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "near", "fingerprint")]
            if not len(new[0]):
                continue
            cell, near, prints = new if rest is None else [np.concatenate(x) for x in zip(rest, new)]
            found = links(cell, near, prints.view(np.uint64), len(cell) - len(new[0]))
            found = {x: y for x, y in found.items() if x != y}
            yield batch({k: longs(np.array(list(v), np.uint64).view(np.int64)) for k, v in (("u", found.keys()), ("v", found.values()))})
            open_rows = (cell == cell[-1]) & (near >= near[-1] - max_bits)
            rest = [cell[open_rows], near[open_rows], prints[open_rows]]

    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest document id reachable over links of at most ``max_bits`` differing
    bits; a document without links is its own group.  Repeated rows come back
    repeated, documents with null ids link others but are not used as names,
    and an empty table gives an empty result.
    """
    prints = written_table(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    dealt = classes.select("fingerprint").mapInArrow(_cells(max_bits), "cell long, near int, fingerprint long")
    linked = dealt.repartition("cell").sortWithinPartitions("cell", "near").mapInArrow(_cell_links(max_bits), "u long, v long")
    roots = connected_components(linked)
    rooted = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = written_table(rooted.join(names, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents: three-word shingles, at most two differing bits."""
    found = near_duplicates(document_texts(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def first_of_groups(docs: DataFrame) -> DataFrame:
    """The documents, with exactly one row left of every near-duplicate group.

    It is the one with the smallest id; of rows with the same id one stays, and
    a row without an id only where its group has no other.
    """
    key = free_name(docs, "row")
    rows = written_table(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(key).alias("row"))
    groups = near_duplicates(rows.select(place.alias("place"), "text"), id_col="place")
    later = groups.where("component_id.row <> doc_id.row").select(F.col("doc_id.row").alias(key))
    return rows.join(later, key, "left_anti").select(docs.columns)
