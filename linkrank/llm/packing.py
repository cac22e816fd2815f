"""Packs token pieces into fixed-length training sequences by best fit and exchanges."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.text import batch, document_texts, text_rows
from linkrank.llm.tokens import WordEncoder, tokenizer_path
from linkrank.session import written_table

SEQUENCE = 4096
END_ID = 1
#: Pieces packed together: enough to leave less than one part in a thousand unfilled.
GROUP = 8192


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Every document's token ids and end mark, cut into pieces of at most ``length``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, unless
    not ``with_ids``, the token ``ids`` themselves.  An empty or null text gives one piece holding the
    end mark.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder.of(tokenizer)
        for b in batches:
            row, piece, sizes, crcs, cuts = [], [], [], [], []
            for i, text in enumerate(b.column("text")):
                ids = encode(text.as_py() or "") + end_id.to_bytes(4, "little")
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    cut = ids[at : at + 4 * length]
                    row.append(i)
                    piece.append(k)
                    sizes.append(len(cut) // 4)
                    crcs.append(zlib.crc32(cut))
                    if with_ids:
                        cuts.append(cut)
            number = np.array(piece, np.int32)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids = {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(cuts), "<i4")))} if with_ids else {}
            yield batch({
                "doc_id": b.column("doc_id").take(pa.array(row, pa.int64())),
                "piece": pa.array(number),
                "start": pa.array(number.astype(np.int64) * length),
                "length": pa.array(sizes, pa.int64()),
                "ids_crc32": pa.array(crcs, pa.int64()),
            } | ids)

    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Bins of piece numbers: largest pieces first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    open_bins: list[list[int]] = [[] for _ in range(length + 1)]  # by free space
    free = 0  # bit f is set where a bin with f free places is open
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            k = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, k = length, len(bins)
            bins.append([])
        bins[k].append(i)
        if left := room - size:
            open_bins[left].append(k)
            free |= 1 << left
    return bins


def exchange(bins: list[list[int]], sizes: np.ndarray, length: int) -> list[list[int]]:
    """Empties bins by local search until no exchange helps or no fewer bins can hold the pieces.

    The emptiest underfull bin gives pieces to fuller ones: it moves one over,
    swaps one for a smaller one, or swaps two for one.  Each exchange fills the
    other bin further, so the sum of squared fills rises and the search ends.
    """
    owner = np.empty(len(sizes), np.int64)
    for k, b in enumerate(bins):
        owner[b] = k
    fill = np.bincount(owner, weights=sizes, minlength=len(bins)).astype(np.int64)
    takes = fill < length  # bins that may still receive
    donors = np.argsort(fill, kind="stable")[: int(takes.sum())].tolist()
    count, fewest = len(bins), -(-int(sizes.sum()) // length)
    for donor in donors:
        if count <= fewest:
            break
        takes[donor] = False
        while len(own := np.flatnonzero(owner == donor)):
            given, pairs = _offers(own, sizes, length)
            # What each open bin could give back: nothing, or any one of its pieces.
            free = np.flatnonzero(takes & (fill >= fill[donor]) & (fill < length))
            held = np.flatnonzero(takes[owner] & (fill[owner] >= fill[donor]) & (fill[owner] < length))
            back = np.concatenate([np.zeros(len(free), np.int64), sizes[held]])
            room = length - fill[np.concatenate([free, owner[held]])]
            at = np.searchsorted(given, back + room, side="right") - 1
            gain = np.where(at >= 0, given[at] - back, 0)
            if not len(gain) or gain.max() <= 0:
                break
            best = int(np.lexsort((room, -gain))[0])
            bin_ = int(free[best] if best < len(free) else owner[held[best - len(free)]])
            owner[list(pairs[int(given[at[best]])])] = bin_
            if best >= len(free):
                owner[held[best - len(free)]] = donor
            fill[donor] -= gain[best]
            fill[bin_] += gain[best]
        count -= not fill[donor]
    order = np.argsort(owner, kind="stable")
    return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)]


def _offers(own: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, dict[int, tuple[int, ...]]]:
    """The sizes that one or two of the pieces ``own`` add up to, and pieces for each."""
    by_size: dict[int, list[int]] = {}
    for i in own.tolist():
        by_size.setdefault(int(sizes[i]), []).append(i)
    offers = {s: (same[0],) for s, same in by_size.items()}
    for s, same in by_size.items():
        for t, other in by_size.items():
            if s < t and s + t <= length:
                offers.setdefault(s + t, (same[0], other[0]))
        if len(same) > 1 and 2 * s <= length:
            offers.setdefault(2 * s, (same[0], same[1]))
    return np.array(sorted(offers)), offers


def pack(pieces: DataFrame, length: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with columns ``doc_id``, ``piece`` and ``length``.

    Pieces are dealt evenly into groups of about ``group`` and each group is
    packed on its own, so the work spreads over the cluster; at most the last
    sequence of a group stays underfull for want of pieces.  A sequence's
    pieces lie one after the other from offset 0.
    """
    groups = max(1, -(-pieces.count() // group))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable").reset_index(drop=True)
        sizes = rows["length"].to_numpy()
        bins = exchange(best_fit(sizes, length), sizes, length)
        order = np.concatenate([np.array(b) for b in bins])
        lengths = [len(b) for b in bins]
        ends = np.cumsum(sizes[order])
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        began = np.repeat((ends - sizes[order])[first], lengths)
        rows = rows.iloc[order]
        rows["sequence_id"] = (int(rows["pack_group"].iloc[0]) << 32) + np.repeat(np.arange(len(bins)), lengths)
        rows["offset"] = ends - sizes[order] - began
        return rows.drop(columns="pack_group")

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack_group").applyInPandas(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenises ``docs`` and packs them into sequences of at most 4096 tokens.

    A row for each piece: its token ``ids``, the sequence that they belong to
    and their place there.  A sequence is its pieces' ids in the order of ``offset``.
    Without ``with_ids`` only the places are returned.
    """
    pieces = token_pieces(docs, tokenizer_path("word_bpe_49k.json", tokenizer), with_ids=with_ids)
    if not with_ids:
        return pack(written_table(pieces, "pieces"))
    pieces = written_table(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    # Lengths decide where pieces go, so the ids join them only afterwards.
    return pack(pieces.drop("ids")).join(pieces.select("row", "ids"), "row").drop("row")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(document_texts(spark, folder), with_ids=False)
