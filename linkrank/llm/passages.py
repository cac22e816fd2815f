"""Removes passages that were already seen, word for word, and keeps their first occurrence.

Comparing every window of ``length`` words would mean a hash for each word of
the corpus.  Only windows' anchors are hashed instead: shorter windows at the
places of a difference cover.  Modulo PERIOD, any two places have a common
distance to places of the cover, so two equal passages of ``length`` words,
wherever they begin, have an equal anchor at the same distance from their
start.  Where an anchor occurs twice, the match is extended: all windows of
``length`` words around the anchor are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.llm.joins import FREQUENT, join_counted
from linkrank.llm.text import batch, document_texts, free_name, longs
from linkrank.session import free_shuffles, written_table

LENGTH = 20
#: Every difference modulo PERIOD is one between two of these places.
PERIOD, COVER = 13, (0, 1, 3, 9)
_BLANK = np.isin(np.arange(256), [*range(9, 14), 32])
_IN_COVER = np.isin(np.arange(PERIOD), COVER)
#: Bytes of text that a task hashes at a time.
TOGETHER = 4_000_000


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of an odd number and of its inverse, modulo 2**64."""
    both = []
    for base in (0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts, one after another, and how many words each text has."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    blank = _BLANK[data]
    # A word starts after a blank or at the start of a text, and ends likewise.
    starts = ~blank
    starts[1:] &= blank[:-1]
    starts[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(starts & ~blank)
    last = ~blank
    last[:-1] &= blank[1:]
    last[ends[1:][ends[1:] > 0] - 1] = True
    stops = np.flatnonzero(last & ~blank) + 1
    out, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):
        # Whole words of about TOGETHER bytes; a longer one alone.
        begin = starts[done]
        until = max(done + 1, int(np.searchsorted(stops, begin + TOGETHER, "right")))
        part = data[begin : stops[until - 1]]
        powers, inverse = _powers(max(22, len(part).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers[: len(part)], out=sums[1:])
        own = slice(done, until)
        out[own] = (sums[stops[own] - begin] - sums[starts[own] - begin]) * inverse[starts[own] - begin]
        done = until
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out, np.diff(np.searchsorted(starts, ends))


@lru_cache
def _factors(length: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` words from each start; other seeds give independent ones."""
    out = np.zeros(len(starts), np.uint64)
    for i, factor in enumerate(_factors(length, seed)):
        out += hashes[starts + i] * factor
    out ^= out >> np.uint64(32)
    return (out * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about TOGETHER bytes of text, or a single longer one."""
    for b in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(b.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // TOGETHER
        bounds = np.flatnonzero(np.diff(ends, prepend=-1, append=-1))
        for start, end in zip(bounds, bounds[1:]):
            yield b.slice(start, end - start)


def _anchors(length: int) -> Callable:
    """Each text's anchors: where they begin and their hashes; none in a text shorter than a window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = length - PERIOD + 1
        for b in _slices(batches):
            hashes, sizes = word_hashes(b.column("text"))
            text = np.repeat(np.arange(len(b)), sizes)
            at = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            chosen = np.flatnonzero(_IN_COVER[at % PERIOD] & (sizes[text] >= length) & (at <= sizes[text] - size))
            place = b.column("place").to_numpy()[text[chosen]]
            yield batch({"place": longs(place), "at": pa.array(at[chosen].astype(np.int32)), "anchor": longs(window_hashes(hashes, chosen, size, 1))})

    return run


def _windows(length: int) -> Callable:
    """The windows around a text's repeated anchors: two hashes each, and whether the text has it before.

    ``part`` deals windows with a frequent anchor out by their text; it is 0 for all others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            hashes, sizes = word_hashes(b.column("text"))
            begin = np.cumsum(sizes) - sizes
            anchors = b.column("anchors")
            text = np.repeat(np.arange(len(b)), anchors.value_lengths().to_numpy())
            at = anchors.flatten().field("at").to_numpy().astype(np.int64)
            # An anchor lies in the windows that start up to PERIOD - 1 words before it.
            first, last = begin[text] + np.maximum(at - PERIOD + 1, 0), begin[text] + np.minimum(at, sizes[text] - length) + 1

            def covered(rows: np.ndarray) -> np.ndarray:
                edges = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(edges, first[rows], 1)
                np.add.at(edges, last[rows], -1)
                return np.cumsum(edges) > 0

            around = np.flatnonzero(covered(np.ones(len(at), bool)))
            often = covered(anchors.flatten().field("often").to_numpy(zero_copy_only=False))[around]
            one, two = (window_hashes(hashes, around, length, seed) for seed in (2, 3))
            text = np.searchsorted(begin, around, "right") - 1
            by = np.lexsort((around, one, text))
            again = np.zeros(len(by), bool)
            again[by[1:]] = (one[by][1:] == one[by][:-1]) & (two[by][1:] == two[by][:-1]) & (text[by][1:] == text[by][:-1])
            at, place = (around - begin[text]).astype(np.int32), b.column("place").to_numpy()[text]
            part = np.where(often, place % FREQUENT + 1, 0).astype(np.int32)
            yield batch({"place": longs(place), "at": pa.array(at), "one": longs(one), "two": longs(two), "again": pa.array(again), "part": pa.array(part)})

    return run


def seen_before(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where windows of ``length`` words begin that occur earlier: ``place`` and ``starts``.

    ``texts`` has the columns ``place``, a different whole number for each row
    that gives their order, and ``text`` (UTF-8 bytes).  Rows without such a
    window are not in the result.
    """
    if length < PERIOD:
        raise ValueError(f"passages must be at least {PERIOD} words long")
    spark = texts.sparkSession
    anchors = texts.mapInArrow(_anchors(length), "place long, at int, anchor long")
    repeated = written_table(anchors.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1"), "repeated-anchors")
    free_shuffles(spark)
    total = repeated.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    keys = repeated.withColumn("often", F.col("times") * FREQUENT > total)
    found = join_counted(anchors, keys, ["anchor"], "times", total).groupBy("place").agg(F.collect_list(F.struct("at", "often")).alias("anchors"))
    found = written_table(found, "anchored-texts")
    free_shuffles(spark)

    windows = texts.join(found, "place").mapInArrow(_windows(length), "place long, at int, one long, two long, again boolean, part int")
    first = F.min("place").over(Window.partitionBy("one", "two", "part"))
    later = F.col("again") | (F.col("place") > first)
    # A frequent window is met in parts; the first of each part still has to be compared with those of the others.
    window = F.when(~F.col("later"), F.struct("one", "two")).alias("window")
    marked = written_table(windows.withColumn("later", later).where("later or part > 0").select("place", "at", window), "later-windows")
    free_shuffles(spark)
    firsts = marked.where("window is not null").withColumn("first", F.min("place").over(Window.partitionBy("window")))
    starts = marked.where("window is null").unionByName(firsts.where("place > first").drop("first"))
    return starts.groupBy("place").agg(F.collect_list("at").alias("starts"))


def _without(length: int, starts: str, names: list[str]) -> Callable:
    """Passes rows on with the words left in their text, how many it had, and how many went."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in (b.slice(i, 500) for i in range(0, len(b), 500)):
                left, sizes = [], []
                for text, begin in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column(starts)):
                    words = (text or b"").split()
                    sizes.append(len(words))
                    if begin.is_valid:
                        edges = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edges, begin.values.to_numpy(), 1)
                        np.add.at(edges, begin.values.to_numpy() + length, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                    sizes.append(sizes[-1] - len(words))
                    left.append(b" ".join(words))
                added = {"kept": pa.array(left, pa.string()), "n_words": longs(sizes[::2]), "n_removed": longs(sizes[1::2])}
                yield batch({c: part.column(c) for c in names} | added)

    return run


def _placed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column, also named, that numbers its rows in order of ``doc_id``, nulls last.

    Ids that differ are such numbers themselves.  Only if some are equal or
    null are the rows sorted and numbered, in a table of their own.
    """
    name = free_name(docs, "place")
    whole = dict(docs.dtypes)["doc_id"] in ("tinyint", "smallint", "int", "bigint")
    if whole and docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(name, F.col("doc_id").cast("long")), name
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last())
    return written_table(ordered.withColumn(name, F.monotonically_increasing_id()), "ordered-documents"), name


def drop_seen_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` with the words left once passages seen before are removed.

    A word goes if it lies in a window of ``length`` words whose words, in
    that order, also start earlier: in a row with a smaller ``doc_id``, or
    before it in the same text.  Windows are judged on the texts as given.
    Adds ``kept`` (the words left, joined by blanks), ``n_words`` and
    ``n_removed``, in place of columns of the same names.  Words are runs of
    anything but ASCII white space.

    Null texts have no words, and texts shorter than a window stay whole.  Rows
    with equal ids follow each other in any order, those without an id come last.
    """
    added = ["kept", "n_words", "n_removed"]
    rows, place = _placed(docs.withColumn("text", F.col("text").cast("string")))
    texts = rows.select(F.col(place).alias("place"), F.col("text").cast("binary").alias("text"))
    starts = free_name(rows, "starts")
    marked = rows.join(seen_before(texts, length).toDF(place, starts), place, "left")
    others = [c for c in docs.columns if c not in added]
    schema = StructType([marked.schema[c] for c in others]).add("kept", "string").add("n_words", "long").add("n_removed", "long")
    return marked.mapInArrow(_without(length, starts, others), schema)


def documents_without_seen_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that an earlier one, or itself, had before."""
    rows = drop_seen_passages(document_texts(spark, folder))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
