"""How differently the sources of a language use its words.

Term counts come from one pass over the texts.  A task collects postings in
memory; when they fill it, they leave as a run in term order, dealt to hash
shards.  Each shard merges its runs, so that all postings of a term pass in one
stream and are added up on the way.  Two sources are then compared by a value
for terms that neither uses, corrected for the terms that either one does.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.text import batch, longs
from linkrank.queries.common import table
from linkrank.session import written_table

#: Postings that a task collects before it lets them go as a run.
HELD = 4_000_000
#: Documents of a language that a term must occur in.
LEAST_DOCUMENTS = 10
#: Probabilities are whole numbers of this unit's reciprocal.
UNIT = 1_000_000_000

# ASCII letters in lower case, all bytes of other characters as they are, anything else a blank.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """The runs of letters in a UTF-8 text, A-Z in lower case; every character beyond ASCII is a letter."""
    return text.translate(_LETTERS).split()


#: All of a term's postings in one row: the sources that use it and how often, and its documents.
POSTINGS = "lang string, term binary, docs long, sources array<string>, times array<long>"


class Block:
    """Postings in memory, until they leave as one run sorted by language and term."""

    def __init__(self):
        self.terms: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.groups: defaultdict[tuple[str, str], int] = defaultdict(count().__next__)
        self.parts: list[tuple[np.ndarray, np.ndarray, int]] = []
        self.size = 0

    def add(self, lang: str, source: str, text: bytes) -> None:
        found = terms(text)
        group = self.groups[lang, source]
        own, times = np.unique(np.fromiter(map(self.terms.__getitem__, found), np.int64, len(found)), return_counts=True)
        self.parts.append((own, times, group))
        self.size += len(own)

    def run(self) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        names = pa.array(list(self.terms), pa.binary())
        order = pc.array_sort_indices(names).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        groups = sorted(self.groups)
        langs = sorted({lang for lang, _ in groups})
        rank = {group: i for i, group in enumerate(groups)}
        ranks = np.array([rank[g] for g in self.groups])
        lang_of = np.array([langs.index(lang) for lang, _ in groups])
        term = place[np.concatenate([p[0] for p in self.parts])]
        group = ranks[np.repeat([p[2] for p in self.parts], [len(p[0]) for p in self.parts])]
        row = lang_of[group] * len(order) + term
        by = np.argsort(row * len(groups) + group)
        row, group, times = row[by], group[by], np.concatenate([p[1] for p in self.parts])[by]
        first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (group[1:] != group[:-1])]))
        starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        sources = pa.array([source for _, source in groups], pa.string()).take(longs(group[first]))
        yield from rows_of(
            pa.array(langs, pa.string()).take(longs(row[starts] // len(order))), names.take(longs(order[row[starts] % len(order)])),
            np.diff([*starts, len(row)]), sources, np.add.reduceat(times, first), np.searchsorted(first, starts),
        )


def rows_of(langs: pa.Array, names: pa.Array, docs: np.ndarray, sources: pa.Array, times: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Postings as batches; ``starts`` tells where each term's sources begin."""
    ends = np.append(starts, len(times)).astype(np.int32)
    for at in range(0, len(langs), 20_000):
        part = slice(at, at + 20_000)
        bounds = ends[at : at + 20_001]
        inside = slice(bounds[0], bounds[-1])
        lists = [pa.ListArray.from_arrays(pa.array(bounds - bounds[0]), values) for values in (sources[inside], longs(times[inside]))]
        yield batch({"lang": langs[part], "term": names[part], "docs": longs(docs[part]), "sources": lists[0], "times": lists[1]})


def _runs(held: int):
    """Turns texts into runs of about ``held`` postings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block()
        for b in batches:
            for lang, source, text in zip(*(b.column(c).to_pylist() for c in ("lang", "source", "text"))):
                block.add(lang, source, text)
                if block.size > held:
                    yield from block.run()
                    block = Block()
        yield from block.run()

    return run


def _merged(least: int):
    """Adds up runs that pass in order of language and term; keeps terms in at least ``least`` documents of their language."""
    def added(b: pa.Table) -> Iterator[pa.RecordBatch]:
        new = np.ones(len(b), bool)
        new[1:] = np.logical_or.reduce([pc.not_equal(b[k].slice(1), b[k].slice(0, len(b) - 1)).to_numpy() for k in ("lang", "term")])
        first = np.flatnonzero(new)
        sources = b["sources"].combine_chunks()
        codes = sources.flatten().dictionary_encode()
        key = np.repeat(np.cumsum(new) - 1, sources.value_lengths().to_numpy()) * len(codes.dictionary) + codes.indices.to_numpy()
        by = np.argsort(key)
        key = key[by]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        row, code = np.divmod(key[starts], len(codes.dictionary))
        return rows_of(
            b["lang"].take(longs(first)).combine_chunks(), b["term"].take(longs(first)).combine_chunks(), np.add.reduceat(b["docs"].to_numpy(), first),
            codes.dictionary.take(longs(code)), np.add.reduceat(b["times"].combine_chunks().flatten().to_numpy()[by], starts), np.searchsorted(row, np.arange(len(first))),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for b in batches:
            if not len(b):
                continue
            rows = pa.Table.from_batches([b])
            rows = pa.Table.from_batches(added(rows if rest is None else pa.concat_tables([rest, rows])))
            # The last term may go on in the next batch.
            rest = rows.slice(len(rows) - 1)
            yield from rows.slice(0, len(rows) - 1).filter(pc.field("docs") >= least).to_batches()
        if rest is not None:
            yield from rest.filter(pc.field("docs") >= least).to_batches()

    return run


def term_counts(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, source, n``: how often each source uses each term that is in ``least`` documents of the language."""
    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    runs = texts.mapInArrow(_runs(HELD), POSTINGS).repartition("lang", "term").sortWithinPartitions("lang", "term")
    merged = runs.mapInArrow(_merged(least), POSTINGS)
    return merged.select("lang", F.col("term").cast("string").alias("term"), F.inline(F.arrays_zip("sources", "times"))).toDF("lang", "term", "source", "n")


def _probability(n: Column, total: Column, distinct: Column) -> Column:
    """A term's smoothed share of all terms, in parts of UNIT; at least 1."""
    # Decimals, as the product outgrows a long in large corpora.
    share = F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"), (total + 2 * distinct).cast("decimal(20,0)"))
    return share + 1


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _difference(a: str, b: str) -> Column:
    return _apart(F.col(a), F.col(b))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = 10) -> DataFrame:
    """Compares every source of a language with the others and with the language as a whole.

    ``docs`` has the columns ``lang``, ``source`` and ``text``; nulls count as
    empty.  Returns ``lang, source, part, item, value, rank``, the largest value
    first and ties in order of ``item``:

    * ``pair``: the squared difference, relative to the sum, of term
      probabilities in the source and in another one (``item``), added up over
      all terms; 0 where the language has no term in ``least`` documents.
    * ``term``: the ``top`` terms that the source uses more than its language does.

    Other columns are not read.  An empty table gives no rows.
    """
    filled = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = written_table(term_counts(filled, least), "term-counts")
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    # What a term is worth that the source does not use; nothing where the language has no terms.
    absent = F.when(F.col("terms") > 0, _probability(F.lit(0), F.col("total"), F.col("terms")))
    groups = written_table(groups.withColumn("absent", absent), "sources")

    used = counts.join(groups, ["lang", "source"]).withColumn("p", _probability(F.col("n"), F.col("total"), F.col("terms")))
    return _pairs(used, groups).unionByName(_terms(used, whole, top))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _terms(used: DataFrame, whole: DataFrame, top: int) -> DataFrame:
    common = whole.withColumnRenamed("n", "lang_n")
    both = used.join(common, ["lang", "term"]).withColumn("q", _probability(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
    above = both.where("p > q").select("lang", "source", F.col("term").alias("item"), _difference("p", "q").alias("value"))
    return _ranked(above, "term").where(F.col("rank") <= top)


def _pairs(used: DataFrame, groups: DataFrame) -> DataFrame:
    """The value of all pairs: as if no term were used, plus corrections for the terms that one or both use."""
    side = lambda name, tag: [F.col("source").alias(name), F.col("absent").alias(tag)]
    pairs = groups.select("lang", "terms", *side("source", "a0")).join(groups.select("lang", *side("item", "b0")), "lang").where("source <> item")
    unused = pairs.select("lang", "source", "item", F.when(F.col("terms") > 0, F.col("terms") * _difference("a0", "b0")).otherwise(0).alias("value"))

    # Terms of a source with equal probability need the same correction.
    alike = used.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    single = pairs.join(alike, ["lang", "source"]).select("lang", "source", "item", (F.col("times") * (_difference("p", "b0") - _difference("a0", "b0"))).alias("value"))

    first = used.select("lang", "term", F.col("p").alias("a"), *side("source", "a0"))
    second = used.select("lang", "term", F.col("p").alias("b"), *side("item", "b0"))
    # A term brings together the sources that use it, at most as many pairs as the result has.
    shared = first.join(second, ["lang", "term"]).where("source < item")
    change = _difference("a", "b") - _difference("a", "b0") - _difference("a0", "b") + _difference("a0", "b0")
    double = shared.groupBy("lang", "source", "item").agg(F.sum(change).alias("value"))

    one_way = single.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).unionByName(double)
    other_way = one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    summed = unused.unionByName(one_way).unionByName(other_way).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(summed, "pair")


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all documents differ within their language."""
    return source_divergence(table(spark, folder, "documents"))
