"""A class-based bigram language model, learned and applied over whole tables.

Words are put into classes by exchange clustering: each moves to the class
that makes the observed class bigrams likeliest.  A text's probability is the
product of its class transitions and of each word's share in its class, both
smoothed.  The word before counts by a coarser class: that of its unit, which
is the word itself if it is among the most frequent ones, else its ending.
Units are clustered first, one by one.  Then every word of the training texts
moves, in tasks, to the class that suits the classes before it.  Words that the
training did not see take the class of most words with the same ending.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.text import batch, document_texts, longs, lower_words, text_rows
from linkrank.session import free_shuffles, written_table

END = b""  # the token after a text's last word; no word is empty
CLASSES = 32
#: Most frequent words, and groups of endings for the rest, that the first clustering starts from.
OWN, ENDINGS = 400, 400
#: Words stop moving when that makes the texts likelier by less than this share.
LEAST_GAIN = 1e-4
#: Words whose counts go to every task, at most; the counts of the others are joined.
SENT = 200_000
SMOOTHING = 0.5


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (UTF-8) and its number ``n`` in all texts; END counts once per text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for b in batches:
            for text in b.column("text"):
                seen.update(lower_words(text.as_py()))
                if len(seen) > 300_000:
                    yield batch({"word": pa.array(list(seen), pa.binary()), "n": longs(list(seen.values()))})
                    seen.clear()
                seen[END] += 1
        if seen:
            yield batch({"word": pa.array(list(seen), pa.binary()), "n": longs(list(seen.values()))})

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """At most ``most`` words with their counts: all that are at least as frequent as some bound."""
    step = F.floor(F.log2("n") * 16)
    taken, bound = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        taken += row["count"]
        if taken > most:
            break
        bound = row["step"]
    rows = counts.where(step >= bound).collect() if bound is not None else []
    return {bytes(r["word"]): r["n"] for r in sorted(rows, key=lambda r: (-r["n"], bytes(r["word"])))}


def ending(word: bytes) -> int:
    return OWN + 1 + zlib.crc32(word[-2:]) % ENDINGS


class Units:
    """What is clustered: END (0), the most frequent words (from 1), and groups of endings."""

    size = 1 + OWN + ENDINGS

    def __init__(self, counts: dict[bytes, int], sent: int):
        self.words, self.sent = list(counts), sent
        self.logs = np.log10(np.array([*counts.values(), 0], float) + 1)
        own = {END: 0} | {w: i + 1 for i, w in enumerate([w for w in self.words if w != END][:OWN])}
        self.units = np.array([own[w] if w in own else ending(w) for w in self.words] + [0], np.int64)

    def lookup(self) -> dict[bytes, int]:
        return _places(tuple(self.words))

    def of(self, tokens: list[bytes], places: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """Each token's unit and its place among the first ``sent`` frequent words, -1 for others."""
        at = np.fromiter((places.get(t, -1) for t in tokens), np.int64, len(tokens))
        units = self.units[at]
        others = np.flatnonzero(at < 0)
        units[others] = [ending(tokens[i]) for i in others.tolist()]
        at[at >= self.sent] = -1
        return units, at

    def ids(self, tokens: list[bytes], at: np.ndarray) -> np.ndarray:
        """A number for each token: its place among the frequent words, or a negative 63-bit hash."""
        out = at.copy()
        others = np.flatnonzero(at < 0)
        out[others] = [-1 - (xxhash.xxh64_intdigest(tokens[i]) >> 1) for i in others.tolist()]
        return out


@lru_cache(maxsize=2)
def _places(words: tuple[bytes, ...]) -> dict[bytes, int]:
    return {w: i for i, w in enumerate(words)}


def unit_bigrams(docs: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows another, over all texts; a text starts after an END."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = np.zeros(Units.size**2, np.int64), [], 0
        places = units.lookup()
        for b in batches:
            for text in b.column("text"):
                found, _ = units.of([END, *lower_words(text.as_py()), END], places)
                waiting.append(found[:-1] * Units.size + found[1:])
                size += len(found)
                if size > 1_000_000:
                    total += np.bincount(np.concatenate(waiting), minlength=len(total))
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        pairs = np.flatnonzero(total)
        yield batch({"pair": longs(pairs), "n": longs(total[pairs])})

    rows = docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(Units.size**2)
    out[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(Units.size, Units.size)


def exchange_clusters(bigrams: np.ndarray, classes: int = CLASSES, passes: int = 15) -> np.ndarray:
    """The class of every unit, moving one unit at a time to where the class bigrams become likeliest."""
    weight = lambda n: n * np.log(np.maximum(n, 1))
    size = len(bigrams)
    order = np.argsort(-bigrams.sum(axis=1), kind="stable")
    of = np.empty(size, np.int64)
    of[order] = np.arange(size) % classes
    onto = np.zeros((size, classes))
    onto[np.arange(size), of] = 1
    table = onto.T @ bigrams @ onto
    for _ in range(passes):
        moved = 0
        for u in order:
            after, before, own = bigrams[u] @ onto, bigrams[:, u] @ onto, bigrams[u, u]
            old = of[u]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            row, column, both = weight(table + after) - weight(table), weight(table + before[:, None]) - weight(table), np.diag(table)
            gain = row.sum(axis=1) - np.diag(row) + column.sum(axis=0) - np.diag(column)
            gain += weight(both + after + before + own) - weight(both)
            left, right = table.sum(axis=1), table.sum(axis=0)
            gain -= weight(left + after.sum() + own) - weight(left) + weight(right + before.sum() + own) - weight(right)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            onto[u, old] = 0
            onto[u, new], of[u] = 1, new
            moved += new != old
        if not moved:
            break
    return of


def contexts(docs: DataFrame, units: Units, before: np.ndarray) -> DataFrame:
    """Every word of all texts: its number (``Units.ids``), its unit, and ``near``: how often each class stands before it.

    ``before`` holds the units' classes.  A word has at most CLASSES counts,
    added up in tasks before they are shuffled.
    """
    def summed(parts: list[np.ndarray]) -> pa.RecordBatch:
        word, unit, at = np.concatenate(parts, axis=1)
        by = np.lexsort((at, word))
        word, unit, at = word[by], unit[by], at[by]
        first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (at[1:] != at[:-1])]))
        n = np.diff([*first, len(word)])
        return batch({"word": longs(word[first]), "unit": pa.array(unit[first].astype(np.int32)), "at": pa.array(at[first].astype(np.int32)), "n": longs(n)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, waiting, size = units.lookup(), [], 0
        for b in batches:
            for text in b.column("text"):
                tokens = [END, *lower_words(text.as_py()), END]
                found, at = units.of(tokens, places)
                waiting.append(np.stack([units.ids(tokens, at)[1:], found[1:], before[found[:-1]]]))
                size += len(tokens)
                if size > 3_000_000:
                    yield summed(waiting)
                    waiting, size = [], 0
        if waiting:
            yield summed(waiting)

    rows = docs.select("text").mapInArrow(run, "word long, unit int, at int, n long").repartition("word")
    counts = rows.groupBy("word", "unit", "at").agg(F.sum("n").alias("n"))
    return counts.groupBy("word", "unit").agg(F.collect_list(F.struct("at", "n")).alias("near"))


def _near(b: pa.RecordBatch) -> np.ndarray:
    lists = b.column("near")
    out = np.zeros((len(b), CLASSES))
    rows = np.repeat(np.arange(len(b)), lists.value_lengths().to_numpy())
    cells = lists.flatten()
    out[rows, cells.field("at").to_numpy()] = cells.field("n").to_numpy()
    return out


def _best(near: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The class in which what stands before a word is likeliest, for every row of counts."""
    smooth = follows + SMOOTHING
    return np.argmax(near @ np.log(smooth / smooth.sum(axis=0)), axis=1)


def class_counts(words: DataFrame, follows: np.ndarray) -> np.ndarray:
    """How often each class follows another, with all words in their best class by ``follows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, CLASSES))
        for b in batches:
            near = _near(b)
            np.add.at(total.T, _best(near, follows), near)
        yield batch({"pair": longs(np.arange(CLASSES**2)), "n": longs(total.ravel())})

    out = np.zeros(CLASSES**2)
    for row in words.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        out[row["pair"]] = row["n"]
    return out.reshape(CLASSES, CLASSES)


def exchange_words(words: DataFrame, follows: np.ndarray) -> np.ndarray:
    """Moves all words between classes until the texts become hardly likelier.

    ``words`` is the table of ``contexts``, ``follows`` how often each class
    (column) follows another (row) to start with; returns the counts that the
    last move went by.  A word's class is the best one by these counts, so that
    nothing but them is kept from one move to the next.
    """
    def likelihood(n: np.ndarray) -> float:
        weight = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
        return weight(n) - weight(n.sum(axis=0)) - weight(n.sum(axis=1))

    while True:
        after = class_counts(words, follows)
        gain = likelihood(after) - likelihood(follows)
        if gain <= LEAST_GAIN * abs(likelihood(after)):
            return follows
        follows = after


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores the texts of ``docs`` by a model learned from all of ``training``.

    Both have the columns ``doc_id`` and ``text``.  Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (by smoothed word frequencies alone) and ``score`` (by the
    model), both log10 probabilities.  Null texts count as empty and have the
    end token alone.  Rows with the same id count as one document of several
    texts.  Without training texts every token is unknown.
    """
    counts = written_table(word_counts(training), "word-counts")
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    units = Units(frequent_words(counts, max(SENT, OWN + 1)), SENT)
    bigrams = unit_bigrams(training, units)
    before = exchange_clusters(bigrams)
    onto = np.eye(CLASSES)[before]
    words = written_table(contexts(training, units, before), "contexts")
    free_shuffles(docs.sparkSession)
    start = exchange_words(words, onto.T @ bigrams @ onto)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            near = _near(b)
            yield batch({"word": b.column("word"), "unit": b.column("unit"), "times": longs(near.sum(axis=1)), "class": pa.array(_best(near, start).astype(np.int32))})

    known = written_table(words.mapInArrow(placed, "word long, unit int, times long, class int"), "known-words")
    follows = class_counts(words, start)
    moves = np.log10((follows + SMOOTHING) / (follows.sum(axis=1, keepdims=True) + SMOOTHING * CLASSES))
    sizes = np.ones(CLASSES)
    for row in known.groupBy("class").agg(F.sum(F.col("times") + 1).alias("n")).collect():
        sizes[row["class"]] += row["n"]
    figures = moves - np.log10(sizes)
    own = np.zeros(len(units.words) + 1, np.int64)
    frequent = known.where("word >= 0").select("word", "class").toPandas()
    own[frequent["word"].to_numpy()] = frequent["class"].to_numpy()
    # A word that the training did not see takes the class that most words with its ending have.
    unseen = before.copy()
    for row in known.where(F.col("unit") > OWN).groupBy("unit", "class").count().groupBy("unit").agg(F.max_by("class", F.struct("count", "class")).alias("class")).collect():
        unseen[row["unit"]] = row["class"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = units.lookup()
        for b in batches:
            for part in (b.slice(i, 500) for i in range(0, len(b), 500)):
                sums, rows, rare = [], [], []
                for i, text in enumerate(part.column("text")):
                    tokens = [END, *lower_words(text.as_py()), END]
                    found, at = units.of(tokens, places)
                    history, here = before[found[:-1]], at[1:]
                    sent = here >= 0
                    sums.append((len(here), int(sent.sum()), float(units.logs[here[sent]].sum()), float(figures[history[sent], own[here[sent]]].sum())))
                    # Counts and classes of all other words are joined.
                    if not sent.all():
                        late = np.flatnonzero(~sent)
                        rows.append(np.full(len(late), i))
                        ids = units.ids([tokens[j + 1] for j in late.tolist()], np.full(len(late), -1))
                        rare.append(np.stack([ids, history[late] * CLASSES, unseen[found[late + 1]]]))
                ids, history, group = np.concatenate(rare, axis=1) if rare else np.empty((3, 0), np.int64)
                ns, seen, logs, scores = zip(*sums)
                at, none = np.concatenate([np.arange(len(sums)), *rows]).astype(np.int64), len(ids)
                fill = lambda values, kind: pa.array([*values, *[0] * none], kind)
                late = lambda values, kind: pa.concat_arrays([pa.nulls(len(sums), kind), pa.array(values).cast(kind)])
                yield batch({
                    "doc_id": part.column("doc_id").take(longs(at)), "tokens": fill(ns, pa.int64()), "known": fill(seen, pa.int64()), "logs": fill(logs, pa.float64()), "moves": fill(scores, pa.float64()),
                    "word": late(ids, pa.int64()), "history": late(history, pa.int32()), "unseen": late(group, pa.int32()),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = written_table(docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, tokens long, known long, logs double, moves double, word long, history int, unseen int"), "scored")
    whole = parts.where("word is null").select("doc_id", "tokens", "known", "logs", "moves")
    late = parts.where("word is not null").join(known.where("word < 0").select("word", "times", "class"), "word", "left")
    figure = F.element_at(F.lit(figures.ravel().tolist()), F.col("history") + F.coalesce("class", "unseen") + 1)
    late = late.select(
        "doc_id", F.lit(0).cast("long").alias("tokens"), F.col("times").isNotNull().cast("long").alias("known"), F.coalesce(F.log10(F.col("times") + 1), F.lit(0.0)).alias("logs"), figure.alias("moves")
    )
    sums = whole.unionByName(late).groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("tokens", "known", "logs", "moves")))
    return sums.select(
        "doc_id", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"), (F.col("logs") + F.col("moves")).alias("score"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents; a seventh of them, by a checksum of their ids, is held out of the training."""
    docs = document_texts(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
