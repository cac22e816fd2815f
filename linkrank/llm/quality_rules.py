"""Quality rules: an isolation forest on rule statistics finds documents unlike the others.

Fixed rules reject documents that are too short or mostly repetition.  For the
rest, random splits of the statistics isolate unusual documents after few
steps; how few is too few is learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.text import batch, document_texts, free_name, text_rows, words
from linkrank.queries.common import table
from linkrank.session import written_table

SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words

#: Random trees and the number of splits from their roots to their leaves.
TREES, DEPTH = 200, 8
#: Share of good labelled documents that the threshold may reject.
GOOD_LOST = 0.002

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbols", "marks", "capitals", "word_length", "dup_lines", "repeats", "twins")
#: The range of each of SHARES ends here; the few larger values count as this much.
LARGEST = (1.0, 1.0, 1.0, 20.0, 1.0, 1.0, 1.0)


def repeated_words(tokens: list[bytes]) -> int:
    """How many of ``tokens`` lie in a three-word window that occurs at least twice."""
    if len(tokens) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in tokens), np.int64, len(tokens))
    pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def document_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in COUNTS and the shares named in SHARES."""
    tokens = words(text)
    n = len(tokens)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(SHARES)
    raw = text.encode("utf-8")
    # Continuation bytes of UTF-8 do not start a code point.
    chars = sum(map(len, tokens)) - (len(raw) - len(text))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    repeats = repeated_words(tokens)
    shares = [
        symbols / n,
        (len(raw) - len(raw.translate(None, b"!?"))) / n,
        sum(map(bytes.isupper, tokens)) / n,
        chars / n,
        1 - len(set(lines)) / len(lines),
        repeats / n,
        sum(map(bytes.__eq__, tokens, tokens[1:])) / n,
    ]
    return [n, chars, symbols, len(lines) - len(set(lines)), repeats], shares


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """``doc_id``, the rule counts and ``shares``, the figures that the forest looks at; also ``row``, the column ``row_col``, if given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [document_statistics(t.as_py()) for t in b.column("text")]
            counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
            yield batch(
                {c: b.column(c) for c in b.schema.names if c != "text"}
                | {c: pa.array(counts[:, i]) for i, c in enumerate(COUNTS)}
                | {"shares": pa.array([s for _, s in found], pa.list_(pa.float64()))}
            )

    rows = text_rows(docs, id_col, text_col)
    if row_col:
        rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"), docs[row_col].alias("row"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(run, f"{kept}, {counts}, shares array<double>")


def expected_depth(n: np.ndarray | int) -> np.ndarray:
    """The mean depth at which a random binary tree over ``n`` points isolates one."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, np.where(n > 1, 1.0, 0.0))


class IsolationForest:
    """Random trees over the ranges of SHARES; what few splits set apart from usual documents is unusual.

    Split values are drawn from the whole range that a statistic can take, not
    from the range seen among usual documents: these mostly have no symbols at
    all, and a small difference among them must not count as much as a large
    one.  The trees are thus known beforehand, and fitting them means counting
    how many usual documents end in each leaf.
    """

    def __init__(self, trees: int = TREES, depth: int = DEPTH, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth = depth
        low, high = np.zeros((trees, 1, len(LARGEST))), np.full((trees, 1, len(LARGEST)), LARGEST)
        columns, values = [], []
        for _ in range(depth):
            c = rng.integers(len(LARGEST), size=low.shape[:2] + (1,))
            v = rng.uniform(np.take_along_axis(low, c, 2), np.take_along_axis(high, c, 2))
            # Children of node i of a level are nodes 2i and 2i + 1 of the next.
            low, high = np.repeat(low, 2, 1), np.repeat(high, 2, 1)
            np.put_along_axis(high[:, ::2], c, v, 2)
            np.put_along_axis(low[:, 1::2], c, v, 2)
            columns.append(c[..., 0])
            values.append(v[..., 0])
        self.columns, self.values = np.concatenate(columns, 1), np.concatenate(values, 1)

    def leaves(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree the leaf of every point."""
        rows = np.arange(len(points))
        for column, value in zip(self.columns, self.values):
            at = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (points[rows, column[at]] > value[at])
            yield at - (2**self.depth - 1)

    def count(self, points: np.ndarray) -> np.ndarray:
        """How many points end in each leaf, a row for each tree."""
        return np.stack([np.bincount(at, minlength=2**self.depth) for at in self.leaves(points)])

    def fit(self, held: np.ndarray) -> IsolationForest:
        """Takes the leaf counts of all usual documents."""
        # A point's path ends at the first node with fewer than two usual documents, or at its leaf.
        path = self.depth + expected_depth(held)
        for level in range(self.depth - 1, -1, -1):
            inside = held.reshape(len(held), 2**level, -1).sum(2)
            path = np.where(np.repeat(inside < 2, 2 ** (self.depth - level), 1), level + np.repeat(expected_depth(inside), 2 ** (self.depth - level), 1), path)
        self.path, self.usual = path, int(held[0].sum())
        return self

    def score(self, points: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the higher, the more unusual."""
        total = np.zeros(len(points))
        for path, at in zip(self.path, self.leaves(points)):
            total += path[at]
        return 2.0 ** (-total / len(self.path) / max(float(expected_depth(self.usual)), 1e-9))


def _points(b: pa.RecordBatch) -> np.ndarray:
    return b.column("shares").flatten().to_numpy().reshape(-1, len(SHARES))


def fit_forest(usual: DataFrame) -> IsolationForest:
    """A forest fitted on the column ``shares`` of all rows of ``usual``."""
    forest = IsolationForest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sum(forest.count(_points(b)) for b in batches)
        if np.ndim(held):
            filled = np.flatnonzero(held)
            yield batch({"leaf": filled, "n": held.ravel()[filled]})

    # As many rows as the trees have leaves, however many documents there are.
    counts = usual.select("shares").mapInArrow(run, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros((TREES, 2**DEPTH), np.int64)
    held.ravel()[counts["leaf"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    return forest.fit(held)


def threshold(forest: IsolationForest, usual: DataFrame, n: int, good_lost: float = GOOD_LOST) -> float:
    """The highest score still usual: at most a share ``good_lost`` of the ``n`` rows of ``usual`` lies above."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield batch({"score": forest.score(_points(b))})

    scores = usual.select("shares").mapInArrow(run, "score double")
    return scores.orderBy(F.col("score").desc()).offset(int((n - 1) * good_lost)).limit(1).first()["score"]


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """The rule counts of every document, ``base_failed`` and ``kept``.

    The forest is fitted on all documents that are labelled good and pass the
    fixed rules, and rejects what scores above nearly all of them.  Empty and
    null texts fail the fixed rules.  Without any labelled good document, the
    fixed rules decide alone.
    """
    stats = written_table(
        rule_statistics(docs, id_col, text_col, row_col).withColumn(
            "base_failed", (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
        ),
        "rule-statistics",
    )
    good = labels.where("quality = 1").select("doc_id")
    usual = written_table(stats.where("not base_failed").join(good, "doc_id").select("shares"), "usual-documents")
    n = usual.count()
    if not n:
        return stats.drop("shares").withColumn("kept", ~F.col("base_failed"))
    forest = fit_forest(usual)
    most = threshold(forest, usual, n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept = (forest.score(_points(b)) <= most) & ~b.column("base_failed").to_numpy(zero_copy_only=False)
            yield batch({c: b.column(c) for c in b.schema.names if c != "shares"} | {"kept": pa.array(kept)})

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stats.schema if f.name != "shares")
    return stats.mapInArrow(run, f"{fields}, kept boolean")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    return judge(document_texts(spark, folder), table(spark, folder, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the quality rules; every row is judged by its own text, whatever its id."""
    # Equal texts are judged alike, so a digest leads back to the rows and no numbered copy of them is stored.
    key = free_name(docs, "digest")
    rows = docs.withColumn(key, F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))
    failed = judge(rows, labels, row_col=key).where("not kept").select(F.col("row").alias(key)).distinct()
    return rows.join(failed, key, "left_anti").select(docs.columns)
