"""A quality classifier: a convolutional network over the bytes of whole documents, in numpy.

Learned filters run over every fourth position of a text.  Each keeps its
largest answer in overlapping chunks of the text; the means of these over all
chunks are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.text import batch, document_texts, some_labels, text_rows
from linkrank.queries.common import table

#: The training sample: at most so many labelled documents, each of at most so many characters.
LABELLED, LONGEST = 4_000, 30_000
STRIDE, WIDTH, SIZE, FILTERS = 4, 3, 8, 32  # a filter sees WIDTH times STRIDE bytes, SIZE numbers each
HALF = 32  # positions in half a chunk; chunks overlap by half
SCORED_AT_ONCE = 1 << 20  # bytes


class ByteNetwork:
    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        self.embed = draw(256, SIZE) * np.float32(0.5)
        self.filters = draw(STRIDE * SIZE, WIDTH, FILTERS) / np.float32(np.sqrt(STRIDE * SIZE * WIDTH))
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = draw(FILTERS) * np.float32(0.1)
        self.offset = np.ones(1, np.float32)

    def laid_out(self, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The texts as one byte array, padded to half chunks, and each one's first half chunk."""
        step = HALF * STRIDE
        padded = [b + bytes(step - len(b) % step if len(b) % step < step - WIDTH * STRIDE else 2 * step - len(b) % step) for b in raw]
        return np.frombuffer(b"".join(padded), np.uint8), np.cumsum([0, *(len(b) // step for b in padded)])

    def chunks(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest answer in every half chunk, and where it lies."""
        seen = self.embed[data].reshape(-1, STRIDE * SIZE)
        parts = (seen @ self.filters.reshape(STRIDE * SIZE, -1)).reshape(-1, WIDTH, FILTERS)
        out = parts[:, 0] + self.bias
        for k in range(1, WIDTH):
            out[:-k] += parts[k:, k]
        out = out.reshape(-1, HALF, FILTERS)
        where = out.argmax(axis=1)
        return np.take_along_axis(out, where[:, None], axis=1)[:, 0], where

    @staticmethod
    def pairs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The two half chunks of every chunk and the text it belongs to; a text of one half has one chunk."""
        sizes = np.diff(starts)
        text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - 1, 1))
        nth = np.arange(len(text)) - np.repeat(np.cumsum(np.maximum(sizes - 1, 1)) - np.maximum(sizes - 1, 1), np.maximum(sizes - 1, 1))
        first = starts[text] + nth
        return first, np.minimum(first + 1, starts[text + 1] - 1), text

    def features(self, raw: list[bytes]):
        data, starts = self.laid_out(raw)
        top, where = self.chunks(data)
        first, second, text = self.pairs(starts)
        later = top[second] > top[first]
        best = np.maximum(np.where(later, top[second], top[first]), 0)
        counts = np.bincount(text, minlength=len(raw)).astype(np.float32)
        means = np.add.reduceat(best, np.searchsorted(text, np.arange(len(raw)))) / counts[:, None]
        return means, (data, where, first, second, text, later, best, counts)

    def score(self, raw: list[bytes]) -> np.ndarray:
        """The probability that each text is good; very long texts are taken piece by piece."""
        total, count = np.zeros((len(raw), FILTERS)), np.zeros(len(raw))
        todo, size = [], 0

        def flush():
            nonlocal todo, size
            if todo:
                means, (*_, counts) = self.features([b for _, b in todo])
                rows = [i for i, _ in todo]
                np.add.at(total, rows, means * counts[:, None])
                np.add.at(count, rows, counts)
            todo, size = [], 0

        overlap = HALF * STRIDE
        for i, b in enumerate(raw):
            for at in range(0, max(1, len(b) - overlap), SCORED_AT_ONCE):
                todo.append((i, b[at : at + SCORED_AT_ONCE + overlap]))
                size += len(todo[-1][1])
                if size >= SCORED_AT_ONCE:
                    flush()
        flush()
        return 1 / (1 + np.exp(-np.clip(total / count[:, None] @ self.weights + self.offset, -30, 30)))

    def fit(self, raw: list[bytes], good: np.ndarray, epochs: int = 8, at_once: int = 32, rate: float = 0.004, seed: int = 6) -> ByteNetwork:
        """Trains by Adam on the log loss; gradients flow only through each chunk's largest answers."""
        names = ("embed", "filters", "bias", "weights", "offset")
        first, second = ({n: np.zeros_like(getattr(self, n)) for n in names} for _ in range(2))
        rng, step = np.random.default_rng(seed), 0
        steps = epochs * -(-len(raw) // at_once)
        for _ in range(epochs):
            order = rng.permutation(len(raw))
            for at in range(0, len(order), at_once):
                step += 1
                rows = order[at : at + at_once]
                for name, slope in self._slopes([raw[i] for i in rows], good[rows]).items():
                    first[name] += (slope - first[name]) * np.float32(0.1)
                    second[name] += (slope**2 - second[name]) * np.float32(0.01)
                    move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)
                    getattr(self, name)[...] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)
        return self

    def _slopes(self, raw: list[bytes], good: np.ndarray) -> dict[str, np.ndarray]:
        means, (data, where, one, two, text, later, best, counts) = self.features(raw)
        off = (1 / (1 + np.exp(-np.clip(means @ self.weights + self.offset, -30, 30))) - good).astype(np.float32) / len(raw)
        chunk, filt = np.nonzero(best > 0)
        slope = off[text[chunk]] * self.weights[filt] / counts[text[chunk]]
        half = np.where(later[chunk, filt], two[chunk], one[chunk])
        at = (half * HALF + where[half, filt]) * STRIDE
        seen = data[np.minimum(at[:, None] + np.arange(WIDTH * STRIDE), len(data) - 1)]
        inputs = self.embed[seen].reshape(len(at), WIDTH, STRIDE * SIZE)
        filters = np.zeros_like(self.filters)
        back = self.filters.transpose(2, 1, 0)[filt] * slope[:, None, None]
        for f in range(FILTERS):
            own = filt == f
            filters[:, :, f] = np.tensordot(slope[own], inputs[own], 1).T
        embed = np.zeros_like(self.embed)
        flat = back.reshape(-1, SIZE)
        for d in range(SIZE):
            embed[:, d] = np.bincount(seen.ravel(), flat[:, d], 256)
        return {"embed": embed, "filters": filters, "bias": np.bincount(filt, slope, FILTERS), "weights": off @ means, "offset": off.sum(keepdims=True)}


def fit_classifier(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, longest: int = LONGEST) -> ByteNetwork:
    """Trains on at most ``labelled`` documents with a ``quality`` of 0 or 1, chosen by a hash of their ids.

    Labelled documents of more than ``longest`` characters are not trained on.
    Without labelled documents the untrained network comes back.
    """
    # The labels are chosen before the join: no other text moves.
    known = text_rows(docs).join(F.broadcast(some_labels(labels, labelled)), "doc_id")
    short = known.where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    rows = short.orderBy("place", "doc_id", "text", "quality").limit(labelled).select("text", "quality").toPandas()
    network = ByteNetwork()
    if len(rows):
        network.fit([(t or "").encode("utf-8") for t in rows["text"]], rows["quality"].to_numpy(np.float32))
    return network


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every whole text; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in (b.slice(i, 500) for i in range(0, len(b), 500)):
                raw = [(t.as_py() or "").encode("utf-8") for t in part.column("text")]
                yield batch({"doc_id": part.column("doc_id"), "score": pa.array(network.score(raw).astype(np.float64))})

    rows = text_rows(docs)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores; a quarter of the documents, by a checksum of their ids, is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = document_texts(spark, folder)
    network = fit_classifier(docs, table(spark, folder, "labels").where(~held_out))
    return score_documents(docs, network).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
