"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned from the data turns vectors into 64-bit codes whose Hamming
distance follows the angle between them.  Codes are cut into substrings, each
with an index of its own.  Codes within a radius agree with the query in some
substring up to the radius' share of it, so probing every substring at that
share finds all of them; their exact inner products decide.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.queries.common import table

BITS, PARTS = 64, 4
#: Vectors that the rotation and the search radius are fitted on, at most.
FITTED = 10_000
#: Share of true neighbours that the radius should cover.
COVERED = 0.97
INDEX_BLOCK, QUERY_BLOCK = 16_384, 2_048


def learn_rotation(vectors: np.ndarray, rounds: int = 30, seed: int = 3) -> np.ndarray:
    """A matrix to 64 dimensions whose signs lose as little of the directions as possible.

    Alternates between the nearest binary codes and the rotation that fits them best.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rng = np.random.default_rng(seed)
    width = unit.shape[1]
    # Wider vectors are first reduced to their main directions, narrower ones are spread out.
    main = np.linalg.eigh(unit.T @ unit)[1][:, ::-1][:, :BITS]
    reduced = unit @ main
    turn = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0][: min(width, BITS)]
    for _ in range(rounds):
        codes = np.where(reduced @ turn >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(reduced.T @ codes, full_matrices=False)
        turn = left @ right
    return main @ turn


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    bits = (vectors @ rotation >= 0).astype(np.uint8)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]


def search_radius(vectors: np.ndarray, rotation: np.ndarray, k: int) -> int:
    """The Hamming distance within which COVERED of the true neighbours among ``vectors`` lie."""
    queries = vectors[:500]
    near = queries @ vectors.T
    np.fill_diagonal(near, -np.inf)
    best = np.argsort(-near, axis=1)[:, : min(k, len(vectors) - 1)]
    codes = encode(vectors, rotation)
    off = np.bitwise_count(codes[: len(queries), None] ^ codes[best])
    return int(np.quantile(off, COVERED, method="higher")) if off.size else BITS


@lru_cache(maxsize=32)
def _masks(most: int) -> np.ndarray:
    every = np.arange(1 << (BITS // PARTS), dtype=np.uint16)
    return every[np.bitwise_count(every) <= most]


class MultiIndex:
    """One sorted index per substring of the codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = codes.view("<u2").reshape(-1, PARTS)
        self.order = [np.argsort(self.parts[:, j], kind="stable") for j in range(PARTS)]
        self.start = [np.concatenate([[0], np.cumsum(np.bincount(self.parts[:, j], minlength=1 << 16))]) for j in range(PARTS)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The rows of all codes at most ``radius`` bits from ``code``."""
        found = np.zeros(len(self.codes), bool)
        for j, part in enumerate(code.reshape(1).view("<u2")):
            # Not every substring can be further off than its share of the radius.
            share = radius // PARTS - (j > radius % PARTS)
            if share < 0:
                continue
            probes = part ^ _masks(min(share, BITS // PARTS))
            first = self.start[j][probes]
            sizes = self.start[j][probes.astype(np.int64) + 1] - first
            hit = np.flatnonzero(sizes)
            first, sizes = first[hit], sizes[hit]
            places = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            found[self.order[j][places]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code) <= radius]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found by inner product for the rows where ``queries`` holds, among all other rows.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, nearest first and
    ties to the smaller id.  Vectors that are null, zero or not finite take no
    part, nor do those of another length than most.  Queries and vectors meet
    block by block; each block is searched through its index, with a wider
    radius where it holds fewer than ``k`` codes within the usual one.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asked")).where(usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).orderBy(F.desc("n"), "size").first()
    result = "query_id long, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    sample = np.stack(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED).select("vector").toPandas()["vector"].to_numpy())
    rotation = learn_rotation(sample)
    radius = search_radius(sample, rotation, k)
    index_blocks, query_blocks = -(-sizes["n"] // INDEX_BLOCK), max(1, -(-sizes["asked"] // QUERY_BLOCK))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        own, points = held["vec_id"].to_numpy(), np.stack(held["vector"].to_numpy())
        index = MultiIndex(encode(points, rotation))
        wanted = np.stack(asked["vector"].to_numpy())
        out = []
        for name, query, code in zip(asked["vec_id"].to_numpy(), wanted, encode(wanted, rotation)):
            for reach in range(radius, BITS + PARTS, PARTS):
                found = index.within(code, min(reach, BITS))
                found = found[own[found] != name]
                if len(found) >= k:
                    break
            score = points[found] @ query
            best = np.lexsort((own[found], -score))[:k]
            out.append((np.full(len(best), name), own[found][best], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("vec_id", "vector", block(index_blocks).cast("int").alias("i"), each(query_blocks).alias("q"))
    asked = rows.where("asked").select("vec_id", "vector", each(index_blocks).alias("i"), block(query_blocks).cast("int").alias("q"))
    found = asked.groupBy("i", "q").cogroup(held.groupBy("i", "q")).applyInPandas(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
