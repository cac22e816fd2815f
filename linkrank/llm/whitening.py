"""Whitening of embeddings: uncorrelated components of unit variance, fitted on all vectors.

Vectors are whole numbers, so equal ones are found exactly.  Equal vectors are
grouped and each distinct one is weighted by how often it occurs: means,
covariance and projection are computed once for it, and its result is joined
back to all of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.joins import join_counted
from linkrank.llm.text import batch, free_name, longs
from linkrank.queries.common import table
from linkrank.session import written_table

#: Components whose variance is a smaller share of the largest one's are rounding errors and left out.
LEAST_VARIANCE = 1e-10
#: Entries from this size on are no usable coordinates: sums of them would not be exact.
LARGEST = 2.0**40


def whole_vector(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * c) + offset`` for every entry; null where an entry is null, not finite or too large."""
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * F.lit(float(scale))) + F.lit(offset).cast("long")))


def _entries(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(distinct: DataFrame, size: int, figures: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Adds up ``figures(vectors, weights)``, an array of ``size`` numbers, over all distinct vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64 if kind == "long" else np.float64)
        for b in batches:
            if len(b):
                total += figures(_entries(b.column("vector")), b.column("weight").to_numpy())
        yield batch({"cell": longs(np.arange(size)), "value": pa.array(total)})

    cells = distinct.select("vector", "weight").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toPandas()["value"].to_numpy()


def whiten(vectors: DataFrame, components: int = 32, by_count: bool = True, vector_col: str = "vector") -> DataFrame:
    """Adds the whitened form of ``vector_col`` (``array<bigint>``) to every row that has a usable one.

    New columns: ``n`` (vectors in the fit), ``deviation`` (``sum((n * x - S)**2)``
    over the dimensions, ``S`` their sums; exact), ``whitened`` (up to
    ``components`` values, by falling variance), ``explained`` (each one's share
    of the whole variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity, at most).  They replace columns of
    the same names.

    With ``by_count`` the fit covers all rows, else each distinct vector once.
    Rows whose vector is null, empty, holds a null or has another length than
    most are left out; ties go to the shorter length.  Components without
    variance are left out too, so equal vectors alone give empty lists.
    """
    spark = vectors.sparkSession
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    key = free_name(vectors, "vector_key")
    usable = vectors.where(F.coalesce((F.size(vector_col) > 0) & F.forall(vector_col, lambda x: x.isNotNull()), F.lit(False)))
    common = usable.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), "size").first()
    width, rows_in = (common["size"], common["count"]) if common else (1, 0)
    digest = F.unhex(F.sha2(F.array_join(F.col(vector_col).cast("array<string>"), ","), 256))
    rows = usable.where(F.size(vector_col) == width).withColumn(key, digest)
    groups = rows.groupBy(key).agg(F.first(vector_col).alias("vector"), F.count("*").alias("times"))
    distinct = written_table(groups.withColumn("weight", F.col("times") if by_count else F.lit(1).cast("long")), "distinct-vectors")

    n = int(distinct.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0])
    sums = _summed(distinct, width, lambda x, w: w @ x, "long")
    # n * x - S is exact; divided by n it is the centred vector.
    covariance = _summed(distinct, width * width, lambda x, w: _products((n * x - sums) / n, w), "double").reshape(width, width) / max(n, 1)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * max(variances.max(), 0)]
    project = directions[:, order] / np.sqrt(variances[order])
    explained = variances[order] / np.trace(covariance) if len(order) else variances[order]
    # Projections of centred vectors are centred.
    size = len(order)
    again = _summed(distinct, size * size, lambda x, w: _products((n * x - sums) / n @ project, w), "double") / max(n, 1)
    error = float(np.abs(again - np.eye(size).ravel()).max()) if size else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            apart = n * _entries(b.column("vector")) - sums
            if width * float(np.abs(apart).max()) ** 2 < 2**62:
                squares = pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                squares = pa.array([str(sum(v * v for v in row)) for row in apart.tolist()]).cast(pa.decimal128(38, 0))
            white = (apart / n @ project).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(b) + 1, dtype=np.int32) * size), pa.array(white))
            yield batch({key: b.column(key), "times": b.column("times"), "deviation": squares, "whitened": lists})

    white = distinct.select(key, "vector", "times").mapInArrow(run, f"{key} binary, times long, deviation decimal(38,0), whitened array<double>")
    joined = join_counted(rows.drop(*added), white, [key], "times", rows_in).drop(key)
    fitted = {"n": F.lit(n).cast("long"), "explained": F.lit([float(e) for e in explained]).cast("array<double>"), "identity_error": F.lit(error)}
    return joined.withColumns(fitted).select(*[c for c in vectors.columns if c not in added], *added)


def _products(centred: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (centred.T @ (centred * weights[:, None])).ravel()


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 main components of all embeddings, in steps of 1/64: a row for each vector and component."""
    vectors = table(spark, folder, "embeddings").select("vec_id", whole_vector(F.col("embedding"), 64, 1_000_000).alias("vector"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    rows = whiten(vectors).select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", parts)
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("part.whitened").alias("whitened"), F.col("part.explained").alias("explained"), "identity_error")
