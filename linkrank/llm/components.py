"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import written_table


def _with_least(edges: DataFrame) -> DataFrame:
    """Adds ``least``: the smallest of ``u`` and its neighbours.

    The minimum is taken by partial aggregation and joined back, so that a
    node with very many neighbours is never gathered in one place.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("near"))
    return edges.join(least, "u").withColumn("least", F.least("u", "near"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges``.

    ``edges`` has two long columns ``u`` and ``v``.  Returns ``node`` and
    ``root``, the smallest node of its component, for all nodes but the roots
    themselves.  Self-links are ignored; an empty table gives an empty result.

    Large-star moves a node's larger neighbours to the smallest node it sees,
    small-star does so with its smaller ones; the two repeat until the edges
    no longer change, which takes a number of rounds logarithmic in the size.
    Each round is written to the shared checkpoint folder.
    """
    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    current = written_table(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        seen = _with_least(large)
        small = seen.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = small.unionByName(seen.select("u", F.col("least").alias("v")))
        current = written_table(small.distinct(), "edges")
        after = state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
