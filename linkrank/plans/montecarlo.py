"""Rank estimates from simulated random surfers.

Two groups of surfers together estimate the ranks after K iterations without
bias.  ``walkers`` of the first start on every ranked title and stand for the
rank that jumps give it in each iteration; as many of the second start on every
parsed row and stand for the starting ranks::

    r_K(v) ~ alpha / N * (visits of the first group before step K) / walkers
           +     1 / N * (surfers of the second group at v after K steps) / walkers

At each step a surfer stops with the jump probability alpha or follows a link
of its title's kept list (in the first step, of its row).  Only the numbers of
surfers per title move: those that leave a title are spread evenly over its
links from a random point on, so a title hands on at most one row per link
however many surfers stand on it.  Random numbers come from hashes, so a
recomputed partition makes the same choices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import kept_lists
from linkrank.operators.rank import check_parameters
from linkrank.plans.engine import shuffle_partitions
from linkrank.session import keep, partition_count, written_table

_TWO_63 = float(2**63)


def _uniform(*cols: Column | str) -> Column:
    """A uniform number in [0, 1) from a hash of the columns."""
    h = F.xxhash64(*cols)
    return (F.when(h < 0, -(h + 1)).otherwise(h)).cast("double") / F.lit(_TWO_63)


def _moved(rows: DataFrame, alpha: float, step: int, seed: int) -> DataFrame:
    """Surfers per title and group after those of ``title, links, first, n`` have moved."""
    chance = lambda i: _uniform("title", "links", "first", F.lit(step), F.lit(seed), F.lit(i))
    # Rounded up or down at random, so that the share is right on average.
    leaving = rows.select("links", "first", F.floor(F.col("n") * (1 - alpha) + chance(0)).alias("n"), F.size("links").alias("deg"), chance(1).alias("u"))
    n, deg, u, i = F.col("n"), F.col("deg"), F.col("u"), F.col("i")
    hops = leaving.where((n > 0) & (deg > 0)).withColumn("i", F.explode(F.sequence(F.lit(0), (F.least(n, deg) - 1).cast("int"))))
    few = n < deg
    link = F.when(few, F.least(F.floor((i + u) * deg / n), deg - 1)).otherwise(i).cast("int")
    many = F.floor((i + 1) * n / deg + u) - F.floor(i * n / deg + u)
    reached = hops.select(F.get("links", link).alias("title"), "first", F.when(few, 1).otherwise(many).alias("n"))
    return reached.groupBy("title", "first").agg(F.sum("n").alias("n"))


def monte_carlo_ranks(
    graph: DataFrame,
    n_pages: int,
    alpha: float,
    iterations: int,
    walkers: int = 16,
    seed: int = 7,
) -> DataFrame:
    """Estimated ranks after ``iterations`` steps: ``title, rank, visits`` of the ranked titles.

    ``graph`` holds the parsed rows ``(title, links)``; ``visits`` counts the
    first group's visits, starts included.
    """
    check_parameters(alpha, n_pages, iterations)
    spark = graph.sparkSession
    with shuffle_partitions(spark, partition_count(spark)):
        lists = keep(kept_lists(graph).select("title", "links"))
        # A row without links sends to its own title.
        own = F.when(F.size("links") > 0, F.col("links")).otherwise(F.array("title"))
        rows = lists.select("title", "links", F.lit(True).alias("first"), F.lit(walkers).alias("n")).unionByName(
            graph.select("title", own.alias("links"), F.lit(False).alias("first"), F.lit(walkers).alias("n"))
        )
        seen = lists.select("title", F.lit(walkers).cast("long").alias("visits"), F.lit(0).cast("long").alias("there"))
        for k in range(1, iterations + 1):
            standing = written_table(_moved(rows, alpha, k, seed), "surfers")
            counted = standing.where(~F.col("first") if k == iterations else F.col("first"))
            visits, there = (F.lit(0), F.col("n")) if k == iterations else (F.col("n"), F.lit(0))
            seen = seen.unionByName(counted.select("title", visits.alias("visits"), there.alias("there")))
            rows = standing.join(lists, "title")
        totals = seen.groupBy("title").agg(F.sum("visits").alias("visits"), F.sum("there").alias("there"))
        rank = (F.col("visits") * float(alpha) + F.col("there")) / (float(n_pages) * walkers)
        ranked = totals.join(lists.select("title"), "title", "left_semi")
        result = written_table(ranked.select("title", rank.alias("rank"), "visits"), "estimated-ranks")
        lists.unpersist()
    return result
