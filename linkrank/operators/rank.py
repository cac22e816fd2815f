"""Single steps of the rank update, one DataFrame operator each.

The update: every sending row splits its rank evenly over its link
occurrences; a row without links keeps its rank on its own title.  For each
ranked title v (a title with a non-empty kept list)::

    r'(v) = (1 - alpha) * (total received by v) + alpha / N

Shares sent to any other title are lost.  ``alpha`` is the jump probability,
N the number of parsed page rows.  The full iterative job is
:func:`linkrank.plans.pagerank.pagerank`; these operators spell out one step
for inspection and testing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import resplit_links
from linkrank.operators.graph import collapse_titles, drop_dangling


def check_parameters(alpha: float, n_pages: int | None = None, iterations: int | None = None) -> None:
    """Reject a jump factor outside [0, 1], N < 1 or fewer than one iteration."""
    if alpha is None or not (0.0 <= float(alpha) <= 1.0):
        raise ValueError(f"alpha must lie in [0, 1], got {alpha!r}")
    if n_pages is not None and int(n_pages) < 1:
        raise ValueError("the dump has no well-formed page line (N = 0)")
    if iterations is not None and int(iterations) < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations!r}")


def update_constants(alpha: float, n_pages: int, compat: bool = False) -> tuple[float, float]:
    """``(1 - alpha, alpha / N)``; in 32-bit floats, then widened, when ``compat``."""
    if compat:
        a = np.float32(alpha)
        return float(np.float32(1) - a), float(a / np.float32(n_pages))
    return 1.0 - float(alpha), float(alpha) / int(n_pages)


def init_ranks(graph: DataFrame, n_pages: int) -> DataFrame:
    """Every row with the starting rank 1/N."""
    check_parameters(0.0, n_pages)
    return graph.withColumn("rank", F.lit(1.0 / int(n_pages)))


def _sent_rank(n_pages: int | None, compat: bool) -> Column:
    if compat and n_pages is not None:
        # A rank of exactly 1.0 is the placeholder of an unranked row.
        return F.when(F.col("rank") == 1.0, F.lit(1.0 / int(n_pages))).otherwise(F.col("rank"))
    return F.col("rank")


def spread_rank(state: DataFrame, compat: bool = False, n_pages: int | None = None) -> DataFrame:
    """The shares a state sends: ``(title, share)`` rows, one per link occurrence.

    A row without links sends its whole rank to its own title.  With
    ``compat`` the targets come from the text form of the list, a row whose
    list yields no target sends nothing, and a rank of 1.0 counts as 1/N.
    """
    rank = _sent_rank(n_pages, compat)
    has_links = F.size("links") > 0
    targets = resplit_links("links") if compat else F.col("links")
    dest = F.when(has_links, targets).otherwise(F.array("title"))
    per = state.select(dest.alias("_dest"), rank.alias("_rank"))
    return per.select(
        F.explode("_dest").alias("title"),
        (F.col("_rank") / F.size("_dest")).alias("share"),
    )


def sum_inbound(shares: DataFrame) -> DataFrame:
    """Total share received per title (map-side partial sums, then final sums)."""
    return shares.groupBy("title").agg(F.sum("share").alias("inbound"))


def attach_inbound(kept: DataFrame, inbound: DataFrame) -> DataFrame:
    """Ranked pages with their kept list and received total (0 when nothing arrives)."""
    return kept.join(inbound, "title", "left").select(
        "title", "links", F.coalesce(F.col("inbound"), F.lit(0.0)).alias("inbound")
    )


def rank_step(state: DataFrame, n_pages: int, alpha: float, compat: bool = False) -> DataFrame:
    """One iteration over a state ``(title, rank, links)``: the new ``(title, rank, links)``.

    Every row of ``state`` sends; the result holds one row per title with a
    non-empty list, keeping its greatest list.  N is an argument because the
    state does not carry it.
    """
    check_parameters(alpha, n_pages)
    one_minus_alpha, jump = update_constants(alpha, n_pages, compat)
    kept = collapse_titles(drop_dangling(state.select("title", "links"))).drop("n_rows")
    attached = attach_inbound(kept, sum_inbound(spread_rank(state, compat, n_pages)))
    return attached.select(
        "title",
        (F.lit(one_minus_alpha) * F.col("inbound") + F.lit(jump)).alias("rank"),
        "links",
    )


def rank_sources(state: DataFrame, n_pages: int, alpha: float) -> DataFrame:
    """What each page adds to the next ranks of the pages it links to.

    ``state`` is ``(title, rank, links)`` with one row per title.  Returns
    ``title, source, contribution, fraction``: ``contribution`` is the part of
    the new rank of ``title`` that comes from ``source``, ``fraction`` its share
    of that rank.  Links to titles without a row are left out.
    """
    check_parameters(alpha, n_pages)
    one_minus_alpha, jump = update_constants(alpha, n_pages)
    sent = state.select(F.col("title").alias("source"), (F.col("rank") / F.size("links")).alias("share"), F.explode("links").alias("title"))
    pairs = sent.groupBy("title", "source").agg((F.lit(one_minus_alpha) * F.first("share") * F.count(F.lit(1))).alias("contribution"))
    # Summed per title before the join, so that a hub arrives as one row per task.
    totals = pairs.groupBy("title").agg((F.sum("contribution") + F.lit(jump)).alias("rank")).join(state.select("title"), "title", "left_semi")
    return pairs.join(totals, "title").select("title", "source", "contribution", (F.col("contribution") / F.col("rank")).alias("fraction"))
