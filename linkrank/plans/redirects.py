"""Redirects: pages that only send the reader on to another page.

Chains of redirects are followed by pointer jumping: in every round each
redirect takes over where the one it leads to leads, so that the steps covered
double.  A redirect that is still on its way after as many steps as there are
redirects runs in a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import linked_title, links_of
from linkrank.session import written_table

# How the body of a redirect starts, in any case.
REDIRECT_PATTERN = r"^(?i:#REDIRECT)"


def redirect_targets(pages: DataFrame) -> DataFrame:
    """``title, next`` of all ``pages`` (``title, body``) that are redirects: where their first link leads."""
    first = F.get(links_of("body"), F.lit(0))
    return pages.where(F.col("body").rlike(REDIRECT_PATTERN)).select("title", linked_title(first).alias("next")).where(F.col("next").isNotNull())


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Where every redirect among ``pages`` (``title, body``, one row a title) finally leads.

    Returns ``title, target, outcome, hops``.  ``outcome`` is ``page`` if the
    chain ends at a page, ``missing`` if it ends at a title that has none, and
    ``loop`` if it never ends; then ``target`` is the least title on the loop and
    ``hops``, the redirects followed, is null.
    """
    steps = written_table(redirect_targets(pages), "redirects")
    known = steps.select(F.col("title").alias("next"), F.lit(True).alias("goes_on"))
    # ``at``: the title reached so far; ``least``: the smallest redirect passed on the way there.
    state = steps.join(known, "next", "left").select(
        "title", F.col("next").alias("at"), F.lit(1).alias("hops"), F.col("title").alias("least"), F.coalesce("goes_on", F.lit(False)).alias("goes_on")
    )
    state, covered, redirects = written_table(state, "chains"), 1, steps.count()
    while covered < redirects and not (going := state.where("goes_on")).isEmpty():
        ahead = state.select(F.col("title").alias("at"), F.col("at").alias("far"), F.col("hops").alias("more"), F.col("least").alias("other"), F.col("goes_on").alias("still"))
        moved = going.drop("goes_on").join(ahead, "at").select("title", F.col("far").alias("at"), (F.col("hops") + F.col("more")).alias("hops"), F.least("least", "other").alias("least"), F.col("still").alias("goes_on"))
        state, covered = written_table(state.where("not goes_on").unionByName(moved), "chains"), 2 * covered

    titles = pages.select(F.col("title").alias("at"), F.lit("page").alias("found"))
    ended = state.where("not goes_on").join(titles, "at", "left").select("title", F.col("at").alias("target"), F.coalesce("found", F.lit("missing")).alias("outcome"), "hops")
    # By now every such redirect stands on its loop, and whatever stands there has passed all of it.
    loops = state.where("goes_on")
    around = loops.select(F.col("title").alias("at"), F.col("least").alias("target"))
    endless = loops.join(around, "at").select("title", "target", F.lit("loop").alias("outcome"), F.lit(None).cast("int").alias("hops"))
    return ended.unionByName(endless)


def graph_without_redirects(graph: DataFrame, resolved: DataFrame) -> DataFrame:
    """The graph (``title, links``, one row a title) of the other pages; links to a redirect lead to its final title.

    Links keep their order and number.  Links to redirects in a loop stay as they are.
    """
    pages = graph.join(resolved.select("title"), "title", "left_anti")
    final = resolved.where("outcome <> 'loop'").select(F.col("title").alias("link"), "target")
    links = pages.select("title", F.posexplode("links").alias("pos", "link")).join(final, "link", "left")
    ordered = links.groupBy("title").agg(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("target", "link").alias("link")))).alias("all"))
    changed = ordered.select("title", F.col("all.link").alias("links"))
    return changed.unionByName(pages.where(F.size("links") == 0).select("title", "links"))
