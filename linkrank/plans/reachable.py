"""Groups of pages that can all reach each other by links.

Three things happen in turn until no link is left.  Links of pages that nothing
leads to, or that lead nowhere, are dropped: such pages are groups of their own.
Pages with a single way on are taken out, and links to them lead to the next
page instead; this shortens long chains by a share each time.  When that no
longer shrinks the graph much, every page takes the largest number among the
pages that lead to it, and the pages of the same number that lead back to the
page it comes from form a group.  At last the pages taken out return, the latest
first: such a page belongs to the group of the next page if that leads back to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.page_links import links_between, number_pages
from linkrank.session import written_table

#: Chains are shortened as long as this leaves at most so large a share of the links.
WORTHWHILE = 0.9


def reachable_groups(pages: DataFrame) -> DataFrame:
    """``title, group_title, n_pages, is_closed`` for every row of ``pages`` (``title, links``, one row a title).

    ``group_title`` is the least title of the page's group and ``n_pages`` its size;
    ``is_closed`` tells that no link leads from the group to a page outside it.
    """
    numbered = number_pages(pages)
    links = written_table(links_between(numbered).where("source <> target").select("source", "target"), "other-links")
    groups = written_table(numbered.select("id").join(_shared_groups(links), "id", "left").select("id", F.coalesce("group", "id").alias("group")), "groups")

    end = lambda c: groups.select(F.col("id").alias(c), F.col("group").alias(f"{c}_group"))
    left = links.join(end("source"), "source").join(end("target"), "target").where("source_group <> target_group")
    open_ = left.select(F.col("source_group").alias("group"), F.lit(False).alias("closed")).distinct()
    titled = numbered.select("id", "title").join(groups, "id")
    facts = titled.groupBy("group").agg(F.min("title").alias("group_title"), F.count("*").alias("n_pages")).join(open_, "group", "left")
    return titled.join(facts, "group").select("title", "group_title", "n_pages", F.coalesce("closed", F.lit(True)).alias("is_closed"))


def _shared_groups(links: DataFrame) -> DataFrame:
    """``id, group`` of the pages in groups of two or more; ``links``: different ``source, target``, each pair once."""
    groups, taken_out, n, turn = links.sparkSession.createDataFrame([], "id long, group long"), [], links.count(), 0
    while n:
        turn += 1
        before, links = n, _without_dead_ends(links)
        out, links = _shorten(links, turn)
        taken_out.append(out)
        n = links.count()
        if n > WORTHWHILE * before:
            found, links = _lead_back(links)
            groups, n = groups.unionByName(found), links.count()
    for out in reversed(taken_out):
        group = lambda c: groups.select(F.col("id").alias(c), F.col("group").alias(f"{c}_group"))
        back = out.join(group("next"), "next", "left").join(group("previous"), "previous", "left")
        back = back.select("id", F.coalesce("next_group", "next").alias("group"), F.coalesce("previous_group", "previous").alias("other"), "next").where(F.col("group") == F.col("other"))
        # A next page that was alone so far now has company.
        joined = back.select(F.explode(F.array("id", "next")).alias("id"), "group")
        groups = written_table(groups.unionByName(joined).distinct(), "groups")
    return groups


def _without_dead_ends(links: DataFrame) -> DataFrame:
    leading = links.select(F.col("source").alias("target")).distinct()
    reached = links.select(F.col("target").alias("source")).distinct()
    return written_table(links.join(leading, "target", "left_semi").join(reached, "source", "left_semi").select("source", "target"), "links")


def _shorten(links: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Takes out pages with a single way on: ``id, next, previous`` of them, a row for each page before, and the links left."""
    # Of two pages in a row at most one goes: one on whose side the coin fell, before one where it did not.
    coin = lambda c: F.pmod(F.xxhash64(F.col(c), F.lit(turn)), F.lit(2)) == 1
    ways = links.groupBy("source").agg(F.count("*").alias("n"), F.first("target").alias("next"))
    going = written_table(ways.where((F.col("n") == 1) & coin("source") & ~coin("next")).select(F.col("source").alias("id"), "next"), "pages-on-the-way")
    out = written_table(links.join(going, links.target == going.id).select("id", "next", F.col("source").alias("previous")), "taken-out")
    staying = links.join(going.select(F.col("id").alias("source")), "source", "left_anti")
    led_on = staying.join(going.select(F.col("id").alias("target"), "next"), "target", "left").select("source", F.coalesce("next", "target").alias("target"))
    return out, written_table(led_on.where("source <> target").distinct(), "links")


def _lead_back(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups ``id, group`` around the pages with the largest numbers, and the links that may still belong to others."""
    ids = links.select(F.explode(F.array("source", "target")).alias("id")).distinct()
    colours = written_table(ids.select("id", F.col("id").alias("colour"), F.lit(True).alias("changed")), "colours")
    while not colours.where("changed").isEmpty():
        sent = colours.where("changed").select(F.col("id").alias("source"), "colour").join(links, "source").groupBy(F.col("target").alias("id")).agg(F.max("colour").alias("new"))
        larger = F.coalesce(F.col("new") > F.col("colour"), F.lit(False))
        colours = written_table(colours.join(sent, "id", "left").select("id", F.when(larger, F.col("new")).otherwise(F.col("colour")).alias("colour"), larger.alias("changed")), "colours")

    end = lambda c: colours.select(F.col("id").alias(c), F.col("colour").alias(f"{c}_colour"))
    inside = links.join(end("source"), "source").join(end("target"), "target").where("source_colour = target_colour")
    inside = written_table(inside.select("source", "target", F.col("source_colour").alias("colour")), "links-of-one-colour")
    newest = written_table(colours.where("id = colour").select("id", F.col("colour").alias("group")), "leading-back")
    found = newest
    while not newest.isEmpty():
        before = inside.join(newest.select(F.col("id").alias("target")), "target").select(F.col("source").alias("id"), F.col("colour").alias("group")).distinct()
        newest = written_table(before.join(found, "id", "left_anti").select("id", "group"), "leading-back")
        found = found.unionByName(newest)
    found = written_table(found, "groups")
    member = lambda c: found.select(F.col("id").alias(c))
    rest = inside.join(member("source"), "source", "left_anti").join(member("target"), "target", "left_anti")
    return found, written_table(rest.select("source", "target"), "links")
