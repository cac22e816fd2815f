"""How closely the pages around a page are linked to each other.

Triangles are found once each, from their page with the fewest neighbours:
every pair of neighbours points from the page with fewer to the one with more.
Then no page points to more than ``sqrt(2 * pairs)`` others, not even a hub, and
a triangle is a page that both ends of a pair point to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import written_table


def neighbour_pairs(pages: DataFrame) -> DataFrame:
    """Every two different pages that either links to the other, once: ``a < b``.

    ``pages`` has the columns ``id``, ``title`` and ``links``, one row a title.
    """
    targets = pages.select(F.col("title").alias("link"), F.col("id").alias("to"))
    links = pages.select("id", F.explode(F.array_distinct("links")).alias("link")).join(targets, "link").where("id <> to")
    return links.select(F.least("id", "to").alias("a"), F.greatest("id", "to").alias("b")).distinct()


def page_clustering(pages: DataFrame) -> DataFrame:
    """``title, neighbours, triangles, clustering`` for every row of ``pages`` (``title, links``, one row a title).

    ``neighbours`` counts the pages linked with the page in either direction,
    ``triangles`` the pairs of them that are neighbours too, and ``clustering`` is
    the share of such pairs among all, null with fewer than two neighbours.
    """
    pages = written_table(pages.select(F.monotonically_increasing_id().alias("id"), "title", "links"), "numbered-pages")
    pairs = written_table(neighbour_pairs(pages), "neighbours")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    sizes = written_table(ends.groupBy("id").agg(F.count("*").alias("neighbours")), "neighbour-counts")

    size = lambda end: sizes.select(F.col("id").alias(end), F.struct("neighbours", "id").alias(f"size_{end}"))
    sized = pairs.join(size("a"), "a").join(size("b"), "b")
    pointing = sized.select(F.least("size_a", "size_b")["id"].alias("few"), F.greatest("size_a", "size_b")["id"].alias("many"))
    lists = written_table(pointing.groupBy("few").agg(F.collect_list("many").alias("others")), "larger-neighbours")
    beyond = lists.select(F.col("few").alias("many"), F.col("others").alias("further"))
    met = lists.select("few", "others", F.explode("others").alias("many")).join(beyond, "many")
    met = met.select("few", "many", F.array_intersect("others", "further").alias("third")).where(F.size("third") > 0)
    # Each triangle counts for all three of its pages.
    corners = met.select(F.explode(F.concat(F.array(*(F.struct(F.col(c).alias("id"), F.size("third").alias("n")) for c in ("few", "many"))), F.transform("third", lambda c: F.struct(c.alias("id"), F.lit(1).alias("n"))))).alias("c"))
    triangles = corners.groupBy("c.id").agg(F.sum("c.n").alias("triangles"))

    n, found = F.coalesce("neighbours", F.lit(0)), F.coalesce("triangles", F.lit(0))
    share = F.when(n > 1, found / (n * (n - 1) / 2))
    return pages.join(sizes, "id", "left").join(triangles, "id", "left").select("title", n.alias("neighbours"), found.alias("triangles"), share.alias("clustering"))
