"""Related pages: pairs that are linked to from largely the same pages.

Two pages that share enough of their sources also share one of their rarer
sources, those with few links.  So only pages with a rare source in common are
compared, and a page that links to everything brings no pairs together.  No
pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.page_links import links_between, number_pages
from linkrank.session import written_table


def similar_pages(pages: DataFrame, similarity: float = 0.2, common: int = 2) -> DataFrame:
    """``title_a, title_b, common, similarity`` of all pairs that reach both limits, ``title_a`` being the lesser title.

    ``pages`` has one row ``title, links`` a title.  ``common`` counts the other
    pages that link to both, ``similarity`` is their share among the pages that link
    to either.
    """
    if not 0 < similarity <= 1 or common < 1:
        raise ValueError("similarity must lie above 0 and up to 1, common must be at least 1")
    numbered = number_pages(pages)
    links = written_table(links_between(numbered).where("source <> target").select("source", "target"), "other-links")
    spread = links.groupBy("source").agg(F.count("*").alias("links"))
    sources = links.join(spread, "source").groupBy(F.col("target").alias("id")).agg(F.array_sort(F.collect_list(F.struct("links", "source"))).alias("s"))
    sources = written_table(sources.select("id", F.col("s.source").alias("sources"), F.size("s").alias("n")).where(F.col("n") >= common), "sources")

    # Of n sources a pair shares at least ``similarity * n``, and of the smaller page's n even 2s / (1 + s) * n.
    smaller = _rare(sources, 2 * similarity / (1 + similarity), common).select("source", F.struct("n", "id").alias("a"))
    larger = _rare(sources, similarity, common).select("source", F.struct("n", "id").alias("b"))
    met = smaller.join(larger, "source").where((F.col("a") < F.col("b")) & (F.col("a.n") >= F.col("b.n") * similarity - 1e-6))
    met = met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()

    side = lambda c: sources.select(F.col("id").alias(c), F.col("sources").alias(f"{c}_sources"))
    both = F.size(F.array_intersect("a_sources", "b_sources")).cast("long")
    counted = met.join(side("a"), "a").join(side("b"), "b").select("a", "b", both.alias("common"), (F.size("a_sources") + F.size("b_sources")).alias("all"))
    alike = counted.select("a", "b", "common", (F.col("common") / (F.col("all") - F.col("common"))).alias("similarity"))
    alike = alike.where((F.col("common") >= common) & (F.col("similarity") >= similarity))
    titles = lambda c: numbered.select(F.col("id").alias(c), F.col("title").alias(f"title_of_{c}"))
    named = alike.join(titles("a"), "a").join(titles("b"), "b")
    return named.select(F.least("title_of_a", "title_of_b").alias("title_a"), F.greatest("title_of_a", "title_of_b").alias("title_b"), "common", "similarity")


def _rare(sources: DataFrame, share: float, common: int) -> DataFrame:
    """``id, n, source``: the sources of which a pair must have one in common if it shares ``share`` and ``common`` of all."""
    needed: Column = F.greatest(F.ceil(F.col("n") * share - 1e-6).cast("int"), F.lit(common))
    return sources.select("id", "n", F.explode(F.slice("sources", F.lit(1), F.col("n") - needed + 1)).alias("source"))
