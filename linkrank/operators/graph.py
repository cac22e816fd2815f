"""Operators on the link graph: edges, dangling pages, one list per title.

A graph row is ``(title, links)`` with the links in document order.  Titles
and link texts are compared exactly: no trimming, case folding or decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import resplit_links


def link_edges(graph: DataFrame, compat: bool = False) -> DataFrame:
    """One row per link occurrence: source columns, ``pos``, ``dst`` and ``out_degree``.

    With ``compat=True`` the targets are those the text form of the state
    gives back (links joined with '//' and split again).
    """
    keep = [c for c in graph.columns if c != "links"]
    if compat:
        targets = F.when(F.size("links") > 0, resplit_links("links")).otherwise(F.array().cast("array<string>"))
    else:
        targets = F.col("links")
    with_targets = graph.select(*keep, targets.alias("_targets"))
    return with_targets.select(
        *keep,
        F.posexplode("_targets").alias("pos", "dst"),
        F.size("_targets").alias("out_degree"),
    )


def drop_dangling(graph: DataFrame) -> DataFrame:
    """The rows that have at least one link (a lone empty link counts)."""
    return graph.where(F.size("links") > 0)


def collapse_titles(graph: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per title: the greatest of its link lists and its number of rows.

    Lists compare element by element in code-point order, a list before its
    extensions, so any non-empty list beats the empty one.  ``max`` is a
    partial aggregate: a title repeated on many lines reaches the shuffle as
    at most one row per map task.
    """
    keys = list(keys or [])
    return graph.groupBy(*keys, "title").agg(
        F.max("links").alias("links"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def kept_lists(graph: DataFrame) -> DataFrame:
    """The ranked pages V with their kept lists: titles whose greatest list is not empty."""
    return collapse_titles(drop_dangling(graph)).drop("n_rows")


def dangling_pages(graph: DataFrame) -> DataFrame:
    """Titles none of whose rows has a link, with their number of rows."""
    return (
        graph.groupBy("title")
        .agg(F.max(F.size("links")).alias("_max_len"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("_max_len") == 0)
        .select("title", "n_rows")
    )


def out_degree_histogram(graph: DataFrame) -> DataFrame:
    """Number of distinct titles per out-degree (length of the kept list, 0 if none)."""
    per_title = collapse_titles(graph).select(F.size("links").alias("out_degree"))
    return per_title.groupBy("out_degree").agg(F.count(F.lit(1)).alias("n_titles"))


def kept_edges(kept: DataFrame) -> DataFrame:
    """Link occurrences of the kept lists: ``title``, ``dst``."""
    return kept.select("title", F.explode("links").alias("dst"))


def in_degree(kept: DataFrame, titles: DataFrame) -> DataFrame:
    """For each page title used as a link text: occurrences and distinct linking titles.

    ``kept`` is the ranked graph (one kept list per title), ``titles`` any
    DataFrame with a ``title`` column naming the pages.
    """
    counts = kept_edges(kept).groupBy("dst").agg(
        F.count(F.lit(1)).alias("in_links"),
        F.count_distinct("title").alias("in_sources"),
    )
    pages = titles.select(F.col("title").alias("dst")).distinct()
    return counts.join(pages, "dst", "left_semi").select(
        F.col("dst").alias("title"), "in_links", "in_sources"
    )


def unresolved_links(kept: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct link texts of the kept lists that equal no page title."""
    counts = kept_edges(kept).groupBy("dst").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("title").alias("sources"),
    )
    pages = titles.select(F.col("title").alias("dst")).distinct()
    return counts.join(pages, "dst", "left_anti").select(
        F.col("dst").alias("target"), "occurrences", "sources"
    )


def self_links(kept: DataFrame) -> DataFrame:
    """Titles whose kept list holds their own title, and how many times."""
    n = F.size(F.filter("links", lambda x: x == F.col("title")))
    return kept.select("title", n.cast("long").alias("occurrences")).where(F.col("occurrences") > 0)


def repeated_links(kept: DataFrame) -> DataFrame:
    """(title, target) pairs that occur more than once in the title's kept list."""
    return (
        kept_edges(kept)
        .groupBy("title", F.col("dst").alias("target"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def normalised_link(dst: F.Column) -> F.Column:
    """A link text as a wiki resolves it: no piped label, no section, underscores
    as spaces, no surrounding spaces, an ASCII first letter in upper case."""
    target = F.substring_index(F.substring_index(dst, "|", 1), "#", 1)
    target = F.trim(F.regexp_replace(target, "_", " "), F.lit(" "))
    first = F.substring(target, 1, 1)
    first = F.when(first.rlike("^[a-z]$"), F.upper(first)).otherwise(first)
    return F.concat(first, F.substring(target, 2, 1 << 30))


def unresolved_link_fixes(kept: DataFrame, titles: DataFrame) -> DataFrame:
    """Unresolved link texts that name an existing page once normalised.

    ``(target, resolves_to, occurrences, sources)``: the rank these links
    lose would reach ``resolves_to`` if the dump linked it exactly.
    """
    pages = titles.select(F.col("title").alias("resolves_to")).distinct()
    unresolved = unresolved_links(kept, titles)
    candidates = unresolved.select("target", normalised_link(F.col("target")).alias("resolves_to"), "occurrences", "sources")
    return candidates.where(F.col("resolves_to") != F.col("target")).join(pages, "resolves_to").select(
        "target", "resolves_to", "occurrences", "sources"
    )


def namespace_of(title: F.Column) -> F.Column:
    """What stands before a title's first colon ("Category" in "Category:Rivers"), or '' without one."""
    return F.when(F.instr(title, ":") > 0, F.substring_index(title, ":", 1)).otherwise(F.lit(""))


def anchor_texts(pages: DataFrame) -> DataFrame:
    """The words that other pages use for a page: ``title, label, occurrences, sources``.

    ``pages`` has one row ``title, links`` per page.  A link names a page up to
    its first '|' or '#'; what follows the first '|' is the label, or else the
    whole link.  Links of a page to itself and to unknown titles do not count.
    """
    link = F.col("link")
    named = pages.select(F.col("title").alias("source"), F.explode("links").alias("link")).select(
        "source",
        F.substring_index(F.substring_index(link, "|", 1), "#", 1).alias("title"),
        F.element_at(F.split(link, r"\|", 2), -1).alias("label"),
    )
    # Counted per source first: a label used everywhere is then summed from partial counts.
    per_source = named.where("title <> source").groupBy("title", "label", "source").agg(F.count(F.lit(1)).alias("n"))
    labels = per_source.groupBy("title", "label").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("sources"))
    return labels.join(pages.select("title"), "title", "left_semi").select("title", "label", "occurrences", "sources")
