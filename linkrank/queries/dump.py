"""Parsing and graph jobs over the page dump table ``wiki_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import extract as ex
from linkrank.operators import graph as gr
from linkrank.plans.parse import run_parse
from linkrank.queries.common import graph_rows, parse_input, stored_graph, wiki_lines
from linkrank.functions.text import links_of
from linkrank.session import cut_lineage, scratch_path, written_table


def read_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump line as stored, headers, blanks and repeats included."""
    return wiki_lines(spark, folder).select("line_id", "dump_file", "value")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Title and body of every well-formed line."""
    return ex.extract_pages(parse_input(spark, folder, "line_id")).select("line_id", "title", "body")


def build_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered link list of every well-formed line."""
    return graph_rows(spark, folder).select("line_id", "title", "links")


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without title or body, with the reason, written to a new quarantine table."""
    lines = parse_input(spark, folder, "line_id", "dump_file", "byte_offset")
    malformed = ex.quarantine_malformed_lines(lines).select("line_id", "dump_file", "byte_offset", "reason")
    return written_table(malformed, "quarantine")


def count_pages(spark: SparkSession, folder: str) -> DataFrame:
    """N (well-formed lines) and the number of malformed lines."""
    return ex.count_pages(parse_input(spark, folder))


def parse_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The parse job: graph rows with N, the graph and quarantine written to a new folder."""
    result = run_parse(wiki_lines(spark, folder), scratch_path(spark, "parse"))
    if result.n_pages < 1:
        raise ValueError("the dump has no well-formed page line (N = 0)")
    return result.graph.select("line_id", "title", "links", F.lit(result.n_pages).cast("long").alias("n_pages"))


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One row per link occurrence with position and out-degree."""
    return gr.link_edges(graph_rows(spark, folder).select("line_id", "title", "links")).select(
        "line_id", "title", "pos", "dst", "out_degree"
    )


def link_edges_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Link occurrences after the text form's join-and-split round trip."""
    return gr.link_edges(graph_rows(spark, folder).select("line_id", "title", "links"), compat=True).select(
        "line_id", "title", "pos", "dst", "out_degree"
    )


def drop_dangling(spark: SparkSession, folder: str) -> DataFrame:
    """Graph rows with at least one link."""
    return gr.drop_dangling(graph_rows(spark, folder).select("line_id", "title", "links"))


def collapse_titles(spark: SparkSession, folder: str) -> DataFrame:
    """One kept link list per title, with the title's row count."""
    return gr.collapse_titles(graph_rows(spark, folder).select("title", "links"))


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that never have a link."""
    return gr.dangling_pages(graph_rows(spark, folder).select("title", "links"))


def out_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles per out-degree of their kept list."""
    return gr.out_degree_histogram(graph_rows(spark, folder).select("title", "links"))


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles on two or more well-formed lines: lines, distinct texts, lines with links."""
    lines = parse_input(spark, folder, "line_id")
    # Distinct line texts are counted by their SHA-256 digest, so the shuffle
    # moves 32 bytes per line instead of whole lines of up to megabytes.
    pages = ex.classify_lines(lines.withColumn("_v", F.sha2(F.col("value"), 256))).where(F.col("reason").isNull())
    rows = ex.build_link_graph(pages.select("title", "_v", "body"))
    return (
        rows.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("_v").alias("n_distinct_values"),
            F.count(F.when(F.size("links") > 0, 1)).alias("n_with_links"),
        )
        .where(F.col("n_lines") >= 2)
    )


def _kept_and_titles(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    rows = stored_graph(spark, folder, "title", "links")
    return gr.kept_lists(rows), rows.select("title")


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Per page title used as a link: occurrences and distinct linking titles."""
    kept, titles = _kept_and_titles(spark, folder)
    return gr.in_degree(kept, titles)


def unresolved_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link texts of the ranked graph that name no page."""
    kept, titles = _kept_and_titles(spark, folder)
    return gr.unresolved_links(kept, titles)


def self_links(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked pages that link to themselves."""
    kept, _ = _kept_and_titles(spark, folder)
    return gr.self_links(kept)


def repeated_links(spark: SparkSession, folder: str) -> DataFrame:
    """Targets a ranked page links to more than once."""
    kept, _ = _kept_and_titles(spark, folder)
    return gr.repeated_links(kept)


def dump_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: arrival, lines, malformed lines, pages, links, longest line in bytes."""
    lines = parse_input(spark, folder, "dump_file", "loaded_at").select(
        "dump_file", "loaded_at", F.octet_length("value").alias("_bytes"), "value"
    )
    classified = ex.classify_lines(lines)
    ok = F.col("reason").isNull()
    per_line = classified.select(
        "dump_file",
        "loaded_at",
        "_bytes",
        ok.alias("_ok"),
        F.when(ok, F.size(F.regexp_extract_all("body", F.lit(r"\[\[(.*?)\]\]"), 1))).alias("_links"),
    )
    return per_line.groupBy("dump_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("_ok"), 1)).alias("n_malformed"),
        F.count(F.when(F.col("_ok"), 1)).alias("n_pages"),
        F.coalesce(F.sum("_links"), F.lit(0)).cast("long").alias("n_links"),
        F.max("_bytes").cast("long").alias("max_line_bytes"),
    )


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: lines, pages, malformed, titles, ranked titles, links, kept, resolved, self links."""
    lines = parse_input(spark, folder, "line_id")
    # Parsed once: every count below reads this slim table, not the dump.
    classified = cut_lineage(
        ex.classify_lines(lines).select(
            "title", F.col("reason"), F.when(F.col("reason").isNull(), links_of(F.col("body"))).alias("links")
        )
    )
    rows = classified.where(F.col("reason").isNull()).select("title", "links")
    line_counts = classified.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_pages"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_malformed"),
    )
    per_title = gr.collapse_titles(rows)
    titles = per_title.select("title")
    kept = per_title.where(F.size("links") > 0)
    title_counts = per_title.agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count(F.when(F.size("links") > 0, 1)).alias("n_ranked"),
    )
    link_count = rows.agg(F.coalesce(F.sum(F.size("links")), F.lit(0)).cast("long").alias("n_links"))
    edges = gr.kept_edges(kept)
    # Counted per target first, so that a hub reaches the join as one row.
    resolved = edges.groupBy("dst").count().join(titles.select(F.col("title").alias("dst")), "dst", "left_semi")
    edge_counts = edges.agg(
        F.count(F.lit(1)).alias("n_kept_links"),
        F.count(F.when(F.col("dst") == F.col("title"), 1)).alias("n_self"),
    )
    resolved_count = resolved.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_resolved"))
    # Each one-row aggregate becomes a scalar subquery of a one-row result.
    parts = [
        (line_counts, "n_lines"),
        (line_counts, "n_pages"),
        (line_counts, "n_malformed"),
        (title_counts, "n_titles"),
        (title_counts, "n_ranked"),
        (link_count, "n_links"),
        (edge_counts, "n_kept_links"),
        (resolved_count, "n_resolved"),
        (edge_counts, "n_self"),
    ]
    return spark.range(1).select(*[df.select(c).scalar().cast("long").alias(c) for df, c in parts])


def approx_distinct_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct link texts (HyperLogLog++, 1 % standard error)."""
    edges = graph_rows(spark, folder).select(F.explode("links").alias("dst"))
    return edges.agg(F.approx_count_distinct("dst", 0.01).cast("long").alias("n_targets"))


def approx_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct titles of well-formed lines (HyperLogLog++)."""
    pages = ex.extract_pages(parse_input(spark, folder)).select("title")
    return pages.agg(F.approx_count_distinct("title", 0.01).cast("long").alias("n_titles"))


def approx_top_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The most linked-to targets: every target with at least 1 % of all link occurrences.

    Occurrence counts come from a hash aggregation with map-side partial
    counts, so a hub reaches the shuffle as one row per map task; only
    targets above 0.5 % of the total are kept, at most 50, most frequent first.
    """
    edges = graph_rows(spark, folder).select(F.explode("links").alias("target"))
    counts = written_table(edges.groupBy("target").agg(F.count(F.lit(1)).alias("est_count")), "target-counts")
    total = counts.agg(F.sum("est_count")).scalar()
    heavy = counts.where(F.col("est_count") * 200 >= total)
    return heavy.orderBy(F.col("est_count").desc(), "target").limit(50).select("target", "est_count")


def unresolved_link_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved links of the ranked graph that name a page once normalised."""
    kept, titles = _kept_and_titles(spark, folder)
    return gr.unresolved_link_fixes(kept, titles)
