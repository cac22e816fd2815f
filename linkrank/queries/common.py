"""Shared table access and presentation for the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.extract import build_link_graph, extract_pages
from linkrank.session import written_table

# The standard run: jump probability 0.15 (a damping of 0.85), ten iterations.
STANDARD_ALPHA = 0.15
STANDARD_ITERATIONS = 10


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def wiki_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "wiki_lines")


def parse_input(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """The dump's ``cols`` and the lines' text."""
    return wiki_lines(spark, folder).select(*cols, "value")


def graph_rows(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Graph rows ``line_id, title, links`` (plus ``extra`` line columns) of the dump."""
    return build_link_graph(extract_pages(parse_input(spark, folder, "line_id", *extra)))


def stored_graph(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """The columns ``cols`` of the graph rows, parsed once and read back.

    For jobs that use the graph more than once: they scan this slim table
    instead of parsing the dump again.
    """
    return written_table(graph_rows(spark, folder).select(*cols), "graph")
