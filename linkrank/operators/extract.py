"""From dump lines to pages and the link graph.

A dump holds one page per text line.  A line is well-formed when, after its
tabs become spaces, it has a title element and a text element; anything else
(blank lines, file headers and footers, self-closing or cut-off bodies, bodies
spanning a line terminator) is malformed and set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import body_match, body_of, clean_line, links_of, title_match, title_of

NO_TITLE = "no_title"
NO_BODY = "no_body"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its title, body and, for a malformed line, the reason.

    Other input columns pass through; ``value`` is replaced by the three new ones.
    """
    line = clean_line(F.col("value"))
    keep = [c for c in lines.columns if c != "value"]
    # The element matches are produced by a one-row generator, so each regex
    # runs once per line: the optimizer can neither inline them into the
    # expressions below nor push a filter on them back into the scan.
    matched = lines.select(
        *keep,
        F.inline(F.array(F.struct(title_match(line).alias("_tm"), body_match(line).alias("_bm")))),
    )
    tm, bm = F.col("_tm"), F.col("_bm")
    return matched.select(
        *keep,
        title_of(tm).alias("title"),
        body_of(bm).alias("body"),
        F.when(tm == "", F.lit(NO_TITLE)).when(bm == "", F.lit(NO_BODY)).alias("reason"),
    )


def extract_pages(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Title and body of every well-formed line.

    ``on_malformed="drop"`` leaves malformed lines out (see
    :func:`quarantine_malformed_lines`); ``"fail"`` makes the job fail on the
    first malformed line instead.
    """
    classified = classify_lines(lines)
    if on_malformed == "drop":
        return classified.where(F.col("reason").isNull()).drop("reason")
    if on_malformed == "fail":
        fail = F.raise_error(F.concat(F.lit("malformed dump line: "), F.col("reason")))
        cols = [c for c in classified.columns if c not in ("title", "reason")]
        return classified.select(
            *cols[: cols.index("body")],
            F.when(F.col("reason").isNull(), F.col("title")).otherwise(fail).alias("title"),
            "body",
        )
    raise ValueError("on_malformed must be 'drop' or 'fail'")


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line with its reason, ``no_title`` or else ``no_body``."""
    classified = classify_lines(lines)
    return classified.where(F.col("reason").isNotNull()).drop("title", "body")


def build_link_graph(pages: DataFrame) -> DataFrame:
    """Each page row with its [[links]] in order; the body is dropped.

    Linkless pages keep their row with an empty list, and repeated titles keep
    one row each.
    """
    keep = [c for c in pages.columns if c != "body"]
    return pages.select(*keep, links_of(F.col("body")).alias("links"))


def parse_dump(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Lines straight to graph rows: title and ordered link list per well-formed line."""
    return build_link_graph(extract_pages(lines, on_malformed))


def count_pages(lines: DataFrame) -> DataFrame:
    """One row: the number of well-formed lines N and of malformed lines, in one pass."""
    classified = classify_lines(lines).select("reason")
    ok = F.col("reason").isNull()
    return classified.agg(
        F.count(F.when(ok, 1)).alias("n_pages"),
        F.count(F.when(~ok, 1)).alias("n_malformed"),
    )
