import time

import pytest
from pyspark.sql import functions as F

from linkrank.functions.text import BODY_PATTERN, TITLE_PATTERN, resplit_links, split_link_text
from linkrank.operators.extract import build_link_graph, classify_lines, count_pages, extract_pages, parse_dump, quarantine_malformed_lines
from tests.graphs import lines

# (line, expected (title, links) or None for a malformed line)
EXTRACTION_CASES = [
    ('<title>A</title><text x="1">[[B]] [[B]] [[A]]</text>', ("A", ["B", "B", "A"])),
    ("<title>A\tB</title><text>[[C\tD]]</text>", ("A B", ["C D"])),
    ("<title>A</title><text>[[B\x7cb]] [[B#s]] [[ b ]] [[R&amp;D]]</text>", ("A", ["B\x7cb", "B#s", " b ", "R&amp;D"])),
    ("<title>A</title><text>[[File:x\x7ca [[B]] c]]</text>", ("A", ["File:x\x7ca [[B"])),
    ("<title>A</title>[[Z]]<text>[[B]]</text><text>[[C]]</text>", ("A", ["B"])),
    ("<title>A</title><text>[[B</text>", ("A", [])),
    ("<title></title><text></text>", ("", [])),
    ('<title>A</title><text x="1" />', None),
    ("<text>[[B]]</text>", None),
    ("", None),
    ("<title>A</title><text>a\N{LINE SEPARATOR}[[B]]</text>", None),
    ("<title>A</title><text>a\x85[[B]]</text>", None),
    ("<title>A</title><text>[[]] [[x]]</text>", ("A", ["", "x"])),
    ("<title>\U0001F600 é 本</title><text>[[\U0001F600]]</text>", ("\U0001F600 é 本", ["\U0001F600"])),
]


def test_extraction_cases(spark):
    df = lines(spark, [c[0] for c in EXTRACTION_CASES])
    got = {r.line_id: (r.title, list(r.links)) for r in build_link_graph(extract_pages(df)).collect()}
    for i, (_, expected) in enumerate(EXTRACTION_CASES):
        if expected is None:
            assert i not in got, EXTRACTION_CASES[i][0]
        else:
            assert got[i] == expected, EXTRACTION_CASES[i][0]


def test_quarantine_covers_the_rest(spark):
    df = lines(spark, [c[0] for c in EXTRACTION_CASES])
    good = {r.line_id for r in extract_pages(df).collect()}
    bad = {r.line_id: r.reason for r in quarantine_malformed_lines(df).collect()}
    assert good.isdisjoint(bad) and good | set(bad) == set(range(len(EXTRACTION_CASES)))
    assert bad[8] == "no_title" and bad[9] == "no_title" and bad[7] == "no_body"
    counts = count_pages(df).first()
    assert (counts.n_pages, counts.n_malformed) == (len(good), len(bad))


def test_fail_mode_raises(spark):
    df = lines(spark, ["<title>A</title><text>[[B]]</text>", "no page here"])
    with pytest.raises(Exception, match="malformed"):
        extract_pages(df, on_malformed="fail").collect()


def test_one_regex_pass_per_element(spark):
    df = lines(spark, ["<title>A</title><text>[[B]]</text>"])
    plan = build_link_graph(extract_pages(df))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(TITLE_PATTERN) == 1 and plan.count(BODY_PATTERN) == 1


@pytest.mark.parametrize(
    "links, targets",
    [
        (["http://x", "B"], ["http:", "x", "B"]),
        (["a/", "B"], ["a", "/B"]),
        (["a/"], ["a", "/"]),
        (["", "B"], ["", "B"]),
        (["B", ""], ["B"]),
        ([""], []),
    ],
)
def test_resplit_cases(spark, links, targets):
    df = spark.createDataFrame([(links,)], "links array<string>")
    assert df.select(resplit_links("links").alias("t")).first().t == targets


@pytest.mark.parametrize(
    "text, parts",
    [("http://x//", ["http:", "x"]), ("//", []), ("", []), ("a////b//", ["a", "", "b"]), ("x/////", ["x", "", "/"])],
)
def test_split_link_text(spark, text, parts):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(split_link_text(F.col("t")).alias("p")).first().p == parts


def test_classify_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, "f.xml", "<title>A</title><text></text>")], "line_id long, dump_file string, value string")
    row = classify_lines(df).first()
    assert (row.line_id, row.dump_file, row.title, row.body, row.reason) == (1, "f.xml", "A", "", None)


def test_broken_lines_take_linear_time(spark):
    """Cut-off elements and unclosed links of about a megabyte (made up) parse in well under the hours of repeated searches."""
    cut_off = "<title>A</title><text x>" + "b</b> word " * 100_000
    untitled = "<title" + "> word " * 150_000 + "<text>b</text>"
    unclosed = "<title>B</title><text>[[x]] " + "[[open " * 100_000 + "</text>"
    late = "<title>C</title><text>" + "[[open " * 100_000 + "]] [[y]]</text>"
    rows = lines(spark, [cut_off, untitled, unclosed, late])
    start = time.monotonic()
    links = {r.title: r.links for r in parse_dump(rows).collect()}
    reasons = [r.reason for r in quarantine_malformed_lines(rows).orderBy("line_id").collect()]
    assert time.monotonic() - start < 20
    assert links["B"] == ["x"] and len(links["C"]) == 2 and links["C"][1] == "y" and reasons == ["no_body", "no_title"]
