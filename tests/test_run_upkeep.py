"""Choosing an iteration count, explaining ranks and thinning out stored state, on small inputs."""

import datetime

import pytest
from pyspark.sql import functions as F

from linkrank.operators.graph import anchor_texts
from tests import brute

DAYS = [datetime.datetime(2024, 1, d) for d in (1, 2, 3)]
ARRIVED = ["A>", "B>C,A C>B,B,D", "A>B D>A,D A> C>"]


def settles(rows, alpha, tolerance):
    """The first iteration that moves the ranks by less than ``tolerance``, and by how much."""
    k, old = 0, None
    while True:
        k += 1
        new = brute.rank(rows, alpha, k)
        change = sum(abs(r - (old[t] if old else 1 / len(rows))) for t, r in new.items())
        if change < tolerance:
            return len(new), k, pytest.approx(change, rel=1e-6)
        old = new


def test_anchor_texts_split_links(spark):
    pages = [
        ("A", ["B|the b", "B|the b", "B#part", "B", "A|me", "Gone|x", "B|x|y", "B#s|"]),
        ("B", []),
        ("C", ["B|the b", "", "b"]),
        ("", ["B"]),
    ]
    got = {(r.title, r.label): (r.occurrences, r.sources) for r in anchor_texts(spark.createDataFrame(pages, "title string, links array<string>")).collect()}
    assert got == {
        ("B", "the b"): (3, 2), ("B", "B#part"): (1, 1), ("B", "B"): (2, 2), ("B", "x|y"): (1, 1), ("B", ""): (1, 1), ("", ""): (1, 1),
    }
