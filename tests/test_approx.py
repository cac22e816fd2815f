"""Approximate jobs against exact answers computed here."""

import math
import os

import pytest

from linkrank.queries import dump, ranking
from linkrank.queries.common import graph_rows, parse_input
from linkrank.operators.extract import extract_pages


@pytest.fixture(scope="module")
def folder(data_dir):
    path = os.path.join(data_dir, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def test_distinct_estimates_within_five_percent(spark, folder):
    links = graph_rows(spark, folder).selectExpr("explode(links) AS dst")
    exact_targets = links.distinct().count()
    exact_titles = extract_pages(parse_input(spark, folder)).select("title").distinct().count()
    est_targets = dump.approx_distinct_link_targets(spark, folder).first().n_targets
    est_titles = dump.approx_distinct_titles(spark, folder).first().n_titles
    assert abs(est_targets - exact_targets) <= 0.05 * exact_targets
    assert abs(est_titles - exact_titles) <= 0.05 * exact_titles


def test_top_targets_bounds(spark, folder):
    links = graph_rows(spark, folder).selectExpr("explode(links) AS dst")
    counts = {r.dst: r["count"] for r in links.groupBy("dst").count().collect()}
    total = sum(counts.values())
    got = {r.target: r.est_count for r in dump.approx_top_link_targets(spark, folder).collect()}
    assert len(got) <= 50
    assert {t for t, c in counts.items() if c * 100 >= total} <= set(got)
    for t, est in got.items():
        assert counts[t] * 200 >= total and abs(est - counts[t]) <= total / 1000


def test_quantile_positions(spark, folder):
    ranks = sorted(r.rank for r in ranking.rank_pages(spark, folder).collect())
    n = len(ranks)
    for row in ranking.approx_rank_quantiles(spark, folder).collect():
        target = math.ceil(row.q * n)
        positions = [i + 1 for i, r in enumerate(ranks) if r == row.rank]
        assert positions and min(abs(p - target) for p in positions) <= 0.001 * n
