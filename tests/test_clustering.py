"""Neighbours and triangles against a count over all pairs in plain Python."""

import random
from itertools import combinations

import pytest
from tests.graphs import graph

from linkrank.operators.clustering import page_clustering


def counted(rows):
    """``{title: (neighbours, triangles)}`` of ``[(title, links)]``."""
    near = {t: set() for t, _ in rows}
    for title, links in rows:
        for link in links:
            if link in near and link != title:
                near[title].add(link)
                near[link].add(title)
    return {t: (len(own), sum(b in near[a] for a, b in combinations(own, 2))) for t, own in near.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    titles = [f"p{i}" for i in range(60)] + ["é", "hub"]
    # Every page links to the hub; some links repeat, lead nowhere or back to their page.
    rows = [(t, ["hub", *rng.choices([*titles, "gone", ""], k=rng.randrange(9))]) for t in titles]
    found = page_clustering(spark.createDataFrame(rows, "title string, links array<string>")).collect()
    assert {r.title: (r.neighbours, r.triangles) for r in found} == counted(rows)
    assert all(r.clustering == pytest.approx(r.triangles / (r.neighbours * (r.neighbours - 1) / 2)) for r in found if r.neighbours > 1)


def test_pages_with_few_neighbours(spark):
    found = page_clustering(graph(spark, "A>B,B,A B> C>gone D>''")).collect()
    assert {tuple(r) for r in found} == {("A", 1, 0, None), ("B", 1, 0, None), ("C", 0, 0, None), ("D", 0, 0, None)}
    assert page_clustering(graph(spark, "A>").limit(0)).count() == 0
