"""Jobs on the link graph of pages against plain searches on small made-up graphs."""

import itertools
import random

import numpy as np
import pytest

from linkrank.operators.similar import similar_pages
from linkrank.plans.reachable import reachable_groups

SCHEMA = "title string, links array<string>"


def random_pages(seed, n, most):
    """Pages with repeated links, links to themselves, unknown titles and none at all."""
    rng = random.Random(seed)
    titles = [f"{'Category:' if i % 7 == 0 else ''}é{i}" for i in range(n)]
    return {t: [rng.choice([*titles, t, "Nowhere"]) for _ in range(rng.randint(0, most))] for t in titles}


def chain(n, closed):
    """One long way through all pages, back to its start if ``closed``."""
    pages = {f"p{i:03}": [f"p{i + 1:03}"] for i in range(n - 1)}
    return pages | {f"p{n - 1:03}": ["p000"] if closed else []}


def distances(pages, start):
    found, newest = {start: 0}, [start]
    while newest:
        newest = [*dict.fromkeys(x for t in newest for x in pages[t] if x in pages and x not in found)]
        found |= {t: max(found.values()) + 1 for t in newest}
    return found


def table(spark, pages):
    return spark.createDataFrame(list(pages.items()), SCHEMA)


@pytest.mark.parametrize("pages", [random_pages(1, 60, 2), random_pages(2, 40, 4), chain(90, True), chain(90, False), {}], ids=["sparse", "dense", "ring", "chain", "empty"])
def test_groups_are_those_of_a_search_from_every_page(spark, pages):
    reach = {t: set(distances(pages, t)) for t in pages}
    expected = {}
    for t in pages:
        group = {u for u in reach[t] if t in reach[u]}
        expected[t] = (min(group), len(group), reach[t] == group)
    rows = reachable_groups(table(spark, pages)).collect()
    assert len(rows) == len(pages)
    assert {r.title: (r.group_title, r.n_pages, r.is_closed) for r in rows} == expected


@pytest.mark.parametrize("similarity, common", [(0.2, 2), (0.5, 1), (1.0, 3)])
def test_similar_pages_are_those_among_all_pairs(spark, similarity, common):
    pages = random_pages(5, 60, 12)
    pages["Hub"] = pages["Other hub"] = list(pages)
    sources = {v: {u for u in pages if u != v and v in pages[u]} for v in pages}
    expected = {}
    for a, b in itertools.combinations(sorted(pages), 2):
        both, either = len(sources[a] & sources[b]), len(sources[a] | sources[b])
        if both >= common and both / either >= similarity:
            expected[a, b] = (both, both / either)
    rows = similar_pages(table(spark, pages), similarity, common).collect()
    assert len(rows) == len(expected)
    assert {(r.title_a, r.title_b): (r.common, r.similarity) for r in rows} == expected
