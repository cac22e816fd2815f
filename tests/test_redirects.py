"""Redirect chains against a walk in plain Python."""

import random

import pytest

from linkrank.plans.redirects import graph_without_redirects, redirect_targets, resolve_redirects


def walk(leads, titles, start):
    """Where the redirects ``{title: next}`` lead from ``start``."""
    path = [start]
    while path[-1] in leads:
        after = leads[path[-1]]
        if after in path:
            return min(path[path.index(after) :]), "loop", None
        path.append(after)
    return path[-1], "page" if path[-1] in titles else "missing", len(path) - 1


def resolve(spark, leads, others=()):
    rows = [(t, f"#redirect [[{n}]]") for t, n in leads.items()] + [(t, "text [[a]]") for t in others]
    return {r.title: (r.target, r.outcome, r.hops) for r in resolve_redirects(spark.createDataFrame(rows, "title string, body string")).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_and_loops(spark, seed):
    rng = random.Random(seed)
    names = [f"p{i:03}" for i in range(90)] + ["é", "Z", "\U0001f600"]
    leads = {t: rng.choice(names) for t in rng.sample(names, 70)}
    others = [t for t in names if t not in leads][::2]
    assert resolve(spark, leads, others) == {t: walk(leads, {*leads, *others}, t) for t in leads}


def test_long_chain(spark):
    leads = {f"{i:03}": f"{i + 1:03}" for i in range(100)}
    assert resolve(spark, leads, ["100"]) == {t: ("100", "page", 100 - int(t)) for t in leads}


def test_self_redirect(spark):
    assert resolve(spark, {"a": "a"}) == {"a": ("a", "loop", None)}


def test_what_is_a_redirect(spark):
    bodies = ["#REDIRECT [[B|b]]", "#Redirect: [[C#part|x]] [[D]]", " #REDIRECT [[B]]", "#REDIRECT B", "see #REDIRECT [[B]]", None, "#redirect[[#top]]"]
    rows = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "title string, body string")
    assert {(r.title, r.next) for r in redirect_targets(rows).collect()} == {("0", "B"), ("1", "C"), ("6", "")}
    assert resolve_redirects(rows.limit(0)).count() == 0


def test_graph_follows_redirects(spark):
    graph = spark.createDataFrame([("A", ["R", "B", "R", "L", "M"]), ("R", ["B"]), ("L", ["L"]), ("M", ["gone"]), ("B", [])], "title string, links array<string>")
    resolved = spark.createDataFrame([("R", "B", "page", 1), ("L", "L", "loop", None), ("M", "gone", "missing", 1)], "title string, target string, outcome string, hops int")
    assert {r.title: r.links for r in graph_without_redirects(graph, resolved).collect()} == {"A": ["B", "B", "B", "L", "gone"], "B": []}
