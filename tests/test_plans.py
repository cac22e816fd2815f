"""Plan checks: built-in expressions only, and one shuffle per rank iteration."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators.extract import parse_dump
from linkrank.plans import engine
from linkrank.plans.montecarlo import monte_carlo_ranks
from tests import brute
from tests.graphs import lines


def exchanges_outside_caches(plan: str) -> list[str]:
    """Exchange lines of a plan, not counting those inside cached tables' own plans."""
    found, skip_below = [], None
    for line in plan.split("\n"):
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_below is not None and depth > skip_below:
            continue
        skip_below = None
        if "InMemoryRelation" in line:
            skip_below = depth
        elif "Exchange" in line:
            found.append(line.strip())
    return found


def test_iteration_shuffles_only_partial_sums(spark):
    g = spark.createDataFrame([("A", ["B", "C"]), ("B", ["C"]), ("C", ["A"]), ("D", [])], "title string, links array<string>")
    with engine.shuffle_partitions(spark, 4):
        rows = engine.senders_from_graph(g, [], False)
        table, counts = engine.aggregate_senders(rows, [])
        n = counts.first()["n_rows"]
        params = {"inv_n": 1.0 / n, "steps": 3, "one_minus_alpha_0": 0.85, "jump_0": 0.15 / n}
        graph = engine.build_graph(table, [], params, 1, False, 4)
        start = engine.first_ranks(graph, True, False).persist()
        start.count()
        step = engine.next_ranks(graph, start, False)
        step.collect()
        plan = step._jdf.queryExecution().executedPlan().toString()
        found = exchanges_outside_caches(plan)
        assert len(found) == 1 and "hashpartitioning(title" in found[0] and "partial_sum" in plan
        graph.release()


@pytest.mark.parametrize("iterations", [1, 2, 6])
def test_surfer_estimate_close_to_exact_ranks(spark, iterations):
    rows = [("A", ["B", "C"]), ("B", ["C", "A"]), ("C", ["A"]), ("D", ["A", "X"]), ("A", ["D"]), ("A", []), ("E", [])]
    graph = spark.createDataFrame(rows, "title string, links array<string>")
    est = {r.title: r.rank for r in monte_carlo_ranks(graph, len(rows), 0.15, iterations, walkers=3000).collect()}
    exact = brute.rank(rows, 0.15, iterations)
    assert est == pytest.approx(exact, rel=0.05)


def test_cached_tables_do_not_grow_with_iterations(spark):
    g = spark.createDataFrame([("A", ["B", "C"]), ("B", ["C"]), ("C", ["A"])], "title string, links array<string>")
    cached = {}
    count = lambda k, _: cached.update({k: spark.sparkContext._jsc.getPersistentRDDs().size()})
    engine.rank_graph_rows(g, [0.15], 13, on_step=count)
    assert cached[12] <= cached[6]


def test_plan_size_does_not_grow_with_iterations(spark):
    g = spark.createDataFrame([("A", ["B", "C"]), ("B", ["C"]), ("C", ["A"])], "title string, links array<string>")
    sizes = []
    for k in (4, 13):
        ranks, _ = engine.rank_graph_rows(g, [0.15], k)
        sizes.append(len(ranks._jdf.queryExecution().analyzed().toString().split("\n")))
    assert sizes[0] == sizes[1]


def test_grouped_iteration_reuses_cached_graph(spark):
    rows = [(g, t, links) for g in (1, 2) for t, links in [("A", ["B", "C"]), ("B", ["C"]), ("C", ["A"]), ("D", [])]]
    g = spark.createDataFrame(rows, "grp long, title string, links array<string>")
    keys = ["grp"]
    with engine.shuffle_partitions(spark, 4):
        senders = engine.keep(engine.senders_from_graph(g, keys, False))
        table, groups = engine.aggregate_senders(senders, keys)
        table = engine.keep(table)
        groups = engine.keep(
            groups.select(
                *keys,
                *engine.constant_columns(F.lit(0.15), F.col("n_rows"), False, 0),
                (F.lit(1.0) / F.col("n_rows")).alias("inv_n"),
                F.lit(3).alias("steps"),
            )
        )
        graph = engine.build_graph(table, keys, groups, 1, False, 4)
        start = engine.keep(engine.first_ranks(graph, True, False))
        start.count()
        step = engine.next_ranks(graph, start, False)
        step.collect()
        found = exchanges_outside_caches(step._jdf.queryExecution().executedPlan().toString())
        assert len(found) == 1 and "hashpartitioning(grp" in found[0]
        graph.release()
