"""The rank engine against a brute-force model on random graphs, and its laws."""

import pytest
from hypothesis import strategies as st
from tests import brute

# Made-up titles, including case and padding variants and a character above U+FFFF.
TITLES = ["A", "B", "C", "a", " B", "B|x", "D#s", "\U0001F600", "", "Z"]
LINKS = TITLES + ["http://x", "a/", "Missing"]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(TITLES), st.lists(st.sampled_from(LINKS), max_size=5)), min_size=1, max_size=12
)


def as_df(spark, rows):
    return spark.createDataFrame(rows, "title string, links array<string>")


def test_setup_aggregations_are_partial(spark):
    from linkrank.plans import engine

    rows = engine.senders_from_graph(as_df(spark, [("A", ["B"]), ("A", ["C"]), ("B", [])]), [], False)
    table, _ = engine.aggregate_senders(rows, [])
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_max" in plan
