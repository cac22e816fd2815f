"""Ranking jobs over the page dump table ``wiki_lines``.

All use the standard run (jump probability 0.15, ten iterations) unless
their name says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import graph as gr
from linkrank.operators import rank as rk
from linkrank.plans import pagerank as pr
from linkrank.plans.engine import rank_graph_rows
from linkrank.plans.montecarlo import monte_carlo_ranks as surf
from linkrank.plans.run import rank_and_store
from linkrank.plans.runs import state_lines
from linkrank.queries.common import STANDARD_ALPHA, STANDARD_ITERATIONS, stored_graph
from linkrank.session import partition_count, scratch_path
from linkrank.sources import state as st

ALPHA_SWEEP = [0.05, 0.15, 0.3, 0.5, 0.85]
QUANTILES = [0.5, 0.9, 0.99, 0.999]


def _graph(spark: SparkSession, folder: str) -> DataFrame:
    return stored_graph(spark, folder, "title", "links")


def _n_pages(graph: DataFrame) -> int:
    n = graph.count()
    rk.check_parameters(STANDARD_ALPHA, n)
    return n


def rank_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every linked page after the standard run."""
    ranking = pr.pagerank(_graph(spark, folder), STANDARD_ALPHA, STANDARD_ITERATIONS)
    return ranking.select("title", "rank")


def rank_pages_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The standard run in compat mode: text-state link targets and single-precision constants."""
    ranking = pr.pagerank(_graph(spark, folder), STANDARD_ALPHA, STANDARD_ITERATIONS, compat=True)
    return ranking.select("title", "rank")


def init_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed row with the starting rank 1/N."""
    graph = stored_graph(spark, folder, "line_id", "title", "links")
    return rk.init_ranks(graph, _n_pages(graph)).select("line_id", "title", "rank")


def spread_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The first iteration's shares."""
    graph = _graph(spark, folder)
    return rk.spread_rank(rk.init_ranks(graph, _n_pages(graph))).select("title", "share")


def sum_inbound(spark: SparkSession, folder: str) -> DataFrame:
    """Total first-iteration share per receiving title."""
    graph = _graph(spark, folder)
    inbound = rk.sum_inbound(rk.spread_rank(rk.init_ranks(graph, _n_pages(graph))))
    return inbound.select("title", "inbound")


def attach_inbound(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked pages with their kept list and first-iteration total."""
    graph = _graph(spark, folder)
    inbound = rk.sum_inbound(rk.spread_rank(rk.init_ranks(graph, _n_pages(graph))))
    return rk.attach_inbound(gr.kept_lists(graph), inbound).select("title", "links", "inbound")


def rank_step(spark: SparkSession, folder: str) -> DataFrame:
    """One iteration from the starting state: new rank and kept list of every linked page."""
    graph = _graph(spark, folder)
    n = _n_pages(graph)
    return rk.rank_step(rk.init_ranks(graph, n), n, STANDARD_ALPHA).select("title", "rank", "links")


def compute_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking job: every iteration's state is written to a new folder; the last one read back."""
    out = scratch_path(spark, "ranks")
    graph = _graph(spark, folder)
    rank_and_store(graph, _n_pages(graph), STANDARD_ALPHA, STANDARD_ITERATIONS, partition_count(spark), out)
    _, lines = st.read_run(spark, out)
    return state_lines(lines.where(F.col("iteration") == STANDARD_ITERATIONS)).select("title", "rank", "links")


def rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every linked page after each iteration, written by iteration and read back."""
    out = scratch_path(spark, "history")
    history = pr.rank_history(_graph(spark, folder), STANDARD_ALPHA, STANDARD_ITERATIONS)
    history.write.partitionBy("iteration").parquet(out)
    return spark.read.parquet(out).select(F.col("iteration").cast("int"), "title", "rank")


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred highest-ranked pages with their position."""
    ranks, _ = rank_graph_rows(_graph(spark, folder), [STANDARD_ALPHA], STANDARD_ITERATIONS)
    # A top-k: each task keeps its best 100 rows, the final merge sees at most 100 per task.
    top = ranks.select("title", F.col("rank_0").alias("rank")).orderBy(F.col("rank").desc(), "title").limit(100)
    w = Window.orderBy(F.col("rank").desc(), "title")
    return top.select(F.row_number().over(w).alias("position"), "title", "rank")


def rank_alpha_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks under jump factors 0.05, 0.15, 0.3, 0.5 and 0.85."""
    sweep = pr.rank_alpha_sweep(_graph(spark, folder), ALPHA_SWEEP, STANDARD_ITERATIONS)
    return sweep.select("alpha", "title", "rank")


def compat_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose rank differs (beyond 1e-6 relative) between default and compat runs."""
    graph = _graph(spark, folder)
    plain, _ = rank_graph_rows(graph, [STANDARD_ALPHA], STANDARD_ITERATIONS)
    compat, _ = rank_graph_rows(graph, [STANDARD_ALPHA], STANDARD_ITERATIONS, compat=True)
    both = plain.select("title", F.col("rank_0").alias("rank")).join(
        compat.select("title", F.col("rank_0").alias("rank_compat")), "title", "full_outer"
    )
    a, b = F.col("rank"), F.col("rank_compat")
    differs = a.isNull() | b.isNull() | (F.abs(a - b) > F.lit(1e-6) * F.greatest(F.abs(a), F.abs(b)))
    return both.where(differs).select("title", "rank", "rank_compat")


def _titles_and_ranks(spark: SparkSession, folder: str) -> DataFrame:
    ranks, _ = rank_graph_rows(_graph(spark, folder), [STANDARD_ALPHA], STANDARD_ITERATIONS)
    return ranks.select("title", F.col("rank_0").alias("rank"))


def _final_ranks(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    graph = _graph(spark, folder)
    ranks, _ = rank_graph_rows(graph, [STANDARD_ALPHA], STANDARD_ITERATIONS, with_links=True)
    return ranks.select("title", F.col("rank_0").alias("rank"), "links"), graph


def pages_without_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked pages no kept link points to; their rank is the jump term alpha/N."""
    state, _ = _final_ranks(spark, folder)
    # Distinct first: partial aggregation leaves one row of a hub per task.
    targets = gr.kept_edges(state.select("title", "links")).select(F.col("dst").alias("title")).distinct()
    return state.join(targets, "title", "left_anti").select("title", "rank")


def rank_with_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Final rank of each ranked page with out-degree, in-links and in-sources."""
    state, graph = _final_ranks(spark, folder)
    indeg = gr.in_degree(state.select("title", "links"), graph.select("title"))
    return state.join(indeg, "title", "left").select(
        "title",
        "rank",
        F.size("links").alias("out_degree"),
        F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"),
        F.coalesce("in_sources", F.lit(0)).cast("long").alias("in_sources"),
    )


def rank_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every page's rank each page that links to it contributes."""
    ranks, n = rank_graph_rows(_graph(spark, folder), [STANDARD_ALPHA], STANDARD_ITERATIONS - 1, with_links=True)
    return rk.rank_sources(ranks.select("title", F.col("rank_0").alias("rank"), "links"), n, STANDARD_ALPHA)


def rank_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked pages per power of ten of their rank, with the rank total per bucket."""
    state = _titles_and_ranks(spark, folder)
    return (
        state.groupBy(F.floor(F.log10("rank")).cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_titles"), F.sum("rank").alias("rank_sum"))
        .select("bucket", "n_titles", "rank_sum")
    )


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rank quantiles 0.5, 0.9, 0.99, 0.999 from a mergeable sketch (relative error 1e-4)."""
    state = _titles_and_ranks(spark, folder)
    q = state.agg(F.percentile_approx("rank", QUANTILES, 10000).alias("qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("q"), F.col("qs").alias("rank"))
    return q.select(F.inline(pairs)).select(F.col("q").cast("double"), "rank")


def _history(spark: SparkSession, folder: str) -> tuple[DataFrame, int, DataFrame]:
    graph = _graph(spark, folder)
    steps: list[DataFrame] = []

    def keep(k: int, ranks: DataFrame) -> None:
        steps.append(ranks.select(F.lit(k).alias("iteration"), "title", F.col("rank_0").alias("rank")))

    _, n = rank_graph_rows(graph, [STANDARD_ALPHA], STANDARD_ITERATIONS, on_step=keep, checkpoint_every=1)
    history = steps[0]
    for s in steps[1:]:
        history = history.unionByName(s)
    return history, n, graph


def rank_mass_by_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Per iteration: ranked pages, total rank and largest rank."""
    history, _, _ = _history(spark, folder)
    return history.groupBy("iteration").agg(
        F.count(F.lit(1)).alias("n_ranked"),
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("max_rank"),
    )


def rank_change_by_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Per iteration: total and largest absolute rank change from the previous one (r_0 = 1/N)."""
    history, n, _ = _history(spark, folder)
    w = Window.partitionBy("title").orderBy("iteration")
    prev = F.coalesce(F.lag("rank").over(w), F.lit(1.0 / n))
    change = history.select("iteration", F.abs(F.col("rank") - prev).alias("d"))
    return change.groupBy("iteration").agg(F.sum("d").alias("l1_change"), F.max("d").alias("max_change"))


def lost_rank_by_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Per iteration: total rank sent and the part sent to titles outside the ranked set."""
    history, n, graph = _history(spark, folder)
    kept = gr.kept_lists(graph)
    ranked = kept.select("title")
    # Iteration 1: every row sends 1/N; the lost part goes to titles outside V.
    first = rk.sum_inbound(rk.spread_rank(rk.init_ranks(graph, n))).join(ranked, "title", "left_anti")
    lost_1 = first.agg(F.lit(1).alias("iteration"), F.lit(1.0).alias("sent"), F.sum("inbound").alias("lost"))
    # Later: a title u sends r(u) * (links of u outside V) / len(u).
    # Unranked targets are found among the distinct ones, so a hub is looked up once.
    targets = gr.kept_edges(kept).select("dst").distinct().join(ranked.select(F.col("title").alias("dst")), "dst", "left_anti")
    outside = gr.kept_edges(kept).join(targets, "dst").groupBy("title").agg(F.count(F.lit(1)).alias("n_out"))
    frac = kept.select("title", F.size("links").alias("len")).join(outside, "title", "left")
    per = history.where(F.col("iteration") < STANDARD_ITERATIONS).join(frac, "title").select(
        (F.col("iteration") + 1).alias("iteration"),
        F.col("rank").alias("sent"),
        (F.col("rank") * F.coalesce("n_out", F.lit(0)) / F.col("len")).alias("lost"),
    )
    later = per.groupBy("iteration").agg(F.sum("sent").alias("sent"), F.sum("lost").alias("lost"))
    both = lost_1.select(F.col("iteration").cast("int"), "sent", F.coalesce("lost", F.lit(0.0)).alias("lost"))
    both = both.unionByName(later.select(F.col("iteration").cast("int"), "sent", "lost"))
    return both.select("iteration", "sent", "lost")


def write_state(spark: SparkSession, folder: str) -> DataFrame:
    """Store the final state in columnar and text form; return the columnar copy read back."""
    state = pr.compute_ranks(_graph(spark, folder), STANDARD_ALPHA, STANDARD_ITERATIONS)
    out = scratch_path(spark, "write-state")
    write_state_files(state, out)
    stored = spark.read.parquet(f"{out}/parquet")
    return stored.select("title", "rank", "links")


def write_state_files(state: DataFrame, out: str) -> None:
    """Both forms of a state under ``out``."""
    st.write_state(state, f"{out}/parquet", "parquet")
    st.write_state(state, f"{out}/text", "text")


def monte_carlo_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank estimates from 16 random surfers per ranked page."""
    graph = _graph(spark, folder)
    return surf(graph, _n_pages(graph), STANDARD_ALPHA, STANDARD_ITERATIONS).select("title", "rank", "visits")


def hub_share_by_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Per iteration: the rank of the twelve most linked-to ranked pages and its share of the total."""
    history, _, graph = _history(spark, folder)
    kept = gr.kept_lists(graph)
    linked = gr.in_degree(kept, kept.select("title")).select("title", "in_links")
    degrees = kept.select("title").join(linked, "title", "left").withColumn("in_links", F.coalesce("in_links", F.lit(0)))
    hubs = degrees.orderBy(F.desc("in_links"), "title").limit(12).select("title", F.lit(True).alias("hub"))
    sums = history.join(F.broadcast(hubs), "title", "left").groupBy("iteration").agg(
        F.sum(F.when(F.col("hub"), F.col("rank")).otherwise(0.0)).alias("hub_rank"), F.sum("rank").alias("total_rank")
    )
    return sums.select("iteration", "hub_rank", "total_rank", (F.col("hub_rank") / F.col("total_rank")).alias("hub_share"))


def rank_by_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked pages and rank mass per title namespace ('' for articles)."""
    state = _titles_and_ranks(spark, folder)
    return (
        state.groupBy(gr.namespace_of(F.col("title")).alias("namespace"))
        .agg(F.count(F.lit(1)).alias("n_titles"), F.sum("rank").alias("rank_sum"), F.max("rank").alias("max_rank"))
        .select("namespace", "n_titles", "rank_sum", "max_rank")
    )
