"""The iterative rank computation, batched over groups and jump factors.

One call ranks many independent graphs at once: ``keys`` names the columns
that tell them apart (a run, a point in time, ...), and ``alphas`` lists jump
factors that share one graph (each gets its own rank column).  Python only
builds plans; rows stay in the executors.

Plan shape
----------
Setup, once:
  * the sending rows (parsed graph rows, or stored state lines) are persisted
    and feed two aggregations: the first step's shares summed per target (a
    hash aggregation with map-side partial sums, so a hub target reaches the
    shuffle as one row per map task) and the kept list per title (an array
    maximum, also partial per map task, so a title repeated on many lines is
    collapsed before the shuffle).  Joined per title they give the ranked
    titles with their first-step totals;
  * the ranked titles (nodes) and their weighted edges
    ``(title, dst, count, degree)`` are hash-partitioned by title on the same
    partition count and persisted.

Per iteration:
  ranks JOIN edges on title (co-partitioned)  ->  partial sums by target  ->
  exchange  ->  final sums  ->  nodes LEFT JOIN sums (co-partitioned)  ->
  new ranks, persisted; every few steps they are checkpointed to cut the
  lineage.

Inputs should not be checkpoint scans joined into both the nodes and the
edges: an iteration's plan holds the graph tables twice, the analyzer gives
one copy of such a scan new attribute ids, and that copy then misses the
cache.  Parameters are therefore joined into the nodes only, from a
persisted table.

A title's edge list comes from one dump line, so no title can own more than
one line's worth of edges; the skew that matters (hub targets, a title repeated
on many lines) is absorbed by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import resplit_links
from linkrank.operators.rank import check_parameters, update_constants
from linkrank.session import cut_lineage, keep, partition_count


# Settings a ranking run needs: one partition count for every shuffle, and a
# fixed physical plan.  Adaptive execution would coalesce the shuffles that
# build the cached graph tables, losing their title partitioning, and then
# re-shuffle the edges in every iteration.  The run's joins are co-partitioned
# by construction and its hot keys are absorbed by partial aggregation, so it
# gives up nothing adaptive execution would add.
_RUN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "false",
    # Rows with links that lie by title stay where they are in joins on the title and more.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """Run a block with ``n`` shuffle partitions and partition-preserving caches, then restore."""
    settings = {"spark.sql.shuffle.partitions": str(n), **_RUN_SETTINGS}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def senders_from_graph(graph: DataFrame, keys: list[str], compat: bool) -> DataFrame:
    """Sending rows of the first step from parsed graph rows (every row starts at 1/N).

    Columns: keys, title, links (candidate for the kept list), targets, in_v,
    self_send, weight.  A row with links is ranked; a row without sends its
    rank to its own title.
    """
    has_links = F.size("links") > 0
    targets = F.when(has_links, resplit_links("links")).otherwise(F.col("links")) if compat else F.col("links")
    return graph.select(
        *keys,
        "title",
        "links",
        targets.alias("targets"),
        has_links.alias("in_v"),
        (~has_links).alias("self_send"),
        F.lit(1.0).alias("weight"),
    )


@dataclass
class RankGraph:
    """The ranked titles and their edges, partitioned alike and persisted."""

    keys: list[str]
    nodes: DataFrame  # keys, title, u, one_minus_alpha_i, jump_i, inv_n, steps
    edges: DataFrame  # keys, title, dst, c, deg
    n_variants: int
    num_partitions: int

    def release(self) -> None:
        self.nodes.unpersist()
        self.edges.unpersist()


def aggregate_senders(senders: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """First-step tables from materialised sending rows.

    Returns the ranked titles (``keys, title, kept, u``: greatest candidate
    list and unscaled first-step total received) and the row count per group
    (``keys, n_rows``).  The share sums are a hash aggregation with map-side
    partial sums; the list choice is a separate aggregation over linked rows
    only, because an array maximum cannot use the hash aggregate.
    """
    part = [*keys, "title"]
    own = senders.where(F.col("self_send")).select(*keys, "title", F.col("weight").alias("u"))
    sent = senders.select(
        *keys,
        F.explode("targets").alias("title"),
        (F.col("weight") / F.size("targets")).alias("u"),
    )
    shares = own.unionByName(sent).groupBy(*part).agg(F.sum("u").alias("u"))
    kept = senders.where(F.col("in_v")).groupBy(*part).agg(F.max("links").alias("kept"))
    table = kept.join(shares, part, "left").select(*part, "kept", F.coalesce(F.col("u"), F.lit(0.0)).alias("u"))
    counts = senders.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return table, counts


def _float32(c: Column) -> Column:
    return c.cast("float").cast("double")


def constant_columns(alpha: Column, n_pages: Column, compat: bool, i: int) -> list[Column]:
    """``1 - alpha`` and ``alpha / N`` for variant ``i``, in widened 32-bit floats when ``compat``.

    Double rounding is harmless here: a float operation computed in double and
    rounded to float equals the float operation.
    """
    if compat:
        a = _float32(alpha)
        oma = _float32(F.lit(1.0) - a)
        jump = _float32(a / _float32(n_pages.cast("double")))
    else:
        oma = F.lit(1.0) - alpha
        jump = alpha / n_pages.cast("double")
    return [oma.alias(f"one_minus_alpha_{i}"), jump.alias(f"jump_{i}")]


def build_graph(
    table: DataFrame,
    keys: list[str],
    params: DataFrame | dict,
    n_variants: int,
    resplit_kept: bool,
    num_partitions: int,
) -> RankGraph:
    """Nodes and edges from the aggregated sender table and per-group parameters.

    ``params`` holds keys, ``one_minus_alpha_i``, ``jump_i``, ``inv_n`` and
    ``steps``: a DataFrame with one row per group, or a dict of scalars when
    there is a single group.
    """
    base = table
    if isinstance(params, dict):
        base = base.select("*", *[F.lit(v).alias(k) for k, v in params.items()])
    else:
        base = base.join(params, keys)
    part = [*keys, "title"]
    param_cols = [c for c in base.columns if c.startswith(("one_minus_alpha_", "jump_"))] + ["inv_n", "steps"]
    nodes = (
        base.select(*part, "u", *param_cols)
        .repartition(num_partitions, *part)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    targets = resplit_links("kept") if resplit_kept else F.col("kept")
    edges = (
        table.select(*part, targets.alias("targets"))
        .repartition(num_partitions, *part)
        .select(*part, F.explode("targets").alias("dst"), F.size("targets").alias("deg"))
        .groupBy(*part, "dst", "deg")
        .agg(F.count(F.lit(1)).alias("c"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return RankGraph(keys, nodes, edges, n_variants, num_partitions)


def first_ranks(g: RankGraph, scale_by_inv_n: bool, compat: bool) -> DataFrame:
    """Ranks after the first step, from the aggregated first-step totals."""
    received = F.col("u") * F.col("inv_n") if scale_by_inv_n else F.col("u")
    cols = [
        (F.col(f"one_minus_alpha_{i}") * received + F.col(f"jump_{i}")).alias(f"rank_{i}")
        for i in range(g.n_variants)
    ]
    return _with_send(g.nodes.select(*g.keys, "title", *cols, "inv_n", "steps"), g.n_variants, compat)


def given_ranks(g: RankGraph, before: DataFrame | None) -> DataFrame:
    """Ranks to start from: those of ``before`` (``title, rank, n_pages``) scaled to this graph's N, and 1/N for other titles."""
    start = F.col("inv_n")
    nodes = g.nodes.select("title", "inv_n", "steps")
    if before is not None:
        nodes = nodes.join(before.select("title", (F.col("rank") * F.col("n_pages")).alias("_level")), "title", "left")
        start = F.coalesce(F.col("_level"), F.lit(1.0)) * F.col("inv_n")
    return _with_send(nodes.select("title", start.alias("rank_0"), "inv_n", "steps"), 1, False)


def _with_send(ranks: DataFrame, n: int, compat: bool) -> DataFrame:
    # The rank a title sends in the next step.  In compat mode a rank of
    # exactly 1.0 is read as the unranked placeholder and replaced by 1/N.
    sends = []
    for i in range(n):
        r = F.col(f"rank_{i}")
        sends.append((F.when(r == 1.0, F.col("inv_n")).otherwise(r) if compat else r).alias(f"send_{i}"))
    keep = [c for c in ranks.columns if not c.startswith("send_")]
    return ranks.select(*keep, *sends)


def next_ranks(g: RankGraph, ranks: DataFrame, compat: bool, step: int | None = None) -> DataFrame:
    """One iteration: ranks along the edges, summed per target, restricted to the nodes.

    With ``step``, groups whose ``steps`` is below it are finished: they send
    nothing and keep their previous ranks (joined back, co-partitioned).
    """
    part = [*g.keys, "title"]
    sends = [F.col(f"send_{i}") for i in range(g.n_variants)]
    senders = ranks if step is None else ranks.where(F.col("steps") >= step)
    contrib = senders.select(*part, *sends).hint("shuffle_hash").join(g.edges, part).select(
        *g.keys,
        F.col("dst").alias("title"),
        *[(F.col(f"send_{i}") * F.col("c") / F.col("deg")).alias(f"x_{i}") for i in range(g.n_variants)],
    )
    sums = contrib.groupBy(*part).agg(*[F.sum(f"x_{i}").alias(f"s_{i}") for i in range(g.n_variants)])
    joined = g.nodes.join(sums.hint("shuffle_hash"), part, "left")
    cols = [
        F.col(f"one_minus_alpha_{i}") * F.coalesce(F.col(f"s_{i}"), F.lit(0.0)) + F.col(f"jump_{i}")
        for i in range(g.n_variants)
    ]
    if step is not None:
        old = ranks.select(*part, *[F.col(f"rank_{i}").alias(f"old_{i}") for i in range(g.n_variants)])
        joined = joined.join(old.hint("shuffle_hash"), part, "left")
        cols = [F.when(F.col("steps") >= step, c).otherwise(F.col(f"old_{i}")) for i, c in enumerate(cols)]
    cols = [c.alias(f"rank_{i}") for i, c in enumerate(cols)]
    return _with_send(joined.select(*part, *cols, "inv_n", "steps"), g.n_variants, compat)


def iterate(
    g: RankGraph,
    start: DataFrame,
    max_steps: int,
    compat: bool,
    varying_steps: bool = False,
    on_step: Callable[[int, DataFrame], bool | None] | None = None,
    checkpoint_every: int = 3,
) -> DataFrame:
    """Run steps 2..max_steps from the first-step ranks; returns the last ranks.

    ``on_step(k, ranks)`` receives the ranks after every step k; those of a
    step that is not checkpointed are cached until the next checkpoint.  When
    it returns true, that step is the last.  With
    ``varying_steps`` a group stops once it has run its own ``steps``.

    Every ``checkpoint_every``-th step (and the last) is checkpointed to the
    shared checkpoint folder; the steps between are persisted, which keeps
    their partitioning, so the join with the edges needs no exchange.  A lost
    executor thus recomputes at most ``checkpoint_every - 1`` steps.
    """
    # The first ranks are checkpointed with the next checkpointed step unless
    # every step is checkpointed.
    ranks = cut_lineage(start) if checkpoint_every <= 1 or max_steps == 1 else keep(start)
    held: list[DataFrame] = []
    ended = bool(on_step and on_step(1, ranks))
    if checkpoint_every > 1 and max_steps > 1:
        held.append(ranks)
    for k in range(2, max_steps + 1):
        if ended:
            break
        new = next_ranks(g, ranks, compat, step=k if varying_steps else None)
        cut = k == max_steps or checkpoint_every <= 1 or k % checkpoint_every == 0
        if cut:
            ranks = cut_lineage(new)
        else:
            # Computed (and cached) by the job of the next checkpointed step.
            ranks = new.persist(StorageLevel.MEMORY_AND_DISK)
            held.append(ranks)
        ended = bool(on_step and on_step(k, ranks))
        if ended and not cut:
            ranks = cut_lineage(ranks)
        if cut or ended:
            # Nothing reads the steps before a checkpoint any more.
            for h in held:
                h.unpersist()
            held.clear()
    return ranks


def rank_graph_rows(
    graph: DataFrame,
    alphas: list[float],
    iterations: int,
    compat: bool = False,
    num_partitions: int | None = None,
    on_step: Callable[[int, DataFrame], bool | None] | None = None,
    checkpoint_every: int = 3,
    with_links: bool = False,
    step_with_links: bool = False,
) -> tuple[DataFrame, int]:
    """Rank parsed graph rows ``(title, links)`` under each jump factor in ``alphas``.

    Returns the ranks after ``iterations`` steps (``title, rank_0..``, plus
    the kept ``links`` of each title when ``with_links``) and N.  With
    ``step_with_links`` the ranks given to ``on_step`` carry the links too.
    """
    for a in alphas:
        check_parameters(a, None, iterations)
    spark = graph.sparkSession
    n_parts = partition_count(spark, num_partitions)
    with shuffle_partitions(spark, n_parts):
        # The parsed rows feed three aggregations; keeping them parses once.
        rows = keep(senders_from_graph(graph, [], compat))
        table, counts = aggregate_senders(rows, [])
        n_pages = counts.first()
        n_pages = 0 if n_pages is None else n_pages["n_rows"]
        table = keep(table)
        if n_pages < 1:
            raise ValueError("the dump has no well-formed page line (N = 0)")
        params: dict[str, object] = {"inv_n": 1.0 / n_pages, "steps": iterations}
        for i, a in enumerate(alphas):
            oma, jump = update_constants(a, n_pages, compat)
            params[f"one_minus_alpha_{i}"] = oma
            params[f"jump_{i}"] = jump
        g = build_graph(table, [], params, len(alphas), compat, n_parts)
        start = first_ranks(g, scale_by_inv_n=True, compat=compat)
        callback = on_step
        if on_step is not None and step_with_links:
            links = table.select("title", F.col("kept").alias("links"))

            def callback(k: int, ranks: DataFrame) -> bool | None:
                return on_step(k, ranks.join(links, "title"))

        ranks = iterate(g, start, iterations, compat, on_step=callback, checkpoint_every=checkpoint_every)
        if with_links:
            ranks = cut_lineage(ranks.join(table.select("title", F.col("kept").alias("links")), "title"))
        g.release()
        table.unpersist()
        rows.unpersist()
    return ranks, int(n_pages)


def rank_grouped_rows(
    senders: DataFrame,
    keys: list[str],
    params: DataFrame | None,
    alpha: float | None,
    iterations: int | None,
    compat: bool = False,
    resplit_kept: bool = False,
    scale_by_inv_n: bool = True,
    num_partitions: int | None = None,
    on_step: Callable[[int, DataFrame], bool | None] | None = None,
) -> DataFrame:
    """Rank many graphs at once, one per value of ``keys``.

    ``senders`` are the first step's sending rows (see :func:`senders_from_graph`);
    they should come from a written table, because every step's plan holds theirs.
    ``params`` may give per group ``alpha``, ``n_pages`` and ``steps``; missing
    ones come from ``alpha`` / ``iterations`` or, for N, from the senders'
    row count.  Returns keys, title, rank.
    """
    spark = senders.sparkSession
    n_parts = partition_count(spark, num_partitions)
    with shuffle_partitions(spark, n_parts):
        rows = keep(senders)
        table, groups = aggregate_senders(rows, keys)
        table = keep(table)
        groups = groups.withColumnRenamed("n_rows", "_rows")
        if params is not None:
            groups = groups.join(params, keys)
        if params is None or "n_pages" not in params.columns:
            groups = groups.withColumn("n_pages", F.col("_rows"))
        if params is None or "alpha" not in params.columns:
            groups = groups.withColumn("alpha", F.lit(float(alpha)))
        if params is None or "steps" not in params.columns:
            groups = groups.withColumn("steps", F.lit(int(iterations)))
        groups = groups.select(
            *keys,
            *constant_columns(F.col("alpha"), F.col("n_pages"), compat, 0),
            (F.lit(1.0) / F.col("n_pages").cast("double")).alias("inv_n"),
            F.col("steps").cast("int").alias("steps"),
        )
        # Persisted, not checkpointed: an iteration's plan holds this table
        # twice, and a re-instanced checkpoint scan would miss the caches built on it.
        groups = keep(groups)
        bounds = groups.agg(F.min("steps"), F.max("steps")).first()
        g = build_graph(table, keys, groups, 1, resplit_kept, n_parts)
        start = first_ranks(g, scale_by_inv_n=scale_by_inv_n, compat=compat)
        if bounds[1] is None:
            ranks = start.limit(0)
        else:
            varying = bounds[0] != bounds[1]
            ranks = iterate(g, start, int(bounds[1]), compat, varying_steps=varying, on_step=on_step)
        g.release()
        groups.unpersist()
        table.unpersist()
        rows.unpersist()
    return ranks.select(*keys, "title", F.col("rank_0").alias("rank"))
