"""Jobs over submitted runs (``rank_runs``) and their stored state (``checkpoint_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans import runs as rn
from linkrank.queries.common import table
from linkrank.session import scratch_path


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "rank_runs"), table(spark, folder, "checkpoint_lines")


def validate_run_arguments(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed arguments of every submitted run and whether it may start."""
    return rn.validate_run_arguments(table(spark, folder, "rank_runs"))


def checkpoint_status(spark: SparkSession, folder: str) -> DataFrame:
    """Complete, cut-off and finished iterations of every run with stored files."""
    return rn.checkpoint_status(*_tables(spark, folder))


def read_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stored state lines read back into title, rank and links."""
    s = rn.state_lines(table(spark, folder, "checkpoint_lines"))
    return s.select("run_id", "path", "line_no", "iteration", "title", "rank", "has_links", "links")


def checkpoint_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines that cannot be valid state."""
    return rn.checkpoint_bad_lines(table(spark, folder, "checkpoint_lines"))


def order_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's last complete iteration, ordered by rank."""
    return rn.order_stored_ranking(*_tables(spark, folder))


def sort_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Final rankings of finished runs, also written as one text file per run."""
    runs, lines = _tables(spark, folder)
    return rn.sort_ranking(runs, lines, output=scratch_path(spark, "sorted"))


def checkpoint_rank_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, total and smallest rank, and ranks below the jump floor per stored iteration."""
    out = rn.checkpoint_rank_mass(*_tables(spark, folder))
    return out.select("run_id", "iteration", "n_titles", "total_rank", "min_rank", "below_floor")


def prune_run_state(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored state files are still needed; those are written to a new folder."""
    return rn.prune_state(*_tables(spark, folder), output=scratch_path(spark, "pruned"))


def resume_run(spark: SparkSession, folder: str) -> DataFrame:
    """Finish every stopped run from its last complete iteration; new iterations are written."""
    runs, lines = _tables(spark, folder)
    out = rn.continue_runs(runs, lines, output=scratch_path(spark, "resume"))
    return out.select("run_id", "title", "rank")


def step_from_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """One more iteration for every unfinished run from its last complete iteration."""
    runs, lines = _tables(spark, folder)
    return rn.continue_runs(runs, lines, single_step=True).select("run_id", "title", "rank")
