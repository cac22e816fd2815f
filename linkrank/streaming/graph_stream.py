"""Streaming jobs over dump lines as their files arrive.

The input is a streaming DataFrame of dump lines (``line_id, dump_file,
byte_offset, loaded_at, value``), for example a file source over the folder
deliveries land in.  Each line is parsed on its own, so results do not depend
on how lines are cut into micro-batches.  Every job keeps its progress in a
checkpoint location and can be stopped and restarted without losing or
repeating lines, and none of them deletes anything:

* ``start_build_graph`` writes each line once through the file sink (whose
  commit log makes the output exactly-once) into one table partitioned by
  ``kind``: ``page`` rows form the graph, ``malformed`` rows the quarantine;
* ``start_quarantine`` writes only the malformed lines, also through the file sink;
* ``start_count_pages`` keeps N and the malformed count in streaming state and
  appends the running row after every batch;
* ``start_upsert_graph`` merges every batch into a title-keyed page table,
  which :func:`linkrank.plans.revisions.read_page_table` reads.

A batch replayed after a failure appends the same rows again, which the
readers collapse: the count reader takes one row of the latest batch, and
the page table keeps the newest row per title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.text import links_of
from linkrank.operators.extract import classify_lines
from linkrank.plans.revisions import add_revisions, revision_rows

LINE_SCHEMA = "line_id bigint, dump_file string, byte_offset bigint, loaded_at timestamp, value string"


def read_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Dump lines from Parquet files arriving in ``landing``, oldest files first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _classified(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines.select("line_id", "dump_file", "byte_offset", "value"))
    return c.select(
        "line_id",
        "dump_file",
        "byte_offset",
        "title",
        F.when(F.col("reason").isNull(), links_of(F.col("body"))).alias("links"),
        "reason",
    )


def start_build_graph(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse arriving lines once; page rows and malformed lines go to one exactly-once table."""
    parsed = _classified(lines).select(
        "line_id",
        "title",
        "links",
        "dump_file",
        "byte_offset",
        "reason",
        F.when(F.col("reason").isNull(), F.lit("page")).otherwise(F.lit("malformed")).alias("kind"),
    )
    writer = (
        parsed.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .partitionBy("kind")
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_graph_table(spark: SparkSession, output: str) -> DataFrame:
    """Graph rows ``line_id, title, links`` written by :func:`start_build_graph`."""
    return spark.read.parquet(output).where(F.col("kind") == "page").select("line_id", "title", "links")


def read_quarantine_table(spark: SparkSession, output: str) -> DataFrame:
    """Malformed lines ``line_id, dump_file, byte_offset, reason`` written by :func:`start_build_graph`."""
    return (
        spark.read.parquet(output)
        .where(F.col("kind") == "malformed")
        .select("line_id", "dump_file", "byte_offset", "reason")
    )


def start_quarantine(lines: DataFrame, quarantine_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Divert malformed lines to a quarantine table through the exactly-once file sink."""
    bad = classify_lines(lines.select("line_id", "dump_file", "byte_offset", "value")).where(
        F.col("reason").isNotNull()
    )
    writer = (
        bad.select("line_id", "dump_file", "byte_offset", "reason")
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_count_pages(lines: DataFrame, counts_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the running N and malformed-line count; each batch writes the current row."""
    ok = F.col("reason").isNull()
    counts = classify_lines(lines.select("value")).agg(
        F.count(F.when(ok, 1)).alias("n_pages"), F.count(F.when(~ok, 1)).alias("n_malformed")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(counts_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_running_count(spark: SparkSession, counts_path: str) -> DataFrame:
    """The latest running count row written by :func:`start_count_pages`."""
    rows = spark.read.parquet(counts_path)
    latest = rows.agg(F.max("batch_id")).scalar()
    return rows.where(F.col("batch_id") == latest).select("n_pages", "n_malformed").limit(1)


def start_upsert_graph(lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge every batch into the page table at ``table_path``; no state is kept between batches."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_revisions(batch, table_path)

    writer = revision_rows(lines).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
