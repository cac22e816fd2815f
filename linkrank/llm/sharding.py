"""Deals documents to shards of limited size by extendible hashing.

A directory maps prefixes of the documents' hashes to shards.  It starts with
one shard for everything; only shards above the limit are split, each on one
more bit.  Adding documents later splits the shards that overflow and leaves
the others as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linkrank.llm.text import free_name
from linkrank.queries.common import table
from linkrank.session import scratch_path, written_table

SHARD_BYTES = 64 << 20
BITS = 128
#: Bits looked at with one pass over the sizes.
AHEAD = 4
#: Largest directory sent to every executor, in shards; at most 128 digits each.
BROADCAST = 200_000


def hash_bits(ident: Column, row: Column) -> Column:
    """128 binary digits: first those of the id's hash, then those of the row's, which tell repeated ids apart."""
    digits = lambda *c: F.lpad(F.bin(F.xxhash64(*c)), 64, "0")
    return F.concat(digits(ident), digits(row))


def build_directory(sizes: DataFrame, limit: int) -> list[str]:
    """The hash prefixes that get a shard of their own.

    ``sizes`` has the columns ``bits`` and ``n_bytes``.  Only sums per prefix
    come to the driver, a few for every shard.
    """
    done, todo, depth = [], None, 0
    while depth < BITS and (todo is None or todo):
        depth += AHEAD
        rows = sizes
        if todo is not None:
            above = sizes.sparkSession.createDataFrame([(p,) for p in todo], "above string")
            rows = sizes.join(above, F.substring("bits", 1, depth - AHEAD) == F.col("above"), "left_semi")
        sums = {r["prefix"]: r["n"] for r in rows.groupBy(F.substring("bits", 1, depth).alias("prefix")).agg(F.sum("n_bytes").alias("n")).collect()}
        splitting = [""] if todo is None else todo
        for k in range(depth - AHEAD, depth + 1):
            level: dict[str, int] = {}
            for prefix, n in sums.items():
                level[prefix[:k]] = level.get(prefix[:k], 0) + n
            fits = {p for p in splitting if level.get(p, 0) <= limit}
            done += sorted(fits)
            splitting = [p for p in splitting if p not in fits]
            if k < depth:
                splitting = [p + bit for p in splitting for bit in "01"]
        todo = splitting
    return done + (todo or [])


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (of the UTF-8 text; null: 0) and ``shard``, the hash prefix it is filed under.

    No shard holds more than ``limit`` bytes, but for a single document that is
    longer; it has a shard of its own or shares it with empty ones.  Repeated
    ids may be spread over several shards.  A table that fits has one shard,
    with an empty prefix.
    """
    sizes = written_table(docs.select(*_facts(id_col, text_col)), "sizes")
    return _file(sizes, build_directory(_with_bits(sizes), limit)).select("doc_id", "n_bytes", "shard")


def _facts(id_col: str, text_col: str) -> list[Column]:
    """What a row is filed by; its number only matters where an id's rows exceed a shard."""
    size = F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)).cast("long")
    return [F.col(f"`{id_col}`").alias("doc_id"), size.alias("n_bytes"), F.monotonically_increasing_id().alias("row")]


def _with_bits(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bits", hash_bits(F.col("doc_id"), F.col("row")))


def _file(rows: DataFrame, prefixes: list[str]) -> DataFrame:
    """Adds ``shard`` to rows with the columns of :func:`_facts`."""
    shards = rows.sparkSession.createDataFrame([(p,) for p in prefixes], "shard string")
    if len(prefixes) <= BROADCAST:
        shards = F.broadcast(shards)
    depths = F.array(*(F.lit(d) for d in sorted({len(p) for p in prefixes})))
    found = _with_bits(rows).withColumn("depth", F.explode(depths)).withColumn("shard", F.expr("substring(bits, 1, depth)"))
    return found.join(shards, "shard").where(F.length("shard") == F.col("depth"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes every row of ``docs`` once, to one folder per shard under ``path``, and returns the assignment.

    Null and repeated ids are kept, as each row carries its own shard.  ``docs``
    is read twice and should be a stored table.  The assignment is read from
    the shards themselves.
    """
    sizes = written_table(docs.select(*_facts(id_col, text_col)), "sizes")
    rows, name = docs.select(F.struct("*").alias("doc"), *_facts(id_col, text_col)), free_name(docs, "shard")
    found = _file(rows, build_directory(_with_bits(sizes), limit))
    # Folder names need a value where the prefix is empty.
    found.select("doc.*", F.concat(F.lit("p"), "shard").alias(name)).repartition(name).write.partitionBy(name).parquet(path)
    written = docs.sparkSession.read.schema(StructType([*docs.schema, StructField(name, StringType())])).parquet(path)
    return written.select(*_facts(id_col, text_col)[:2], F.substring(name, 2, BITS).alias("shard"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents to shards of at most 64 MB of text and tells the shard of each."""
    return write_shards(table(spark, folder, "documents"), scratch_path(spark, "shards"))
