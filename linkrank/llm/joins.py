"""Joins that stand a key holding a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in so many rows is dealt to several tasks; there are fewer such keys than this.
FREQUENT = 1000


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], count: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, a table with one row for each value of ``on``.

    ``count`` is a column of ``keys``: how many of the ``total`` rows have the
    value.  Rows of a frequent value are dealt to as many parts as it takes to
    make them no larger than others can be, each with a copy of its key.
    Frequent values are few whatever the size of the tables, so every task is
    told of them.  ``count`` is not part of the result.
    """
    parts = F.ceil(F.col(count) * FREQUENT / F.lit(max(total, 1))).cast("int")
    frequent = F.broadcast(keys.where(F.col(count) * FREQUENT > total).select(*on, parts.alias("_parts")))
    others = [c for c in rows.columns if c not in on]
    dealt = rows.join(frequent, on, "left").withColumn("_part", F.coalesce(F.pmod(F.xxhash64(*others), F.col("_parts")), F.lit(0)).cast("int")).drop("_parts")
    copies = keys.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1))).drop(count)
    return dealt.join(copies, [*on, "_part"]).drop("_part")
