"""Words and Arrow batches shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.queries.common import table


def words(text: str | None) -> list[bytes]:
    """The runs of anything but ASCII white space, as UTF-8; none for a null text."""
    return text.encode("utf-8").split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """``words`` with A-Z in lower case; other letters stay as they are."""
    return text.encode("utf-8").lower().split() if text else []


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text of ``docs``, under the names ``doc_id`` and ``text``."""
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))


def document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return text_rows(table(spark, folder, "documents"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with a number where ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in (name, *(f"{name}{i}" for i in range(len(taken) + 1))) if n.lower() not in taken)


def batch(columns: dict) -> pa.RecordBatch:
    """An Arrow batch from named lists, numpy arrays or Arrow arrays."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def longs(values) -> pa.Array:
    return pa.array(np.asarray(values, dtype=np.int64))


def some_labels(labels: DataFrame, most: int) -> DataFrame:
    """Up to ``2 * most`` rows ``doc_id, quality, place`` of labelled documents, for a join with their texts.

    Rows with the smallest hash of their id (``place``) are taken.  There are
    more than ``most``, as some of their documents may turn out to be unusable.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"), F.xxhash64("doc_id").alias("place"))
    # A bound on the hash leaves few rows to order, however many labels there are.
    share = min(1.0, 1.5 * most / max(1, known.count()))
    bound = min(2**63 - 1, int(share * 2**64) - 2**63)
    return known.where(F.col("place") <= bound).orderBy("place", "doc_id", "quality").limit(2 * most)
