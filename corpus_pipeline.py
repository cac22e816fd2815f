"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages in order.  Each stage's result is written as Parquet
to a new folder under the shared checkpoint folder and read again by the next,
so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import packing, quality_rules, repeats, simhash, surrogates
from linkrank.queries.common import table
from linkrank.session import written_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good(docs, table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group."""
    return simhash.first_of_groups(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes long passages that occur more than once out of the texts."""
    return _recounted(repeats.strip_repeats(docs))


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by surrogates."""
    return _recounted(surrogates.replace_personal_data(docs, surrogates.surrogate_key()))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: the token ids of every piece of every document and their place."""
    return packing.pack_documents(docs)


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` after a change of the texts, where there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", fresh_passages),
    ("personal data", private_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
