"""Make packed training sequences of a document collection, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables; its result is written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from malltide.llm.common import stored
from malltide.llm.line_dedup import remove_repeated_passages
from malltide.llm.mixing import copies_in_mix, mix_sources
from malltide.llm.packing import pack_documents
from malltide.llm.quality_net import id_remainder, rate_quality
from malltide.llm.shingle_join import keep_one_of_each_group
from malltide.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier rates as good, learnt from the labels outside the held-out fold.

    All documents stay if those labels do not show both good and bad ones to learn from.
    """
    labels = read_table(spark, sf_dir, "labels").where(id_remainder(4) != 2)
    shown = docs.where("length(text) > 0").select("doc_id").join(labels.where("quality in (0, 1)"), "doc_id")
    if shown.select("quality").distinct().count() < 2:
        return docs
    return rate_quality(docs, labels).where("predicted = 1").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    cleaned = remove_repeated_passages(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return copies_in_mix(mix_sources(docs)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
