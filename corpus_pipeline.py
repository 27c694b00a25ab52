"""Preparation of a document corpus for training, from raw rows to packed sequences.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with the columns unchanged; the last one returns packed pieces.
Between stages the documents are written, so each stage starts from files.
Null and empty texts fail the quality rules.  Rows that repeat an id and a text
are one document.  Ids may be null or repeated with other texts: deduplication sees a
key of the whole row in place of the id, so each decision stays with its row.  The
stages before it decide on each row as they read it and move no texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarmine.llm import exact_dedup, jobs, near_duplicates, packing, quality_classifier, quality_rules
from polarmine.llm.tables import read, unused_name, written


def row_key() -> Column:
    """64 bits of hash of a document's id, text and language."""
    return F.xxhash64("doc_id", F.col("text").isNull(), "text", "lang")


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with their keys as ids."""
    return docs.select(row_key().alias("doc_id"), "text", "lang")


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose key is a ``doc_id`` of ``kept``."""
    name = unused_name(docs, "kept_key")
    keys = kept.select(F.col("doc_id").alias(name)).distinct()
    return docs.join(keys, row_key() == F.col(name), "left_semi")


def one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Of each group the document with the smallest id; ``groups`` has ``doc_id``, a key, and ``grp``."""
    members = docs.select(row_key().alias("key"), F.col("doc_id").alias("id")).join(
        groups.select(F.col("doc_id").alias("key"), "grp").distinct(), "key")
    first = members.groupBy("grp").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first"))
    return only(docs, first.select(F.col("first.key").alias("doc_id")))


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.passing(docs)


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learns from the labelled documents among those that have come this far."""
    labels = read(spark, folder, "labels").where(~jobs.held_out())
    model = quality_classifier.learn_quality(docs, labels)
    return quality_classifier.select_good(docs, model)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = exact_dedup.exact_duplicates(keyed(docs))
    return one_of_each(docs, found.withColumnRenamed("keep_id", "grp")).dropDuplicates(["doc_id", "text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each component of linked documents the one with the smallest id stays."""
    found = near_duplicates.near_duplicates(keyed(docs))
    return one_of_each(docs, found.withColumnRenamed("component_id", "grp"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_classifier),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
