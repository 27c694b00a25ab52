"""Exact deduplication by a tree of merged digest runs.

Documents are dealt to ``fan_in ** levels`` runs.  A run is sorted by digest and
holds each digest once, with its smallest document id and its number of rows.
In every round ``fan_in`` neighbouring runs meet in one exchange, each task sorts
the stretch of digests that it gets from them into one, and equal neighbours become
one entry, until one run is left.  A digest counts as equal only if SHA-256, xxHash64 and the
length of the normalised text all agree, so each round verifies the ids that
it retains.  The outcome travels back through the first runs: a text with any
number of copies is spread over all runs and never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarmine.llm.tables import written

KEY = ["sha", "check", "length"]
# Runs of white space other than a single space; a single space stays as it is.
WHITE_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_RUNS, " ")


def merge_equal(entries: DataFrame) -> DataFrame:
    """One entry for each digest of a run, with the smallest id.

    Spark cannot update a struct such as ``least`` in a hash table, so it sorts the
    entries and merges neighbours, before the exchange and after it.
    """
    return entries.groupBy("run", *KEY).agg(F.min("least").alias("least"), F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, fan_in: int = 64, levels: int = 2) -> DataFrame:
    """Group the documents whose normalised texts are identical.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256`` with one row per document.
    The smallest id of a group stays.  Null texts are equal to empty ones.  Rows
    that repeat both id and text give one row and count in ``group_size``.  A
    null id stays only where its whole group has no id.
    """
    text = normalised(F.col("text"))
    digests = docs.select(
        "doc_id",
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("sha"),
        F.xxhash64(text).alias("check"),
        F.length(text).alias("length"),
        F.pmod(F.xxhash64("doc_id"), F.lit(fan_in ** levels)).cast("int").alias("run"),
    )
    members = written(digests.groupBy("run", *KEY, "doc_id").agg(F.count(F.lit(1)).alias("copies")), "digest-runs")

    entries = members.select("run", *KEY, F.struct(F.isnull("doc_id").alias("missing"), "doc_id").alias("least"), "copies")
    first = merge_equal(entries)
    merged = first
    for _ in range(levels):
        merged = merge_equal(merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")))
    outcome = merged.select(*KEY, F.col("least.doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    by_run = first.select("run", *KEY).join(outcome, KEY)
    return members.join(by_run, ["run", *KEY]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
