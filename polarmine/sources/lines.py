"""Numbered text lines: 0-based line numbers in file order, computed in parallel.

A text scan reads each file split sequentially in one task, so within a
split ``monotonically_increasing_id`` grows with the line position.  Each
line's number is the number of lines in earlier splits (files in name order,
splits by byte offset) plus its index inside its own split.  Only one row
per split is aggregated in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text under ``path`` as ``line_no bigint, line string``."""
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    per_split = raw.groupBy("_file", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return raw.join(F.broadcast(offsets), ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint").alias("line_no"), "line"
    )
