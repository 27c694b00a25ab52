"""Gapless positions in a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range-partitioned and sorted (``orderBy``),
materialised with a reliable checkpoint so that both passes below see the
same partitions, and numbered as ``offset(partition) + index in partition``.
The offsets come from a one-row-per-partition count, so only a table the
size of the partition count ever meets in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarmine.session import ensure_checkpoint_dir


def dense_index(df: DataFrame, order: list[Column], out: str, start: int = 0) -> DataFrame:
    """Add ``out``: ``start`` for the first row of ``order``, then +1 per row."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    numbered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # monotonically_increasing_id is (partition << 33) + index within partition.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_offset") + local + F.lit(start)).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )
