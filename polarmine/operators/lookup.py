"""Looking words up in a table whose size is not known beforehand.

A small table goes to every task, so the words need no shuffle.  A larger one
is joined by word.  Texts repeat a few words without end, and texts without
words have only nulls to look up, so each word is divided into parts: its
occurrences go to ``PARTS`` places, each with a copy of its entry.  Where only
found words count, a bitmap of hashed entries first drops most of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of keys, and of all else in an entry, up to which a table is sent to every task.
SMALL_TABLE = 16 << 20
ENTRY_BYTES = 64
PARTS = 32
COUNTER_BITS = 24


def counter_of(word: str, bits: int = COUNTER_BITS) -> Column:
    """The number of a word's counter or bit, one of ``2 ** bits``; words may share it."""
    return F.xxhash64(word).bitwiseAND(F.lit((1 << bits) - 1))


def where_marked(words: DataFrame, word: str, counters: DataFrame, bits: int = COUNTER_BITS) -> DataFrame:
    """The rows of ``words`` whose word has one of the numbers in ``counters`` (column ``counter``)."""
    # 64 counters to a row: at most 2 ** (bits - 6) rows of two numbers are broadcast.
    bitmap = counters.groupBy(F.shiftright("counter", 6).alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(counter % 64 AS INT)))").alias("bits"))
    counter = counter_of(word, bits)
    found = (F.shiftright(counter, 6) == F.col("place")) & (F.getbit("bits", counter % 64) == 1)
    return words.join(F.broadcast(bitmap), found, "left_semi")


def is_small(table: DataFrame, key: str, limit: int = SMALL_TABLE) -> bool:
    size = table.agg(F.sum(F.coalesce(F.octet_length(key), F.lit(0)) + ENTRY_BYTES)).first()[0]
    return (size or 0) <= limit


def look_up(
    words: DataFrame, table: DataFrame, key: str, place: list[str], how: str = "left", small: int = SMALL_TABLE
) -> DataFrame:
    """``words`` joined with the entries of ``table`` under ``key``; ``how`` is left or inner.

    The columns ``place`` tell occurrences of a word apart, such as a document's
    id and the position in it.  Apart from ``key``, an entry has numbers only.
    """
    if is_small(table, key, small):
        return words.join(F.broadcast(table), key, how)
    if how == "inner":
        words = where_marked(words, key, table.select(counter_of(key).alias("counter")))
    parted = words.withColumn("_part", F.pmod(F.xxhash64(*place), F.lit(PARTS)).cast("int"))
    # Spark takes the copies for one table's size and would broadcast them all; the hint rules that out.
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).hint("merge")
    return parted.join(copies, [key, "_part"], how).drop("_part")
