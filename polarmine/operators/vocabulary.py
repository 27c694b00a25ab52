"""Term counts, vocabulary pruning and dense term ids, and bag-of-words encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarmine.functions.arrays import explode_elements
from polarmine.operators.lookup import COUNTER_BITS, counter_of, look_up, where_marked
from polarmine.operators.ordering import dense_index


def term_counts(df: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Total occurrences of each term (occurrences, not documents)."""
    return explode_elements(df, terms_col, "term").groupBy("term").agg(
        F.count(F.lit(1)).alias("freq")
    )


def candidate_terms(df: DataFrame, min_count: int, terms_col: str = "terms", counter_bits: int = COUNTER_BITS) -> DataFrame:
    """The occurrences, as rows ``term``, of all terms that may occur ``min_count`` times or more.

    A first pass counts hashes of terms in ``2 ** counter_bits`` counters.  A term
    whose counter stays below ``min_count`` is rare for certain, so only the others
    need to be exchanged by their text.  Most bigrams are such rare terms.  With more
    distinct terms than counters fewer are recognised, which costs time and no term.
    """
    terms = explode_elements(df, terms_col, "term")
    counter = counter_of("term", counter_bits).alias("counter")
    reached = terms.groupBy(counter).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    return where_marked(terms, "term", reached, counter_bits)


def prune_vocabulary(
    counts: DataFrame, stop_words: DataFrame, min_len: int = 2, min_count: int = 3
) -> DataFrame:
    """Keep frequent terms of at least ``min_len`` code points that are not stop words.

    Stop words are tested again here, by exact equality with the stored
    values, because stems and bigrams can look like stop words.
    """
    frequent = counts.where((F.col("freq") >= min_count) & (F.char_length("term") >= min_len))
    listed = stop_words.select(F.col("word").alias("term")).distinct()
    return frequent.join(listed, "term", "left_anti")


def index_vocabulary(pruned: DataFrame) -> DataFrame:
    """Add a dense 0-based ``term_id`` by frequency descending, then term."""
    return dense_index(pruned, [F.col("freq").desc(), F.col("term").asc()], "term_id", start=0)


def build_vocabulary(
    df: DataFrame, stop_words: DataFrame, terms_col: str = "terms", min_count: int = 3, stored: bool = False
) -> DataFrame:
    """``term, freq, term_id`` from the terms of ``df``.

    Where ``df`` is ``stored`` and so cheap to read twice, a first pass sorts out the
    terms that are rare for certain.
    """
    if stored:
        candidates = candidate_terms(df, min_count, terms_col)
        counts = candidates.groupBy("term").agg(F.count(F.lit(1)).alias("freq"))
    else:
        counts = term_counts(df, terms_col)
    return index_vocabulary(prune_vocabulary(counts, stop_words, min_count=min_count)).select("term", "freq", "term_id")


def bag_of_words(df: DataFrame, id_col: str, vocabulary: DataFrame, terms_col: str = "terms") -> DataFrame:
    """``id, term_ids``: ascending distinct vocabulary ids per row (empty when none).

    Each row also lists the empty string, which is no term but is looked up like one, so
    rows without known terms come through the one pass as well.
    """
    mark = vocabulary.sparkSession.range(1).select(F.lit("").alias("term"), F.lit(None).cast("int").alias("term_id"))
    entries = vocabulary.select("term", "term_id").where("term != ''").unionByName(mark)
    listed = F.concat(F.coalesce(F.array_remove(F.array_distinct(terms_col), ""), F.array().cast("array<string>")), F.array(F.lit("")))
    found = look_up(explode_elements(df, listed, "term", [id_col]), entries, "term", [id_col], "inner")
    grouped = found.groupBy(id_col).agg(
        F.array_sort(F.collect_list("term_id")).alias("term_ids"), F.count_if(F.col("term_id").isNull()).cast("int").alias("_rows"))
    ids = F.when(F.col(id_col).isNotNull(), F.col("term_ids")).otherwise(F.array().cast("array<int>"))
    return grouped.select(id_col, F.explode(F.array_repeat(ids, F.col("_rows"))).alias("term_ids"))
