"""The review corpus and its text analysis.

``analyse`` adds the analysed forms of a text column in one projection:

    words     lower-case letter-and-digit tokens
    filtered  words without stop words (order and repeats kept)
    stems     each filtered word stemmed once
    bigrams   adjacent stems joined by a space
    terms     stems followed by bigrams

All of it is row-local, so analysing a corpus costs one pass over it and no
shuffle.  Only the deduplication of the archive shuffles, keyed by
``review_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarmine.functions.arrays import explode_elements
from polarmine.functions import stemming, text
from polarmine.operators.resources import TextResources


def dedupe_reviews(archive: DataFrame, key: str = "review_id", columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``, with ``columns`` (all columns when omitted).

    Rows repeated under one key are identical copies (overlapping exports,
    redeliveries), so ``distinct`` over any projection that keeps the key
    leaves exactly one row per key.  Projecting first keeps columns a job
    does not read (above all the message text) out of the shuffle.  It
    plans as a hash aggregation with map-side combining; keeping the first
    row per key instead would sort both sides of the shuffle.
    """
    if columns is not None:
        archive = archive.select(key, *[c for c in columns if c != key])
    return archive.distinct()


def review_corpus(archive: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated reviews that have a message (possibly empty)."""
    if columns is not None and "message" not in columns:
        columns = [*columns, "message"]
    return dedupe_reviews(archive.where(F.col("message").isNotNull()), columns=columns)


def tokenize_reviews(df: DataFrame, text_col: str = "message") -> DataFrame:
    return df.withColumn("words", text.tokenize(text_col))


def analyse(
    df: DataFrame, resources: TextResources, text_col: str = "message", drop_empty: bool = False
) -> DataFrame:
    """Add ``words``, ``filtered``, ``stems``, ``bigrams`` and ``terms``.

    With ``drop_empty`` rows without stems are removed; the test runs on the
    filtered words (stemming maps words one to one), before stemming.
    """
    staged = df.withColumn("words", text.tokenize(text_col))
    staged = staged.withColumn("filtered", text.remove_stop_words("words", resources.stop_words))
    if drop_empty:
        staged = staged.where(F.size("filtered") > 0)
    staged = staged.withColumn("stems", stemming.stem_array("filtered", resources.rules, resources.vowels))
    staged = staged.withColumn("bigrams", text.bigrams("stems"))
    return staged.withColumn("terms", F.concat("stems", "bigrams"))


def filtered_words(df: DataFrame, resources: TextResources, text_col: str = "message") -> DataFrame:
    """Add ``filtered``: the tokens of ``text_col`` without stop words."""
    staged = df.withColumn("_words", text.tokenize(text_col))
    return staged.withColumn("filtered", text.remove_stop_words("_words", resources.stop_words)).drop("_words")


def analyse_stems(df: DataFrame, resources: TextResources, text_col: str = "message") -> DataFrame:
    """Add only ``stems``."""
    staged = filtered_words(df, resources, text_col)
    return staged.withColumn("stems", stemming.stem_array("filtered", resources.rules, resources.vowels)).drop(
        "filtered"
    )


def drop_empty_documents(df: DataFrame, stems_col: str = "stems") -> DataFrame:
    """Remove rows with no stems left, even if they hold emoticons."""
    return df.where(F.size(stems_col) > 0)


def non_empty_stems(df: DataFrame, resources: TextResources, text_col: str = "message") -> DataFrame:
    """Add ``stems`` and keep rows that have at least one.

    Stemming maps words one to one, so the emptiness test runs on the
    filtered words, before the more expensive stemming.
    """
    staged = filtered_words(df, resources, text_col).where(F.size("filtered") > 0)
    return staged.withColumn("stems", stemming.stem_array("filtered", resources.rules, resources.vowels)).drop(
        "filtered"
    )


def stem_by_dictionary(
    df: DataFrame, id_col: str, words_col: str, rules: DataFrame, vowels: str = stemming.DEFAULT_VOWELS
) -> DataFrame:
    """Stem ``words_col`` through a join with the rule table instead of inlining it.

    For rule tables too large to inline.  Distinct words are stemmed once
    (``stemming.stem_dictionary``); occurrences are then joined to that
    dictionary and regrouped per row in position order.  Returns ``id_col``
    and ``stems``; rows with no words get an empty array.
    """
    occurrences = explode_elements(df, words_col, "word", [id_col], pos="pos")
    dictionary = stemming.stem_dictionary(occurrences.select("word").distinct(), rules, "word", vowels)
    stemmed = occurrences.join(dictionary, "word").groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("pos", "stem"))).alias("p")
    )
    return df.select(id_col).join(stemmed, id_col, "left").select(
        id_col, F.coalesce(F.transform("p", lambda s: s["stem"]), text.empty_strings()).alias("stems")
    )


def remove_stop_words_by_join(df: DataFrame, id_col: str, words_col: str, stop_words: DataFrame) -> DataFrame:
    """Drop stop words through an anti join instead of an inlined set.

    For stop lists too large to inline.  Word occurrences are exploded with
    their positions, stop words (lower-cased, so the test ignores case) are
    removed with a left anti join, and the survivors are regrouped per row
    in position order.  Returns ``id_col`` and ``filtered``; rows that lose
    every word get an empty array.
    """
    occurrences = explode_elements(df, words_col, "word", [id_col], pos="pos")
    listed = stop_words.where(F.col("word").isNotNull() & (F.col("word") != "")).select(
        F.lower("word").alias("word")
    ).distinct()
    kept = occurrences.join(listed, "word", "left_anti").groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("p")
    )
    return df.select(id_col).join(kept, id_col, "left").select(
        id_col, F.coalesce(F.transform("p", lambda s: s["word"]), text.empty_strings()).alias("filtered")
    )
