"""Headerless delimited files: tilde review files and tab-separated lexicons.

Review files are one record per line, ``~``-separated, with CSV quoting so
that a message holding ``~``, double quotes or line breaks survives a round
trip.  White space is never trimmed on either side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarmine.sources.lines import number_lines

TILDE_OPTIONS = {
    "sep": "~",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

FLAT_REVIEW_SCHEMA = "user_id string, rating string, business_id string, message string"
LABELED_SCHEMA = "rating int, message string"


def write_delimited(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write ``columns`` as headerless ``~``-separated lines with CSV quoting."""
    df.select(*columns).write.options(**TILDE_OPTIONS).mode("errorifexists").csv(path)


def read_labeled(spark: SparkSession, path: str) -> DataFrame:
    """Read ``rating~message`` files; a malformed line stops the job."""
    return (
        spark.read.schema(LABELED_SCHEMA)
        .options(**TILDE_OPTIONS)
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .csv(path)
    )


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read flat ``user~rating~business~message`` files, dropping rows without a message.

    Lines with fewer fields have no message.  An empty user id is null; any other
    number of a kept line that is not a whole number stops the job.
    """
    df = spark.read.schema(FLAT_REVIEW_SCHEMA).options(**TILDE_OPTIONS).option("multiLine", "true").csv(path)
    user = F.when(F.col("user_id") != "", whole_number("user_id", "bigint"))
    return df.where(F.col("message") != "").select(
        user.alias("user_id"), whole_number("rating", "int").alias("rating"),
        whole_number("business_id", "bigint").alias("business_id"), "message")


def whole_number(name: str, kind: str) -> Column:
    """Text column ``name`` as a number; null and other texts stop the job."""
    value = F.when(F.col(name).rlike(r"^[+-]?[0-9]+\z"), F.col(name).try_cast(kind))
    problem = F.concat(F.lit(f"{name} is not a whole number: "), F.coalesce(F.col(name), F.lit("nothing")))
    return F.coalesce(value, F.raise_error(problem).cast(kind))


def lexicon_line(columns: Sequence[str]):
    """One tab-separated text line of ``columns``; nulls become empty fields."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def write_lexicon(ranked: DataFrame, path: str, columns: Sequence[str], order: str = "rank") -> None:
    """Write headerless tab-separated lexicon lines in ``order``.

    Files are range-partitioned by the order column, so reading the part
    files in name order gives the lines in rank order.
    """
    ranked.orderBy(order).select(lexicon_line(columns).alias("value")).write.mode("errorifexists").text(path)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """A ``term<TAB>score`` lexicon file as ``term, score, line_no``; the last line of a term wins."""
    from polarmine.operators.resources import load_emoticon_lexicon

    return load_emoticon_lexicon(number_lines(spark, path))


def read_source_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """A four-field foreign lexicon file, one row per line in file order."""
    from polarmine.operators.resources import load_foreign_lexicon

    return load_foreign_lexicon(number_lines(spark, path))


def read_stem_rules(spark: SparkSession, path: str, min_count: int = 2) -> DataFrame:
    """A stemming-rule file; malformed lines are skipped and the last line of a suffix wins."""
    from polarmine.operators.resources import load_stem_rules

    return load_stem_rules(number_lines(spark, path), min_count)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word file, one word per line, as distinct non-empty ``word`` values."""
    from polarmine.operators.resources import load_stop_words

    return load_stop_words(spark.read.text(path).select(F.col("value").alias("word")))


def read_translations(spark: SparkSession, path: str) -> DataFrame:
    """Translation lines as ``line_no, line``, aligned with the lexicon by line number."""
    return number_lines(spark, path)
