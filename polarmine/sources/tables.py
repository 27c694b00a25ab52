"""Typed Parquet tables of the review domain.

Each table is read with its explicit schema (never inferred), so a column
that drifts in type fails at the scan instead of deep inside a job, and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

REVIEW_STRUCT = "struct<review_date:string,user_id:bigint,rating:string,message:string>"

SCHEMAS = {
    "business_dump": (
        f"business_id bigint, name string, category string, cities array<string>, "
        f"reviews array<{REVIEW_STRUCT}>"
    ),
    "review_archive": "review_id bigint, user_id bigint, rating int, business_id bigint, message string",
    "review_dates": "review_id bigint, review_date string",
    "comment_stream": (
        "comment_id bigint, sent_at timestamp, received_at timestamp, channel string, message string"
    ),
    "stop_words": "word string",
    "stem_rule_lines": "line_no bigint, line string",
    "emoticon_lines": "line_no bigint, line string",
    "foreign_lexicon_lines": "line_no bigint, line string",
    "translation_lines": "line_no bigint, line string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def table_state(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """A digest of the tables' files, their sizes and times; it changes whenever a table does.

    Only the file system is asked; no table is read.
    """
    conf, found = spark.sparkContext._jsc.hadoopConfiguration(), []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:32]


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
