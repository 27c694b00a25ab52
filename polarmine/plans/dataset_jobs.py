"""Jobs that type, flatten, deduplicate, validate and split the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarmine.operators import corpus, dataset
from polarmine.plans.context import SHARED_VIEWS_SQL, Context
from polarmine.session import new_run_dir
from polarmine.sources import delimited


def ingest_business_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Type ratings of the business export; quarantine unreadable ones.

    Writes the typed businesses and the quarantined reviews (business id,
    position, raw rating text) as tables and returns the typed businesses.
    """
    dump = Context(spark, folder).tables.business_dump
    out = new_run_dir(spark, "ingest_business_dump")
    dataset.quarantined_reviews(dump).write.parquet(f"{out}/quarantine")
    dataset.type_businesses(dump).write.parquet(f"{out}/businesses")
    return spark.read.parquet(f"{out}/businesses")


def write_flat_reviews(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Flatten the export, write its review files and return the rows and the folder of the files."""
    dump = Context(spark, folder).tables.business_dump
    out = new_run_dir(spark, "flatten_dump_reviews")
    dataset.quarantined_reviews(dump, distinct_rows=True).write.parquet(f"{out}/quarantine")
    flat = dataset.flatten_reviews(dump)
    flat.write.parquet(f"{out}/flat")
    written = spark.read.parquet(f"{out}/flat")
    delimited.write_delimited(written, f"{out}/reviews", ["user_id", "rating", "business_id", "message"])
    return written, f"{out}/reviews"


def flatten_dump_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned review per row, written as ``user_id~rating~business_id~message`` files."""
    return write_flat_reviews(spark, folder)[0]


def read_flat_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reviews with a message, read back from the flat review files."""
    return delimited.read_reviews(spark, write_flat_reviews(spark, folder)[1])


def dedupe_review_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive with one row per review_id, written as a table."""
    archive = Context(spark, folder).tables.review_archive
    out = new_run_dir(spark, "dedupe_review_archive")
    corpus.dedupe_reviews(archive).write.parquet(out)
    return spark.read.parquet(out)


def quarantine_flat_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews the polarity jobs must skip (no message, bad rating), written as a table."""
    archive = Context(spark, folder).tables.review_archive
    out = new_run_dir(spark, "quarantine_flat_reviews")
    # Only whether the message is empty travels through the dedup, not the text.
    flagged = archive.select("review_id", "rating", (F.col("message").isNull() | (F.col("message") == "")).alias("no_message"))
    dataset.quarantine_flat_reviews(corpus.dedupe_reviews(flagged)).write.parquet(out)
    return spark.read.parquet(out)


def write_split(ctx: Context) -> tuple[DataFrame, str]:
    """Split the archive and write ``training`` and ``validation`` as rating~message files."""
    out = new_run_dir(ctx.spark, "split_review_dataset")
    ctx.split_reviews().select("review_id", "rating", "message", "split").write.parquet(f"{out}/split")
    split = ctx.spark.read.parquet(f"{out}/split")
    for name in ("training", "validation"):
        delimited.write_delimited(split.where(F.col("split") == name), f"{out}/{name}", ["rating", "message"])
    return split, out


def split_review_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Stratified training and validation sets of polar reviews."""
    return write_split(Context(spark, folder))[0]


def read_labeled_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the split, then read both folders back as typed rows, failing fast."""
    _, out = write_split(Context(spark, folder))
    parts = [
        delimited.read_labeled(spark, f"{out}/{name}").select(F.lit(name).alias("split"), "rating", "message")
        for name in ("training", "validation")
    ]
    checked = parts[0].unionByName(parts[1])
    return checked.select(
        "split",
        "rating",
        F.when(F.col("message").isNotNull(), F.col("message"))
        .otherwise(F.raise_error(F.lit("labelled line without a message field")))
        .alias("message"),
    )


def business_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Flat business directory (trimmed name and category, cities joined), written as a table."""
    dump = Context(spark, folder).tables.business_dump
    out = new_run_dir(spark, "business_directory")
    dataset.business_table(dump).write.parquet(out)
    return spark.read.parquet(out)


def select_polar_reviews(spark: SparkSession, folder: str) -> DataFrame:
    archive = Context(spark, folder).tables.review_archive
    kept = corpus.dedupe_reviews(archive.where("message IS NOT NULL AND message != ''"), columns=["rating"])
    return dataset.select_polar_reviews(kept).select("review_id", "rating", "stratum")


def label_reviews(spark: SparkSession, folder: str) -> DataFrame:
    archive = Context(spark, folder).tables.review_archive
    return dataset.binarize_rating(corpus.dedupe_reviews(archive, columns=["rating"])).select("review_id", "rating", "label")


# Reference SQL (DuckDB) stating what each job returns.
_RATING_SQL = """CASE WHEN {r} IS NULL OR regexp_replace({r}, '^\\s+|\\s+$', '', 'g') = '' THEN -1
     WHEN regexp_matches(regexp_replace({r}, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace({r}, '^\\s+|\\s+$', '', 'g') AS INT) END"""

INGEST_BUSINESS_DUMP_SQL = f"""
WITH typed AS (
  SELECT business_id, name, category, coalesce(cities, []) AS cities,
         list_transform(coalesce(reviews, []), lambda x: {{'review_date': x.review_date, 'user_id': x.user_id,
             'rating': {_RATING_SQL.format(r="x.rating")}, 'message': x.message}}) AS all_reviews
  FROM business_dump
)
SELECT business_id, name, category, cities, list_filter(all_reviews, lambda x: x.rating IS NOT NULL) AS reviews,
       CAST(len(all_reviews) - len(list_filter(all_reviews, lambda x: x.rating IS NOT NULL)) AS INT) AS bad_reviews
FROM typed
"""
FLATTEN_DUMP_REVIEWS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM business_dump WHERE len(reviews) > 0),
e AS (SELECT business_id, unnest(generate_series(0, len(reviews) - 1)) AS review_pos, reviews FROM b),
r AS (SELECT business_id, review_pos, reviews[review_pos + 1] AS x FROM e),
t AS (
  SELECT business_id, CAST(review_pos AS INT) AS review_pos, x.user_id AS user_id,
         {_RATING_SQL.format(r="x.rating")} AS rating,
         array_to_string(list_transform(string_split(coalesce(x.message, ''), chr(10)),
             lambda p: regexp_replace(regexp_replace(p, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[\\x00-\\x1f]', '', 'g')),
             '') AS message
  FROM r
)
SELECT * FROM t WHERE rating IS NOT NULL
"""
READ_FLAT_REVIEWS_SQL = f"SELECT user_id, rating, business_id, message FROM ({FLATTEN_DUMP_REVIEWS_SQL}) WHERE message <> ''"
DEDUPE_REVIEW_ARCHIVE_SQL = "SELECT DISTINCT review_id, user_id, rating, business_id, message FROM review_archive"
QUARANTINE_FLAT_REVIEWS_SQL = """
SELECT review_id, rating,
       CASE WHEN message IS NULL OR message = '' THEN 'no_message' ELSE 'bad_rating' END AS reason
FROM (SELECT DISTINCT * FROM review_archive)
WHERE message IS NULL OR message = '' OR NOT (rating = -1 OR rating BETWEEN 1 AND 5)
"""
SPLIT_REVIEW_DATASET_SQL = SHARED_VIEWS_SQL + "SELECT review_id, rating, message, split FROM split"
READ_LABELED_SETS_SQL = SHARED_VIEWS_SQL + "SELECT split, rating, message FROM split"
BUSINESS_DIRECTORY_SQL = """
SELECT business_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
       regexp_replace(category, '^\\s+|\\s+$', '', 'g') AS category,
       coalesce(array_to_string(cities, ' '), '') AS cities
FROM (SELECT DISTINCT * FROM business_dump)
"""
SELECT_POLAR_REVIEWS_SQL = SHARED_VIEWS_SQL + "SELECT review_id, rating, stratum FROM polar"
LABEL_REVIEWS_SQL = """
SELECT review_id, rating, CAST(CASE WHEN rating > 3 THEN 1 ELSE 0 END AS DOUBLE) AS label
FROM (SELECT DISTINCT * FROM review_archive)
"""
