"""Reporting jobs: per-business and per-category summaries, sketches, crosstabs.

Aggregations are keyed so that map-side partial aggregation absorbs skew:
reviews are reduced per business before any join with the business table,
and top-k lists are cut before the shuffle (Spark pushes a partial
``WindowGroupLimit`` below the exchange for ``rank <= k`` filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarmine.functions.arrays import explode_elements
from polarmine.functions import text
from polarmine.operators import corpus, dataset, features
from polarmine.plans.context import SHARED_VIEWS_SQL, Context

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Frequent-items sketch: items kept per partial sketch, and the reporting cut.
FREQUENT_ITEMS_TRACKED = 100_000
FREQUENT_TOP_K = 2_000
FREQUENT_SHARE = 0.001
# Quantile sketch accuracy: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _polarity_counts(rating: str = "rating") -> list:
    r = F.col(rating)
    return [
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(r.between(1, 5)).alias("rated"),
        F.sum(F.when(r.between(1, 5), r)).alias("_rating_sum"),
        F.count_if(r.isin(4, 5)).alias("positives"),
        F.count_if(r.isin(1, 2)).alias("negatives"),
        F.count_if(r == -1).alias("unrated"),
    ]


def _share(pos: str = "positives", neg: str = "negatives"):
    return F.try_divide(F.col(pos).cast("double"), (F.col(pos) + F.col(neg)).cast("double")).alias("positive_share")


def business_polarity_summary(spark: SparkSession, folder: str) -> DataFrame:
    reviews = corpus.dedupe_reviews(Context(spark, folder).tables.review_archive, columns=["business_id", "rating"])
    agg = reviews.groupBy("business_id").agg(*_polarity_counts())
    return agg.select(
        "business_id", "reviews", "rated",
        F.try_divide(F.col("_rating_sum").cast("double"), F.col("rated").cast("double")).alias("mean_rating"),
        "positives", "negatives", _share(),
    )


def category_polarity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: businesses, reviews, positives, negatives, unrated, positive share.

    Reviews are first reduced to one row per business, so a business far
    larger than the rest costs one row in the join with the business table.
    """
    ctx = Context(spark, folder)
    reviews = corpus.dedupe_reviews(ctx.tables.review_archive, columns=["business_id", "rating"])
    per_business = reviews.groupBy("business_id").agg(
        *_polarity_counts()
    )
    categories = dataset.business_categories(ctx.tables.business_dump)
    keyed = per_business.join(categories, "business_id", "left").withColumn(
        "category", F.coalesce("category", F.lit("unknown"))
    )
    agg = keyed.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("reviews", "positives", "negatives", "unrated")],
    )
    return agg.select("category", "businesses", "reviews", "positives", "negatives", "unrated", _share())


def top_terms_per_business(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent stems of each business, ties by term."""
    ctx = Context(spark, folder)
    stems = corpus.analyse_stems(ctx.corpus("business_id").select("business_id", "message"), ctx.text)
    counts = explode_elements(stems, "stems", "term", ["business_id"]).groupBy("business_id", "term").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    order = Window.partitionBy("business_id").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("business_id", F.col("rank").cast("int"), "term", "occurrences")


def emoticon_rating_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    per_review = features.emoticon_features(ctx.corpus("rating").select("rating", "message"), ctx.emoticon_sets)
    return per_review.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("pos_emoticons") > 0).alias("reviews_pos"),
        F.count_if(F.col("neg_emoticons") > 0).alias("reviews_neg"),
        F.sum("pos_emoticons").cast("bigint").alias("pos_emoticons"),
        F.sum("neg_emoticons").cast("bigint").alias("neg_emoticons"),
    )


def comment_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: comments, late (> 1 h), early (negative lag) and the largest lag."""
    comments = corpus.dedupe_reviews(
        Context(spark, folder).tables.comment_stream, key="comment_id", columns=["channel", "sent_at", "received_at"]
    )
    lag = (F.unix_micros("received_at") - F.unix_micros("sent_at")).cast("double") / 1e6
    return comments.select(F.coalesce("channel", F.lit("unknown")).alias("channel"), lag.alias("lag")).groupBy(
        "channel"
    ).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("lag") > 3600).alias("late"),
        F.count_if(F.col("lag") < 0).alias("early"),
        F.max("lag").alias("max_lag_seconds"),
    )


def approx_distinct_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating: exact review count and a HyperLogLog estimate of distinct stems.

    One exploded row per stem (or one empty row for a stem-less review) feeds
    both the exact count (rows at position 0 or empty) and the sketch.
    """
    ctx = Context(spark, folder)
    stems = corpus.analyse_stems(ctx.corpus("rating").select("rating", "message"), ctx.text)
    exploded = stems.select("rating", F.posexplode_outer("stems").alias("pos", "stem"))
    return exploded.groupBy("rating").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("reviews"),
        F.approx_count_distinct("stem", DISTINCT_RSD).cast("double").alias("distinct_stems"),
    )


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter terms (share >= 0.1%) from one mergeable frequent-items sketch.

    Each partition builds a bounded sketch of its terms and only the
    sketches are merged, so memory stays fixed however large the corpus.
    The estimate error is at most about 3.5 / FREQUENT_ITEMS_TRACKED of all
    occurrences; terms are reported from an estimated share just below the
    cut so that no term at or above it is missed.
    """
    ctx = Context(spark, folder)
    terms = explode_elements(ctx.analysed_corpus().select("terms"), "terms", "term")
    sketch = terms.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(term, {FREQUENT_TOP_K}, {FREQUENT_ITEMS_TRACKED})").alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), (F.col("t.count") / F.col("n")).alias("share")
    )
    slack = 3.5 / FREQUENT_ITEMS_TRACKED
    return items.where(F.col("share") >= FREQUENT_SHARE - slack)


def approx_message_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating: review count and approximate p50, p90, p99 of the token count."""
    reviews = Context(spark, folder).corpus("rating").select("rating", F.size(text.tokenize("message")).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
    return agg.select(
        "rating", "reviews", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


# Reference SQL (DuckDB) stating what each exact job returns.
BUSINESS_POLARITY_SUMMARY_SQL = """
SELECT business_id, count(*) AS reviews, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rated,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating,
       count(*) FILTER (WHERE rating IN (4, 5)) AS positives, count(*) FILTER (WHERE rating IN (1, 2)) AS negatives,
       CASE WHEN count(*) FILTER (WHERE rating IN (1, 2, 4, 5)) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE rating IN (4, 5)) AS DOUBLE) / count(*) FILTER (WHERE rating IN (1, 2, 4, 5))
       END AS positive_share
FROM (SELECT DISTINCT * FROM review_archive) GROUP BY business_id
"""
CATEGORY_POLARITY_SUMMARY_SQL = SHARED_VIEWS_SQL + """
SELECT coalesce(b.category, 'unknown') AS category, count(DISTINCT a.business_id) AS businesses, count(*) AS reviews,
       count(*) FILTER (WHERE rating IN (4, 5)) AS positives, count(*) FILTER (WHERE rating IN (1, 2)) AS negatives,
       count(*) FILTER (WHERE rating = -1) AS unrated,
       CASE WHEN count(*) FILTER (WHERE rating IN (1, 2, 4, 5)) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE rating IN (4, 5)) AS DOUBLE) / count(*) FILTER (WHERE rating IN (1, 2, 4, 5))
       END AS positive_share
FROM archive a LEFT JOIN business_category b USING (business_id) GROUP BY 1
"""
TOP_TERMS_PER_BUSINESS_SQL = SHARED_VIEWS_SQL + """,
c AS (SELECT business_id, term, count(*) AS occurrences
      FROM (SELECT business_id, unnest(stems) AS term FROM stems) GROUP BY business_id, term),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY occurrences DESC, term) AS rank FROM c)
SELECT business_id, CAST(rank AS INT) AS rank, term, occurrences FROM r WHERE rank <= 10
"""
COMMENT_ARRIVAL_LAG_SQL = """
SELECT coalesce(channel, 'unknown') AS channel, count(*) AS comments,
       count(*) FILTER (WHERE lag > 3600) AS late, count(*) FILTER (WHERE lag < 0) AS early, max(lag) AS max_lag_seconds
FROM (SELECT channel, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS lag FROM (SELECT DISTINCT * FROM comment_stream))
GROUP BY 1
"""


def _crosstab_sql() -> str:
    from polarmine.plans.text_jobs import EMOTICON_COUNTS_VIEWS_SQL

    return EMOTICON_COUNTS_VIEWS_SQL + """
SELECT rating, count(*) AS reviews, count(*) FILTER (WHERE pos_emoticons > 0) AS reviews_pos,
       count(*) FILTER (WHERE neg_emoticons > 0) AS reviews_neg,
       CAST(sum(pos_emoticons) AS BIGINT) AS pos_emoticons, CAST(sum(neg_emoticons) AS BIGINT) AS neg_emoticons
FROM emo_counts GROUP BY rating
"""


EMOTICON_RATING_CROSSTAB_SQL = _crosstab_sql()


def user_polarity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: reviews, rated reviews, mean rating, positives, negatives, positive share.

    Heavy reviewers are absorbed by map-side partial aggregation: each task
    sends one partial row per reviewer it saw.
    """
    reviews = corpus.dedupe_reviews(Context(spark, folder).tables.review_archive, columns=["user_id", "rating"])
    agg = reviews.groupBy("user_id").agg(*_polarity_counts())
    return agg.select(
        "user_id", "reviews", "rated",
        F.try_divide(F.col("_rating_sum").cast("double"), F.col("rated").cast("double")).alias("mean_rating"),
        "positives", "negatives", _share(),
    )


USER_POLARITY_SUMMARY_SQL = BUSINESS_POLARITY_SUMMARY_SQL.replace("business_id", "user_id")
