"""Jobs that induce, translate and inspect polarity lexicons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarmine.functions.arrays import explode_elements
from polarmine.operators import corpus, dataset, lexicon, metrics
from polarmine.plans.context import SHARED_VIEWS_SQL, Context
from polarmine.session import ensure_checkpoint_dir, new_run_dir
from polarmine.sources import delimited


def training_class_counts(ctx: Context) -> DataFrame:
    stems = corpus.analyse_stems(ctx.training_reviews(), ctx.text)
    return lexicon.class_term_counts(stems)


def domain_lexicon(ctx: Context) -> DataFrame:
    """PMI lexicon of the training reviews: term, pos_count, neg_count, score."""
    return lexicon.pmi_lexicon(training_class_counts(ctx))


def count_class_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per stem, occurrences in positive and negative training reviews (total > 5)."""
    return training_class_counts(Context(spark, folder))


def class_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Class totals over the stems that survived the frequency cut."""
    return lexicon.class_totals(training_class_counts(Context(spark, folder)))


def build_domain_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Induce the domain lexicon, write it highest score first, return it ranked."""
    ensure_checkpoint_dir(spark)
    ranked = lexicon.rank_lexicon(domain_lexicon(Context(spark, folder)))
    out = new_run_dir(spark, "domain_lexicon")
    delimited.write_lexicon(ranked, out, ["term", "score"])
    return ranked.select("term", "pos_count", "neg_count", "score", "rank")


def match_lexicon_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus stem found in the translated lexicon, with position and score."""
    ctx = Context(spark, folder)
    stems = corpus.analyse_stems(ctx.corpus("message"), ctx.text)
    return lexicon.match_lexicon(stems, "review_id", ctx.translated_terms)


def lexicon_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The eight lexicon statistics of every corpus review against the translated lexicon."""
    ctx = Context(spark, folder)
    stems = corpus.analyse_stems(ctx.corpus("message").select("review_id", "message"), ctx.text).select("review_id", "stems")
    return lexicon.lexicon_features(stems, "review_id", ctx.translated_terms)


def translated_lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each translated lexicon term among corpus stems (0 when never seen)."""
    ctx = Context(spark, folder)
    stems = corpus.analyse_stems(ctx.corpus("message"), ctx.text)
    counts = explode_elements(stems, "stems", "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return ctx.translated_terms.join(counts, "term", "left").select(
        "term", "score", F.coalesce("n", F.lit(0)).cast("bigint").alias("occurrences")
    )


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating: reviews, stem occurrences, lexicon hits, reviews with a hit, hit share."""
    ctx = Context(spark, folder)
    stems = corpus.analyse_stems(ctx.corpus("rating").select("review_id", "rating", "message"), ctx.text)
    hits = lexicon.match_lexicon(stems, "review_id", ctx.translated_terms)
    per_review_hits = hits.groupBy("review_id").agg(F.count(F.lit(1)).alias("_hits"))
    per_review = stems.select("review_id", "rating", F.size("stems").alias("_stems")).join(
        per_review_hits, "review_id", "left"
    )
    agg = per_review.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("_stems").cast("bigint").alias("stems"),
        F.coalesce(F.sum("_hits"), F.lit(0)).cast("bigint").alias("hits"),
        F.count_if(F.col("_hits") > 0).alias("reviews_with_hit"),
    )
    return agg.withColumn("hit_share", F.try_divide(F.col("hits").cast("double"), F.col("stems").cast("double")))


def lexicon_sign_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of both the domain and the translated lexicon, and whether their signs agree."""
    ctx = Context(spark, folder)
    domain = domain_lexicon(ctx).select("term", F.col("score").alias("domain_score"))
    translated = ctx.translated_terms.select("term", F.col("score").alias("translated_score"))
    both = domain.join(translated, "term")
    return both.withColumn("agree", (F.col("domain_score") >= 0) == (F.col("translated_score") >= 0))


def category_domain_lexicons(spark: SparkSession, folder: str) -> DataFrame:
    """A PMI lexicon per business category over its polar reviews.

    Counts are first aggregated per (business, stem), which absorbs the
    skew of very large businesses, then re-keyed by category through a join
    with one row per business.
    """
    ctx = Context(spark, folder)
    polar = dataset.select_polar_reviews(ctx.corpus("business_id", "rating"))
    stems = corpus.analyse_stems(polar.select("business_id", "rating", "message"), ctx.text)
    exploded = explode_elements(stems, "stems", "term", ["business_id", (F.col("rating") > 3).alias("_pos")])
    per_business = exploded.groupBy("business_id", "term").agg(
        F.count_if("_pos").alias("p"), F.count_if(~F.col("_pos")).alias("n")
    )
    categories = dataset.business_categories(ctx.tables.business_dump)
    keyed = per_business.join(categories, "business_id", "left").withColumn(
        "category", F.coalesce("category", F.lit("unknown"))
    )
    counts = keyed.groupBy("category", "term").agg(
        F.sum("p").alias("pos_count"), F.sum("n").alias("neg_count")
    ).where(F.col("pos_count") + F.col("neg_count") > 5)
    return lexicon.grouped_pmi_lexicons(counts, "category")


def evaluate_lexicon_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon-only rule on validation reviews: positive when the domain-lexicon total > 0.5."""
    ctx = Context(spark, folder)
    lex = domain_lexicon(ctx).select("term", "score")
    valid = corpus.non_empty_stems(
        ctx.split_reviews().where("split = 'validation'").select("review_id", "rating", "message"), ctx.text
    ).select("review_id", "rating", "stems")
    stats = lexicon.lexicon_features(valid, "review_id", lex)
    scored = stats.select(
        (F.col("rating") > 3).cast("double").alias("label"), (F.col("total") > 0.5).cast("double").alias("prediction")
    )
    return metrics.evaluate(scored)


# Reference SQL (DuckDB) stating what each job returns.
_STEM_POSITIONS_SQL = """,
stem_pos AS (
  SELECT review_id, rating, unnest(stems) AS term, unnest(generate_series(0, len(stems) - 1)) AS pos FROM stems
),
hits AS (SELECT p.review_id, p.rating, p.pos, p.term, t.score FROM stem_pos p JOIN translated_terms t USING (term))
"""

COUNT_CLASS_TERMS_SQL = SHARED_VIEWS_SQL + "SELECT term, pos_count, neg_count FROM class_counts"
CLASS_TOKEN_TOTALS_SQL = SHARED_VIEWS_SQL + """
SELECT CAST(coalesce(sum(pos_count), 0) AS BIGINT) AS pos_total, CAST(coalesce(sum(neg_count), 0) AS BIGINT) AS neg_total,
       CAST(coalesce(sum(pos_count + neg_count), 0) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS terms
FROM class_counts
"""
BUILD_DOMAIN_LEXICON_SQL = SHARED_VIEWS_SQL + """
SELECT term, pos_count, neg_count, score, CAST(row_number() OVER (ORDER BY score DESC, term) AS INT) AS rank FROM domain
"""
MATCH_LEXICON_HITS_SQL = SHARED_VIEWS_SQL + _STEM_POSITIONS_SQL + """
SELECT review_id, CAST(pos AS INT) AS pos, term, score FROM hits
"""


def _stats_sql(hits: str, docs: str) -> str:
    """The eight lexicon statistics of ``docs`` (review_id, stems) from ``hits`` (review_id, pos, score)."""
    return f""",
hit_agg AS (
  SELECT review_id,
         count(*) FILTER (WHERE score >= 0) AS pc, count(*) FILTER (WHERE score < 0) AS nc,
         sum(score) FILTER (WHERE score >= 0) AS ps, sum(score) FILTER (WHERE score < 0) AS ns,
         sum(score) AS tot, max(score) AS mx, arg_max(score, pos) FILTER (WHERE score >= 0) AS lps,
         max(pos) AS last_pos, arg_max(score, pos) AS last_hit
  FROM {hits} GROUP BY review_id
),
doc_stats AS (
  SELECT d.review_id,
         CAST(coalesce(a.pc, 0) AS INT) AS pos_count, CAST(coalesce(a.nc, 0) AS INT) AS neg_count,
         CASE WHEN a.last_pos = len(d.stems) - 1 THEN a.last_hit ELSE 0.0 END AS last_score,
         coalesce(a.ps, 0.0) AS pos_sum, coalesce(a.ns, 0.0) AS neg_sum, coalesce(a.tot, 0.0) AS total,
         coalesce(a.mx, 0.0) AS max_score, coalesce(a.lps, 0.0) AS last_pos_score
  FROM {docs} d LEFT JOIN hit_agg a USING (review_id)
)
"""


LEXICON_FEATURE_STATS_SQL = SHARED_VIEWS_SQL + _STEM_POSITIONS_SQL + _stats_sql("hits", "stems") + """
SELECT * FROM doc_stats
"""
TRANSLATED_LEXICON_COVERAGE_SQL = SHARED_VIEWS_SQL + """,
occ AS (SELECT term, count(*) AS n FROM (SELECT unnest(stems) AS term FROM stems) GROUP BY term)
SELECT t.term, t.score, CAST(coalesce(o.n, 0) AS BIGINT) AS occurrences
FROM translated_terms t LEFT JOIN occ o USING (term)
"""
LEXICON_COVERAGE_SQL = SHARED_VIEWS_SQL + _STEM_POSITIONS_SQL + """,
per_review AS (
  SELECT s.review_id, s.rating, len(s.stems) AS n, coalesce(h.n, 0) AS hits
  FROM stems s LEFT JOIN (SELECT review_id, count(*) AS n FROM hits GROUP BY review_id) h USING (review_id)
)
SELECT rating, CAST(count(*) AS BIGINT) AS reviews, CAST(sum(n) AS BIGINT) AS stems, CAST(sum(hits) AS BIGINT) AS hits,
       CAST(count(*) FILTER (WHERE hits > 0) AS BIGINT) AS reviews_with_hit,
       CASE WHEN sum(n) = 0 THEN NULL ELSE CAST(sum(hits) AS DOUBLE) / sum(n) END AS hit_share
FROM per_review GROUP BY rating
"""
LEXICON_SIGN_AGREEMENT_SQL = SHARED_VIEWS_SQL + """
SELECT d.term, d.score AS domain_score, t.score AS translated_score, (d.score >= 0) = (t.score >= 0) AS agree
FROM domain d JOIN translated_terms t USING (term)
"""
CATEGORY_DOMAIN_LEXICONS_SQL = SHARED_VIEWS_SQL + """,
cat_reviews AS (
  SELECT s.rating, s.stems, coalesce(b.category, 'unknown') AS category
  FROM stems s LEFT JOIN business_category b USING (business_id) WHERE s.rating IN (1, 2, 4, 5)
),
cc AS (
  SELECT category, term, count(*) FILTER (WHERE rating > 3) AS pos_count, count(*) FILTER (WHERE rating < 3) AS neg_count
  FROM (SELECT category, rating, unnest(stems) AS term FROM cat_reviews) GROUP BY category, term HAVING count(*) > 5
),
ct AS (SELECT category, CAST(sum(pos_count) AS DOUBLE) AS P, CAST(sum(neg_count) AS DOUBLE) AS N FROM cc GROUP BY category)
SELECT c.category, c.term, c.pos_count, c.neg_count,
       (CASE WHEN c.pos_count = 0 THEN 0.0
             ELSE log2(c.pos_count * (t.P + t.N) / ((c.pos_count + c.neg_count) * t.P)) END)
     - (CASE WHEN c.neg_count = 0 THEN 0.0
             ELSE log2(c.neg_count * (t.P + t.N) / ((c.pos_count + c.neg_count) * t.N)) END) AS score
FROM cc c JOIN ct t USING (category)
"""
EVALUATE_LEXICON_BASELINE_SQL = SHARED_VIEWS_SQL + """,
v AS (SELECT review_id, rating, stems FROM split_stems WHERE split = 'validation' AND len(stems) > 0),
tot AS (
  SELECT v.review_id, any_value(v.rating) AS rating, coalesce(sum(d.score), 0.0) AS total
  FROM (SELECT review_id, rating, unnest(stems) AS term FROM v) v LEFT JOIN domain d USING (term) GROUP BY v.review_id
),
c AS (
  SELECT count(*) FILTER (WHERE total <= 0.5) AS p, count(*) FILTER (WHERE rating <= 3) AS a,
         count(*) FILTER (WHERE total <= 0.5 AND rating <= 3) AS c FROM tot
),
r AS (
  SELECT p, a, c, CASE WHEN p = 0 THEN NULL ELSE c / p END AS pr, CASE WHEN a = 0 THEN NULL ELSE c / a END AS re FROM c
)
SELECT CAST(p AS BIGINT) AS predicted_negatives, CAST(a AS BIGINT) AS actual_negatives, CAST(c AS BIGINT) AS correct_negatives,
       pr AS precision, re AS recall, CASE WHEN pr + re = 0 THEN NULL ELSE 2 * pr * re / (pr + re) END AS f1
FROM r
"""
