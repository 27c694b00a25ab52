"""Reports on where the domain lexicon misjudges, and on whom and what it depends.

Each report analyses the training texts once.  It stores the counts of terms at
the finest level that it needs, per reviewer or per business, and sums them up
from there, so a very busy reviewer or business costs no more than its distinct
stems after the first aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarmine.functions.arrays import explode_elements
from polarmine.operators import corpus, dataset, lexicon, metrics
from polarmine.operators.lookup import look_up
from polarmine.plans.context import SHARED_VIEWS_SQL, Context
from polarmine.plans.dated_jobs import NO_SIGN
from polarmine.session import new_run_dir


def opposite(a: Column, b: Column) -> Column:
    """True where one score is above zero and the other below; scores next to zero have no sign."""
    return ((a > NO_SIGN) & (b < -NO_SIGN)) | ((a < -NO_SIGN) & (b > NO_SIGN))


def counts_by_owner(ctx: Context, owner: str) -> DataFrame:
    """Stored occurrences of each stem in the positive and negative training reviews of each ``owner``."""
    train = ctx.split_reviews(owner, "message").where("split = 'training'")
    stems = corpus.analyse_stems(train.select(owner, "rating", "message"), ctx.text)
    counts = explode_elements(stems, "stems", "term", [owner, (F.col("rating") > 3).alias("_pos")]).groupBy(owner, "term").agg(
        F.count_if("_pos").alias("pos_count"), F.count_if(~F.col("_pos")).alias("neg_count"))
    out = new_run_dir(ctx.spark, f"term_counts_by_{owner}")
    counts.write.parquet(out)
    return ctx.spark.read.parquet(out)


def frequent_terms(counts: DataFrame, *keys: str) -> DataFrame:
    """Counts summed up by ``keys``, of terms frequent enough for a lexicon."""
    summed = counts.groupBy(*keys).agg(F.sum("pos_count").alias("pos_count"), F.sum("neg_count").alias("neg_count"))
    return summed.where(F.col("pos_count") + F.col("neg_count") >= lexicon.MIN_TOTAL)


def phrase_polarity_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Two-word phrases whose polarity contradicts that of their words, which a lexicon of single words misjudges.

    Phrases and stems are counted in one pass and scored each among their own kind.
    A phrase is never more frequent than its stems, so both of them have a score.
    """
    ctx = Context(spark, folder)
    terms = corpus.analyse(ctx.training_reviews(), ctx.text).select("rating", "terms")
    counts = lexicon.class_term_counts(terms, stems_col="terms").withColumn("phrase", F.contains("term", F.lit(" ")))
    scored = lexicon.grouped_pmi_lexicons(counts, "phrase")
    words = scored.where(~F.col("phrase")).select("term", "score")
    stems = F.split("term", " ")
    phrases = scored.where("phrase").select(
        F.col("term").alias("phrase"), "pos_count", "neg_count", F.col("score").alias("phrase_score"),
        stems[0].alias("_first"), stems[1].alias("_second"))
    first = words.select(F.col("term").alias("_first"), F.col("score").alias("_first_score"))
    second = words.select(F.col("term").alias("_second"), F.col("score").alias("_second_score"))
    return (
        phrases.join(first, "_first").join(second, "_second")
        .withColumn("word_score", F.col("_first_score") + F.col("_second_score"))
        .where(opposite(F.col("phrase_score"), F.col("word_score")))
        .select("phrase", "pos_count", "neg_count", "phrase_score", "word_score")
    )


def reviewer_lexicon_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How many lexicon stems would vanish or change sides without each reviewer's own texts.

    The class totals stay as they are, so a reviewer only touches the stems that the
    reviewer uses.
    """
    ctx = Context(spark, folder)
    own = counts_by_owner(ctx, "user_id")
    terms = lexicon.pmi_lexicon(frequent_terms(own, "term"))
    totals = lexicon.class_totals(terms).first()
    rest = [F.col(name) - F.col(f"_{name}") for name in ("pos_count", "neg_count")]
    lost = rest[0] + rest[1] < lexicon.MIN_TOTAL
    score = lexicon.pmi_score(*rest, F.lit(totals["pos_total"]), F.lit(totals["neg_total"]))
    influence = (
        own.select("user_id", "term", F.col("pos_count").alias("_pos_count"), F.col("neg_count").alias("_neg_count"))
        .join(terms, "term")
        .groupBy("user_id")
        .agg(F.sum(F.col("_pos_count") + F.col("_neg_count")).alias("occurrences"), F.count_if(lost).alias("lost_terms"),
             F.count_if(~lost & opposite(F.col("score"), score)).alias("flipped_terms"))
    )
    volume = ctx.split_reviews("user_id").where("split = 'training'").groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
    return volume.join(influence, "user_id", "left").fillna(0, ["occurrences", "lost_terms", "flipped_terms"]).select(
        "user_id", "reviews", "occurrences", F.try_divide(F.col("occurrences"), F.lit(totals["total"])).alias("share"),
        "lost_terms", "flipped_terms")


def category_lexicon_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Negative-class F1 by business category, with the shared domain lexicon and with one of the category's own.

    Both lexicons come from training reviews and judge the validation reviews.
    """
    ctx = Context(spark, folder)
    categories = dataset.business_categories(ctx.tables.business_dump)

    def by_category(df: DataFrame) -> DataFrame:
        return df.join(categories, "business_id", "left").withColumn("category", F.coalesce("category", F.lit("unknown")))

    counts = counts_by_owner(ctx, "business_id")
    shared = lexicon.pmi_lexicon(frequent_terms(counts, "term")).select("term", F.col("score").alias("shared"))
    own = lexicon.grouped_pmi_lexicons(frequent_terms(by_category(counts), "category", "term"), "category").select(
        "category", "term", F.col("score").alias("own"))

    valid = ctx.split_reviews("business_id", "message").where("split = 'validation'")
    stems = by_category(corpus.non_empty_stems(valid, ctx.text).select("review_id", "business_id", "rating", "stems"))
    words = explode_elements(stems, "stems", "term", ["review_id", "category", "rating"], pos="pos")
    looked_up = look_up(words, shared, "term", ["review_id", "pos"]).join(own, ["category", "term"], "left")

    def judged_negative(name: str) -> Column:
        # Scores are summed in the order of the words, so the verdict does not depend on partitioning.
        total = F.aggregate("_hits", F.lit(0.0), lambda acc, hit: acc + F.coalesce(hit[name], F.lit(0.0)))
        return (~(total > 0.5)).alias(name)

    verdicts = looked_up.groupBy("review_id").agg(
        F.first("category").alias("category"), (F.first("rating") < 4).alias("negative"),
        F.array_sort(F.collect_list(F.struct("pos", "shared", "own"))).alias("_hits"),
    ).select("category", "negative", judged_negative("shared"), judged_negative("own"))
    tallies = verdicts.groupBy("category").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if("negative").alias("test_negatives"),
        *(F.count_if(F.col(name)).alias(f"_{name}_found") for name in ("shared", "own")),
        *(F.count_if(F.col(name) & F.col("negative")).alias(f"_{name}_right") for name in ("shared", "own")))

    def f1(name: str) -> Column:
        return metrics.prf(F.col(f"_{name}_right"), F.col(f"_{name}_found"), F.col("test_negatives"))[2].alias(f"{name}_f1")

    return tallies.select("category", "test_rows", "test_negatives", f1("shared"), f1("own"))


# Reference SQL (DuckDB) stating what each job returns.
def _score_sql(p: str, n: str, total_p: str, total_n: str) -> str:
    both = f"({total_p} + {total_n})"
    return (f"(CASE WHEN {p} = 0 THEN 0.0 ELSE log2({p} * {both} / (({p} + {n}) * {total_p})) END"
            f" - CASE WHEN {n} = 0 THEN 0.0 ELSE log2({n} * {both} / (({p} + {n}) * {total_n})) END)")


def _opposite_sql(a: str, b: str) -> str:
    return f"(({a} > 1e-9 AND {b} < -1e-9) OR ({a} < -1e-9 AND {b} > 1e-9))"


PHRASE_POLARITY_FLIPS_SQL = SHARED_VIEWS_SQL + f""",
phrases AS (
  SELECT term AS phrase, count(*) FILTER (WHERE rating > 3) AS p, count(*) FILTER (WHERE rating < 3) AS n
  FROM (SELECT rating, unnest(terms) AS term FROM split_stems WHERE split = 'training')
  WHERE contains(term, ' ') GROUP BY term HAVING count(*) > 5
),
phrase_totals AS (SELECT CAST(sum(p) AS DOUBLE) AS all_p, CAST(sum(n) AS DOUBLE) AS all_n FROM phrases),
scored AS (
  SELECT phrase, p AS pos_count, n AS neg_count, {_score_sql("p", "n", "all_p", "all_n")} AS phrase_score,
         a.score + b.score AS word_score
  FROM phrases CROSS JOIN phrase_totals
  JOIN domain a ON a.term = split_part(phrase, ' ', 1) JOIN domain b ON b.term = split_part(phrase, ' ', 2)
)
SELECT * FROM scored WHERE {_opposite_sql("phrase_score", "word_score")}
"""
REVIEWER_LEXICON_INFLUENCE_SQL = SHARED_VIEWS_SQL + f""",
train AS (SELECT s.user_id, s.rating, s.stems FROM stems s JOIN split p USING (review_id) WHERE p.split = 'training'),
own AS (
  SELECT user_id, term, count(*) FILTER (WHERE rating > 3) AS p, count(*) FILTER (WHERE rating < 3) AS n
  FROM (SELECT user_id, rating, unnest(stems) AS term FROM train) GROUP BY user_id, term
),
rest AS (
  SELECT o.user_id, o.p + o.n AS used, d.score, d.pos_count - o.p AS p, d.neg_count - o.n AS n, t.P AS all_p, t.N AS all_n
  FROM own o JOIN domain d USING (term) CROSS JOIN class_totals t
),
influence AS (
  SELECT user_id, sum(used) AS occurrences, count(*) FILTER (WHERE p + n <= 5) AS lost,
         count(*) FILTER (WHERE p + n > 5 AND {_opposite_sql("score", _score_sql("p", "n", "all_p", "all_n"))}) AS flipped
  FROM rest GROUP BY user_id
)
SELECT user_id, r.reviews, CAST(coalesce(occurrences, 0) AS BIGINT) AS occurrences,
       coalesce(occurrences, 0) / nullif((SELECT P + N FROM class_totals), 0) AS share,
       coalesce(lost, 0) AS lost_terms, coalesce(flipped, 0) AS flipped_terms
FROM (SELECT user_id, count(*) AS reviews FROM train GROUP BY user_id) r LEFT JOIN influence USING (user_id)
"""
CATEGORY_LEXICON_GAIN_SQL = SHARED_VIEWS_SQL + f""",
placed AS (
  SELECT s.review_id, s.rating, s.stems, p.split, coalesce(b.category, 'unknown') AS category
  FROM stems s JOIN split p USING (review_id) LEFT JOIN business_category b ON b.business_id = s.business_id
),
own_counts AS (
  SELECT category, term, count(*) FILTER (WHERE rating > 3) AS p, count(*) FILTER (WHERE rating < 3) AS n
  FROM (SELECT category, rating, unnest(stems) AS term FROM placed WHERE split = 'training')
  GROUP BY category, term HAVING count(*) > 5
),
own_totals AS (
  SELECT category, CAST(sum(p) AS DOUBLE) AS all_p, CAST(sum(n) AS DOUBLE) AS all_n FROM own_counts GROUP BY category
),
own AS (
  SELECT category, term, {_score_sql("p", "n", "all_p", "all_n")} AS score FROM own_counts JOIN own_totals USING (category)
),
judged AS (
  SELECT w.review_id, w.category, w.rating < 4 AS negative, coalesce(sum(d.score), 0) <= 0.5 AS shared,
         coalesce(sum(o.score), 0) <= 0.5 AS own
  FROM (SELECT review_id, category, rating, unnest(stems) AS term FROM placed WHERE split = 'validation') w
  LEFT JOIN domain d USING (term) LEFT JOIN own o ON o.term = w.term AND o.category = w.category
  GROUP BY w.review_id, w.category, w.rating
),
tallies AS (
  SELECT category, count(*) AS test_rows, count(*) FILTER (WHERE negative) AS test_negatives,
         count(*) FILTER (WHERE shared) AS sp, count(*) FILTER (WHERE shared AND negative) AS sc,
         count(*) FILTER (WHERE own) AS op, count(*) FILTER (WHERE own AND negative) AS oc
  FROM judged GROUP BY category
)
SELECT category, test_rows, test_negatives,
       CASE WHEN sc > 0 THEN 2.0 * sc / (sp + test_negatives) END AS shared_f1,
       CASE WHEN oc > 0 THEN 2.0 * oc / (op + test_negatives) END AS own_f1
FROM tallies
"""
