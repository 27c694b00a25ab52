"""Training and evaluation of the polarity classifier, and the jobs built on it.

``fit`` is the whole training loop: split, analyse, induce the domain
lexicon and the vocabulary from training rows only, assemble features once
(written to the run folder, which cuts the lineage before the iterative
solver), train, and save the bundle.  Evaluation reuses the written
features; margins are sums in a fixed slot order, so they are identical
wherever they are computed.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarmine.operators import corpus, dataset, features, lexicon, metrics, model, vocabulary
from polarmine.plans.bundle import Bundle
from polarmine.plans.context import RESOURCE_TABLES, Context
from polarmine.session import ensure_checkpoint_dir, new_run_dir, work_root
from polarmine.sources.tables import table_state

# A model's record: where its bundle is and when it was trained, in seconds since 1970.
RECORD = "bundle string, trained_at double"
THRESHOLDS = tuple(-1.0 + 0.25 * i for i in range(11))
FEATURE_SETS = {
    "domain": ("emoticons", "domain"),
    "translated": ("emoticons", "translated"),
    "lexicons": ("emoticons", "domain", "translated"),
    "all": ("emoticons", "domain", "translated", "bag_of_words"),
}


@dataclass
class Trained:
    bundle: Bundle  # read back from bundle_path
    bundle_path: str
    features: DataFrame  # review_id, rating, split, label, dense slots, term_ids
    run_dir: str
    fitted: Bundle  # the bundle as fitted, before it was written


def analysed_split(ctx: Context) -> DataFrame:
    """Training and validation reviews with stems, terms and emoticon counts.

    Reviews without stems are dropped.  The text is analysed once, written
    under the shared work folder and read back, so every later step (lexicon
    induction, vocabulary, features) reads stored arrays instead of
    analysing the text again.
    """
    analysed = corpus.analyse(ctx.split_reviews(), ctx.text, drop_empty=True)
    with_emoticons = features.emoticon_features(analysed, ctx.emoticon_sets)
    out = new_run_dir(ctx.spark, "analysed_split")
    with_emoticons.select(
        "review_id", "rating", "split", "stems", "terms", *features.EMOTICON_COLUMNS
    ).write.parquet(out)
    return ctx.spark.read.parquet(out)


def assemble(ctx: Context, analysed: DataFrame, domain: DataFrame, vocab: DataFrame) -> DataFrame:
    feats = features.document_features(
        analysed, "review_id", ["rating", "split"], domain, ctx.translated_terms, vocab, ctx.emoticon_sets
    )
    return dataset.binarize_rating(feats)


@dataclass
class Prepared:
    """Stored inputs of training: domain lexicon, vocabulary and the feature table."""

    domain: DataFrame
    vocabulary: DataFrame
    features: DataFrame
    vocabulary_size: int


_PREPARED: dict[tuple, Prepared] = {}


def prepare(ctx: Context, analysed: DataFrame) -> Prepared:
    """Induce the lexicon and the vocabulary from the training rows of ``analysed``, assemble and store all features."""
    spark = ctx.spark
    ensure_checkpoint_dir(spark)
    run_dir = new_run_dir(spark, "training_features")
    train = analysed.where("split = 'training'")
    lexicon.pmi_lexicon(lexicon.class_term_counts(train)).select("term", "score").write.parquet(f"{run_dir}/domain_lexicon")
    vocabulary.build_vocabulary(train, ctx.stop_words, stored=True).write.parquet(f"{run_dir}/vocabulary")
    domain = spark.read.parquet(f"{run_dir}/domain_lexicon")
    vocab = spark.read.parquet(f"{run_dir}/vocabulary")
    assemble(ctx, analysed, domain, vocab).write.parquet(f"{run_dir}/features")
    return Prepared(domain, vocab, spark.read.parquet(f"{run_dir}/features"), vocab.count())


def prepared(ctx: Context) -> Prepared:
    """The stored inputs of training for the whole split.

    Done once per session and state of the tables; training and the feature-matrix job
    read the same stored tables.
    """
    key = (ctx.spark.sparkContext.applicationId, inputs_state(ctx.spark, ctx.folder), ctx.seed)
    if key not in _PREPARED:
        _PREPARED[key] = prepare(ctx, analysed_split(ctx))
    return _PREPARED[key]


def fit(ctx: Context, solver: str = "dual", max_iter: int = 100, inputs: Prepared | None = None) -> Trained:
    """Train on ``inputs``, or on the whole split, and save the bundle."""
    spark = ctx.spark
    run_dir = new_run_dir(spark, "train_polarity_model")
    inputs = inputs or prepared(ctx)
    domain, vocab, feats, size = inputs.domain, inputs.vocabulary, inputs.features, inputs.vocabulary_size
    train_vectors = features.stored_vectors(feats.where("split = 'training'"), size)
    weights = model.train_svm(train_vectors, solver=solver, max_iter=max_iter)
    bundle = Bundle(
        vocabulary=vocab,
        domain_lexicon=domain,
        translated_lexicon=ctx.translated_terms,
        emoticons=ctx.emoticon_lexicon,
        stop_words=ctx.stop_words,
        stem_rules=ctx.stem_rules,
        weights=weights,
        vocabulary_size=size,
        solver=solver,
    )
    path = f"{run_dir}/bundle"
    bundle.save(path)
    return Trained(Bundle.load(spark, path), path, feats, run_dir, bundle)


def with_margins(feats: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``margin`` to written features: dense dot product plus term weights in id order."""
    slots = weights.select((F.col("feature_id") - features.DENSE_WIDTH).alias("term_id"), "weight")
    per_doc = (
        feats.select("review_id", F.explode("term_ids").alias("term_id"))
        .join(slots, "term_id")
        .groupBy("review_id")
        .agg(F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("_w"))
        .select("review_id", F.aggregate("_w", F.lit(0.0), lambda acc, x: acc + x["weight"]).alias("bow_margin"))
    )
    joined = feats.join(per_doc, "review_id", "left").fillna({"bow_margin": 0.0})
    return model.score_margin(joined, model.dense_weights(weights))


def validation_scores(trained: Trained) -> DataFrame:
    test = trained.features.where("split = 'validation'")
    return model.predict_polarity(with_margins(test, trained.bundle.weights), trained.bundle.threshold)


def report(trained: Trained) -> DataFrame:
    """The metrics row: set sizes per label, model width and negative-class scores.

    Set sizes come from one aggregation over the stored features; only the
    validation rows are scored, and their metrics join the row as a single
    struct-valued scalar subquery.
    """
    feats = trained.features
    negative = F.col("label") == 0.0
    sizes = feats.agg(
        *[
            F.count_if((F.col("split") == s) & cond).alias(f"{prefix}_{name}")
            for s, prefix in (("training", "train"), ("validation", "test"))
            for name, cond in (("rows", F.lit(True)), ("negatives", negative), ("positives", ~negative))
        ]
    )
    scores = metrics.evaluate(validation_scores(trained)).select(F.struct("precision", "recall", "f1")).scalar()
    width = F.lit(trained.bundle.vocabulary_size).cast("bigint")
    return sizes.select(
        "train_rows", "train_negatives", "train_positives", "test_rows", "test_negatives", "test_positives",
        width.alias("vocabulary_size"), (width + features.DENSE_WIDTH).alias("feature_count"),
        scores["precision"].alias("precision"), scores["recall"].alias("recall"), scores["f1"].alias("f1"),
    )


_TRAINED: dict[tuple, Trained] = {}


def trained_model(spark: SparkSession, folder: str, solver: str = "dual", max_iter: int = 100) -> Trained:
    """Train once per session, state of the tables and settings; later calls reuse the saved bundle."""
    state = inputs_state(spark, folder)
    key = (spark.sparkContext.applicationId, state, solver, max_iter)
    if key not in _TRAINED:
        _TRAINED[key] = fit(Context(spark, folder), solver, max_iter)
        record = spark.createDataFrame([(_TRAINED[key].bundle_path, time.time())], RECORD)
        record.write.mode("append").parquet(_record_path(spark, state, solver, max_iter))
    return _TRAINED[key]


def inputs_state(spark: SparkSession, folder: str) -> str:
    return table_state(spark, folder, ("review_archive", *RESOURCE_TABLES))


def _record_path(spark: SparkSession, state: str, solver: str, max_iter: int) -> str:
    return f"{work_root(spark)}/polarmine/models/{state}-{solver}-{max_iter}"


def recorded_bundles(spark: SparkSession, state: str, solver: str, max_iter: int) -> list[str]:
    """Folders of the bundles trained on tables in ``state``, the newest first; one row for each training."""
    try:
        records = spark.read.schema(RECORD).parquet(_record_path(spark, state, solver, max_iter))
        return [row["bundle"] for row in records.orderBy(F.desc("trained_at")).collect()]
    except AnalysisException:
        return []


def saved_bundle(spark: SparkSession, folder: str, solver: str = "dual", max_iter: int = 100,
                 train_missing: bool = True) -> Bundle:
    """The newest bundle trained on the tables as they are, whichever process trained it.

    A recorded bundle whose folder is gone is passed over.  Without any, this trains
    and records a new one, or raises ``LookupError`` if ``train_missing`` is false.
    """
    state = inputs_state(spark, folder)
    for path in recorded_bundles(spark, state, solver, max_iter):
        try:
            return Bundle.load(spark, path)
        except AnalysisException:
            continue
    if not train_missing:
        raise LookupError(f"no saved model for the tables in {folder}; train one first")
    _TRAINED.pop((spark.sparkContext.applicationId, state, solver, max_iter), None)
    return trained_model(spark, folder, solver, max_iter).bundle
