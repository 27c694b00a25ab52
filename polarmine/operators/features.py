"""Document features: emoticons, two lexicon blocks and a binary bag of words.

Feature layout (width ``18 + V`` for a vocabulary of ``V`` terms):

    0, 1     positive and negative emoticon counts
    2 - 9    the eight lexicon statistics against the domain lexicon
    10 - 17  the same eight against the translated lexicon
    18 + id  1.0 when vocabulary term ``id`` occurs

Both lexicons and the vocabulary are one dictionary, so each term of a document is
looked up once, and one aggregation by document id regroups the hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from polarmine.functions import sqltext, text
from polarmine.operators.lexicon import STAT_NAMES, stats_from_hits
from polarmine.operators.lookup import look_up
from polarmine.operators.resources import EmoticonSets
from polarmine.session import new_run_dir

DENSE_WIDTH = 18
EMOTICON_COLUMNS = ("pos_emoticons", "neg_emoticons")
DOMAIN_COLUMNS = tuple("d_" + s for s in STAT_NAMES)
TRANSLATED_COLUMNS = tuple("t_" + s for s in STAT_NAMES)
DENSE_COLUMNS = EMOTICON_COLUMNS + DOMAIN_COLUMNS + TRANSLATED_COLUMNS

# Feature blocks by name, as slot ranges (the bag of words runs to the end).
BLOCKS = {"emoticons": (0, 2), "domain": (2, 10), "translated": (10, 18), "bag_of_words": (18, None)}


def emoticon_struct(text_col: str, sets: EmoticonSets) -> Column:
    """``struct<pos_emoticons, neg_emoticons>``: matches scoring exactly +1 and -1.

    The raw text is scanned for emoticons once; both counts come from the
    same match list.
    """

    def members(items: tuple[str, ...]) -> str:
        if not items:
            return "0"
        return f"size(filter(m_, x_ -> x_ IN ({sqltext.string_list(items)})))"

    matches = text.emoticons_sql(sqltext.identifier(text_col))
    return F.expr(
        f"transform(array({matches}), m_ -> named_struct("
        f"'pos_emoticons', CAST({members(sets.positive)} AS INT), "
        f"'neg_emoticons', CAST({members(sets.negative)} AS INT)))[0]"
    )


def emoticon_features(df: DataFrame, sets: EmoticonSets, text_col: str = "message") -> DataFrame:
    """``df`` with ``pos_emoticons`` and ``neg_emoticons`` counted in ``text_col``."""
    staged = df.withColumn("_emo", emoticon_struct(text_col, sets))
    return staged.select(*df.columns, "_emo.pos_emoticons", "_emo.neg_emoticons")


def fused_dictionary(domain_lexicon: DataFrame, translated_lexicon: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``term, domain, translated, term_id, weight``: all that a term is looked up for, in one table.

    A term has nulls for what does not know it.  ``weight`` is null where ``vocabulary`` has none.
    """
    kinds = {"domain": "double", "translated": "double", "term_id": "int", "weight": "double"}

    def part(df: DataFrame, **given: str) -> DataFrame:
        return df.select("term", *((F.col(given[name]) if name in given else F.lit(None)).cast(kind).alias(name)
                                   for name, kind in kinds.items()))

    slots = {name: name for name in ("term_id", "weight") if name in vocabulary.columns}
    parts = part(domain_lexicon, domain="score").unionByName(part(translated_lexicon, translated="score"))
    return parts.unionByName(part(vocabulary, **slots)).groupBy("term").agg(*(F.max(name).alias(name) for name in kinds))


def document_features(
    df: DataFrame,
    id_col: str,
    keep: list[str],
    domain_lexicon: DataFrame,
    translated_lexicon: DataFrame,
    vocabulary: DataFrame,
    emoticon_sets: EmoticonSets,
    text_col: str = "message",
) -> DataFrame:
    """Per document: ``keep`` columns, the 18 dense features and ``term_ids``.

    ``df`` must carry ``stems`` and ``terms``, which begin with the stems, and
    either the raw text or the emoticon counts already computed
    (``pos_emoticons``, ``neg_emoticons``).  When ``vocabulary`` has a
    ``weight`` column the result also has ``bow_margin``, the sum of the
    weights of the document's terms, added in term-id order.

    Each term is looked up once.  What else is known of a document travels on the row
    of its first term, so the text is read and analysed only once.
    """
    weighted = "weight" in vocabulary.columns
    own = [*keep, "n_stems", *EMOTICON_COLUMNS]
    base = df.withColumn("n_stems", F.size("stems"))
    if not set(EMOTICON_COLUMNS) <= set(df.columns):
        base = emoticon_features(base, emoticon_sets, text_col)
    listed = base.select(id_col, F.struct(*own).alias("_own"), F.posexplode_outer("terms").alias("pos", "term"))
    first = F.coalesce("pos", F.lit(0)) == 0
    listed = listed.select(id_col, "term", "pos", F.when(first, F.col("_own")).alias("_own"),
                           (F.col("pos") < F.col("_own.n_stems")).alias("_is_stem"))
    dictionary = fused_dictionary(domain_lexicon, translated_lexicon, vocabulary)
    found = look_up(listed, dictionary, "term", [id_col, "pos"])

    def hits(score: str) -> Column:
        known = F.col("_is_stem") & F.col(score).isNotNull()
        return F.array_sort(F.collect_list(F.when(known, F.struct("pos", F.col(score).alias("score")))))

    slots = F.collect_set(F.when(F.col("term_id").isNotNull(), F.struct("term_id", "weight")))
    grouped = found.groupBy(id_col).agg(
        F.first("_own", ignorenulls=True).alias("_own"), hits("domain").alias("_d"), hits("translated").alias("_t"),
        F.array_sort(slots).alias("_b")).select(id_col, "_own.*", "_d", "_t", "_b")
    out = [
        F.col(id_col),
        *[F.col(c) for c in keep],
        "n_stems",
        *EMOTICON_COLUMNS,
        *stats_from_hits(F.col("_d"), F.col("n_stems"), "d_"),
        *stats_from_hits(F.col("_t"), F.col("n_stems"), "t_"),
        F.transform("_b", lambda x: x["term_id"]).alias("term_ids"),
    ]
    if weighted:
        out.append(F.aggregate("_b", F.lit(0.0), lambda acc, x: acc + x["weight"]).alias("bow_margin"))
    return grouped.select(*out)


def long_form(features: DataFrame, id_col: str) -> DataFrame:
    """``id, feature_id, value`` for every non-zero slot."""
    dense = features.select(
        id_col, F.posexplode(F.array(*[F.col(c).cast("double") for c in DENSE_COLUMNS])).alias("feature_id", "value")
    ).where(F.col("value") != 0)
    bow = features.select(id_col, F.explode("term_ids").alias("term_id")).select(
        id_col, (F.col("term_id") + DENSE_WIDTH).alias("feature_id"), F.lit(1.0).alias("value")
    )
    return dense.select(id_col, F.col("feature_id").cast("int"), "value").unionByName(
        bow.select(id_col, F.col("feature_id").cast("int"), "value")
    )


def sparse_slots(vocabulary_size: int) -> Column:
    """The fields of a sparse ML vector of width ``18 + vocabulary_size``: its size, non-zero slots and their values."""
    dense = F.filter(F.transform(F.array(*[F.col(c).cast("double") for c in DENSE_COLUMNS]),
                                 lambda value, slot: F.struct(slot.alias("slot"), value.alias("value"))),
                     lambda x: x["value"] != 0)
    terms = F.transform("term_ids", lambda i: F.struct((i + DENSE_WIDTH).alias("slot"), F.lit(1.0).alias("value")))
    slots = F.concat(dense, terms)
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(DENSE_WIDTH + vocabulary_size).alias("size"),
        F.transform(slots, lambda x: x["slot"]).alias("indices"), F.transform(slots, lambda x: x["value"]).alias("values"))


def stored_vectors(features: DataFrame, vocabulary_size: int) -> DataFrame:
    """``label`` and the sparse ``features`` vector of each row, written for a solver to read again and again.

    The vectors are written as the plain fields that they consist of and read back
    as vectors, so no list of terms or ids passes through the driver.
    """
    from pyspark.ml.linalg import VectorUDT

    out = new_run_dir(features.sparkSession, "solver_input")
    features.select("label", sparse_slots(vocabulary_size).alias("features")).write.parquet(out)
    schema = StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])
    return features.sparkSession.read.schema(schema).parquet(out)
