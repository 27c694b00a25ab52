"""Polarity lexicons: induction by PMI, lookup and per-document statistics.

Counting explodes stems and aggregates with map-side partial aggregation,
so only one partial count per stem and partition crosses the network.
Class totals enter the scores as literals read from the stored counts, not
through a cross join.
Lookups send a small lexicon to every task. With a larger one, the occurrences
of each stem are divided, so that a stem of every document meets in no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarmine.functions.arrays import explode_elements
from polarmine.operators.lookup import look_up
from polarmine.operators.ordering import dense_index
from polarmine.session import ensure_checkpoint_dir

STAT_NAMES = (
    "pos_count",
    "neg_count",
    "last_score",
    "pos_sum",
    "neg_sum",
    "total",
    "max_score",
    "last_pos_score",
)


# Stems with fewer occurrences in both classes together are not scored.
MIN_TOTAL = 6


def class_term_counts(
    df: DataFrame, min_total: int = MIN_TOTAL, stems_col: str = "stems", positive: Column | None = None
) -> DataFrame:
    """Occurrences of each stem in positive and in other documents; keep totals >= ``min_total``.

    ``positive`` defaults to ``rating > 3``.  Occurrences, not documents:
    a stem repeated in a document counts each time.
    """
    is_pos = positive if positive is not None else (F.col("rating") > 3)
    exploded = explode_elements(df, stems_col, "term", [is_pos.alias("_pos")])
    counts = exploded.groupBy("term").agg(
        F.count_if(F.col("_pos")).alias("pos_count"), F.count_if(~F.col("_pos")).alias("neg_count")
    )
    return counts.where(F.col("pos_count") + F.col("neg_count") >= min_total)


def class_totals(counts: DataFrame) -> DataFrame:
    """One row: pos_total, neg_total, total and the number of terms (zeros when empty)."""
    return counts.agg(
        F.coalesce(F.sum("pos_count"), F.lit(0)).cast("bigint").alias("pos_total"),
        F.coalesce(F.sum("neg_count"), F.lit(0)).cast("bigint").alias("neg_total"),
        F.coalesce(F.sum(F.col("pos_count") + F.col("neg_count")), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("terms"),
    )


def pmi_score(p: Column, n: Column, P: Column, N: Column) -> Column:
    """PMI with the positive class minus PMI with the negative class, in doubles.

    pmi(c, C) = 0 when c = 0, else log2(c * T / ((p + n) * C)) with T = P + N.
    """
    p, n, P, N = (c.cast("double") for c in (p, n, P, N))
    T = P + N

    def pmi(c: Column, C: Column) -> Column:
        return F.when(c == 0, F.lit(0.0)).otherwise(F.log2(c * T / ((p + n) * C)))

    return pmi(p, P) - pmi(n, N)


def pmi_lexicon(counts: DataFrame) -> DataFrame:
    """Score each counted stem; totals are taken over the counted stems only.

    The counts are materialised once (a reliable checkpoint under the shared
    work folder), so the corpus is scanned and analysed a single time; the
    two class totals then come from a one-row aggregate of the stored counts
    and enter the scores as literals.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    stored = counts.checkpoint(eager=True)
    totals = stored.agg(F.sum("pos_count"), F.sum("neg_count")).first()
    P, N = (F.lit(int(v or 0)) for v in totals)
    return stored.withColumn("score", pmi_score(F.col("pos_count"), F.col("neg_count"), P, N))


def grouped_pmi_lexicons(counts: DataFrame, group: str) -> DataFrame:
    """PMI lexicons per ``group`` value, each with its own class totals.

    The counts are materialised once and joined with their per-group totals
    (one row per group).
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    totals = counts.groupBy(group).agg(F.sum("pos_count").alias("_P"), F.sum("neg_count").alias("_N"))
    return counts.join(totals, group).select(
        group,
        "term",
        "pos_count",
        "neg_count",
        pmi_score(F.col("pos_count"), F.col("neg_count"), F.col("_P"), F.col("_N")).alias("score"),
    )


def rank_lexicon(lexicon: DataFrame, tie_break: str = "term") -> DataFrame:
    """Add ``rank``: 1 for the highest score, ties broken by ``tie_break``."""
    return dense_index(lexicon, [F.col("score").desc_nulls_last(), F.col(tie_break).asc()], "rank", start=1)


def match_lexicon(df: DataFrame, id_col: str, lexicon: DataFrame, stems_col: str = "stems") -> DataFrame:
    """One row per (document, position) whose stem is a lexicon term."""
    exploded = explode_elements(df, stems_col, "term", [id_col], pos="pos")
    found = look_up(exploded, lexicon.select("term", "score"), "term", [id_col, "pos"], "inner")
    return found.select(id_col, F.col("pos").cast("int"), "term", "score")


def hit_list(hits: DataFrame, id_col: str) -> DataFrame:
    """Per document the hits as ``array<struct<pos, score>>`` in position order."""
    return hits.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("pos", "score"))).alias("hits"))


def stats_from_hits(hits: Column, n_stems: Column, prefix: str = "") -> list[Column]:
    """The eight lexicon statistics from a position-ordered hit list.

    pos_count and neg_count count hits with score >= 0 and < 0; last_score is
    the score of the last stem (0 unless that stem is a hit); pos_sum, neg_sum
    and total sum the qualifying hits; max_score is the largest hit;
    last_pos_score is the last hit >= 0.  Each is 0 when nothing qualifies.
    Sums run in position order, so results do not depend on partitioning.
    """
    h = F.coalesce(hits, F.array().cast("array<struct<pos:int,score:double>>"))
    last = F.try_element_at(h, F.lit(-1))
    nonneg = F.filter(h, lambda x: x["score"] >= 0)

    def total_of(pred) -> Column:
        return F.aggregate(
            h, F.lit(0.0), lambda acc, x: acc + F.when(pred(x["score"]), x["score"]).otherwise(F.lit(0.0))
        )

    values = {
        "pos_count": F.size(nonneg),
        "neg_count": F.size(F.filter(h, lambda x: x["score"] < 0)),
        "last_score": F.when(last["pos"] == n_stems - 1, last["score"]).otherwise(F.lit(0.0)),
        "pos_sum": total_of(lambda s: s >= 0),
        "neg_sum": total_of(lambda s: s < 0),
        "total": F.aggregate(h, F.lit(0.0), lambda acc, x: acc + x["score"]),
        "max_score": F.coalesce(F.array_max(F.transform(h, lambda x: x["score"])), F.lit(0.0)),
        "last_pos_score": F.coalesce(F.try_element_at(nonneg, F.lit(-1))["score"], F.lit(0.0)),
    }
    return [
        (values[k].cast("int") if k.endswith("_count") else F.coalesce(values[k], F.lit(0.0))).alias(prefix + k)
        for k in STAT_NAMES
    ]


def lexicon_features(
    df: DataFrame, id_col: str, lexicon: DataFrame, prefix: str = "", stems_col: str = "stems"
) -> DataFrame:
    """``df`` without ``stems_col``, plus the eight statistics against ``lexicon``.

    Every row is kept, and the stems are read in a single pass: each stem
    occurrence (or one empty row for a document without stems) is looked up
    with a left join, and one aggregation per document rebuilds the hit list
    in position order together with the document's other columns.
    """
    keep = [c for c in df.columns if c not in (id_col, stems_col)]
    rows = df.select(id_col, *keep, F.size(stems_col).alias("_n"), F.posexplode_outer(stems_col).alias("pos", "term"))
    looked_up = look_up(rows, lexicon.select("term", "score"), "term", [id_col, "pos"])
    hit = F.when(F.col("score").isNotNull(), F.struct(F.col("pos").cast("int").alias("pos"), "score"))
    grouped = looked_up.groupBy(id_col).agg(
        *[F.first(c).alias(c) for c in keep],
        F.first("_n").alias("_n"),
        F.array_sort(F.collect_list(hit)).alias("hits"),
    )
    return grouped.select(id_col, *keep, *stats_from_hits(F.col("hits"), F.col("_n"), prefix))
