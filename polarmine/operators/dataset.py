"""Building datasets from the exports: typing, flattening, splitting, labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarmine.functions import text

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
TYPED_REVIEW = "struct<review_date:string,user_id:bigint,rating:int,message:string>"


def parse_rating(raw: Column) -> Column:
    """Rating text to int: blank or null gives -1, a whole number gives itself.

    Anything else (``4.5``, ``N/A``, out-of-range digits) gives null, which
    callers treat as unreadable and quarantine.
    """
    trimmed = text.trim_space(raw)
    return (
        F.when(raw.isNull() | (trimmed == ""), F.lit(-1))
        .when(trimmed.rlike(WHOLE_NUMBER), trimmed.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def type_businesses(businesses: DataFrame) -> DataFrame:
    """Type each review's rating and drop reviews whose rating is unreadable.

    Keeps one row per input row.  Null ``cities`` or ``reviews`` become empty
    arrays; ``bad_reviews`` counts the reviews removed from the row.
    """
    reviews = F.coalesce(F.col("reviews"), F.array().cast(f"array<{_raw_review_type(businesses)}>"))
    flagged = F.transform(
        reviews,
        lambda r: F.struct(
            r["review_date"].alias("review_date"),
            r["user_id"].alias("user_id"),
            parse_rating(r["rating"]).alias("rating"),
            r["message"].alias("message"),
        ),
    )
    good = F.filter(flagged, lambda r: r["rating"].isNotNull())
    return businesses.select(
        "business_id",
        "name",
        "category",
        F.coalesce("cities", text.empty_strings()).alias("cities"),
        good.cast(f"array<{TYPED_REVIEW}>").alias("reviews"),
        (F.size(flagged) - F.size(good)).cast("int").alias("bad_reviews"),
    )


def quarantined_reviews(businesses: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """Reviews with an unreadable rating: business id, 0-based position, raw text.

    With ``distinct_rows`` repeated business rows count once; different rows of one
    business keep their own reviews.
    """
    row = row_fingerprint(businesses) if distinct_rows else F.lit(None)
    exploded = businesses.select("business_id", row.alias("_row"), F.posexplode("reviews").alias("position", "r"))
    bad = exploded.where(parse_rating(F.col("r.rating")).isNull()).select(
        "business_id", "_row", F.col("position").cast("int"), F.col("r.rating").alias("rating_text")
    )
    return (bad.distinct() if distinct_rows else bad).drop("_row")


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 of a row's JSON form: equal rows, and only equal rows, share it."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def flatten_reviews(businesses: DataFrame, joiner: str = "") -> DataFrame:
    """One cleaned review per row from distinct business rows.

    ``review_pos`` is the position in the business's array; reviews with an
    unreadable rating are left out (see ``quarantined_reviews``).  Repeated
    business rows are removed after exploding: each review carries its
    row's fingerprint, so identical rows give identical review rows and
    ``distinct`` drops them, while a business far larger than the rest is
    spread over many tasks instead of moving through a shuffle as one row.
    """
    tagged = businesses.select("business_id", row_fingerprint(businesses).alias("_row"), "reviews")
    exploded = tagged.select(
        "business_id", "_row", F.posexplode("reviews").alias("review_pos", "r")
    ).distinct()
    typed = exploded.select(
        "business_id",
        F.col("review_pos").cast("int"),
        F.col("r.user_id").alias("user_id"),
        parse_rating(F.col("r.rating")).alias("rating"),
        text.clean_message(F.col("r.message"), joiner).alias("message"),
    )
    return typed.where(F.col("rating").isNotNull())


def business_table(businesses: DataFrame) -> DataFrame:
    """Directory rows: trimmed name and category, cities joined by spaces.

    One row per distinct business row; the reviews only enter through the
    row fingerprint, so the shuffle that removes repeats moves small rows.
    """
    small = businesses.select(
        "business_id", "name", "category", "cities", row_fingerprint(businesses).alias("_row")
    ).distinct()
    return small.select(
        "business_id",
        text.trim_space("name").alias("name"),
        text.trim_space("category").alias("category"),
        F.coalesce(F.array_join("cities", " "), F.lit("")).alias("cities"),
    )


def business_categories(businesses: DataFrame) -> DataFrame:
    """One category per business: trimmed, lower-cased, smallest value wins."""
    return businesses.groupBy("business_id").agg(
        F.min(F.lower(text.trim_space("category"))).alias("category")
    )


def select_polar_reviews(df: DataFrame) -> DataFrame:
    """Keep ratings 4-5 as 'positive' and 1-2 as 'negative'; drop 3, 0 and -1."""
    stratum = (
        F.when(F.col("rating").isin(4, 5), F.lit("positive"))
        .when(F.col("rating").isin(1, 2), F.lit("negative"))
    )
    return df.withColumn("stratum", stratum).where(F.col("stratum").isNotNull())


def binarize_rating(df: DataFrame, cutoff: int = 3, out: str = "label") -> DataFrame:
    """1.0 when rating > cutoff, else 0.0 (unrated and 3 are therefore 0.0)."""
    return df.withColumn(out, (F.col("rating") > cutoff).cast("double"))


def stratified_split(
    df: DataFrame,
    seed: int = 42,
    positive: tuple[float, float] = (0.4, 0.2),
    negative: tuple[float, float] = (2.0 / 3.0, 1.0 / 3.0),
    key: str = "review_id",
) -> DataFrame:
    """Assign polar rows to 'training' or 'validation' by a seeded hash of the key.

    ``positive`` and ``negative`` give the training and validation shares of
    each stratum; what is left of a stratum is placed nowhere and dropped.
    The split of a row depends only on the seed and its key.
    """
    u = text.split_value(seed, key)

    def place(shares: tuple[float, float]) -> Column:
        train, valid = shares
        return F.when(u < train, F.lit("training")).when(u < train + valid, F.lit("validation"))

    split = F.when(F.col("stratum") == "positive", place(positive)).when(
        F.col("stratum") == "negative", place(negative)
    )
    return df.withColumn("split", split).where(F.col("split").isNotNull())


def merge_strata(*parts: DataFrame) -> DataFrame:
    """Bag union of per-stratum parts (for example the negative and positive
    training parts); rows are matched by column name and duplicates stay."""
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged


def quarantine_flat_reviews(df: DataFrame) -> DataFrame:
    """Rows the flat review reader would skip, with the first failing check.

    ``df`` has ``message``, or a boolean ``no_message`` computed from it.
    """
    empty = F.col("no_message") if "no_message" in df.columns else (F.col("message").isNull() | (F.col("message") == ""))
    reason = F.when(empty, F.lit("no_message")).when(
        ~((F.col("rating") == -1) | F.col("rating").between(1, 5)), F.lit("bad_rating")
    )
    return df.select("review_id", "rating", reason.alias("reason")).where(F.col("reason").isNotNull())


def _raw_review_type(businesses: DataFrame) -> str:
    return businesses.schema["reviews"].dataType.elementType.simpleString()
