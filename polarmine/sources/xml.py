"""The XML business export, read with Spark's XML source and a fixed schema.

One row per ``<business>`` element; the nested ``<cities><city>`` and
``<reviews><review>`` lists are unwrapped into arrays.  White space inside
elements is kept (``ignoreSurroundingSpaces=false``), ratings stay text so
that the typing step can quarantine unreadable ones, and empty lists arrive
as null.  The root element's name does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

XML_SCHEMA = (
    "id bigint, name string, category string, cities struct<city:array<string>>, "
    "reviews struct<review:array<struct<date:string,user_id:bigint,rating:string,message:string>>>"
)


def read_business_xml(spark: SparkSession, path: str, row_tag: str = "business") -> DataFrame:
    """Businesses in the shape of the ``business_dump`` table."""
    raw = (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "FAILFAST")
        .schema(XML_SCHEMA)
        .load(path)
    )

    def review(r):
        return F.struct(
            r["date"].alias("review_date"),
            r["user_id"].alias("user_id"),
            r["rating"].alias("rating"),
            F.when(r["message"] != "", r["message"]).alias("message"),
        )

    return raw.select(
        F.col("id").alias("business_id"),
        F.when(F.col("name") != "", F.col("name")).alias("name"),
        F.when(F.col("category") != "", F.col("category")).alias("category"),
        F.col("cities.city").alias("cities"),
        F.transform(F.col("reviews.review"), review).alias("reviews"),
    )
