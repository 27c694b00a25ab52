"""Jobs over the corpus tables in a folder: ``documents``, ``pages``, ``labels``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarmine.llm import (
    byte_bpe,
    exact_dedup,
    language_mix,
    license_scan,
    main_text,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
)
from polarmine.llm.tables import read


def held_out() -> Column:
    """A third of the documents, chosen by a checksum of the id, from which no model learns."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read(spark, folder, "documents"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from the documents that are not held out."""
    docs = read(spark, folder, "documents")
    model = language_mix.learn_languages(docs.where(~held_out()))
    found = language_mix.identify_languages(docs, *model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "mixture")


def rate_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_rules.apply_quality_rules(read(spark, folder, "documents"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts that each document belongs to."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The component of linked near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def classify_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is good, learned from labels that are not held out."""
    docs = read(spark, folder, "documents")
    model = quality_classifier.learn_quality(docs, read(spark, folder, "labels").where(~held_out()))
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into windows of 2048."""
    return packing.pack_documents(read(spark, folder, "documents"))


def encode_and_decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return byte_bpe.roundtrip_digests(read(spark, folder, "documents"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and linked credentials in every document."""
    return secrets.secret_digests(secrets.find_secrets(read(spark, folder, "documents")))
