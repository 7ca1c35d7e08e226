"""The operators applied to the tables of a folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm import (credentials, filter_audit, language, mixing, near_duplicates, packing, quality,
                          source_divergence, spot_signatures, toxicity)
from dialtone.llm.url_filter import judge_urls
from dialtone.llm.vector_search import search_vectors
from dialtone.llm.warc import archive_pages

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Documents that no model learns from: those in one of ``folds`` parts by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    return mixing.draw_copies(table(spark, base_dir, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    docs = table(spark, base_dir, "documents")
    field = language.learn_languages(docs.where(~held_out(5, 0)))
    return language.identify_languages(docs, field).select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of every document."""
    return quality.judge_quality(table(spark, base_dir, "documents"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which URL rule decides on each page, and how."""
    return judge_urls(table(spark, base_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, base_dir, "embeddings")
    return search_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as the archives give it back."""
    return archive_pages(table(spark, base_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of what the rules find, and all spans."""
    docs = table(spark, base_dir, "documents")
    found = credentials.find_credentials(docs, credentials.learn_formats(docs))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in credentials.KINDS]
    return found.select("doc_id", *counts, F.sha2(text(of_kinds(*credentials.KINDS)), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids.

    ``tokenizer_dir`` is the folder of ``byte_bpe_50k.json`` and defaults to TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(table(spark, base_dir, "documents"), tokenizer)
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.place_pieces(summed)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out from learning."""
    docs = table(spark, base_dir, "documents")
    model = toxicity.learn_toxicity(docs, table(spark, base_dir, "labels").where(~held_out(4, 2)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates.near_duplicate_components(table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five filters removes from each language's documents, in every order they could run in."""
    return filter_audit.filter_interactions(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def source_divergences(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each source differs from the others of its language, and the terms that set it apart."""
    return source_divergence.source_divergence(table(spark, base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, how well it survives an edit, and how like the next document it is."""
    found = spot_signatures.compare_with_next(table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        spot_signatures.as_text(F.col("signatures")).alias("fingerprint"),
                        spot_signatures.as_text(F.col("edited_signatures")).alias("edited_fingerprint"),
                        "near_edited", "near_next")
