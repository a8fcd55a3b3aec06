"""Ready-to-run corpus jobs: each takes a session and a data folder and covers whole tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm import (divergence, exact_dedup, licenses, line_dedup, main_text, mixing, neighbours, phrases, pieces,
                           simhash, toxicity, winnowing)
from pitchlens.sources.tables import read_table


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in a training stream that mixes the sources by target weights."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names: places of license phrases, labels and a score."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    starts, labels = F.col("places.start"), F.col("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, "notices")), ",").alias("labels"), "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and of an edited version, with their likeness."""
    return winnowing.edit_resistance(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding them gives the text back."""
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", pieces.checked_encoder()(F.col("text")).alias("encoded"))
    return encoded.select("doc_id", F.size("encoded.ids").cast("long").alias("n_ids"), "encoded.ids", "encoded.restored")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a model that has not seen the labels of a fifth of them."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_documents(documents, labels.filter(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity.scorer(model)(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that many sources carry."""
    return line_dedup.line_report(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, by a new index of digests."""
    index = exact_dedup.create_index(spark, f"digests_{uuid.uuid4().hex}")
    found = exact_dedup.deduplicate(read_table(spark, data_dir, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words occur together more often than chance would have it."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
