"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept, as rows of the table
``documents``, and its result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm import line_dedup, mixing, pieces, simhash, toxicity
from pitchlens.session import work_dir
from pitchlens.sources.tables import read_table, write_table

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on all labels scores under ``TOXIC``."""
    model = toxicity.fit_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.scorer(model)(F.col("text")) < TOXIC)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources carry; ``n_chars`` follows the text."""
    shorter = line_dedup.remove_spread_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.keep_first(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training stream: sources interleaved by target weight, small ones read more than once."""
    return mixing.mixed_stream(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    return docs.withColumn("ids", pieces.encoder()(F.col("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("simhash near-dedup", drop_near_copies),
    ("source mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored in the shared folder of the session."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), work_dir(spark, name.replace(" ", "-")))
    return docs
