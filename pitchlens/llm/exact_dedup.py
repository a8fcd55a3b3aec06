"""Exact deduplication of documents against a persistent index of text digests.

The index is a table of the session's catalog with one row per distinct text,
bucketed and sorted by digest. A new delivery is reduced to one row per digest,
meets the index in a sort-merge anti-join that leaves the index where it lies,
and what the index lacks is appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.session import stable, work_dir

WHITE_SPACE = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space, as binary; null counts as the empty text."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


def create_index(spark: SparkSession, name: str, path: str | None = None, buckets: int | None = None,
                 id_type: str = "bigint") -> str:
    """An empty digest index as table ``name``, its files under ``path``.

    An index outlives its session: created again with the same path and number of
    buckets, the table has the rows that lie there. One bucket should hold some
    hundred megabytes when the index is full, at about 50 bytes a distinct text.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = (path or work_dir(spark, "digest-index")).replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} (digest BINARY, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'")
    return name


def _buckets(spark: SparkSession, index: str) -> int:
    """The number of buckets of table ``index``."""
    described = spark.sql(f"DESCRIBE EXTENDED {index}").filter("col_name = 'Num Buckets'")
    return int(described.first()["data_type"])


def deduplicate(documents: DataFrame, index: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Which documents stay, one row for each of ``documents``; texts new to ``index`` are added to it.

    Columns: ``id_col``, ``digest``, ``keep_id`` (the document that stays for this
    text), ``group_size`` (documents of this delivery with the text) and ``kept``.
    Of equal texts in a delivery the longest original stays, then the smallest id;
    a text that the index has already keeps the document it came with. Adding a
    delivery again, after a failure for instance, therefore gives the same answer
    and adds nothing. Texts of white space alone, empty and null texts are equal.
    Copies of a row share their id and so its decision; rows without an id stay
    only if no row with an id has a text as long.
    """
    spark = documents.sparkSession
    hashed = stable(documents.select(F.col(id_col).alias("id"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("n"),
                                     text_digest(F.col(text)).alias("digest")))
    # One row a text, so that a text with a third of all rows is one row a task before it is shuffled.
    texts = stable(hashed.groupBy("digest").agg(
        F.min(F.struct(-F.col("n"), F.col("id").isNull(), F.col("id"))).alias("first"), F.count("*").alias("group_size"))
        .select("digest", F.col("first.id").alias("keep_id"), "group_size"))
    buckets = _buckets(spark, index)
    (texts.select("digest", "keep_id").join(spark.table(index).hint("merge"), "digest", "left_anti")
     .repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))
    # Stored, so that both sides of the last join are shuffled and Spark can split a frequent text.
    decided = stable(texts.select("digest", "group_size").join(spark.table(index).hint("merge"), "digest"))
    return hashed.join(decided, "digest").select(
        F.col("id").alias(id_col), "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
