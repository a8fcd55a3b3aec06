"""Cross-site boilerplate lines: removal of lines that many sites carry.

For each distinct line a HyperLogLog sketch of its sites is merged by
aggregation, so a line that a third of all documents carry costs one sketch a
task. Lines whose estimate lies near the threshold get an exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.columns import let
from pitchlens.session import stable

MIN_SITES = 10
# Log2 of the sketch's buckets and the relative error that it stays within nearly always (4 deviations).
SKETCH_BITS = 12
SKETCH_ERROR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """Hash of a line without outer white space; null for a blank line."""
    return let(F.btrim(line, F.lit(" \t\r\f\v")), lambda bare: F.when(bare != "", F.xxhash64(bare)))


def _line_keys(documents: DataFrame, id_col: str, site: str, text: str) -> DataFrame:
    """``id``, ``site``, a hash of the text and the keys of its lines; stored, since it is read more than once."""
    return stable(documents.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("copy"),
        F.array_compact(F.array_distinct(F.transform(_lines(F.col(text)), _key))).alias("lines")))


def _spread(keys: DataFrame, min_sites: int) -> DataFrame:
    """``line`` and ``sites`` of the lines that distinct texts carry on at least ``min_sites`` sites."""
    # Copies of a text count as one text of the first of their sites.
    texts = keys.groupBy("copy").agg(F.min(F.struct("site", "lines")).alias("text"))
    held = texts.select("text.site", F.explode("text.lines").alias("line"))
    estimates = (held.groupBy("line")
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites")))
    margin = min_sites * SKETCH_ERROR + 1
    wide = stable(estimates.filter(F.col("sites") >= min_sites - margin))
    near = wide.filter(F.col("sites") <= min_sites + margin)
    # Each line and site once before they are joined, so that a line on very many pages is as many rows as it has sites.
    exact = (held.distinct().join(near.select("line"), "line", "left_semi")
             .groupBy("line").agg(F.count("site").alias("sites")).filter(F.col("sites") >= min_sites))
    return wide.filter(F.col("sites") > min_sites + margin).unionByName(exact)


def spread_lines(documents: DataFrame, id_col: str = "doc_id", site: str = "source", text: str = "text",
                 min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` (hash) and ``sites`` of each line that at least ``min_sites`` sites carry.

    Copies of a text count once, so a document that many sites copied doesn't make
    its own lines spread ones. Blank lines don't count; rows without a site count
    as one site.
    """
    return _spread(_line_keys(documents, id_col, site, text), min_sites)


def remove_spread_lines(documents: DataFrame, id_col: str = "doc_id", site: str = "source", text: str = "text",
                        min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` without the lines that ``min_sites`` sites or more carry, its columns unchanged.

    A text of such lines alone becomes empty. No row is dropped, and a repeated row
    is treated like the first; nulls, empty texts and rows without an id keep their text.
    """
    keys = _line_keys(documents, id_col, site, text)
    spread = stable(_spread(keys, min_sites).select("line"))
    held = keys.filter("id is not null").select("id", F.explode("lines").alias("line"))
    marked = held.join(spread, "line", "left_semi").groupBy("id").agg(F.collect_set("line").alias("spread"))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id")).join(marked, "id", "left")
    old_text = F.col("row")[text]
    kept = F.filter(_lines(old_text), lambda x: ~F.coalesce(F.array_contains("spread", _key(x)), F.lit(False)))
    new_text = F.when(F.col("spread").isNotNull(), F.array_join(kept, "\n")).otherwise(old_text)
    return rows.select(*[(new_text if c == text else F.col("row")[c]).alias(c) for c in documents.columns])


def line_report(documents: DataFrame, id_col: str = "doc_id", site: str = "source", text: str = "text",
                min_sites: int = MIN_SITES) -> DataFrame:
    """Id, text without widely spread lines and its number of lines, for each row."""
    return remove_spread_lines(documents.select(id_col, site, text), id_col, site, text, min_sites).select(
        id_col, text, F.size(_lines(F.col(text))).cast("long").alias("n_lines"))
