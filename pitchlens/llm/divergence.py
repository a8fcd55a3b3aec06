"""How far sources differ in the words they use, within each language.

A translate table lowers letters and blanks everything else in one pass over a
text's bytes, so that splitting gives its terms and a counter their numbers.
Tasks add the counters up and hand on one row per source and term; a term that
a source lacks has no row anywhere, though smoothing gives it a probability.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchlens.session import stable

MIN_DOCUMENTS = 30
SMOOTHING = 5
# Probabilities are whole numbers of this many parts.
PARTS = 1_000_000_000
TOP_TERMS = 50
# Terms counted in a task before their numbers are handed on.
HELD_TERMS = 200_000
# Cells of the table of sources and terms that one task compares.
CELLS = 500_000

# ASCII letters become lower case, bytes of other characters stay, all else becomes a blank.
TERM_BYTES = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                   for b in range(128)) + bytes(range(128, 256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of terms, and documents with them, for each language and source."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in held.items():
            terms = pa.array(uses.keys(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms,
                 pa.array(uses.values(), pa.int64()), pa.array(map(documents.__getitem__, uses), pa.int64())],
                ["lang", "source", "term", "uses", "documents"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            uses, documents = held[lang, source]
            terms = Counter(text.translate(TERM_BYTES).split())
            uses.update(terms)
            documents.update(terms.keys())
        if sum(len(uses) for uses, _ in held.values()) >= HELD_TERMS:
            yield from rows()
    yield from rows()


def source_terms(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``term``, ``uses`` and ``by_source`` of each term in ``min_documents`` documents of its language.

    ``by_source`` lists the sources that use the term, with their number of uses.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                               for c, name in ((lang, "lang"), (source, "source"))),
                             F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(_counted, "lang string, source string, term binary, uses bigint, documents bigint")
    # Dealt out by term, so that both sums below need no further shuffle.
    return (counted.withColumn("term", F.col("term").cast("string"))
            .repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"),
                                         F.collect_list(F.struct("source", "uses")).alias("by_source"))
            .filter(F.col("documents") >= min_documents).drop("documents"))


def _probability(uses: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability of a term in parts of ``PARTS``, at least 1; exact for counts of any size."""
    uses, total, terms = (c.cast("decimal(20,0)") for c in (uses, total, terms))
    return 1 + F.call_function("div", PARTS * (uses + SMOOTHING), F.greatest(total + SMOOTHING * terms, F.lit(1)))


def _distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Difference between each two sources of a language, summed over the terms in ``rows``.

    A row without a term gives what its source assigns to the terms it lacks.
    """
    absent = rows[rows.term.isna()].sort_values("source", ignore_index=True)
    present = rows[rows.term.notna()]
    codes, terms = pd.factorize(present.term)
    table = np.repeat(absent.p.to_numpy()[:, None], len(terms), 1)
    table[absent.source.searchsorted(present.source), codes] = present.p
    total = np.array([np.abs(table - row).sum(1) for row in table])
    one, other = np.nonzero(~np.eye(len(absent), dtype=bool))
    names = absent.source.to_numpy()
    return pd.DataFrame({"lang": rows.lang.iloc[0], "source": names[one], "item": names[other], "value": total[one, other]})


def source_divergence(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets each source of a language apart: ``lang, source, part, item, value, rank``.

    Part ``pair`` ranks the language's other sources by the summed difference of
    their terms' probabilities, in parts of ``PARTS``. Part ``term`` ranks the
    ``top_terms`` terms that the source uses more than its language does. Null
    languages, sources and texts count as empty ones; a source without terms has
    pairs, a repeated row counts twice, and an empty table gives no rows.
    """
    terms = stable(source_terms(documents, lang, source, text, min_documents))
    groups = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                                for c, name in ((lang, "lang"), (source, "source")))).distinct()
    langs = terms.groupBy("lang").agg(F.sum("uses").alias("lang_total"), F.count("*").alias("terms"))
    used = terms.select("lang", "term", F.col("uses").alias("lang_uses"), F.inline("by_source"))
    sources = stable(
        groups.join(used.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["total", "lang_total", "terms"])
        .withColumn("parts", F.greatest(F.lit(1), F.ceil(
            F.col("terms") * F.count("*").over(Window.partitionBy("lang")) / CELLS)).cast("int")))
    present = used.join(sources, ["lang", "source"]).withColumn("p", _probability(F.col("uses"), F.col("total"), F.col("terms")))

    absent = sources.select("lang", "source", F.lit(None).cast("string").alias("term"),
                            _probability(F.lit(0), F.col("total"), F.col("terms")).alias("p"),
                            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (present.select("lang", "source", "term", "p", F.pmod(F.hash("term"), "parts").alias("part")).unionByName(absent)
             .groupBy("lang", "part").applyInPandas(_distances, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    above = present.select("lang", "source", F.col("term").alias("item"), (F.col("p") - _probability(
        F.col("lang_uses"), F.col("lang_total"), F.col("terms"))).alias("value")).filter("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [rows.withColumn("part", F.lit(part)).withColumn("rank", rank)
              for part, rows in (("pair", pairs), ("term", above))]
    return (ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top_terms))
            .select("lang", "source", "part", "item", "value", "rank"))
