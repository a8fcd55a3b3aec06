"""Document fingerprints by winnowing.

Hashes of all runs of ``GRAM_WORDS`` words are taken in order; from each window
of ``WINDOW_GRAMS`` successive hashes the smallest is kept, the rightmost of equal
ones. Two texts that share a passage of at least ``MATCH_WORDS`` words share a
kept hash, and its positions show where the passage lies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.llm.columns import let, words

GRAM_WORDS = 4
WINDOW_GRAMS = 4
MATCH_WORDS = GRAM_WORDS + WINDOW_GRAMS - 1
WORD_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F\s]+"

# A kept hash and its position share one long: the hash in the upper 33 bits, the position in the
# lower 31, counted down so that the smallest value is the rightmost of equal hashes.
POSITION_BITS = 31
LAST_POSITION = (1 << POSITION_BITS) - 1


def _runs(values: Column, n: int, combine) -> Column:
    """All runs of ``n`` values, each combined from two runs of half the length; one shorter run if there are fewer values."""
    def doubled(found: Column, step: int) -> Column:
        """Each value combined with the one ``step`` further on."""
        return let(found, lambda v: F.zip_with(v, F.slice(v, F.lit(step + 1), F.size(v)), lambda a, b: combine(a, b)))

    steps, width = [], n
    while width > 1:
        steps.append(width // 2)
        width -= width // 2

    def combined(found: Column) -> Column:
        whole = F.greatest(F.size(found) - (n - 1), F.least(F.size(found), F.lit(1)))
        return F.slice(reduce(doubled, reversed(steps or [0]), found), F.lit(1), whole)

    return let(values, combined)


def winnow(text: Column, gram_words: int = GRAM_WORDS, window_grams: int = WINDOW_GRAMS) -> Column:
    """Kept hashes of ``text`` with their positions, packed as longs in text order.

    A text of fewer than ``gram_words`` words counts as one run, one without words
    has no hash. ``kept_hashes`` and ``kept_positions`` take the result apart.
    """
    hashes = _runs(words(text, WORD_GAP), gram_words, F.xxhash64)
    placed = F.transform(hashes, lambda x, i: x.bitwiseAND(F.lit(~LAST_POSITION)).bitwiseOR(F.lit(LAST_POSITION) - i))
    return F.array_distinct(_runs(placed, window_grams, F.least))


def kept_hashes(fingerprint: Column) -> Column:
    """The hashes of a fingerprint, in text order."""
    return F.transform(fingerprint, lambda x: F.shiftright(x, POSITION_BITS))


def kept_positions(fingerprint: Column) -> Column:
    """The first word, counted from 0, of each kept run of words."""
    return F.transform(fingerprint, lambda x: F.lit(LAST_POSITION) - x.bitwiseAND(F.lit(LAST_POSITION)))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two fingerprints over all their hashes, 1 for two empty ones."""
    def ratio(x: Column, y: Column) -> Column:
        return let(F.size(F.array_intersect(x, y)), lambda n: F.when(
            F.size(x) + F.size(y) == 0, F.lit(1.0)).otherwise(n / (F.size(x) + F.size(y) - n)))
    return let(F.array_distinct(kept_hashes(a)), lambda x: let(
        F.array_distinct(kept_hashes(b)), lambda y: ratio(x, y)))


def spelled(fingerprint: Column) -> Column:
    """The kept hashes as text: hexadecimal numbers in text order, separated by spaces."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(F.shiftrightunsigned(x, POSITION_BITS)))), " ")


def fingerprint_documents(documents: DataFrame, id_col: str = "doc_id", text: str = "text",
                          gram_words: int = GRAM_WORDS, window_grams: int = WINDOW_GRAMS) -> DataFrame:
    """Id, ``hashes`` and ``positions`` of each row's whole text; equal texts give equal lists."""
    return (documents.select(F.col(id_col), winnow(F.col(text), gram_words, window_grams).alias("packed"))
            .select(id_col, kept_hashes(F.col("packed")).alias("hashes"),
                    kept_positions(F.col("packed")).alias("positions")))


def _range_of(id_: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` lie below ``id_``, searched in two levels."""
    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda c: c < id_))

    def longs(values: list[int]) -> Column:
        return F.array(*map(F.lit, values)).cast("array<bigint>")

    step = max(1, round(len(cuts) ** 0.5))
    groups = [cuts[i:i + step] for i in range(0, len(cuts), step)] or [[]]
    return let(below(longs([g[0] for g in groups[1:]])),
               lambda g: g * step + below(F.get(F.array(*map(longs, groups)), g)))


def with_next(documents: DataFrame, id_col: str, text: str, derive) -> DataFrame:
    """Each row's ``id`` and ``text`` with the text that follows in id order; the first follows the last.

    ``derive`` gives a column from the text; it comes as ``derived``, the next
    text's as ``next_derived``. Rows are dealt into ranges of ids of about equal
    size, several for each shuffle partition, so no task sorts more than a few
    ranges. The first row of a range also goes to the end of the range before,
    and texts cross the network once. Null ids come first; equal ids follow
    each other in the order of their texts.
    """
    spark = documents.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    cuts = rows.agg(F.percentile_approx("id", [i / n for i in range(1, n)], 100 * n)).first()[0]
    rows = rows.withColumn("range", _range_of(F.col("id"), sorted(set(cuts or []))))
    firsts = sorted((r["range"], r["id"]) for r in
                    rows.groupBy("range").agg(F.min("id").alias("id")).collect() if r["id"] is not None)
    before = spark.createDataFrame([(id_, firsts[i - 1][0]) for i, (_, id_) in enumerate(firsts)],
                                   "first bigint, before int")
    dealt = (rows.join(F.broadcast(before), F.col("id") == F.col("first"), "left")
             .withColumn("place", F.explode(F.array_compact(F.array(
                 F.struct("range", F.lit(False).alias("copied")),
                 F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("range"),
                                                              F.lit(True).alias("copied")))))))
             .select("place.*", "id", "text")
             .repartition(n, "range")
             .withColumn("derived", derive(F.col("text"))))
    following = F.lead(F.struct("text", "derived")).over(Window.partitionBy("range").orderBy("copied", "id", "text"))
    return (dealt.withColumn("next", following).filter(~F.col("copied"))
            .select("id", "text", "derived", F.coalesce("next.text", "text").alias("next_text"),
                    F.coalesce("next.derived", "derived").alias("next_derived")))


def edit_resistance(documents: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """How far fingerprints follow an edit: each text against itself with its last half replaced.

    The last half of the code points gives way to as many from the start of the
    next text. Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``
    and ``edited_fingerprint`` (all kept hashes), ``near_edited`` and ``near_next``
    (likeness to the edited text and to the next one) and ``positions`` (first word
    of each kept run of the text), for each input row.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    rows = (with_next(documents, id_col, text, winnow)
            .select("id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"),
                    "derived", "next_derived"))
    return (rows.select("id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "derived", "next_derived",
                        winnow(F.col("edited")).alias("edited_derived"))
            .select(F.col("id").alias(id_col), "n_chars", "edited_sha256",
                    spelled(F.col("derived")).alias("fingerprint"),
                    spelled(F.col("edited_derived")).alias("edited_fingerprint"),
                    likeness(F.col("derived"), F.col("edited_derived")).alias("near_edited"),
                    likeness(F.col("derived"), F.col("next_derived")).alias("near_next"),
                    kept_positions(F.col("derived")).alias("positions")))
