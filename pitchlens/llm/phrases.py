"""Phrases whose words occur together more often than chance would have it.

Counting follows the vertical partitioning of suffix trees. Every place in a
text starts a suffix, cut after five words. Words are counted first, then
hashes of pairs of frequent words, and only suffixes that begin with a pair
whose hash is frequent are read further. These are dealt out by their first words, so that those under one
prefix meet in one task: by two words, or by more where so many suffixes share
them that a group would outgrow its budget. Each group, once sorted, is a subtree: neighbours that share their
first words lie under one node, and its leaves add up to the phrase's count.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchlens.session import stable

MIN_USES = 100
MAX_WORDS = 5
TOP_PHRASES = 2_000
# Suffixes that a group should hold, and the most groups that this may make.
GROUP_SUFFIXES, MOST_GROUPS = 1_000_000, 50_000
# One piece of text in so many tells which prefixes outgrow a group.
SAMPLED = 256
# Words or suffixes counted in a task before their numbers are handed on.
HELD = 200_000
# Bits of the map of frequent words or pairs; it takes 8 MB however large the corpus is.
MAP_BITS = 26
MAP_CHUNK_BITS = 32_768
COUNTS = "lang string, phrase binary, uses bigint"

# A break between pieces becomes a line break, a tab a space, A to Z lower case. NUL separates the words of a suffix,
# so that sorting suffixes sorts them word by word; one in a text becomes a byte that no UTF-8 text has.
NUL, STAND_IN = b"\x00", b"\xff"
TEXT_BYTES = bytes.maketrans(b".,;:!?\x0b\x0c\r\t\x00ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" \xffabcdefghijklmnopqrstuvwxyz")


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of each piece of a text."""
    return map(bytes.split, text.translate(TEXT_BYTES).split(b"\n"))


def _rows(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    """Counters by language as rows, then forgotten."""
    for lang, counts in held.items():
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(counts)), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
            ["lang", "phrase", "uses"])
    held.clear()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each word, and of longer prefixes in a sample of the pieces."""
    held: dict[str, Counter] = defaultdict(Counter)
    number = 0
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts = held[lang]
            for words in _pieces(text):
                counts.update(words)
                number += 1
                if number % SAMPLED == 0:
                    counts.update(NUL.join(words[i:i + n]) for n in range(2, MAX_WORDS) for i in range(len(words) - n + 1))
            if sum(map(len, held.values())) >= HELD:
                yield from _rows(held)
    yield from _rows(held)


class _Frequent(dict):
    """Whether a phrase of one language may be frequent, by the map of frequent phrases."""

    def __init__(self, lang: str, marked: bytes):
        self.start, self.marked = zlib.crc32(lang.encode() + NUL), marked

    def __missing__(self, phrase: bytes) -> int:
        if len(self) > HELD:
            self.clear()
        at = zlib.crc32(phrase, self.start) & (1 << MAP_BITS) - 1
        self[phrase] = found = self.marked[at >> 3] >> (at & 7) & 1
        return found


def _hash() -> Column:
    """The hash of a phrase in its language that ``_Frequent`` looks up."""
    return F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(bytearray(NUL)), "phrase"))


def _map_of(hashes: DataFrame) -> bytes:
    """A map with a bit set for each value of the column ``hash``."""
    at = F.col("hash").bitwiseAND((1 << MAP_BITS) - 1)
    chunks = (hashes.select((at / MAP_CHUNK_BITS).cast("int").alias("chunk"), (at % MAP_CHUNK_BITS).alias("bit"))
              .groupBy("chunk").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    marked = bytearray(1 << MAP_BITS - 3)
    for chunk, bits in chunks:
        marked[chunk * len(bits):(chunk + 1) * len(bits)] = bits
    return bytes(marked)


def _runs(phrases: list[bytes], known: _Frequent) -> Iterator[tuple[int, int]]:
    """Start and end of each run of frequent phrases."""
    first = 0
    for i, phrase in enumerate(phrases):
        if not known[phrase]:
            if first < i:
                yield first, i
            first = i + 1
    if first < len(phrases):
        yield first, len(phrases)


def _suffix_rows(batches: Iterator[pa.RecordBatch], marked: bytes, size: int, longest: int,
                 heavy: dict[str, set[bytes]]) -> Iterator[pa.RecordBatch]:
    """Suffixes of two words or more and how often they occur, cut after ``longest`` words.

    One also ends before any ``size`` words that cannot be frequent. ``shared`` is the
    number of first words that all suffixes of the suffix's group have in common.
    """
    held: dict[str, Counter] = defaultdict(Counter)
    frequent: dict[str, _Frequent] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        langs = list(held)
        for lang, batch in zip(langs, _rows(held), strict=True):
            large, shared = heavy.get(lang), np.full(len(batch), 2, np.int8)
            if large:
                for i, suffix in enumerate(batch["phrase"].to_pylist()):
                    words = suffix.split(NUL)
                    while shared[i] <= len(words) and NUL.join(words[:shared[i]]) in large:
                        shared[i] += 1
            yield batch.append_column("shared", pa.array(shared))

    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            known = frequent.get(lang) or frequent.setdefault(lang, _Frequent(lang, marked))
            counts = held[lang]
            for words in _pieces(text):
                for first, end in _runs(words if size == 1 else list(map(NUL.join, pairwise(words))), known):
                    counts.update([NUL.join(words[i:min(i + longest, end + size - 1)]) for i in range(first, end + size - 2)])
            if sum(map(len, held.values())) >= HELD:
                yield from rows()
    yield from rows()


def _subtrees(batches: Iterator[pa.RecordBatch], min_uses: int) -> Iterator[pa.RecordBatch]:
    """Nodes of the subtree that sorted suffixes span, with the sum of their leaves.

    Left out are nodes with fewer than ``min_uses``, unless they may go on in
    another batch or group.
    """
    for batch in batches:
        if not len(batch):
            continue
        words = pc.split_pattern(batch["phrase"], NUL.decode())
        at = words.offsets.to_numpy()
        sizes, values = np.diff(at), words.values
        codes = np.full((len(batch), MAX_WORDS + 1), -1)
        codes[:, 0] = batch["lang"].dictionary_encode().indices
        codes[np.repeat(np.arange(len(batch)), sizes), np.arange(at[0], at[-1]) - np.repeat(at[:-1], sizes) + 1] = (
            values[at[0]:at[-1]].dictionary_encode().indices)
        differ = np.ones((len(batch), MAX_WORDS + 1), bool)
        differ[1:] = np.logical_or.accumulate(codes[1:] != codes[:-1], axis=1)
        uses, shared = batch["uses"].to_numpy(), batch["shared"].to_numpy()
        for n in range(2, MAX_WORDS + 1):
            starts = np.flatnonzero(differ[:, n])
            sums = np.add.reduceat(uses, starts)
            goes_on = (shared[starts] > n) | (starts == 0) | (np.append(starts[1:], len(batch)) == len(batch))
            nodes = np.flatnonzero((codes[starts, n] >= 0) & (goes_on | (sums >= min_uses)))
            phrases = [NUL.join(values[at[i]:at[i] + n].to_pylist()) for i in starts[nodes]]
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(starts[nodes])), pa.array(phrases, pa.binary()), pa.array(sums[nodes])],
                ["lang", "phrase", "uses"])


def frequent_phrases(documents: DataFrame, lang: str = "lang", text: str = "text",
                     min_uses: int = MIN_USES) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words with at least ``min_uses`` uses in their language, and all languages' word counts.

    The first table has ``lang, phrase, uses``, words joined by a space; the second ``lang, total``.
    """
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counted = stable(texts.mapInArrow(_count_words, COUNTS).groupBy("lang", "phrase").agg(F.sum("uses").alias("uses")))
    is_word = ~F.contains("phrase", F.lit(bytearray(NUL)))
    totals = stable(counted.filter(is_word).groupBy("lang").agg(F.sum("uses").alias("total")))
    words = counted.filter(is_word & (F.col("uses") >= min_uses))

    def suffixes(frequent: DataFrame, size: int, longest: int, heavy: dict[str, set[bytes]]) -> DataFrame:
        marked = _map_of(frequent)
        return texts.mapInArrow(lambda batches: _suffix_rows(batches, marked, size, longest, heavy), f"{COUNTS}, shared tinyint")

    # Of pairs only a hash is shuffled. Hashes that two pairs share may let a rare pair through, which is counted in full later.
    pairs = stable(suffixes(words.select(_hash().alias("hash")), 1, 2, {}).groupBy(_hash().alias("hash"))
                   .agg(F.sum("uses").alias("uses")).filter(F.col("uses") >= min_uses))
    places = pairs.agg(F.sum("uses")).first()[0] or 0
    budget = max(GROUP_SUFFIXES, places // MOST_GROUPS)
    heavy: dict[str, set[bytes]] = defaultdict(set)
    for row in counted.filter(~is_word & (F.col("uses") * SAMPLED > budget // 2)).collect():
        heavy[row.lang].add(bytes(row.phrase))
    group = F.call_function("substring_index", F.col("phrase").cast("string"), F.lit(NUL.decode()), F.col("shared").cast("int"))
    longer = (suffixes(pairs, 2, MAX_WORDS, heavy)
              .repartition(-(-places // budget) or 1, "lang", group).sortWithinPartitions("lang", "phrase")
              .mapInArrow(lambda batches: _subtrees(batches, min_uses), COUNTS)
              .groupBy("lang", "phrase").agg(F.sum("uses").alias("uses")).filter(F.col("uses") >= min_uses))
    spaced = F.replace(F.col("phrase").cast("string"), F.lit(NUL.decode()), F.lit(" "))
    spelled = F.replace(spaced, F.lit(bytearray(STAND_IN)).cast("string"), F.lit(NUL.decode()))
    return words.unionByName(longer).select("lang", spelled.alias("phrase"), "uses"), totals


def collocations(documents: DataFrame, lang: str = "lang", text: str = "text", min_uses: int = MIN_USES,
                 top: int = TOP_PHRASES) -> DataFrame:
    """Each language's ``top`` phrases by how much more often their parts meet than by chance.

    A phrase of two to five words is cut in two where that gives the lowest score,
    1000 times its uses ``a`` times all words ``n``, over the uses ``l`` and ``r`` of the
    parts. Phrases that only occur inside a longer one are left out. Null
    languages count as ``und``, null texts as empty; a repeated row counts twice.
    """
    counts, totals = frequent_phrases(documents, lang, text, min_uses)
    counts = stable(counts.withColumn("words", F.size(F.split("phrase", " "))))

    def part(first: Column | int, size: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")

    inside = counts.filter("words > 2").select(
        "lang", "uses", F.explode(F.array(part(1, F.col("words") - 1), part(2, F.col("words") - 1))).alias("phrase"))
    cuts = (counts.filter("words > 1").join(inside, ["lang", "phrase", "uses"], "left_anti")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumns({"left": part(1, F.col("cut")), "right": part(F.col("cut") + 1, F.col("words") - F.col("cut"))}))
    sides = [counts.select("lang", F.col("phrase").alias(side), F.col("uses").alias(side[0])) for side in ("left", "right")]
    a, l, r, n = (F.col(c).cast("decimal(19,0)") for c in ("uses", "l", "r", "total"))
    scored = (cuts.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"]).join(totals, "lang")
              .withColumn("score", F.call_function("div", (a * n).cast("decimal(35,0)") * 1000, l * r)))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", F.col("uses").alias("a"), "l", "r",
                                                               F.col("total").alias("n"))).alias("best"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("bigint")
    return (best.select("lang", "phrase", "best.*").withColumn("rank", rank).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
