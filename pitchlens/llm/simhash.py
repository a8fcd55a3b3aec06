"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; documents whose fingerprints differ in a
few bits are linked. Links are found by the generalised pigeonhole principle:
the bits are split into parts, and if two fingerprints differ in at most ``d``
bits, then for any thresholds that add up to ``d - parts + 1`` they differ in some
part by no more than its threshold. Correlated bits share a part. For each
fingerprint a dynamic programme picks the thresholds that promise the fewest
probes and candidates, and the number of parts is the one that promises the
fewest over all: many short parts for few documents, fewer and longer ones for
more. Each fingerprint then probes each part's index with all values within the part's
threshold, and candidates are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.components import connected_components
from pitchlens.session import stable

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# A probe costs as much as this many candidates.
PROBE_COST = 1.0


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text as a signed long, 0 for one without words.

    A to Z are lowered, words are separated by ASCII white space. A bit is 1 if
    more than half of the hashes of the shingles, repeats included, have it.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(found[i:i + n] for i in range(shingle_words)), strict=True)) \
        if len(found) >= shingle_words else [b" ".join(found)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64, n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` of each row's whole text."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, shingle_words))

    return documents.select(F.col(id_col).alias("id"), hashed(F.coalesce(
        F.col(text), F.lit("")).cast("binary")).alias("fingerprint"))


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and how many have bits i and j both set, over all of them."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bits(batch["fingerprint"].to_numpy()).astype(np.float32)
            both, n = both + bits.T @ bits, n + len(bits)
        yield pd.DataFrame({"bit": range(BITS), "n": n, "both": list(both)})

    sums = [F.sum(F.get("both", i)).alias(f"b{i}") for i in range(BITS)]
    rows = (prints.select("fingerprint").mapInPandas(count, "bit int, n long, both array<double>")
            .groupBy("bit").agg(F.sum("n").alias("n"), *sums).orderBy("bit").collect())
    return (rows[0]["n"], np.array([r[2:] for r in rows])) if rows else (0, np.zeros((BITS, BITS)))


def split_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in parts of about equal width, each grown from the bit most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(tied, 0)
    free, out = set(range(BITS)), []
    for p in range(parts):
        width = len(free) // (parts - p)
        part = [max(free, key=lambda b: (tied[b, list(free)].sum(), -b))]
        free.remove(part[0])
        while len(part) < width:
            part.append(max(free, key=lambda b: (tied[b, part].sum(), -b)))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def allocate(prints: np.ndarray, n: int, share: np.ndarray, parts: list[list[int]],
             distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint a threshold for each part, and the probes and candidates expected with them.

    Thresholds add up to ``distance - parts + 1``; a part with -1 is not probed. The expected candidates of a part within ``t`` bits follow from how often each
    bit is set; the programme runs over parts and what is left of the sum.
    """
    bits, most = _bits(prints), distance
    costs = []
    for part in parts:
        within = np.zeros((len(prints), most + 1))
        within[:, 0] = 1
        for b in part:
            differs = np.where(bits[:, b] == 1, 1 - share[b], share[b])[:, None]
            within[:, 1:] = within[:, 1:] * (1 - differs[:, 0:1]) + within[:, :-1] * differs
            within[:, 0] *= 1 - differs[:, 0]
        balls = np.cumsum([sum(1 for _ in combinations(range(len(part)), t)) for t in range(most + 1)])
        costs.append(np.hstack([np.zeros((len(prints), 1)), n * np.cumsum(within, 1) + PROBE_COST * balls]))
    # Thresholds plus one are not negative and add up to distance + 1.
    total = distance + 1
    best = np.full((len(parts) + 1, total + 1, len(prints)), np.inf)
    best[0, 0] = 0
    choice = np.zeros((len(parts), total + 1, len(prints)), np.int64)
    for i, cost in enumerate(costs):
        for s in range(total + 1):
            options = np.stack([best[i, s - t] + cost[:, t] for t in range(min(s, most + 1) + 1)])
            choice[i, s] = options.argmin(0)
            best[i + 1, s] = options.min(0)
    left, out = np.full(len(prints), total), np.zeros((len(prints), len(parts)), np.int64)
    for i in reversed(range(len(parts))):
        out[:, i] = choice[i, left, np.arange(len(prints))]
        left = left - out[:, i]
    return out - 1, best[-1, total]


def thresholds(prints: np.ndarray, n: int, share: np.ndarray, parts: list[list[int]],
               distance: int = MAX_DISTANCE) -> np.ndarray:
    """The thresholds of ``allocate``."""
    return allocate(prints, n, share, parts, distance)[0]


def cheapest_split(n: int, both: np.ndarray, distance: int = MAX_DISTANCE) -> list[list[int]]:
    """The bits in as many parts as promise the least work, index entries included.

    Judged on fingerprints drawn with the bit shares of the whole corpus. The
    choice changes the work, never the links.
    """
    share = np.diag(both) / max(n, 1)
    drawn = np.random.default_rng(SEED).random((1000, BITS)) < share
    typical = np.packbits(drawn, axis=1, bitorder="little").view(np.int64)[:, 0]
    splits = [split_bits(n, both, parts) for parts in range(1, distance + 2)]
    return min(splits, key=lambda split: len(split) + allocate(typical, n, share, split, distance)[1].mean())


def _masks(bits: list[int], size: int) -> np.ndarray:
    """All ways to flip up to ``size`` of ``bits``, as words to combine with by exclusive or."""
    flips = [sum(1 << b for b in chosen) for t in range(size + 1) for chosen in combinations(bits, t)]
    return np.array(flips, np.uint64).view(np.int64)


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, parts: int | None = None) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``distance`` bits.

    Without ``parts`` the number that promises the least work is taken.
    """
    n, both = bit_statistics(prints)
    share = np.diag(both) / max(n, 1)
    split = split_bits(n, both, parts) if parts else cheapest_split(n, both, distance)
    masks = [int(_masks(part, 1)[1:].sum()) for part in split]

    def probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            for start in range(0, len(values), 1000):
                some = values[start:start + 1000]
                chosen = thresholds(some, n, share, split, distance)
                for i, part in enumerate(split):
                    for t in set(chosen[:, i]) - {-1}:
                        at = some[chosen[:, i] == t]
                        keys = (at[:, None] & masks[i]) ^ _masks(part, t)[None, :]
                        yield pd.DataFrame({"part": i, "key": keys.ravel(), "a": np.repeat(at, keys.shape[1])})

    index = prints.select(F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(
        F.lit(m)).alias("key")) for i, m in enumerate(masks)])).alias("k"), F.col("fingerprint").alias("b"))
    found = (prints.select("fingerprint").mapInPandas(probes, "part int, key long, a long")
             .join(index.select("k.*", "b"), ["part", "key"])
             .filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row's id, ``fingerprint`` (long) and ``component_id``, the smallest id reachable over links.

    Copies share a fingerprint and are one node of the graph. Texts without
    words have fingerprint 0 and link like any other. Null ids take part but are
    never the smallest unless a component has no other.
    """
    rows = stable(fingerprints(documents, id_col, text, shingle_words))
    prints = stable(rows.groupBy("fingerprint").agg(F.min("id").alias("first")))
    joined = connected_components(near_links(prints, distance))
    grouped = prints.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    members = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(members, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_first(documents: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row for each group of near copies: the smallest id.

    Repeated rows of one id count as copies; rows without an id are kept.
    """
    copies = (near_duplicates(documents, id_col, text).filter(F.col(id_col) != F.col("component_id"))
              .select(F.col(id_col).alias("id")).distinct())
    own = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    return (documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), own.alias("own"))
            .join(copies, "id", "left_anti").dropDuplicates(["id", "own"]).select("row.*"))
