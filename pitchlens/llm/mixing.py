"""Mixing sources to target weights by proportionate-fair scheduling.

The text of each source is cut into blocks of equal length. With weight ``w``
the source's block ``i`` may be read from slot ``i / w`` on (rounded down) and must be
read by slot ``(i + 1) / w`` (rounded up); each slot takes the released block with the
earliest deadline. At every slot each source is then less than one block away
from its share. Weights are whole numbers of slots in a frame, so the schedule
repeats frame by frame: one frame is computed on the driver, and every block
finds its slot from it.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FRAME_SLOTS = 10_000
BLOCK_CHARS = 100_000
# Sources keep their order by size but small ones are read more than once: weight = size ** EXPONENT.
EXPONENT = 0.8
# Rows that one sorted group holds on average.
GROUP_ROWS = 4_096


def slots_per_frame(weights: dict[str, float], slots: int = FRAME_SLOTS) -> dict[str, int]:
    """Each source's slots in a frame: its share, rounded so that they add up, and at least one."""
    if len(weights) > slots:
        raise ValueError(f"{len(weights)} sources don't fit into a frame of {slots} slots")
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    total, free = sum(weights.values()), slots - len(weights)
    exact = {s: w / total * free for s, w in weights.items()}
    out = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[:slots - sum(out.values())]:
        out[s] += 1
    return out


def frame_schedule(quota: dict[str, int]) -> list[tuple[str, int, int]]:
    """(source, ordinal of its block in the frame, slot) for each slot of a frame."""
    slots = sum(quota.values())
    released: dict[int, list[tuple[int, str, int]]] = {}
    for source, q in quota.items():
        for i in range(q):
            released.setdefault(i * slots // q, []).append((-(-(i + 1) * slots // q), source, i))
    ready: list[tuple[int, str, int]] = []
    out = []
    for slot in range(slots):
        for block in released.get(slot, []):
            heapq.heappush(ready, block)
        _, source, i = heapq.heappop(ready)
        out.append((source, i, slot))
    return out


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
                source: str = "source", text: str = "text", block_chars: int = BLOCK_CHARS,
                slots: int = FRAME_SLOTS, exponent: float = EXPONENT) -> DataFrame:
    """Where in the mixed stream each document is read.

    Returns the id, ``source``, ``block`` (of the source), ``pass`` (0 for the first
    reading), ``slot`` and ``place`` (order within the slot). The stream ends
    when the source that takes longest has been read once, so no document is left
    out, and other sources start over until then. ``weights`` are target shares of
    text; without them they follow the sources' sizes to the power ``exponent``.
    A source in the table but not in ``weights`` is an error. Documents are
    read in a fixed random order; a long one belongs to the block in which it
    starts. A null source is a source of its own, named ''. Null and empty texts
    count one character, and repeated rows are read each for itself.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(source), F.lit("")).alias("source"),
                            (F.coalesce(F.length(text), F.lit(0)) + 1).cast("long").alias("size"))
    sizes = {r["source"]: (r["size"], r["n"]) for r in
             rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).limit(slots + 1).collect()}
    if not sizes:
        return spark.createDataFrame([], "id long, source string, block long, pass long, slot long, place long") \
            .select(F.col("id").alias(id_col), "source", "block", "pass", "slot", "place")
    weights = weights or {s: size ** exponent for s, (size, _) in sizes.items()}
    if unknown := sorted(set(sizes) - set(weights)):
        raise ValueError(f"no weight for sources {unknown[:5]}")
    quota = slots_per_frame({s: weights[s] for s in sizes}, slots)
    blocks = {s: -(-size // block_chars) for s, (size, _) in sizes.items()}
    end = max(-(-blocks[s] * slots // quota[s]) for s in sizes)

    # Running sizes within a source come from many small groups and the sums of the groups before.
    groups = max(1, sum(n for _, n in sizes.values()) // GROUP_ROWS)
    rows = rows.withColumn("order", F.xxhash64("id", "size")).withColumn("group", F.pmod("order", F.lit(groups)))
    ordered = Window.partitionBy("source", "group").orderBy("order", "id")
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("source", "group").agg(F.sum("size").alias("sum"))
               .select("source", "group", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset")))
    start = F.col("offset") + F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (rows.join(offsets, ["source", "group"]).withColumn("start", start)
              .withColumn("block", F.floor(F.col("start") / block_chars)))

    # Both tables have at most one row for each slot of a frame.
    recipe = spark.createDataFrame([(s, blocks[s], quota[s]) for s in sizes], "source string, blocks long, quota long")
    frame = spark.createDataFrame(frame_schedule(quota), "source string, ordinal long, frame_slot long")
    passes = F.sequence(F.lit(0), F.floor(((end // slots + 1) * F.col("quota") - 1 - F.col("block")) / F.col("blocks")))
    return (placed.join(F.broadcast(recipe), "source").withColumn("pass", F.explode(passes))
            .withColumn("nth", F.col("block") + F.col("pass") * F.col("blocks"))
            .withColumn("ordinal", F.col("nth") % F.col("quota"))
            .join(F.broadcast(frame), ["source", "ordinal"])
            .withColumn("slot", F.floor(F.col("nth") / F.col("quota")) * slots + F.col("frame_slot"))
            .filter(F.col("slot") < end)
            .select(F.col("id").alias(id_col), "source", "block", "pass", "slot", F.col("start").alias("place")))


def mixed_stream(documents: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
                 source: str = "source", text: str = "text") -> DataFrame:
    """``documents`` as the mixed stream gives them: a row for each reading, stored in stream order.

    The columns are those of ``documents``. Rows with the same id are read together.
    """
    slots = (mix_sources(documents, weights, id_col, source, text).groupBy(F.col(id_col).alias("id"), "pass")
             .agg(F.min("slot").alias("slot")).groupBy("id").agg(F.collect_list("slot").alias("slots")))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("key"))
    return (rows.join(slots, F.col("key").eqNullSafe(F.col("id")))
            .select("row", F.explode("slots").alias("slot"))
            .repartitionByRange(F.col("slot")).sortWithinPartitions("slot").select("row.*"))
