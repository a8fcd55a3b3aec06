"""Approximate nearest vectors with a hierarchical small-world graph for each shard.

Vectors are dealt to shards of bounded size by hash. A shard's graph is held in
flat arrays: level by level its members and, for each, a fixed number of neighbour
slots. As a shard is loaded at once, its links come from the exact nearest
members of each level, thinned so that they point in different directions, with
links back. A search enters at the top, walks greedily with a beam on each level,
and the shards' lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.session import stable, work_dir
from pitchlens.sources.tables import write_table

SHARD_ROWS = 8_192
QUERY_ROWS = 512
LINKS = 16
BEAM = 96
EXPAND = 4
TOP_MEMBERS = 64


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def link_level(points: np.ndarray, links: int = LINKS) -> np.ndarray:
    """Neighbour slots (n, 2 * links) of one level's points, -1 where empty."""
    n = len(points)
    near = min(2 * links, n - 1)
    out = np.full((n, 2 * links), -1, np.int32)
    if near < 1:
        return out
    square = (points * points).sum(1)
    for at in range(0, n, 512):
        block = points[at:at + 512]
        far = square - 2 * block @ points.T
        far[np.arange(len(block)), at + np.arange(len(block))] = np.inf
        found = np.argpartition(far, near - 1, axis=1)[:, :near]
        far = np.take_along_axis(far, found, 1)
        found = np.take_along_axis(found, order := far.argsort(1), 1)
        far = np.take_along_axis(far, order, 1) + square[at:at + 512, None]
        # A candidate is kept if no kept one is nearer to it than the point itself.
        between = points[found]
        norms = (between * between).sum(2)
        between = norms[:, :, None] + norms[:, None] - 2 * between @ between.transpose(0, 2, 1)
        kept = np.zeros(found.shape, bool)
        for i in range(near):
            hidden = (kept & (between[:, i] < far[:, i, None])).any(1)
            kept[:, i] = ~hidden & (kept.sum(1) < links)
        # The nearest of the others fill up half of the slots.
        rank = np.where(kept, np.arange(near), near + np.arange(near)).argsort(1)[:, :links]
        out[at:at + 512, :rank.shape[1]] = np.take_along_axis(found, rank, 1)
    # Links back, the nearest points first come first served, into the other half.
    start, end = np.repeat(np.arange(n), links), out[:, :links].ravel()
    start, end = start[end >= 0], end[end >= 0]
    order = np.argsort(end, kind="stable")
    start, end = start[order], end[order]
    slot = np.arange(len(end)) - np.searchsorted(end, end)
    free = slot < links
    out[end[free], links + slot[free]] = start[free]
    return out


def build_graph(vectors: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sizes of the levels from the bottom, members of all levels, their neighbour slots), as flat arrays."""
    height = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(LINKS)).astype(int)
    members, slots = [], []
    level = np.arange(len(vectors))
    while True:
        links = link_level(vectors[level])
        members.append(level.astype(np.int32))
        slots.append(np.where(links >= 0, level[links], -1).astype(np.int32))
        upper = level[height[level] >= len(members)]
        if len(level) <= TOP_MEMBERS or not len(upper) or len(upper) == len(level):
            return np.array([len(m) for m in members], np.int32), np.concatenate(members), np.concatenate(slots)
        level = upper


def search_graph(vectors: np.ndarray, graph: tuple, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """The ``beam`` nearest points found for each query, nearest first, -1 where there are fewer."""
    sizes, members, slots = graph
    ends = np.cumsum(sizes)
    top = members[ends[-1] - sizes[-1]:]
    far = _distances(queries, vectors[top])
    order = far.argsort(1)[:, :beam]
    found, far = top[order], np.take_along_axis(far, order, 1)
    for level in reversed(range(len(sizes))):
        width = beam if level == 0 else beam // 4
        place = np.full(len(vectors), -1, np.int32)
        own = slice(ends[level] - sizes[level], ends[level])
        place[members[own]] = np.arange(sizes[level])
        links = slots[own]
        found, far = found[:, :width], far[:, :width]
        seen = np.zeros((len(queries), len(vectors) + 1), bool)
        np.put_along_axis(seen, found, True, 1)
        seen[:, -1] = True
        done = np.zeros(found.shape, bool)
        while True:
            # The nearest points whose neighbours haven't been looked at; finished queries drop out.
            open_ = ~done & (found >= 0)
            active = np.flatnonzero(open_.any(1))
            if not len(active):
                break
            pick = np.argsort(~open_[active], axis=1, kind="stable")[:, :EXPAND]
            points = np.where(np.take_along_axis(open_[active], pick, 1), found[active[:, None], pick], -1)
            done[active[:, None], pick] = True
            new = np.where(points[:, :, None] >= 0, links[place[points]], -1).reshape(len(active), -1)
            new = np.sort(new, 1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[active[:, None], new]] = -1
            seen[active[:, None], new] = True
            gap = vectors[new] - queries[active, None]
            near = np.where(new >= 0, np.einsum("qnd,qnd->qn", gap, gap), np.inf)
            all_far = np.hstack([far[active], near])
            order = all_far.argsort(1, kind="stable")[:, :width]
            if found.shape[1] < width:
                grow = min(width, all_far.shape[1]) - found.shape[1]
                found = np.pad(found, ((0, 0), (0, grow)), constant_values=-1)
                far = np.pad(far, ((0, 0), (0, grow)), constant_values=np.inf)
                done = np.pad(done, ((0, 0), (0, grow)), constant_values=True)
            both = np.hstack([found[active][:, :all_far.shape[1] - new.shape[1]], new])
            was = np.hstack([done[active][:, :all_far.shape[1] - new.shape[1]], np.zeros(new.shape, bool)])
            found[active], far[active] = np.take_along_axis(both, order, 1), np.take_along_axis(all_far, order, 1)
            done[active] = np.take_along_axis(was, order, 1) | (found[active] < 0)
    return found


def usable(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id``, ``vector`` (doubles) and ``width`` of rows that have a direction.

    Rows with a null id and vectors that are null, empty, all zero or hold a null,
    infinite or undefined component are left out. Of rows with the same id the
    smallest vector counts.
    """
    v = F.col(vector).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return (vectors.filter(F.col(id_col).isNotNull() & F.coalesce(fine, F.lit(False)))
            .groupBy(F.col(id_col).alias("id")).agg(F.min(v).alias("vector"))
            .withColumn("width", F.size("vector")))


INDEX_SCHEMA = "width int, shard long, ids binary, vectors binary, firsts binary, sizes binary, members binary, slots binary"


def build_index(rows: DataFrame) -> DataFrame:
    """The stored index of ``usable`` rows: one row a shard, with its graph in flat arrays.

    Equal vectors are one point of the graph, so that many copies don't crowd out
    other neighbours.
    """
    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, all_vectors = group["id"].to_numpy(np.int64), np.stack(group["vector"].to_numpy())
        distinct, point = np.unique(all_vectors, axis=0, return_inverse=True)
        order = np.argsort(point.ravel(), kind="stable")
        firsts = np.searchsorted(point.ravel()[order], np.arange(len(distinct) + 1))
        sizes, members, slots = build_graph(distinct.astype(np.float32))
        return pd.DataFrame([{
            "width": group["width"].iloc[0], "shard": group["shard"].iloc[0], "ids": ids[order].tobytes(),
            "vectors": distinct.tobytes(), "firsts": firsts.astype(np.int64).tobytes(), "sizes": sizes.tobytes(),
            "members": members.tobytes(), "slots": slots.tobytes()}])

    return write_table(rows.groupBy("width", "shard").applyInPandas(build, INDEX_SCHEMA),
                       work_dir(rows.sparkSession, "vector-index"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                    vector: str = "embedding", beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries`` but itself.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``, the Euclidean distance in
    double precision; equal distances go by id. Vectors of another length are never
    neighbours. Queries go to every shard in blocks.
    """
    rows = stable(usable(vectors, id_col, vector))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    index = build_index(rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))))
    asked = usable(queries, id_col, vector)
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("width", "block")
             .agg(F.collect_list("id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("query_vectors"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                points = np.frombuffer(row.vectors, float).reshape(-1, row.width)
                ids, firsts = np.frombuffer(row.ids, np.int64), np.frombuffer(row.firsts, np.int64)
                graph = (np.frombuffer(row.sizes, np.int32), np.frombuffer(row.members, np.int32),
                         np.frombuffer(row.slots, np.int32).reshape(-1, 2 * LINKS))
                query_ids = np.asarray(row.query_ids)
                wanted = np.asarray(row.query_vectors).reshape(-1, row.width)
                found = search_graph(points.astype(np.float32), graph, wanted.astype(np.float32), max(beam, k + 1))
                for id_, query, near in zip(query_ids, wanted, found, strict=True):
                    near = near[near >= 0]
                    far = np.sqrt(((points[near] - query) ** 2).sum(1))
                    # Of equal vectors the k + 1 smallest ids are enough, the query itself included.
                    copies = [ids[firsts[p]:min(firsts[p + 1], firsts[p] + k + 1)] for p in near]
                    far, near_ids = np.repeat(far, [len(c) for c in copies]), np.concatenate([*copies, ids[:0]])
                    other = near_ids != id_
                    far, near_ids = far[other], near_ids[other]
                    order = np.lexsort((near_ids, far))[:k]
                    yield pd.DataFrame({"query_id": id_, "id": near_ids[order], "score": far[order]})

    found = asked.join(index, ["width", "shard"]).mapInPandas(search, "query_id long, id long, score double")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", ranked).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
