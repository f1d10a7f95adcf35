"""Similarity join of documents under the Jaccard distance of their word shingles.

Jaccard distance is a metric, so distances to a pivot say how near two sets can be to each other. The join goes from
coarse to fine:

1. Equal sets become one member; copies are never compared.
2. Sets that share nothing are all at distance 1, where no pivot can part them. Random orders of the shingles do: the
   first shingles of a set under a few orders name its cell, and members of one cell, directly or through others, form
   a region. A pair at the threshold shares none of its cells with a chance of one in a billion.
3. From a region too large for one task, members go that hold too many shingles alone to be close to any other one:
   documents that share a template and little else. What is left and still too large is divided among pivots. A member goes to its nearest pivot and to every other one
   less than twice the threshold further away, so each close pair meets in some part; parts are divided again. Where
   the parts overlap too much to save work, as among near copies, the region is joined in pairs of blocks.
4. Inside a region members are sorted by distance to a pivot, and each is compared exactly with those whose distance
   differs by no more than the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.llm.common import whole_text
from seriesworks.llm.components import connected_components
from seriesworks.session import materialize

ODD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio, a common multiplier to spread hashes


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; of fewer words, all as one.

    Words are parted by ASCII white space and compared with A-Z in lower case.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mix(runs + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(runs)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of the whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


@dataclass(frozen=True)
class Closeness:
    """Two sets are close when 100 * intersection >= percent * union."""

    percent: int

    @property
    def distance(self) -> float:
        return 1 - self.percent / 100

    def close(self, shared, size_a, size_b):
        return 100 * shared >= self.percent * (size_a + size_b - shared)

    def cells(self, missed: float = 1e-9, far: float = 0.1, met: float = 1e-5) -> tuple[int, int]:
        """(orders per cell name, cells per set).

        A pair at the threshold meets in no cell with chance ``missed``; one of similarity ``far`` meets with chance
        ``met`` at most.
        """
        for orders in range(1, 65):
            cells = math.ceil(math.log(missed) / math.log1p(-(self.percent / 100) ** orders)) if self.percent < 100 else 1
            if cells * far**orders <= met:
                return orders, cells
        raise ValueError(f"{self.percent} % is too low for this join")


def cell_names(shingles: np.ndarray, orders: int, cells: int) -> np.ndarray:
    factors = _mix(np.arange(1, orders * cells + 1, dtype=np.uint64) * ODD) | np.uint64(1)
    firsts = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 256):
        part = shingles[start:start + 256]
        np.minimum(firsts, _mix(part[:, None] * factors).min(axis=0), out=firsts)
    names = np.arange(cells, dtype=np.uint64)
    for i in range(orders):
        names = _mix(names + firsts[i * cells:(i + 1) * cells])
    return names.view(np.int64)


def _describe(texts: DataFrame, width: int, closeness: Closeness) -> DataFrame:
    orders, cells = closeness.cells()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = [shingle_set(text, width) for text in part.column("text").to_pylist()]
                names = [cell_names(s, orders, cells) if len(s) else np.empty(0, np.int64) for s in sets]
                ends = np.cumsum([0, *map(len, names)], dtype=np.int32)
                keys = np.array([set_key(s) for s in sets], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(names)))],
                    ["id", "text_hash", "n_shingles", "set_key", "cells"])

    return texts.mapInArrow(run, "id long, text_hash long, n_shingles long, set_key long, cells array<long>")


def _with_sets(texts: DataFrame, width: int) -> DataFrame:
    """The shingles of each text. From here on a member's ``id`` is the key of its set."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at:at + 512]
                sets = [shingle_set(text, width) for text in part["text"]]
                rows = pd.DataFrame({"id": part["set_key"], "region": part["region"], "size": [len(s) for s in sets],
                                     "shingles": [s.tobytes() for s in sets]})
                # Another text of the same document has another set.
                yield rows[part["set_key"] == [set_key(s) for s in sets]]

    return texts.select("set_key", "region", "text").mapInPandas(run, "id long, region long, size long, shingles binary")


def similarity_to(pivot: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    at = np.minimum(np.searchsorted(pivot, flat), len(pivot) - 1)
    shared = np.add.reduceat((pivot[at] == flat).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)[:-1]]))
    return shared / (sizes + len(pivot) - shared)


def join_region(members: pd.DataFrame, closeness: Closeness) -> pd.DataFrame:
    """Exact links in one region, as ``id`` and ``root``: the smallest id that is linked with it, over any steps."""
    members = members.drop_duplicates("id").sort_values("id", ignore_index=True)
    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
    ids = members["id"].to_numpy()
    # A pivot in the middle of a group gives small windows; the first member is as good a guess as any.
    distance = 1 - similarity_to(sets[0], sets)
    order = np.argsort(distance, kind="stable")
    distance, sets, ids = distance[order], [sets[i] for i in order], ids[order]
    sizes = np.array([len(s) for s in sets])
    flat, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.searchsorted(distance, distance + closeness.distance + 1e-9, side="right")
    marked = np.zeros(len(flat), np.int32)
    groups = np.arange(len(ids))
    for i in range(len(ids) - 1):
        until = ends[i]
        if until <= i + 1 or (groups[i:until] == groups[i]).all():
            continue
        own = numbers[starts[i]:starts[i + 1]]
        marked[own] = 1
        first = starts[i + 1]
        shared = np.add.reduceat(marked[numbers[first:starts[until]]], starts[i + 1:until] - first)
        marked[own] = 0
        linked = np.unique(groups[i + 1:until][closeness.close(shared.astype(np.int64), sizes[i], sizes[i + 1:until])])
        if len(linked):
            groups[np.isin(groups, linked)] = groups[i]
    roots = pd.Series(ids).groupby(groups).transform("min")
    return pd.DataFrame({"id": ids, "root": roots})


def _load(most: int, most_shingles: int) -> Column:
    """How many tasks' worth of members, or of shingles if that is more, a group of rows holds."""
    return F.greatest(F.count("*") / most, F.sum("size") / most_shingles)


def _oversized(members: DataFrame, most: int, most_shingles: int) -> tuple[DataFrame, DataFrame]:
    """``members`` in regions that one task can join, and the others with their region's ``load``."""
    big = materialize(members.groupBy("region").agg(_load(most, most_shingles).alias("load")).filter("load > 1"))
    return members.join(big, "region", "left_anti"), members.join(big, "region")


def _with_company(members: DataFrame, closeness: Closeness) -> DataFrame:
    """Members that could be close to another one of their region, going by the shingles that no other one holds.

    Close sets share at least the threshold's part of either, so a member with fewer shared shingles has no links here.
    """
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.iloc[at:at + 64]
                sizes = part["shingles"].str.len() // 8
                yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), sizes), "region": np.repeat(part["region"].to_numpy(), sizes),
                                    "shingle": np.frombuffer(b"".join(part["shingles"]), np.int64)})

    holders = members.select("id", "region", "shingles").mapInPandas(spread, "id long, region long, shingle long").groupBy(
        "region", "shingle").agg(F.min("id").alias("id"), F.count("*").alias("holders"))
    alone = holders.filter("holders = 1").groupBy("region", "id").agg(F.count("*").alias("alone"))
    shared = F.col("size") - F.coalesce("alone", F.lit(0))
    return members.join(alone, ["region", "id"], "left").filter(100 * shared >= closeness.percent * F.col("size")).select(
        "id", "region", "size", "shingles")


def _divide(members: DataFrame, closeness: Closeness, level: int, pivots: int) -> DataFrame:
    """The Voronoi ``part`` of each member among ``pivots`` members of its region; border members have several.

    Members are dealt into chunks that one task can hold, and each chunk gets its own copy of the pivots.
    """
    draw = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("id", F.lit(level)), "id"))
    chunks = F.ceil("load")
    chosen = members.withColumn("draw", draw).filter(F.col("draw") <= pivots).select(
        F.col("id").alias("head"), F.col("region").alias("around"), F.col("shingles").alias("pivot"),
        F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("copy"))
    dealt = members.withColumn("chunk", F.pmod(F.xxhash64("id"), chunks))

    def run(part: pd.DataFrame, heads: pd.DataFrame) -> pd.DataFrame:
        rows = part[["id", "region", "size", "load"]]
        if part.empty:
            return rows.assign(part=rows["id"])
        sets = [np.frombuffer(s, np.uint64) for s in part["shingles"]]
        heads = heads.sort_values("head")
        distance = 1 - np.stack([similarity_to(np.frombuffer(s, np.uint64), sets) for s in heads["pivot"]], axis=1)
        member, head = np.nonzero(distance <= distance.min(axis=1, keepdims=True) + 2 * closeness.distance + 1e-9)
        return rows.iloc[member].assign(part=heads["head"].to_numpy()[head])

    parted = dealt.groupBy("region", "chunk").cogroup(chosen.groupBy("around", "copy")).applyInPandas(
        run, "id long, region long, size long, load double, part long")
    return parted.withColumn("part", F.xxhash64("region", "part", F.lit(level)))


def _pair_blocks(members: DataFrame) -> DataFrame:
    """Regions that pivots do not part: cut into blocks of half a task's load, each pair of blocks a new region.

    A member larger than that is still one member of its block, so every two members meet whatever their size.
    """
    blocks = F.ceil(F.col("load") * 2)
    own = F.pmod(F.xxhash64("id"), blocks)
    paired = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return paired.select("id", F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"),
                         "size", "shingles")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90,
                   most: int = 4_000, most_shingles: int = 8_000_000, pivots: int = 16) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``text_hash`` for every row; ids must be longs.

    Two documents are linked when their shingle sets have a similarity of ``percent`` or more; ``component_id`` is the
    smallest id that links lead to, a document's own if there are none. Null and empty texts have no shingles and no
    links. Rows with a null id are their own component (null). Repeated ids get a row each, and each of their texts has
    its own links; ``text_hash`` tells them apart. ``most`` and ``most_shingles`` say how large a region one task joins;
    they do not change the result.
    """
    closeness = Closeness(percent)
    text = whole_text(text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    described = materialize(_describe(texts, width, closeness))
    full = described.filter("n_shingles > 0 AND id IS NOT NULL")
    members = materialize(full.groupBy("set_key").agg(F.min("id").alias("id")))

    # One member for each set meets the others in the cells.
    named = full.join(members, ["id", "set_key"], "left_semi").select("set_key", F.explode("cells").alias("cell"))
    heads = named.groupBy("cell").agg(F.min("set_key").alias("head"), F.max("set_key").alias("last")).filter("head != last")
    stars = named.join(heads, "cell").filter("set_key != head").select(F.col("set_key").alias("a"), F.col("head").alias("b"))
    regions = connected_components(stars).select(F.col("node").alias("set_key"), F.col("component").alias("region"))
    regions = materialize(regions.join(members, "set_key"))

    small = regions.count() <= 1_000_000
    wanted = texts.join(F.broadcast(regions) if small else regions, "id")
    todo = materialize(_with_sets(wanted, width).dropDuplicates(["id"]))

    def join(part: pd.DataFrame) -> pd.DataFrame:
        return join_region(part, closeness)

    ready, big = _oversized(todo, most, most_shingles)
    links = [ready]
    level = 0
    while not big.isEmpty():
        ready, big = _oversized(materialize(_with_company(big, closeness)), most, most_shingles)
        links.append(ready)
        if big.isEmpty():
            break
        parts = materialize(_divide(big, closeness, level, pivots))
        loads = parts.groupBy("region", "part").agg(_load(most, most_shingles).alias("share"), F.max("load").alias("load"))
        # Work grows with the square of the load. Parts that do not halve it overlap too much to be worth their copies.
        stuck = materialize(loads.groupBy("region").agg(F.sum(F.col("share") ** 2).alias("after"), F.max("load").alias("load"))
                            .filter("after > load * load / 2").select("region"))
        links.append(_pair_blocks(big.join(stuck, "region", "left_semi")))
        parted = parts.join(stuck, "region", "left_anti").select("id", "region", "part")
        parted = materialize(big.join(parted, ["id", "region"]).select("id", F.col("part").alias("region"), "size", "shingles"))
        ready, big = _oversized(parted, most, most_shingles)
        links.append(ready)
        level += 1
    found = links[0].select("id", "region", "size", "shingles")
    for more in links[1:]:
        found = found.unionByName(more.select("id", "region", "size", "shingles"))
    rooted = found.groupBy("region").applyInPandas(join, "id long, root long").filter("id != root")
    if level:
        rooted = connected_components(rooted.select(F.col("id").alias("a"), F.col("root").alias("b"))).select(
            F.col("node").alias("id"), F.col("component").alias("root"))
    rooted = materialize(rooted.withColumnRenamed("id", "set_key"))
    grouped = members.join(rooted, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component"))
    groups = grouped.join(smallest, "root").select("set_key", "component")
    return described.select("id", "n_shingles", "set_key", "text_hash").join(groups, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"), "text_hash")
