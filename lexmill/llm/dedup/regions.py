"""Exact Jaccard similarity join within regions of shingle sets.

Regions too large to compare in one task are recursively partitioned by pivots into Voronoi cells
(based on Jacox and Samet, 2008). By the triangle inequality, a set with a match in another cell is
at most twice the radius further from that cell's pivot than from its own. Sets within that margin
are replicated into the other cell, so no link is missed.

Each pair must be counted exactly once. Members carry ``tags``, and pairs that share a tag are
skipped because they are compared elsewhere. For example, replicas in a cell share a tag.

Members are rows of ``(region, doc_id, size, copies, tags)``. Shingle sets are joined in only when
distances are computed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.common.arrays import let
from lexmill.relational.joins import SkewAwareLookup, lookup_join, with_join_hint
from lexmill.relational.ranking import top_per_group
from lexmill.storage.scratch import ScratchFolder

PIVOTS = 7

_MEMBER_COLUMNS = ["doc_id", "size", "copies"]
# For load estimates, a set counts as one document plus one more per this many shingles.
_SHINGLES_PER_DOCUMENT = 4096
_COLUMN_BATCH_SIZE = 4096
_ROUNDING_TOLERANCE = 1e-9
_CORE = "core"


class RegionJoin:
    """Finds all similarity links within each region, given ``sets`` as ``(doc_id, shingles)``.

    Each task compares at most roughly ``2 * capacity`` documents at a time.
    """

    def __init__(
        self, sets: DataFrame, percent: int, capacity: int, scratch: ScratchFolder
    ):
        self._sets = sets.select("doc_id", "shingles")
        self._percent = percent
        self._radius = 1 - percent / 100
        self._load = (1 + F.col("size") / _SHINGLES_PER_DOCUMENT) / capacity
        self._stored = scratch.table

    def links(self, members: DataFrame) -> DataFrame:
        """Return a few ``(doc_id, anchor, n_links)`` rows per linked member, not one per pair.

        The member-to-anchor edges have the same connected components as the full similarity graph.
        A member's ``n_links`` values sum to the total ``copies`` of its matches.
        """
        small_parts, dense_parts = [], []
        while True:
            members = self._stored(members)
            oversized = self._stored(
                members.groupBy("region")
                .agg(F.count("*").alias("n"), F.sum(self._load).alias("load"))
                .filter("load > 1 AND n > 2")
            )
            if oversized.isEmpty():
                small_parts.append(members)
                break
            oversized_lookup = SkewAwareLookup(
                oversized.select("region"), "region", traffic=oversized
            )
            small_parts.append(oversized_lookup.join(members, "anti"))
            member_distances = self._stored(
                self._placed(oversized_lookup.join(members, "semi"), oversized)
            )
            cells = self._voronoi_cells(member_distances)
            splittable_lookup = SkewAwareLookup(
                self._stored(self._divided(cells)), "region", traffic=oversized
            )
            dense_parts.append(splittable_lookup.join(member_distances, "anti"))
            members = splittable_lookup.join(cells, "semi").select(
                F.concat_ws("/", "region", "cell").alias("region"),
                *_MEMBER_COLUMNS,
                "tags",
            )

        if not dense_parts:
            return self._compared(members)
        tiles, core_links = self._tiled(reduce(DataFrame.unionByName, dense_parts))
        members = self._stored(reduce(DataFrame.unionByName, small_parts, tiles))
        return self._compared(members).unionByName(core_links)

    def _with_sets(self, members: DataFrame) -> DataFrame:
        return self._sets.join(with_join_hint(members), "doc_id")

    def _placed(self, members: DataFrame, region_counts: DataFrame) -> DataFrame:
        """Add each member's ``distances`` to its region's pivots and an ``in_core`` flag.

        The core is the ball of half the radius around the set of shingles found in a majority of
        pivots. By the triangle inequality, all sets in the core are pairwise linked.
        """
        sample_order = [F.xxhash64("region", "doc_id"), F.col("doc_id")]
        pivot_ids = top_per_group(
            members.select("region", "doc_id"), "region", sample_order, PIVOTS
        )
        sorted_pivots = F.sort_array(F.collect_list(F.struct("rank", "shingles")))[
            "shingles"
        ]
        half_count = F.shiftright(F.size("pivots"), 1)
        majority_shingles = let(
            F.sort_array(F.flatten("pivots")),
            lambda shingles: F.filter(
                shingles, lambda shingle, i: F.get(shingles, i + half_count) == shingle
            ),
        )
        pivots = self._stored(
            self._with_sets(self._stored(pivot_ids))
            .groupBy("region")
            .agg(sorted_pivots.alias("pivots"))
            .withColumn("centre", F.array_distinct(majority_shingles))
        )
        return lookup_join(
            self._with_sets(members), pivots, "region", traffic=region_counts
        ).select(
            *members.columns,
            F.transform("pivots", _jaccard_distance).alias("distances"),
            (
                _jaccard_distance(F.col("centre"))
                < self._radius / 2 - _ROUNDING_TOLERANCE
            ).alias("in_core"),
        )

    def _voronoi_cells(self, members: DataFrame) -> DataFrame:
        """Assign each member to the ``cell`` of its nearest pivot.

        Members are also replicated into lower-numbered cells within the replication margin.
        """
        distances = F.col("distances")
        cell = F.col("cell")
        nearest_cell = F.col("home")
        min_distance = F.array_min(distances)
        replica_tags = F.array_append("tags", F.concat(F.lit("guest in "), "region"))
        return (
            members.withColumn(
                "home", F.array_position(distances, min_distance).cast("int") - 1
            )
            .withColumn("cell", F.explode(F.sequence(F.lit(0), nearest_cell)))
            .filter(
                distances[cell] <= min_distance + 2 * self._radius + _ROUNDING_TOLERANCE
            )
            .withColumn(
                "tags",
                F.when(cell == nearest_cell, F.col("tags")).otherwise(replica_tags),
            )
        )

    def _divided(self, cells: DataFrame) -> DataFrame:
        """Return the regions where splitting substantially reduces the candidate pair count.

        Requiring this reduction ensures that recursive splitting terminates.
        """
        primary_load = F.sum(F.when(F.col("cell") == F.col("home"), self._load))
        return (
            cells.groupBy("region", "cell")
            .agg(F.sum(self._load).alias("load"), primary_load.alias("own"))
            .groupBy("region")
            .agg((F.sum(F.col("load") ** 2) / F.sum("own") ** 2).alias("pairs_left"))
            .filter("pairs_left <= 0.7")
            .select("region")
        )

    def _tiled(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Tile regions that pivots cannot split into block pairs. Return the tiles and core links.

        A region's dominant group (``crowd``) is its core or a group sharing the same first tag,
        whichever has the highest load. Pairs within it need no comparison, so the cost of a
        cluster of near-duplicates is linear in its size.
        """
        group_key = F.coalesce(F.get("tags", 0), F.when(F.col("in_core"), _CORE))
        members = members.withColumn("camp", group_key)
        group_stats = F.struct("load", "camp", "total", "anchor")
        region_stats = self._stored(
            members.groupBy("region", "camp")
            .agg(
                F.count("*").alias("n"),
                F.sum(self._load).alias("load"),
                F.sum("copies").alias("total"),
                F.min("doc_id").alias("anchor"),
            )
            .groupBy("region")
            .agg(
                F.sum("n").alias("n"),
                F.sum("load").alias("load"),
                F.max(F.when(F.col("camp").isNotNull(), group_stats)).alias("crowd"),
            )
        )
        members_with_stats = lookup_join(
            members, region_stats.drop("n"), "region", traffic=region_stats
        )
        is_dominant = F.coalesce(F.col("camp") == F.col("crowd.camp"), F.lit(False))
        core_links = members_with_stats.filter(
            is_dominant & (F.col("camp") == _CORE)
        ).select(
            "doc_id",
            "crowd.anchor",
            (F.col("crowd.total") - F.col("copies")).alias("n_links"),
        )

        dominant_load = F.coalesce("crowd.load", F.lit(0.0))
        n_dominant = F.ceil(dominant_load)
        n_rest = F.ceil(F.col("load") - dominant_load)
        id_hash = F.xxhash64("doc_id")
        block = F.col("block")
        other_block = F.col("other")
        assigned_block = F.when(
            is_dominant, n_rest + F.pmod(id_hash, n_dominant)
        ).otherwise(F.pmod(id_hash, n_rest))
        n_paired_blocks = F.when(is_dominant, n_rest).otherwise(n_rest + n_dominant)
        tile_id = F.concat_ws(
            ":", "region", F.least(block, other_block), F.greatest(block, other_block)
        )
        block_tags = F.array_append("tags", F.concat(F.lit("block "), block))
        tiles = (
            members_with_stats.filter(n_rest > 0)
            .withColumn("block", assigned_block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
            .select(
                tile_id.alias("region"),
                *_MEMBER_COLUMNS,
                F.when(block == other_block, F.col("tags"))
                .otherwise(block_tags)
                .alias("tags"),
            )
        )
        return tiles, core_links

    def _compared(self, members: DataFrame) -> DataFrame:
        percent = self._percent
        return (
            self._with_sets(members)
            .groupBy("region")
            .applyInArrow(
                lambda region: _compare_region(region, percent),
                "doc_id long, anchor long, n_links long",
            )
        )


def _jaccard_distance(pivot: Column) -> Column:
    return let(
        F.size(F.array_intersect("shingles", pivot)),
        lambda overlap: 1 - overlap / (F.col("size") + F.size(pivot) - overlap),
    )


def _compare_region(region: pa.Table, percent: int) -> pa.Table:
    """Compare all pairs in a small region and return each linked member with its component."""
    region = region.sort_by("doc_id")
    ids, sizes, copies = (
        region[name].to_numpy().astype(np.int64) for name in _MEMBER_COLUMNS
    )
    overlaps = _intersection_sizes(region["shingles"].combine_chunks())
    adjacency = 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
    adjacency &= _intersection_sizes(region["tags"].combine_chunks()) == 0
    np.fill_diagonal(adjacency, False)

    roots, next_roots = None, np.arange(len(ids))
    while not np.array_equal(roots, next_roots):
        roots = next_roots[next_roots]
        next_roots = np.minimum(roots, np.where(adjacency, roots, len(ids)).min(axis=1))
    columns = {"doc_id": ids, "anchor": ids[roots], "n_links": adjacency @ copies}
    return pa.table(
        {name: values[adjacency.any(axis=1)] for name, values in columns.items()}
    )


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    elements = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(elements) > 1
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths())[is_shared[elements]]
    columns = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
    counts = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        block = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        block[rows[in_block], columns[in_block] - start] = 1
        counts += (block @ block.T).astype(np.int64)
    return counts
