"""Detect near-duplicate documents with an exact metric-space similarity join on shingle sets.

Almost all document pairs share no shingles and have Jaccard distance 1. A pivot sampled from the
whole corpus is then equidistant from almost every document and cannot partition the data. Initial
pivots are instead chosen by prefix filtering: each rare shingle uses one of its documents as a
pivot, and each document is assigned to the pivot regions of its rarest shingles. Every
near-duplicate pair shares at least one such region (Bayardo et al., 2007).
:mod:`lexmill.llm.dedup.regions` then runs the join within each region.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmill.llm.common.tables import column_names, join_digests, deduplicate_by_id
from lexmill.llm.dedup.regions import RegionJoin
from lexmill.llm.dedup.shingles import shingle_sets
from lexmill.operators.graph import connected_components
from lexmill.relational.joins import lookup_join, with_merge_hint, with_join_hint
from lexmill.storage.scratch import ScratchFolder, materialize_as_table

# Oversampling factor: shingles checked for uniqueness versus the minimum to rule out all links.
_PROOF_MARGIN = 1.4


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent / 100``.

    ``width`` is the number of words per shingle. ``capacity`` is the document count at which a
    region is split; it does not affect results.

    Null, empty and blank texts have empty sets and no links. There is no limit on text length.
    Rows with a null ``doc_id`` are dropped, and duplicate IDs keep the row with the greatest text.
    Other columns are ignored.
    """

    width: int = 5
    percent: int = 80
    capacity: int = 256

    def __post_init__(self):
        if self.width < 1 or self.capacity < 2 or not 0 < self.percent <= 100:
            raise ValueError(
                "It takes width >= 1, capacity >= 2 and 0 < percent <= 100."
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, n_links)`` for every document.

        ``component_id`` is the smallest ID in the document's connected component, possibly its own.
        """
        return self._components(
            deduplicate_by_id(docs.select("doc_id", "text"), "text")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest ID in each component, preserving all columns."""
        docs = deduplicate_by_id(docs, "text")
        duplicate_ids = (
            self._components(docs).filter("doc_id != component_id").select("doc_id")
        )
        return docs.join(with_join_hint(duplicate_ids), "doc_id", "anti").select(
            *column_names(docs)
        )

    def _components(self, docs: DataFrame) -> DataFrame:
        with ScratchFolder(docs.sparkSession) as scratch:
            isolated_docs = scratch.table(self._loners(docs))
            candidates = docs.join(
                with_join_hint(isolated_docs.select("doc_id")), "doc_id", "anti"
            )
            sets = scratch.table(shingle_sets(candidates, self.width))
            non_empty_sets = sets.filter("size > 0")
            digest_groups = scratch.table(
                non_empty_sets.groupBy("digest", "size").agg(
                    F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
                )
            )
            distinct_sets = sets.join(
                with_join_hint(digest_groups.select("doc_id")), "doc_id", "semi"
            )
            members = self._first_regions(distinct_sets, digest_groups, scratch)
            region_join = RegionJoin(sets, self.percent, self.capacity, scratch)
            components = scratch.table(
                _summarize_components(
                    digest_groups, scratch.table(region_join.links(members))
                )
            )

            digest_counts = digest_groups.withColumnRenamed("copies", "n")
            labeled_docs = lookup_join(
                non_empty_sets.drop("shingles"),
                components,
                "digest",
                traffic=digest_counts,
            )
            singletons = isolated_docs.unionByName(
                sets.filter("size = 0").select("doc_id", "size")
            )
            singletons = singletons.withColumns(
                {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
            )
            return materialize_as_table(
                singletons.unionByName(labeled_docs.drop("digest")).selectExpr(
                    "doc_id", "bigint(size) AS n_shingles", "component_id", "n_links"
                )
            )

    def _loners(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, size)`` for documents with too many unshared shingles to have a link.

        This holds for most documents, and sampling one part of the shingle hash range is enough to
        prove it. Documents that are not pruned here go through the full join.
        """
        max_distance_pct = 100 - self.percent
        return (
            shingle_sets(
                docs, self.width, share=_PROOF_MARGIN * max(max_distance_pct, 1) / 100
            )
            .select("doc_id", "size", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(
                F.count("*").alias("n"),
                *[F.min(c).alias(c) for c in ("doc_id", "size")],
            )
            .filter("n = 1")
            .groupBy("doc_id", "size")
            .count()
            .filter(
                100 * F.col("count") > max_distance_pct * F.col("size").cast("long")
            )
            .drop("count")
        )

    def _first_regions(
        self, sets: DataFrame, digest_groups: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        """Assign each set to the pivot regions of its rarest shared shingles (prefix filtering).

        A set shares at least ``percent`` percent of its shingles with any match, so their rarest
        common shingle cannot be among its most frequent ones. Each member is tagged with its
        earlier regions so that a pair is compared only in the first region it shares.
        """
        postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
        doc_count = F.count("*").alias("n")
        shared_shingles = scratch.table(
            postings.groupBy("shingle").agg(doc_count).filter("n > 1")
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("n"), "shingle")
        prefix_postings = scratch.table(
            join_digests(postings, shared_shingles, "shingle")
            .withColumn("place", F.row_number().over(frequency_window).cast("long"))
            .filter(100 * F.col("place") >= self.percent * F.col("size").cast("long"))
            .select("doc_id", "shingle")
        )
        shingle_pivots = scratch.table(
            prefix_postings.groupBy("shingle")
            .agg(F.min("doc_id").alias("pivot"), doc_count)
            .filter("n > 1")
        )
        pivots = F.sort_array(F.collect_set("pivot")).cast("array<string>")
        return (
            join_digests(prefix_postings, shingle_pivots, "shingle")
            .groupBy("doc_id")
            .agg(pivots.alias("pivots"))
            .join(with_merge_hint(digest_groups), "doc_id")
            .select("*", F.posexplode("pivots").alias("number", "region"))
            .selectExpr(
                "region", "doc_id", "size", "copies", "slice(pivots, 1, number) AS tags"
            )
        )


def _summarize_components(digest_groups: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(digest, component_id, n_links)`` per group of documents with identical sets."""
    endpoints = [
        F.least("doc_id", "anchor").alias("a"),
        F.greatest("doc_id", "anchor").alias("b"),
    ]
    edges = (
        links.filter("doc_id != anchor")
        .select(*endpoints, F.lit(1).alias("weight"))
        .distinct()
    )
    components = connected_components(edges).selectExpr("node AS doc_id", "lowest")
    intra_group_links = digest_groups.selectExpr(
        "doc_id", "doc_id AS lowest", "copies - 1 AS n_links"
    )
    totals = (
        intra_group_links.unionByName(links.drop("anchor"), allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.min("lowest").alias("component_id"), F.sum("n_links").alias("n_links"))
    )
    return totals.join(with_merge_hint(digest_groups), "doc_id").select(
        "digest", "component_id", "n_links"
    )
