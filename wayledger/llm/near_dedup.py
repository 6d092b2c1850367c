"""Near-duplicate clustering using MinHash LSH, star-graph candidate pairs and exact verification.

1. Documents with identical shingle sets collapse into one node, so exact duplicates are never paired.
2. Each band of a node's signature hashes to a bucket. Each bucket forms a star graph centered on the node
   with the most collisions across all of its buckets. A node's full shingle set is compared with those of
   the few centers it collides with most often.
3. This resolves most buckets, meaning that all of their nodes are in one component. A star can miss an edge
   between two leaves, so an exact similarity join over the nodes of unresolved buckets finds the remaining edges.

An edge is missed only if its endpoints share no band. With 64 bands of 8 values, that probability is about
1 in 100,000 at a similarity of 0.8 and 1 in a billion at 0.85.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from wayledger.llm.arrays import lengths_to_offsets, iter_text_slices
from wayledger.llm.minhash import OnePermutationHasher, iter_shingle_sets
from wayledger.llm.rows import (
    select_distinct_records,
    valid_utf8_text,
    record_key,
    text_or_empty,
)
from wayledger.llm.storage import materialize_and_clean_shuffles
from wayledger.operators.graphs import connected_components
from wayledger.operators.joins import lookup_join, bloom_prefilter


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose `shingle_words`-word shingle sets have a Jaccard similarity of at least `min_percent`.

    Shingles are defined by `minhash.iter_shingle_sets`. A text that is null or has no words never matches.
    Use fewer `band_rows` when `min_percent` is below about 75. `star_centers` and `first_centers` only control
    how work is split between the steps and do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 64
    band_rows: int = 8
    star_centers: int = 3
    first_centers: int = 256

    def label(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_shingles, component_id, kept) for every input row, including duplicate rows.

        `component_id` is the smallest ID in the row's connected component, and `kept` is true if it equals `doc_id`.
        A null ID is chosen only if the component has no other. The `min_percent` threshold is inclusive.
        Other columns are ignored, and empty input gives empty output.
        """
        return self._classify(docs).drop("record")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, returning one copy of each kept row with all of its columns."""
        return select_distinct_records(
            docs,
            record_key(col("doc_id"), text_or_empty()),
            self._classify(docs).filter("kept"),
        )

    def _classify(self, docs: DataFrame) -> DataFrame:
        sketches = materialize_and_clean_shuffles(self._sketch(docs), "sketches")
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        nodes = by_digest.agg(
            F.min("doc_id").alias("doc_id"), any_value("buckets").alias("buckets")
        )
        # Node IDs are nondeterministic, so materialize them to keep them stable.
        nodes = materialize_and_clean_shuffles(
            nodes.withColumn("node", monotonically_increasing_id()), "nodes"
        )

        members = _get_bucket_members(nodes)
        shingle_sets = materialize_and_clean_shuffles(
            self._full_sets(
                docs, nodes.join(members.select("node"), "node", "left_semi")
            ),
            "shingle-sets",
        )
        components = materialize_and_clean_shuffles(
            connected_components(
                self._confirm(self._star_edges(members), shingle_sets)
            ),
            "components",
        )
        unresolved = shingle_sets.join(
            _find_nodes_in_mixed_buckets(members, components), "node", "left_semi"
        )
        components = self._link_remaining(
            materialize_and_clean_shuffles(unresolved, "unsettled-sets"), components
        )

        node_components = materialize_and_clean_shuffles(
            _with_component(nodes.select("node", "digest", "doc_id"), components),
            "classes",
        )
        component_ids = node_components.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        labelled = lookup_join(
            sketches,
            lookup_join(
                node_components.select("digest", "component"),
                component_ids,
                ["component"],
            ),
            ["digest"],
        )
        component_id = coalesce("component_id", "doc_id")
        is_canonical = col("doc_id").eqNullSafe(component_id)
        return labelled.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_canonical.alias("kept"),
            "record",
        )

    def _sketch(self, docs: DataFrame) -> DataFrame:
        shingle_size = self.shingle_words
        bands = self.bands
        band_rows = self.band_rows

        @arrow_udf("digest binary, n_shingles long, buckets array<long>")
        def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = OnePermutationHasher(bands, band_rows)
            for texts in iter_text_slices(batches):
                shingle_sets = list(iter_shingle_sets(texts, shingle_size))
                fields = [
                    _hash_shingle_sets(shingle_sets),
                    pa.array(map(len, shingle_sets), pa.int64()),
                    _to_list_array(hasher.buckets(shingle_sets)),
                ]
                yield pa.StructArray.from_arrays(
                    fields, ["digest", "n_shingles", "buckets"]
                )

        record = record_key(col("doc_id"), text_or_empty()).alias("record")
        sketches = docs.select(
            "doc_id", record, compute_sketches(valid_utf8_text()).alias("sketch")
        )
        return sketches.select("doc_id", "record", "sketch.*")

    def _full_sets(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return (node, shingles) for `nodes`. Recomputing these few sets is cheaper than storing every set."""
        shingle_size = self.shingle_words

        @arrow_udf("digest binary, shingles array<long>")
        def compute_shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches):
                shingle_sets = list(iter_shingle_sets(texts, shingle_size))
                yield pa.StructArray.from_arrays(
                    [_hash_shingle_sets(shingle_sets), _to_list_array(shingle_sets)],
                    ["digest", "shingles"],
                )

        candidates = materialize_and_clean_shuffles(
            nodes.select("doc_id", "digest", "node"), "candidate-nodes"
        )
        texts = bloom_prefilter(docs.select("doc_id", "text"), candidates, ["doc_id"])
        # Mark the UDF nondeterministic so that the join's null check on the digest does not evaluate it again.
        shingled = texts.select(
            compute_shingle_sets.asNondeterministic()(valid_utf8_text()).alias("found")
        ).select("found.*")
        return (
            shingled.dropDuplicates(["digest"])
            .join(candidates, "digest")
            .select("node", "shingles")
        )

    def _star_edges(self, members: DataFrame) -> DataFrame:
        scored = members.withColumn(
            "mates", F.sum("size").over(Window.partitionBy("node"))
        )
        centers = scored.groupBy("bucket").agg(
            F.max(struct("mates", "node"))["node"].alias("center")
        )
        collision_counts = (
            lookup_join(members, centers, ["bucket"])
            .filter("node != center")
            .groupBy("node", "center")
            .count()
        )
        center_rank = row_number().over(
            Window.partitionBy("node").orderBy(desc("count"), "center")
        )
        return collision_counts.withColumn("choice", center_rank).filter(
            col("choice") <= self.star_centers
        )

    def _confirm(self, edges: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the (node, center) edges whose exact Jaccard similarity meets the threshold, as (node, neighbor)."""
        pairs = (
            edges.select("node", "center")
            .join(shingle_sets, "node")
            .join(shingle_sets.toDF("center", "others"), "center")
        )
        overlap = size(array_intersect("shingles", "others"))
        total_size = size("shingles") + size("others")
        is_match = (100 + self.min_percent) * overlap.cast(
            "long"
        ) >= self.min_percent * total_size.cast("long")
        return pairs.filter(is_match).select("node", col("center").alias("neighbor"))

    def _link_remaining(
        self, shingle_sets: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Find the remaining cross-component edges among `shingle_sets` and return the merged components.

        Rare shingles serve as the buckets here. Each pass samples a limited number of centers per bucket, compares
        them only with nodes in other components, then removes them from the bucket. Components merge between passes,
        so high-degree nodes are resolved early. Once few enough nodes are outside a bucket's largest component, they
        become its final centers.
        """
        members = materialize_and_clean_shuffles(
            self._rare_shingles(shingle_sets), "rare-shingles"
        )
        centers_per_bucket = self.first_centers
        while True:
            is_sampled = (
                pmod(xxhash64("node", lit(centers_per_bucket)), col("nodes"))
                < centers_per_bucket
            )
            is_center = when(
                col("outsiders") <= centers_per_bucket, col("is_outsider")
            ).otherwise(is_sampled)
            members = materialize_and_clean_shuffles(
                _get_mixed_bucket_members(members, components).withColumn(
                    "is_center", is_center
                ),
                "contested",
            )
            centers = members.filter("is_center").select(
                "bucket", struct("*").alias("hub")
            )
            candidate_filter = (
                "component != hub.component AND size <= hub.reach AND hub.size <= reach"
            )
            edges = (
                members.join(centers, "bucket")
                .filter(candidate_filter)
                .selectExpr("node", "hub.node AS center")
                .distinct()
            )
            verified_edges = materialize_and_clean_shuffles(
                self._confirm(edges, shingle_sets), "links"
            )
            if not verified_edges.isEmpty():
                components = materialize_and_clean_shuffles(
                    connected_components(verified_edges.union(components)), "components"
                )
            members = members.filter(
                ~col("is_center") & (col("outsiders") > centers_per_bucket)
            )
            if members.isEmpty():
                return components
            centers_per_bucket *= 8

    def _rare_shingles(self, shingle_sets: DataFrame) -> DataFrame:
        """Return (bucket, node, size, reach) for each shingle that could be the rarest one a node shares with a match.

        This is prefix filtering: the overlap is limited to that shingle and the node's more frequent ones, so a match
        can have at most `reach` shingles (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
        detection", 2008). Nodes that share only boilerplate are therefore never paired.
        """
        postings = shingle_sets.select(
            "node",
            size("shingles").cast("long").alias("size"),
            explode("shingles").alias("bucket"),
        )
        shingle_stats = postings.groupBy("bucket").agg(
            count("*").alias("count"), F.min("size").alias("least_size")
        )
        shared = lookup_join(
            postings, shingle_stats.filter("count > 1"), ["bucket"], "inner"
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
        ranked = shared.withColumn(
            "overlap", row_number().over(frequency_window).cast("long")
        )
        max_match_size = expr(
            f"overlap * {100 + self.min_percent} div {self.min_percent} - size"
        )
        can_match = (100 * col("overlap") >= self.min_percent * col("size")) & (
            max_match_size >= col("least_size")
        )
        return ranked.filter(can_match).select(
            "bucket", "node", "size", max_match_size.alias("reach")
        )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, size) for buckets with at least two nodes."""
    entries = nodes.select(explode("buckets").alias("bucket"), "node")
    shared = materialize_and_clean_shuffles(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1"),
        "shared-buckets",
    )
    return materialize_and_clean_shuffles(
        bloom_prefilter(entries, shared, ["bucket"], words=2**18).join(
            shared, "bucket"
        ),
        "bucket-members",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_nodes_in_mixed_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    by_bucket = _with_component(members, components).groupBy("bucket")
    mixed_buckets = by_bucket.agg(
        (F.min("component") < F.max("component")).alias("is_mixed")
    ).filter("is_mixed")
    return (
        lookup_join(members, mixed_buckets, ["bucket"], "left_semi")
        .select("node")
        .distinct()
    )


def _get_mixed_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets. `outsiders` counts nodes outside the bucket's largest component."""
    members = _with_component(
        members.select("bucket", "node", "size", "reach"), components
    )
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            F.sum("count").alias("nodes"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    mixed_members = lookup_join(
        members, bucket_stats.filter("outsiders > 0"), ["bucket"], "inner"
    )
    return mixed_members.selectExpr(
        *members.columns, "nodes", "outsiders", "component != largest AS is_outsider"
    )


def _hash_shingle_sets(shingle_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        pa.binary(),
    )


def _to_list_array(rows: list[np.ndarray] | np.ndarray) -> pa.ListArray:
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))
