"""Near-duplicate clustering: ProbMinHash signatures, LSH banding, exact verification, connected components."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.llm import probminhash
from stayhouse.llm.batches import rebatch_by_bytes
from stayhouse.llm.corpus import (
    filter_by_ids,
    normalize_documents,
    restore_null_id,
    store,
)
from stayhouse.llm.groups import (
    aggregate_with_salts,
    in_shared_groups,
    salted_join_totals,
)
from stayhouse.llm.words import WordSplitter
from stayhouse.operators.components import find_connected_components
from stayhouse.operators.joins import join_lookup

_SKETCH_BATCH_BYTES = 2**18
_EDGES_PER_TASK = 500_000
_BOUND_TOLERANCE = 1e-3
_EXACT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Two texts match if the similarity of their `shingle_words`-word shingles is at least `threshold`.
    They are compared if their signatures agree in one of `bands` LSH bands of `band_size` slots. The
    defaults give a recall of 99.93% at a similarity of exactly 0.8 and 99.9997% at 0.85. Buckets are
    compared in chunks of about `chunk_bytes` of text or `chunk_documents` documents, whichever is smaller.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 8
    chunk_bytes: int = 2**21
    chunk_documents: int = 512


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster near-duplicate documents and return `doc_id`, `class_id` and `kept` for each document.

    `class_id` is the minimum id in the document's connected component, and `kept` is true for the
    document with that id.

    Reads `doc_id` and `text`. Words are split on whitespace and compared case-insensitively. Similarity
    is the probability Jaccard of weighted shingles, and every match is verified on the full texts.

    Documents with identical shingles are first reduced to one representative. Candidate pairs are never
    materialized: each bucket is compared within a task, which emits only a spanning forest. An oversized
    bucket is first compared chunk by chunk, which connects a large cluster in linear time. Only members
    left outside its largest cluster are then compared with all other chunks, so no candidate is skipped.

    A text shorter than a shingle matches only texts with the same words; null, empty and blank texts
    form one cluster. Rows with the same id are deduplicated, keeping the maximum text; a null id sorts
    last. Empty input produces an empty result.
    """
    texts = normalize_documents(docs)
    sketches = store(_compute_sketches(texts, settings), "sketches")
    duplicate_groups = in_shared_groups(
        sketches.select("doc_id", "content"),
        ["content"],
        F.min("doc_id").alias("original"),
    )
    duplicates = store(
        duplicate_groups.filter("doc_id <> original").select("doc_id", "original"),
        "copies",
    )
    members = store(
        _find_bucket_members(
            sketches.join(duplicates, "doc_id", "left_anti"), settings
        ),
        "buckets",
    )
    candidates = store(filter_by_ids(texts, members), "candidates")

    multi_chunk_members = members.filter("chunks > 1")
    tiles = _build_whole_bucket_tiles(members.filter("chunks = 1")).unionByName(
        _build_single_chunk_tiles(multi_chunk_members)
    )
    roots = _find_connected_components(_verified_links(tiles, candidates, settings))
    cross_chunk_tiles = store(
        _build_cross_chunk_tiles(multi_chunk_members, roots), "stray-tiles"
    )
    if not cross_chunk_tiles.isEmpty():
        roots = _find_connected_components(
            roots.union(_verified_links(cross_chunk_tiles, candidates, settings))
        )

    nodes = sketches.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id", "coalesce(original, doc_id) AS node"
    )
    clusters = aggregate_with_salts(nodes, ["node"]).join(roots, "node", "left")
    return (
        salted_join_totals(nodes, clusters, ["node"])
        .selectExpr("doc_id", "coalesce(root, node) AS class_id")
        .select(
            restore_null_id(),
            restore_null_id("class_id"),
            F.expr("doc_id = class_id AS kept"),
        )
    )


def _create_splitter() -> WordSplitter:
    return WordSplitter(fold_case=True, punctuation="attach")


def _compute_sketches(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compute each text's size (`bytes`), weighted shingle digest (`content`) and LSH band keys (`keys`)."""
    splitter = _create_splitter()
    shingle_words = settings.shingle_words
    bands = settings.bands
    band_size = settings.band_size

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _SKETCH_BATCH_BYTES):
            sets = probminhash.build_weighted_shingles(
                splitter(batch["text"].to_pylist()), shingle_words
            )
            keys = probminhash.compute_band_keys(
                probminhash.compute_signatures(sets, bands * band_size), bands
            )
            digests = [
                hashlib.sha256(b"".join(sets.member(row))).digest()[:16]
                for row in range(len(batch))
            ]
            key_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * bands, keys.ravel()
            )
            yield batch.drop_columns("text").append_column(
                "content", pa.array(digests)
            ).append_column("keys", key_lists)

    texts_with_size = texts.withColumn("bytes", F.octet_length("text"))
    return texts_with_size.mapInArrow(
        sketch_batches, "doc_id bigint, bytes int, content binary, keys array<bigint>"
    )


def _find_bucket_members(
    sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the documents that share a band key, with the fraction of a chunk each occupies as `load`.

    The bucket id is a hash of its members, so buckets with identical members are deduplicated across bands.
    """
    load = F.greatest(
        "bytes", F.lit(math.ceil(settings.chunk_bytes / settings.chunk_documents))
    )
    load = F.least(load, F.lit(settings.chunk_bytes)).alias("load")
    entries = sketches.select("doc_id", load, F.explode("keys").alias("key"))
    members = in_shared_groups(
        _filter_duplicate_keys(entries),
        ["key"],
        F.bit_xor(F.xxhash64("doc_id")).alias("bucket"),
        F.min("doc_id").alias("leader"),
        F.ceil(F.sum("load") / settings.chunk_bytes).alias("chunks"),
    )
    chunk_fraction = (F.col("load") / settings.chunk_bytes).alias("load")
    return members.select(
        "bucket", "doc_id", chunk_fraction, "leader", "chunks"
    ).distinct()


def _filter_duplicate_keys(entries: DataFrame) -> DataFrame:
    """Keep the entries whose `key` occurs more than once.

    Nearly all band keys are unique, and counting keys is far cheaper than computing full bucket aggregates.
    """
    duplicate_keys = entries.groupBy("key").count().filter("count > 1").select("key")
    return store(
        join_lookup(entries, duplicate_keys, ["key"], "left_semi"), "repeated-keys"
    )


def _build_whole_bucket_tiles(members: DataFrame) -> DataFrame:
    """Build tiles of whole buckets, listing the `buckets` that each document belongs to.

    Near duplicates collide in many buckets that differ by only a few members. Buckets with the same leader
    share a tile if their documents fit in one chunk, so each text is shuffled and shingled once for all of them.
    """
    docs_by_leader = members.select("leader", "doc_id", "load").distinct()
    leader_loads = docs_by_leader.groupBy("leader").agg(
        F.sum("load").alias("joint_load")
    )
    tile = F.expr("IF(joint_load <= 1, xxhash64(leader), xxhash64(bucket))").alias(
        "tile"
    )
    return (
        join_lookup(members, leader_loads, ["leader"], "inner")
        .groupBy(tile, "doc_id")
        .agg(F.collect_list("bucket").alias("buckets"))
        .withColumn("known_class", F.col("doc_id"))
    )


def _build_single_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per bucket chunk, replicating the bucket's leader to each so that the chunks can connect."""
    chunk_ids_sql = "IF(doc_id = leader, sequence(0L, chunks - 1), array(pmod(xxhash64(doc_id, bucket), chunks)))"
    return members.selectExpr(
        "bucket", "doc_id", f"explode({chunk_ids_sql}) AS chunk"
    ).selectExpr(
        "xxhash64(bucket, chunk) AS tile",
        "doc_id",
        "array(bucket) AS buckets",
        "doc_id AS known_class",
    )


def _build_cross_chunk_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build two-chunk tiles that pair each member outside its bucket's largest cluster with all other members."""
    clustered_members = members.join(
        roots, F.col("doc_id") == F.col("node"), "left"
    ).selectExpr(
        "bucket",
        "doc_id",
        "CAST(load AS decimal(9, 8)) AS load",
        "coalesce(root, doc_id) AS known_class",
    )
    cluster_loads = aggregate_with_salts(
        clustered_members, ["bucket", "known_class"], F.sum("load").alias("load")
    )
    bucket_stats = cluster_loads.groupBy("bucket").agg(
        F.bit_or("_salts").alias("_salts"),
        F.max_by("known_class", F.struct("load", "known_class")).alias("largest_class"),
        F.ceil(F.sum("load") - F.max("load")).cast("bigint").alias("stray_chunks"),
        F.ceil(F.max("load")).cast("bigint").alias("settled_chunks"),
    )
    outside_largest = "known_class <> largest_class"
    member_hash = "xxhash64(doc_id, bucket)"
    return (
        salted_join_totals(
            clustered_members, bucket_stats.filter("stray_chunks > 0"), ["bucket"]
        )
        .selectExpr(
            "*",
            f"IF({outside_largest}, pmod({member_hash}, stray_chunks), stray_chunks + pmod({member_hash}, settled_chunks)) AS chunk",
            f"explode(sequence(0L, stray_chunks + IF({outside_largest}, settled_chunks, 0) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(chunk, other), greatest(chunk, other)) AS tile",
            "doc_id",
            "array(bucket) AS buckets",
            "known_class",
        )
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return, per tile, a spanning forest of the matches between documents that share a bucket but no `known_class`."""
    splitter = _create_splitter()
    shingle_words = settings.shingle_words
    threshold = settings.threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        cluster_ids = tile["known_class"].to_numpy().copy()
        sets = probminhash.build_weighted_shingles(
            splitter(tile["text"].to_pylist()), shingle_words
        )
        candidate_mask = np.triu(
            probminhash.similarity_upper_bounds(sets) >= threshold - _BOUND_TOLERANCE, 1
        )
        candidate_mask &= _bucket_overlap_matrix(tile["buckets"].combine_chunks())
        edges = []
        for i, row_mask in enumerate(candidate_mask):
            candidates = np.flatnonzero(row_mask)
            while len(
                candidates := candidates[cluster_ids[candidates] != cluster_ids[i]]
            ):
                j, candidates = candidates[0], candidates[1:]
                if probminhash.similarity(sets, i, j) >= threshold - _EXACT_TOLERANCE:
                    cluster_ids[cluster_ids == cluster_ids[j]] = cluster_ids[i]
                    edges.append((ids[i], ids[j]))
        return _build_edge_table(edges)

    return (
        tiles.join(texts, "doc_id")
        .groupBy("tile")
        .applyInArrow(verify_tile, "node bigint, root bigint")
    )


def _bucket_overlap_matrix(buckets: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix indicating which pairs of bucket lists have a bucket in common."""
    bucket_ids, columns = np.unique(buckets.flatten().to_numpy(), return_inverse=True)
    membership = np.zeros((len(buckets), len(bucket_ids)), bool)
    membership[buckets.value_parent_indices().to_numpy(), columns] = True
    return membership @ membership.T


def _build_edge_table(edges: list[tuple[int, int]]) -> pa.Table:
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "root": endpoints[:, 1]})


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node`'s `root`. Compressing paths within bounded partitions first saves distributed iterations."""
    edges = store(edges, "links")
    coalesced_edges = edges.coalesce(edges.count() // _EDGES_PER_TASK + 1)
    return find_connected_components(
        coalesced_edges.mapInArrow(_compress_paths, edges.schema)
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use union-find to point each node directly at the minimum id in its local component, preserving connectivity."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node], node = parents.get(parent, parent), parent
        return node

    def build_root_edges() -> list[pa.RecordBatch]:
        return _build_edge_table(
            [(node, find_root(node)) for node in list(parents)]
        ).to_batches()

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _EDGES_PER_TASK:
            yield from build_root_edges()
            parents.clear()
    yield from build_root_edges()
