"""Audit the replicas of a WARC collection using Merkle trees."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayhouse.llm.corpus import store
from stayhouse.llm.warc import hash_records

BLOCK_BYTES = 2**16
BLOCKS_PER_SECTION = 256
ARCHIVE_BUCKETS = 1024

# Path from a replica's root to a record. A node at depth d is keyed by the first d columns.
TREE_PATH_COLUMNS = ("shelf", "archive", "section", "block", "offset")


@dataclass(frozen=True)
class MerkleTrees:
    """Materialized Merkle trees of all `replicas`. `levels[d]` has a `digest` per replica and node at depth d.

    The structure depends only on file names and offsets, so roots can be compared across sites and over time.
    """

    replicas: Sequence[str]
    levels: Sequence[DataFrame]

    def roots(self) -> dict[str, str | None]:
        """Return each replica's root hash in hex, or None if it has no records."""
        root_hashes = {
            row.replica: row.digest.hex() for row in self.levels[0].collect()
        }
        return {replica: root_hashes.get(replica) for replica in self.replicas}


def build_trees(
    spark: SparkSession, replicas: Mapping[str, str], block_bytes: int = BLOCK_BYTES
) -> MerkleTrees:
    """Build a Merkle tree, bottom-up, over the records in each replica's directory.

    Records are grouped into blocks by start offset, blocks into sections, and sections into files. Files are
    hashed by name into buckets (`shelf`). A node's hash covers the keys and hashes of its children, in order.
    """
    records = hash_records(spark, replicas).withColumns(
        {
            "shelf": F.pmod(F.xxhash64("archive"), F.lit(ARCHIVE_BUCKETS)),
            "section": F.expr(f"offset div {block_bytes * BLOCKS_PER_SECTION}"),
            "block": F.expr(f"offset div {block_bytes}"),
        }
    )
    levels = [store(records, "records")]
    for depth in reversed(range(len(TREE_PATH_COLUMNS))):
        children = F.sort_array(
            F.collect_list(F.struct(TREE_PATH_COLUMNS[depth], "digest"))
        )
        digest = F.unhex(F.sha2(F.to_json(children), 256)).alias("digest")
        levels.insert(
            0,
            store(
                levels[0].groupBy("replica", *TREE_PATH_COLUMNS[:depth]).agg(digest),
                "tree-level",
            ),
        )
    return MerkleTrees(list(replicas), levels)


def locate_corruption(trees: MerkleTrees) -> DataFrame:
    """Return one row per replica and record where the replica differs from the expected content.

    The expected record at each offset is chosen by plurality vote, with ties going to the replica listed first.
    `finding` is `altered`, `missing`, `unexpected` or `moved`. Each row also has `archive`, `offset`, `record_id`,
    `url`, `expected_length`, `found_length`, `expected_sha256`, `found_sha256` and `found_offset`.

    If the roots match, no lower level is read. Otherwise only the children of mismatched nodes are compared,
    level by level. All records of an empty or absent file are reported as missing. Inserted or deleted bytes
    shift all later records in the file; those records are intact and are reported as `moved`, so the other
    findings pinpoint the actual corruption. Duplicate records are paired in offset order.
    """
    roots_match = len(set(trees.roots().values())) == 1
    nodes = trees.levels[1].limit(0) if roots_match else trees.levels[1]
    is_mismatch = F.expr(
        f"count(*) < {len(trees.replicas)} OR min(digest) <> max(digest)"
    ).alias("differs")
    for depth in range(1, len(TREE_PATH_COLUMNS)):
        mismatched_nodes = (
            nodes.groupBy(*TREE_PATH_COLUMNS[:depth]).agg(is_mismatch).filter("differs")
        )
        nodes = trees.levels[depth + 1].join(
            mismatched_nodes, list(TREE_PATH_COLUMNS[:depth]), "left_semi"
        )
    return _classify_differences(
        store(_find_replica_differences(nodes, trees.replicas), "differences")
    )


def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Report differences between directories that should contain the same WARC files; see `locate_corruption`.

    The result is empty if there is only one replica or all replicas are identical, including all empty.
    """
    return locate_corruption(build_trees(spark, replicas))


def _find_replica_differences(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return the nullable `expected` and `found` records at each offset where a replica disagrees with the vote."""
    records_by_replica = F.map_from_entries(
        F.collect_list(
            F.struct("replica", F.struct("digest", "length", "record_id", "url"))
        )
    )
    replica_records = F.transform(
        F.lit(list(replicas)),
        lambda replica: F.struct(
            replica.alias("replica"), F.col("copies")[replica].alias("found")
        ),
    )
    votes_sql = "transform(held, one -> size(filter(held, other -> other.found.digest <=> one.found.digest)))"
    return (
        records.groupBy("archive", "offset")
        .agg(records_by_replica.alias("copies"))
        .withColumn("held", replica_records)
        .withColumn(
            "expected",
            F.expr(
                f"held[array_position({votes_sql}, array_max({votes_sql})) - 1].found"
            ),
        )
        .selectExpr("archive", "offset", "expected", "inline(held)")
        .filter("NOT found.digest <=> expected.digest")
    )


def _classify_differences(differences: DataFrame) -> DataFrame:
    """Classify differences by matching each file's expected and found records on hash, then the rest on offset."""
    content_keys = ["replica", "archive", "digest"]

    def select_records(side: str) -> DataFrame:
        occurrence = (
            F.row_number()
            .over(Window.partitionBy(*content_keys).orderBy("offset"))
            .alias("turn")
        )
        non_null_records = differences.filter(F.col(side).isNotNull()).withColumn(
            "digest", F.col(side)["digest"]
        )
        return non_null_records.select(
            *content_keys, occurrence, side, F.col("offset").alias(f"{side}_offset")
        )

    corruption_type_sql = (
        "IF(found IS NULL, 'missing', IF(expected IS NULL, 'unexpected', 'altered'))"
    )
    return (
        select_records("expected")
        .join(select_records("found"), [*content_keys, "turn"], "full")
        .groupBy(
            "replica",
            "archive",
            F.expr("coalesce(expected_offset, found_offset) AS offset"),
            F.expr("expected IS NOT NULL AND found IS NOT NULL AS moved"),
        )
        .agg(
            *(F.max(name).alias(name) for name in ("expected", "found", "found_offset"))
        )
        .selectExpr(
            "replica",
            "archive",
            "offset",
            f"IF(moved, 'moved', {corruption_type_sql}) AS finding",
            "coalesce(expected.record_id, found.record_id) AS record_id",
            "coalesce(expected.url, found.url) AS url",
            "expected.length AS expected_length",
            "found.length AS found_length",
            "lower(hex(expected.digest)) AS expected_sha256",
            "lower(hex(found.digest)) AS found_sha256",
            "found_offset",
        )
    )
