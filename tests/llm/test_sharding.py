import math
import random
from collections import defaultdict
from datetime import date

import pyarrow as pa
import pytest

from stayhouse.llm.sharding import assign_shards, write_shards
from tests.llm.support import documents
from tests.support.tables import collect_sorted_tuples


def reference_leaf_ids(points, num_shards):
    """Return the set of IDs in each leaf of a size-balanced k-d tree over (id, size, x, y) points.

    Assumes coordinates are distinct and both axes span the same range.
    """
    if num_shards == 1:
        return [{point[0] for point in points}]
    axis = max(
        (2, 3),
        key=lambda axis: max(point[axis] for point in points)
        - min(point[axis] for point in points),
    )
    points, left_shards = sorted(points, key=lambda point: point[axis]), num_shards // 2
    target_left_bytes = sum(point[1] for point in points) * left_shards // num_shards
    split_index = min(
        range(len(points) + 1),
        key=lambda i: (
            abs(sum(point[1] for point in points[:i]) - target_left_bytes),
            -i,
        ),
    )
    return reference_leaf_ids(points[:split_index], left_shards) + reference_leaf_ids(
        points[split_index:], num_shards - left_shards
    )


def group_rows_by_shard(assigned_df):
    shards = defaultdict(list)
    for row in assigned_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = random.Random(1)
    xs, ys = ([0, *rng.sample(range(1, 9999), 398), 9999] for _ in range(2))
    points = [
        (doc_id, 16 + 2 * rng.randrange(200), x, y)
        for doc_id, (x, y) in enumerate(zip(xs, ys))
    ]
    rows = [(doc_id, "é" * (size // 2 - 8), x, y) for doc_id, size, x, y in points]
    target_bytes = math.ceil(sum(point[1] for point in points) / 5)
    docs = documents(spark, rows, x=pa.int64(), y=pa.float64())
    shards = group_rows_by_shard(
        assign_shards(docs, ["x", "y"], target_bytes=target_bytes)
    )
    assert [
        {row.doc_id for row in shards[shard]} for shard in sorted(shards)
    ] == reference_leaf_ids(points, 5)


def test_shards_are_balanced_with_skewed_values_and_edge_case_rows(spark):
    rows = [(doc_id, "x" * 84, "hot", 1.0, date(2026, 1, 1)) for doc_id in range(600)]
    rows += [
        (None, None, None, None, None),
        (700, "", "", math.nan, date(2026, 1, 2)),
    ] * 2
    rows += [(701, "y" * 3000, "rare", math.inf, None)]
    docs = documents(
        spark, rows, source=pa.string(), score=pa.float64(), day=pa.date32()
    )
    assigned_df = assign_shards(
        docs, ["source", "score", "day"], shards=4, carry=["source", "shard"]
    )
    assert assigned_df.columns == ["doc_id", "size", "shard", "slot", "source"]
    shards = group_rows_by_shard(assigned_df)
    shard_sizes = [sum(row["size"] for row in shards[shard]) for shard in range(4)]
    assert sum(shard_sizes) == 600 * 100 + 4 * 16 + 3016
    assert max(abs(size - sum(shard_sizes) / 4) for size in shard_sizes) <= 3016
    for duplicate_id in (None, 700):
        assert [
            sum(row.doc_id == duplicate_id for row in shard)
            for shard in shards.values()
        ].count(2) == 1


def test_distinct_texts_with_null_ids_are_distributed_evenly(spark):
    docs = documents(
        spark, [(None, f"{i:04}", "hot") for i in range(300)], source=pa.string()
    )
    assert [
        len(rows)
        for rows in group_rows_by_shard(
            assign_shards(docs, ["source"], shards=2)
        ).values()
    ] == [150, 150]


def test_written_shards_match_assignments(spark, tmp_path):
    rows = [(doc_id, "x" * doc_id, doc_id % 7) for doc_id in range(100)] + [
        (None, None, None)
    ] * 2
    docs = documents(spark, rows, year=pa.int32())
    output_dir = str(tmp_path / "shards")
    write_shards(docs, ["year"], output_dir, target_bytes=2500)
    written_df = spark.read.parquet(output_dir)
    assigned_df = assign_shards(docs, ["year"], target_bytes=2500, carry=["text"])
    assert sorted(written_df.columns) == sorted(docs.columns)
    assert collect_sorted_tuples(
        written_df, "shard", "doc_id", "text"
    ) == collect_sorted_tuples(assigned_df, "shard", "doc_id", "text")
    assert collect_sorted_tuples(written_df.select("shard").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]

    write_shards(docs.limit(0), ["year"], str(tmp_path / "none"))
    assert list((tmp_path / "none").glob("shard=*")) == []


@pytest.mark.parametrize(
    "rows", [[], [(1, "long " * 400_000)]], ids=["empty", "one-long-text"]
)
def test_too_few_rows_leave_shards_empty(spark, rows):
    assigned_rows = assign_shards(
        documents(spark, rows), ["doc_id"], shards=3
    ).collect()
    assert [(row["size"], row.slot) for row in assigned_rows] == [(2_000_016, 0)] * len(
        rows
    )


def test_requires_at_least_one_sharding_column(spark):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), [])
