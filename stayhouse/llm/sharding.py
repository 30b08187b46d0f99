"""Size-balanced sharding with a k-d tree: each leaf is a shard covering a bounding box of metadata values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from stayhouse.llm.corpus import store, text_or_empty
from stayhouse.operators.ranking import add_row_numbers

ROW_OVERHEAD_BYTES = 16
TARGET_BYTES = 256 * 2**20

_COORDINATE_BITS = 20
_TIE_BITS = 42
_HISTOGRAM_BINS = 1024


@dataclass(frozen=True)
class _SplitSearch:
    """Search state for a node's split point, which lies `wanted` bytes into the key range `low` to `high`."""

    dimension: int
    low: int
    high: int
    wanted: int
    weight: int

    @property
    def last_left_key(self) -> int:
        """The left child's inclusive upper bound; the one remaining key goes to the side that balances better."""
        return self.low if 2 * self.wanted >= self.weight else self.low - 1


@dataclass(frozen=True)
class _KdTree:
    """Expressions that scale a `point` to the grid and, for each level, route a row to its child node."""

    on_grid: Column
    descents: Sequence[Column]

    def place(self, points_df: DataFrame) -> DataFrame:
        """Replace each row's `point` with the `shard` that contains it."""
        points_df = points_df.withColumns({"point": self.on_grid, "shard": F.lit(0)})
        for child_node in self.descents:
            points_df = points_df.withColumn("shard", child_node)
        return points_df.drop("point")


def assign_shards(
    docs_df: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's `doc_id`, `size`, zero-based `shard` and `slot` within it, plus the `carry` columns.

    Reads `doc_id`, `text` and the metadata `dimensions`. A row's size is the UTF-8 length of its text plus
    16 bytes. The tree has enough leaves to bring each down to `target_bytes`, or exactly `shards`. At each
    level, every node is split along its widest dimension at the exact weighted median, or at the matching
    quantile for an odd number of leaves. A shard therefore deviates from its target size by at most the
    largest row. Texts are read once, and only a few statistics per node are collected to the driver.

    Numeric and temporal values keep their order, with null, NaN and infinity at the low end. Other values,
    including their nulls, are ordered by hash. Ties are broken by a hash of id and text, so a skewed value
    or id is spread over many shards. Duplicate rows act as one large row: they share a shard and get a slot
    each. Slots are ordered by id, nulls first. Null text is treated as empty. With too few rows, some
    shards stay empty.
    """
    _validate_sharding_args(dimensions, target_bytes, shards)
    aliases = {name: f"carried_{index}" for index, name in enumerate(carry)}
    points_df = store(
        _build_points(
            docs_df,
            dimensions,
            *(F.col(name).alias(alias) for name, alias in aliases.items()),
        ),
        "points",
    )
    tree = _build_tree(points_df, len(dimensions), target_bytes, shards)

    numbered_df = add_row_numbers(
        tree.place(points_df), ["doc_id", "size", "tie"], "slot", ["shard"]
    )
    carry_cols = {name: F.col(alias) for name, alias in aliases.items()}
    output_cols = {
        "doc_id": F.col("doc_id"),
        "size": F.col("size"),
        "shard": F.col("shard"),
        "slot": F.col("slot") - 1,
    }
    return numbered_df.select(
        *(
            column.alias(name)
            for name, column in (output_cols | carry_cols | output_cols).items()
        )
    )


def write_shards(
    docs_df: DataFrame,
    dimensions: Sequence[str],
    output_dir: str,
    target_bytes: int = TARGET_BYTES,
) -> None:
    """Write all rows as Parquet to a new `output_dir`, partitioned by `shard` as computed by `assign_shards`.

    The tree is built from sizes and metadata only and then applied in a second scan, so texts go through
    a single shuffle and no join. All input columns are kept, except one named `shard`. Row order within
    a shard is unspecified, and empty input produces a directory without partitions.
    """
    _validate_sharding_args(dimensions, target_bytes, None)
    tree = _build_tree(
        store(_build_points(docs_df, dimensions), "points"),
        len(dimensions),
        target_bytes,
        None,
    )
    sharded_df = tree.place(
        _build_points(
            docs_df, dimensions, F.struct("*").dropFields("shard").alias("doc")
        )
    )
    sharded_df.select("doc.*", "shard").hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _validate_sharding_args(
    dimensions: Sequence[str], target_bytes: int, shards: int | None
) -> None:
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Sharding needs a dimension, and a positive target size or number of shards"
        )


def _build_points(
    docs_df: DataFrame, dimensions: Sequence[str], *extra_cols: Column
) -> DataFrame:
    return docs_df.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.array(*(_dimension_value(docs_df, name) for name in dimensions)).alias(
            "point"
        ),
        F.shiftrightunsigned(
            F.xxhash64("doc_id", text_or_empty()), 64 - _TIE_BITS
        ).alias("tie"),
        *extra_cols,
    )


def _build_tree(
    points_df: DataFrame, num_dimensions: int, target_bytes: int, shards: int | None
) -> _KdTree:
    root_extent = points_df.agg(*_extent_aggregates(num_dimensions)).first()
    grid_point = F.array(
        *(
            _scale_to_grid(F.col("point")[d], *bounds)
            for d, bounds in enumerate(zip(root_extent.lows, root_extent.highs))
        )
    )
    points_df = points_df.withColumns({"point": grid_point, "shard": F.lit(0)})
    child_exprs = []

    # A node is identified by the index of its first leaf.
    leaf_counts = {
        0: shards or max(1, math.ceil((root_extent.weight or 0) / target_bytes))
    }
    while leaf_counts := {
        node: count for node, count in leaf_counts.items() if count > 1
    }:
        points_df = store(
            points_df.select("size", "point", "tie", "shard"), "tree-level"
        )
        splits = _find_splits(points_df, leaf_counts, num_dimensions)
        is_right = _split_key(splits) > _lookup_by_node(
            {node: split.last_left_key for node, split in splits.items()}
        )
        left_counts = {node: leaf_counts[node] // 2 for node in splits}
        child_exprs.append(
            F.col("shard")
            + F.when(is_right, _lookup_by_node(left_counts)).otherwise(0).cast("int")
        )
        points_df = points_df.withColumn("shard", child_exprs[-1])
        leaf_counts = left_counts | {
            node + count: leaf_counts[node] - count
            for node, count in left_counts.items()
        }
    return _KdTree(grid_point, child_exprs)


def _dimension_value(docs_df: DataFrame, name: str) -> Column:
    data_type = docs_df.schema[name].dataType
    value = F.col(name)
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        value = F.xxhash64(value)
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _scale_to_grid(coordinate: Column, low: float | None, high: float | None) -> Column:
    """Min-max scale a coordinate to a common integer grid, so that widths are comparable across dimensions."""
    normalized = (
        F.lit(0) if low == high else (coordinate / 2 - low / 2) / (high / 2 - low / 2)
    )
    return F.coalesce((normalized * (2**_COORDINATE_BITS - 1)).cast("bigint"), F.lit(0))


def _extent_aggregates(num_dimensions: int) -> list[Column]:
    coordinates = [F.col("point")[dimension] for dimension in range(num_dimensions)]
    return [
        F.sum("size").alias("weight"),
        F.array(*map(F.min, coordinates)).alias("lows"),
        F.array(*map(F.max, coordinates)).alias("highs"),
    ]


def _lookup_by_node(values: Mapping[int, int]) -> Column:
    """Look up the value for a row's node, or null. All values enter the query plan as a single string literal."""
    serialized = ",".join(
        str(values.get(node, "")) for node in range(max(values, default=0) + 1)
    )
    return F.get(
        F.split(F.lit(serialized), ",").try_cast("array<bigint>"), F.col("shard")
    )


def _split_key(searches: Mapping[int, _SplitSearch]) -> Column:
    """Return a row's sort key along its node's split dimension, with its hash as the tiebreaker."""
    dimension = _lookup_by_node(
        {node: search.dimension for node, search in searches.items()}
    ).cast("int")
    return F.shiftleft(F.get("point", dimension), _TIE_BITS) + F.col("tie")


def _find_splits(
    points_df: DataFrame, leaf_counts: Mapping[int, int], num_dimensions: int
) -> dict[int, _SplitSearch]:
    """Find the split point of every non-empty node. All nodes of a level share each pass over the data."""
    searches = {}
    for extent in (
        points_df.filter(_lookup_by_node(leaf_counts).isNotNull())
        .groupBy("shard")
        .agg(*_extent_aggregates(num_dimensions))
        .collect()
    ):
        widths = [high - low for low, high in zip(extent.lows, extent.highs)]
        split_dim = widths.index(max(widths))
        num_leaves = leaf_counts[extent.shard]
        low, high = (
            extent.lows[split_dim] << _TIE_BITS,
            ((extent.highs[split_dim] + 1) << _TIE_BITS) - 1,
        )
        searches[extent.shard] = _SplitSearch(
            split_dim,
            low,
            high,
            max(1, extent.weight * (num_leaves // 2) // num_leaves),
            extent.weight,
        )
    while pending := {
        node: search for node, search in searches.items() if search.low < search.high
    }:
        searches |= _narrow_searches(points_df, pending)
    return searches


def _narrow_searches(
    points_df: DataFrame, searches: Mapping[int, _SplitSearch]
) -> dict[int, _SplitSearch]:
    """Narrow each search to the bin that contains its split point, using a size-weighted histogram of its keys."""
    low, high, target_weight = (
        _lookup_by_node(
            {node: getattr(search, field) for node, search in searches.items()}
        )
        for field in ("low", "high", "wanted")
    )
    histogram_df = (
        points_df.select(
            "shard",
            "size",
            _split_key(searches).alias("key"),
            low.alias("low"),
            high.alias("high"),
        )
        .selectExpr(
            "*",
            f"IF(key BETWEEN low AND high, (key - low) div ((high - low) div {_HISTOGRAM_BINS} + 1), -1) AS bin",
        )
        .groupBy("shard", "bin")
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("weight"),
        )
    )
    in_range_weight = F.expr("IF(bin < 0, 0, weight)")
    preceding_weight = (
        F.sum(in_range_weight).over(Window.partitionBy("shard").orderBy("bin"))
        - in_range_weight
    )
    split_bins_df = histogram_df.withColumn(
        "wanted", target_weight - preceding_weight
    ).filter(F.col("wanted").between(1, in_range_weight))
    return {
        row.shard: replace(
            searches[row.shard],
            low=row.low,
            high=row.high,
            wanted=row.wanted,
            weight=row.weight,
        )
        for row in split_bins_df.collect()
    }
