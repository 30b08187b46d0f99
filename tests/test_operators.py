"""Test the generic operators against brute-force results on inputs with skewed keys and nulls."""

import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from stayhouse.operators import similarity
from stayhouse.operators.bloom import build_bloom_filter, might_contain
from stayhouse.operators.components import find_connected_components
from stayhouse.operators.intervals import count_active_intervals_per_day
from stayhouse.operators.joins import join_lookup
from stayhouse.operators.medians import compute_exact_median
from stayhouse.operators.ranking import (
    get_top_n_per_key,
    get_latest_per_key,
    add_row_numbers,
)
from stayhouse.operators.series import collapse_constant_runs, add_previous_value
from stayhouse.operators.similarity import find_similar_id_pairs, find_similar_texts
from stayhouse.schema import MONEY
from stayhouse.session import configured
from tests.support.tables import make_df, collect_sorted_tuples

KEYS = [None, 1, 1, 1, 2, 3]


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small inputs span several tasks, as large ones would."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def _get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_join_lookup_uses_skew_join_even_against_an_aggregate(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, skew_join_conf):
        df = spark.range(60_000, numPartitions=8).selectExpr(
            "id", "IF(id % 4 = 0, id, NULL) AS key"
        )
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"]).agg(
            F.max("count"), F.sum("id")
        )
        assert list(map(tuple, joined_df.collect())) == [(45_000, sum(range(60_000)))]
        assert "skew=true" in _get_query_plan(joined_df, capsys)


def test_latest_per_key_breaks_ties_by_remaining_columns(spark):
    values = [(None, 1, "z"), (None, 2, None), (None, 2, "a"), (1, None, "b")]
    df = make_df(spark, {"key": "int", "time": "int", "text": "string"}, values)
    assert collect_sorted_tuples(get_latest_per_key(df, ["key"], ["time"])) == [
        (None, 2, "a"),
        (1, None, "b"),
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, capsys):
    top_n_df = get_top_n_per_key(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [F.desc("id")], 2
    )
    assert collect_sorted_tuples(top_n_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert "row_number(), 2, Partial" in _get_query_plan(top_n_df, capsys)


def test_row_numbers_are_consecutive_across_partitions(spark, chance, many_tasks):
    values = [(chance.choice(KEYS), rank) for rank in chance.sample(range(10_000), 500)]
    numbered_df = add_row_numbers(
        make_df(spark, {"key": "int", "rank": "int"}, values),
        ["rank"],
        "number",
        ["key"],
    )
    expected = {
        (key, rank, sum(k == key and r <= rank for k, r in values))
        for key, rank in values
    }
    assert set(collect_sorted_tuples(numbered_df)) == expected


@pytest.mark.parametrize("accuracy", [4, 50, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, chance, accuracy):
    sizes = {
        None: 60_000,
        1: 1,
        2: 2,
        3: 3,
        **{key: chance.randrange(4, 400) for key in range(4, 60)},
    }
    groups = {
        key: [Decimal(chance.randrange(-spread, spread)) / 100 for _ in range(size)]
        for key, size in sizes.items()
        for spread in [chance.choice([3, 10**14]) if key else 10**14]
    }
    values = [(key, value) for key, group in groups.items() for value in group] + [
        (1, None),
        (99, None),
    ]
    chance.shuffle(values)
    medians_df = compute_exact_median(
        make_df(spark, {"key": "int", "value": MONEY}, values),
        ["key"],
        "value",
        accuracy=accuracy,
    )
    expected = {
        (key, len(group), statistics.median(group)) for key, group in groups.items()
    }
    assert set(collect_sorted_tuples(medians_df, "key", "size", "median")) == expected


@pytest.fixture
def series(spark, chance):
    """Build time series with dense minutes, single-row minutes and runs that cross minute boundaries."""
    points_by_key = {}
    for key, count in ((None, 900), (1, 60), (2, 1)):
        seconds = sorted(chance.sample(range(2_000), count))
        values = [
            value
            for _ in seconds
            for value in [chance.choice([None, 1, 2])] * chance.choice([1, 1, 2, 70])
        ]
        points_by_key[key] = [
            (datetime(2026, 6, 1, 23, 50) + timedelta(seconds=s), v)
            for s, v in zip(seconds, values)
        ]
    rows = [(key, *point) for key, points in points_by_key.items() for point in points]
    schema = {"key": "int", "time": "timestamp_ntz", "value": "int"}
    return points_by_key, make_df(spark, schema, chance.sample(rows, len(rows)))


def test_add_previous_value(series):
    points_by_key, df = series
    actual = collect_sorted_tuples(
        add_previous_value(df, ["key"], "time", "value"),
        "key",
        "time",
        "value",
        "previous.*",
    )
    expected = [
        (key, *current, *previous)
        for key, points in points_by_key.items()
        for previous, current in zip([(None,) * 2, *points], points)
    ]
    assert actual == expected


def test_collapse_constant_runs(series):
    points_by_key, df = series
    expected = []
    for key, points in points_by_key.items():
        runs = [list(run) for _, run in groupby(points, key=lambda point: point[1])]
        run_starts = [(None, None), *(run[0] for run in runs), (None, None)]
        for previous_start, run, next_start in zip(run_starts, runs, run_starts[2:]):
            expected.append((key, *run[0], next_start[0], len(run), previous_start[1]))
    runs_df = collapse_constant_runs(df, ["key"], "time", "value")
    assert (
        collect_sorted_tuples(
            runs_df,
            "key",
            "valid_from",
            "value",
            "valid_to",
            "observations",
            "previous_value",
        )
        == expected
    )


def test_active_interval_counts_handle_unbounded_and_inverted_intervals(spark, chance):
    days = [date(2026, 6, day) for day in range(3, 28) if day % 5]
    bounds = [None, date.min, date.max, *(date(2026, 6, day) for day in range(1, 31))]
    intervals = [
        (chance.choice(KEYS), chance.choice(bounds), chance.choice(bounds))
        for _ in range(200)
    ]
    expected = Counter(
        (key, day)
        for key, start, end in intervals
        if start and end
        for day in days
        if start <= day < end
    )
    df = make_df(spark, {"key": "int", "start": "date", "end": "date"}, intervals)
    counts_df = count_active_intervals_per_day(
        df, ["key"], "start", "end", make_df(spark, {"day": "date"}, zip(days))
    )
    assert {
        (key, day): count
        for key, day, count in collect_sorted_tuples(counts_df, "key", "day", "ranges")
    } == expected


def test_connected_components_of_long_shuffled_chain_and_star_graph(spark, chance):
    chain = chance.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_500)),
        (7_000, 7_000),
        (-5, -9),
    ]
    roots = dict(
        find_connected_components(
            make_df(spark, {"one": "bigint", "other": "bigint"}, edges * 2)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1_001, 1_500), 2_000], 1_000
    ) | {-5: -9}


def _edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    previous_costs[j] + (left_char != right_char),
                    previous_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def _add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "b"])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("tuning", [{}, {"crowd": 2, "first_piece": 3}])
def test_find_similar_texts_returns_all_pairs_within_edit_distance(
    spark, chance, tuning
):
    base_texts = [
        "",
        "ab",
        "aaaaaaaaaaaa",
        "abcabcabcabcabc",
        "grandharbourhotelone",
        "grandharbourhoteltwo",
    ]
    texts = sorted(
        {_add_typos(chance, base_text) for base_text in base_texts for _ in range(45)}
    )
    expected = [
        (left, right, distance)
        for left, right in combinations(texts, 2)
        if (distance := _edit_distance(left, right)) <= 2
    ]
    assert (
        collect_sorted_tuples(
            find_similar_texts(
                make_df(spark, {"name": "string"}, zip([*texts, None])), 2, **tuning
            )
        )
        == expected
    )


def test_skewed_bucket_of_numbered_names_is_split_into_small_tiles(spark, monkeypatch):
    join_sides, original_tiled = [], similarity._tiled
    monkeypatch.setattr(
        similarity,
        "_tiled",
        lambda *args: join_sides.append(original_tiled(*args)) or join_sides[-1],
    )
    names = [f"pinehouse{chr(0x4E00 + i)}" for i in range(1200)]
    assert (
        find_similar_texts(make_df(spark, {"name": "string"}, zip(names)), 1).count()
        == 1200 * 1199 // 2
    )
    assert (
        join_sides[0]
        .groupBy("size", "bucket", "part_a", "part_b")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 64
    )


def test_find_similar_id_pairs_handles_duplicate_and_very_long_texts(spark):
    long_text = "harbour" * 3_000
    texts = (
        ["seaview"] * 20
        + ["seeview"] * 7
        + [long_text + "ab", "x" + long_text + "a", long_text + "xyz"]
    )
    expected = [
        (left_id, right_id, int(texts[left_id] != texts[right_id]))
        for left_id, right_id in combinations(range(27), 2)
    ]
    df = make_df(spark, {"id": "bigint", "text": "string"}, enumerate(texts))
    assert collect_sorted_tuples(find_similar_id_pairs(df, 2, tile=4)) == [
        *expected,
        (27, 28, 2),
    ]


def test_bloom_filter_is_small_and_has_no_false_negatives(spark):
    keys_df = spark.range(100_000).selectExpr(
        "'BK' || id AS key", "id < 50000 AS stored"
    )
    bloom_df = build_bloom_filter(keys_df.filter("stored"), "key")
    hit_counts = dict(
        might_contain(keys_df, "key", bloom_df, "hit")
        .groupBy("stored")
        .agg(F.count_if("hit"))
        .collect()
    )
    assert hit_counts[True] == 50_000
    assert hit_counts[False] < 250
    assert bloom_df.count() * len(bloom_df.columns) * 8 < 4 * 50_000
