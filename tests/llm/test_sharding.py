"""Test sharding against a sequential best-fit-decreasing reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhaul.llm.balanced_tree import BalancedTree
from tallyhaul.llm.sharding import assign_shards, best_fit_decreasing
from tests.llm.support import table
from tests.support import to_multiset


def reference_shard_assignment(sizes, capacity):
    """Return the best-fit shard ID for each size, in descending size order."""
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (space, shard_id)
            for shard_id, space in enumerate(free_space)
            if space >= size
        ]
        if not candidates:
            free_space.append(max(capacity, size))
        assignments.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[assignments[-1]] -= size
    return assignments


@pytest.fixture
def shard(spark, many_tasks):
    def assign(rows, **kwargs):
        df = table(spark, rows, "id long, key string, bytes long")
        return assign_shards(
            df, col("key"), col("bytes"), col("id"), **kwargs
        ).collect()

    return assign


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    assert len({(row.key, row.shard) for row in rows}) == len({row.key for row in rows})
    return shards


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 40))))
def test_tree_matches_sorted_list_behaviour(operations):
    tree, keys = BalancedTree(), []
    for is_insert, key in operations:
        if is_insert:
            tree.add(key)
            keys.append(key)
        else:
            expected = min(
                (candidate for candidate in keys if candidate >= key), default=None
            )
            assert tree.pop_at_least(key) == expected
            keys = list((Counter(keys) - Counter([expected])).elements())


def test_tree_height_stays_logarithmic():
    tree = BalancedTree()
    for key in range(4096):
        tree.add(key)
    for _ in range(4000):
        tree.pop_at_least(50)
    assert tree.height <= 1.45 * math.log2(96 + 2)


@given(st.lists(st.integers(0, 25)), st.integers(1, 20))
def test_histogram_packing_matches_sequential_packing(sizes, capacity):
    plan = best_fit_decreasing(Counter(sizes), capacity)
    shard_ids = [placement.shard for placement in plan for _ in range(placement.groups)]
    assert shard_ids == reference_shard_assignment(sizes, capacity)


def test_sharding_by_capacity_matches_best_fit_decreasing(shard):
    sizes = random.Random(1).choices(range(1, 120), k=400)
    rows = shard([(n, f"{n:03}", size) for n, size in enumerate(sizes)], capacity=100)
    group_by_shard(rows)
    sorted_rows = sorted(rows, key=lambda row: (-row.bytes, row.key))
    assert [row.shard for row in sorted_rows] == reference_shard_assignment(sizes, 100)


def test_size_rounding_respects_shard_capacity(shard):
    sizes = random.Random(2).choices(range(10**11, 10**12), k=200)
    shards = group_by_shard(
        shard([(n, f"{n}", size) for n, size in enumerate(sizes)], capacity=2**41)
    )
    assert (
        max(sum(row.bytes for row in shard_rows) for shard_rows in shards.values())
        <= 2**41
    )
    assert len(shards) <= 1.05 * sum(sizes) / 2**41 + 1


def test_sharding_by_count_isolates_hot_key_and_balances_other_shards(shard):
    rng = random.Random(3)
    rows = [(n, f"{n % 3 and n // 6}", rng.randrange(1, 200)) for n in range(3000)]
    shards = group_by_shard(shard(rows, shards=8))
    hot_size, *other_sizes = [
        sum(row.bytes for row in shards[shard_id]) for shard_id in range(8)
    ]
    assert len(shards) == 8 and {row.key for row in shards[0]} == {"0"}
    assert hot_size > max(other_sizes) and max(other_sizes) - min(
        other_sizes
    ) < 0.02 * max(other_sizes)
    assert all(
        [row.id for row in shard_rows] == sorted(row.id for row in shard_rows)
        for shard_rows in shards.values()
    )


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(shard):
    rows = [
        (None, None, 5),
        (1, None, None),
        (2, "", -4),
        (3, "twice", 7),
        (3, "twice", 7),
    ]
    assigned_rows = shard(rows, shards=40)
    group_by_shard(assigned_rows)
    assert to_multiset(row[:3] for row in assigned_rows) == to_multiset(rows)
    assert {(row.position, row.group) for row in assigned_rows} == {("extra", "extra")}
    assert shard([], shards=40) == []


@pytest.mark.parametrize(
    "goal", [{}, {"shards": 0}, {"capacity": -1}, {"shards": 2, "capacity": 9}]
)
def test_requires_exactly_one_positive_shard_count_or_capacity(shard, goal):
    with pytest.raises(ValueError, match="give either"):
        shard([], **goal)
