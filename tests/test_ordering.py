import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from tillhouse.operators import ordering
from tillhouse.operators.ordering import (
    RANGE,
    KeyRanges,
    RangePartitionedWindow,
    keys_at_positions,
    top_per_group,
)


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows, half of them in one group, with duplicate and null timestamps."""
    rng = random.Random(2)
    groups = ["hot"] * 6 + ["", 'quote"', "null", "é\n", "z", "𝒜"]
    timestamps = [
        None,
        "2024-03-10 02:30:00.000001",
        "2024-03-10 03:10:00",
        "0001-01-01 00:00:00",
    ]
    return [
        (rng.choice(groups), rng.choice(timestamps), 2**62 + n, rng.randint(-5, 5))
        for n in range(3000)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return create_df(
        spark, "name string, at timestamp_ntz, id bigint, value int", rows
    ).repartition(5)


def sort_rows(rows):
    return sorted(rows, key=lambda row: (row[0], row[1] or "", row[2]))


def test_ranges_preserve_sort_order_and_split_skewed_group(table, rows):
    assigned_df = KeyRanges(table, ["name", "at", "id"], len(rows)).assign(table)
    range_by_id = dict(assigned_df.select("id", RANGE).collect())
    range_ids = [range_by_id[row[2]] for row in sort_rows(rows)]
    assert range_ids == sorted(range_ids)
    assert max(Counter(range_ids).values()) < len(rows) / 8


@pytest.mark.parametrize("most_ranges", [8, 1000])
def test_single_pass_ranges_are_balanced_and_bounded(
    table, rows, most_ranges, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_RANGES", most_ranges)
    range_by_id = dict(
        KeyRanges.in_one_pass(table, ["name", "at", "id"])
        .assign(table)
        .select("id", RANGE)
        .collect()
    )
    range_ids = [range_by_id[row[2]] for row in sort_rows(rows)]
    assert range_ids == sorted(range_ids)
    assert max(range_ids) <= most_ranges
    assert max(Counter(range_ids).values()) < len(rows) / 4


@pytest.mark.parametrize("ranges", [1, 16, 3000])
def test_sums_are_independent_of_range_count(table, rows, ranges, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", len(rows) / ranges)
    running_totals = Counter()
    group_sizes = Counter(row[0] for row in rows)
    expected = []
    for name, _, row_id, value in sort_rows(rows):
        running_totals[name] += value
        expected.append((row_id, running_totals[name], group_sizes[name]))
    sums_df = RangePartitionedWindow(table, ["at", "id"], ["name"]).sums(
        {"so_far": F.col("value")}, {"size": F.lit(1)}
    )
    assert_rows_equal(sums_df.select("id", "so_far", "size"), expected)


@pytest.mark.parametrize("step", [-1, 1])
@pytest.mark.parametrize("rows_per_range", [20, 10**6])
def test_filter_preserves_sums_and_adjacent_rows_across_ranges(
    table, rows, rows_per_range, step, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", rows_per_range)
    sorted_rows = sort_rows(rows)
    running_totals = Counter()
    group_sizes = Counter(row[0] for row in rows)
    expected = {}
    for name, _, row_id, value in sorted_rows:
        running_totals[name] += value
        expected[row_id] = (running_totals[name], group_sizes[name])
    scan_rows = sorted_rows[::step]
    required_ids = {
        row[2]
        for row, next_row in zip(scan_rows, scan_rows[1:])
        if next_row[0] == row[0] and next_row[3] == 5
    }

    window = RangePartitionedWindow(table, ["at", "id"], ["name"], costly_to_count=True)
    sums_df = window.sums(
        {"so_far": F.col("value")},
        {"size": F.lit(1)},
        window.may_hold(F.col("value") == 5, step),
    )
    actual = {row.id: (row.so_far, row.size) for row in sums_df.collect()}
    assert actual.items() <= expected.items()
    assert required_ids <= actual.keys()
    assert len(actual) <= len(required_ids) + len(rows) / rows_per_range


def test_row_numbers_follow_global_sort_order(table, rows):
    numbered_df = RangePartitionedWindow(table, ["name", "at", "id"]).row_numbers("n")
    assert_rows_equal(
        numbered_df.select("n", "id"), enumerate((row[2] for row in sort_rows(rows)), 1)
    )


def test_keys_at_positions_match_full_sort(table, rows):
    keys = sorted((row[3], row[2]) for row in rows)
    positions = [1, 2, 1500, 2999, 3000]
    assert keys_at_positions(table, ["value", "id"], positions, len(rows)) == {
        p: keys[p - 1] for p in positions
    }


@pytest.mark.parametrize("k", [2, 1200])
def test_top_per_group(table, rows, k):
    rank_by_group, expected = Counter(), []
    for name, _, row_id, _ in sorted(rows, key=lambda row: (-row[3], row[2])):
        rank_by_group[name] += 1
        if rank_by_group[name] <= k:
            expected.append((row_id, rank_by_group[name]))
    assert_rows_equal(
        top_per_group(table, ["name"], "value", "id", k).select("id", "rank"), expected
    )
