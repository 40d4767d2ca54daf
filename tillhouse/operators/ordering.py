"""Compute exact ranks and running sums without sorting an entire table or group in a single task."""

import json
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillhouse.functions.once import with_pushdown_barrier
from tillhouse.runtime import materialize

ROWS_PER_RANGE = 65_536
MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 20

# The largest k for which Spark limits each group to its top k rows before the shuffle.
_MAP_SIDE_TOP_K = 1000

RANGE = "_range"


class KeyRanges:
    """Range partitioner that splits a sort key into about `count` consecutive ranges of similar size.

    Boundaries are computed from a bounded sample and then fixed as a literal. They affect only how work is
    distributed, never the result, and a recomputed task assigns every row to the same range.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], rows: int, count: int | None = None
    ):
        count = min(count or math.ceil(rows / ROWS_PER_RANGE), MAX_RANGES)
        self._types = {name: df.schema[name].dataType for name in columns}
        self._borders = []
        if count > 1 and rows > 1:
            sample_size = min(rows, count * _SAMPLES_PER_RANGE)
            stride = math.ceil(sample_size / count)
            sorted_keys = F.sort_array(F.collect_list(F.struct(*columns)))
            boundaries = F.filter(
                sorted_keys, lambda _, index: index % stride == stride - 1
            )
            sample = df.select(*columns).sample(sample_size / rows, seed=0)
            self._borders = sample.agg(
                boundaries.cast(_boundary_string_type(columns))
            ).first()[0]
        self.count = len(self._borders) + 1

    @classmethod
    def in_one_pass(cls, df: DataFrame, columns: Sequence[str]) -> "KeyRanges":
        """Build ranges for a DataFrame of unknown size. The sampling fraction is constant up to `MAX_RANGES`."""
        max_samples = MAX_RANGES * _SAMPLES_PER_RANGE
        sample = df.select(*columns).sample(
            min(1.0, _SAMPLES_PER_RANGE / ROWS_PER_RANGE), seed=0
        )
        return cls(
            sample.orderBy(F.rand(1)).limit(max_samples),
            columns,
            max_samples,
            MAX_RANGES,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `RANGE` column: the number of boundaries below the row's key, found by binary search."""
        columns = df.columns
        key_columns = list(self._types)
        range_id = F.col(RANGE)
        df = df.withColumn(RANGE, F.lit(0))
        for bit in reversed(range(len(self._borders).bit_length())):
            pivots = self._literal(
                self._borders[2**bit - 1 :: 2 ** (bit + 1)], key_columns
            )
            is_above = (F.struct(*key_columns) > F.get(pivots, range_id)).eqNullSafe(
                True
            )
            df = df.withColumn(RANGE, range_id * 2 + is_above.cast("int"))
        return df.select(*columns, with_pushdown_barrier(RANGE))

    def shared_with_a_border(self, columns: Sequence[str]) -> Column:
        """Return whether an assigned row's leading `columns` match either boundary of its range."""
        if not columns:
            return F.lit(True)
        row_key = F.struct(*columns)
        boundaries = self._literal(self._borders, columns)
        return (row_key == F.get(boundaries, F.col(RANGE) - 1)) | (
            row_key == F.get(boundaries, F.col(RANGE))
        )

    def _literal(self, boundaries: Sequence[Row], columns: Sequence[str]) -> Column:
        boundaries_json = json.dumps(
            [{name: boundary[name] for name in columns} for boundary in boundaries]
        )
        target_type = ArrayType(
            StructType([StructField(name, self._types[name]) for name in columns])
        )
        return F.from_json(F.lit(boundaries_json), _boundary_string_type(columns)).cast(
            target_type
        )


def _boundary_string_type(columns: Sequence[str]) -> ArrayType:
    """Return the string schema for boundaries, which is lossless for all key types and avoids time zone conversion."""
    return ArrayType(StructType([StructField(name, StringType()) for name in columns]))


class RangePartitionedWindow:
    """A window that distributes large partitions across multiple tasks.

    Each range of (partition, order) keys is summed independently. Only partitions containing a boundary can
    span ranges, so the offsets between their segments take at most two rows per range and are broadcast.
    Pass `rows` if the row count is known or cheap to estimate, or set `costly_to_count` if counting
    would require a pass over the data. Partition columns must not be null.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        partition_by: Sequence[str] = (),
        rows: int | None = None,
        costly_to_count: bool = False,
    ):
        self._order = list(order_by)
        self._groups = list(partition_by)
        if costly_to_count:
            self._ranges = KeyRanges.in_one_pass(df, self._groups + self._order)
        else:
            self._ranges = KeyRanges(
                df, self._groups + self._order, df.count() if rows is None else rows
            )
        self._frame = self._ranges.assign(df)

    def row_numbers(self, name: str) -> DataFrame:
        """Add a 1-based row number within each partition as column `name`."""
        return self.sums(running={name: F.lit(1)})

    def may_hold(self, condition: Column, offset: int) -> Column:
        """Build a `needed` filter for `sums`: the row at `offset` satisfies `condition` or may be in another range."""
        return F.coalesce(
            self._in_piece(condition, offset),
            self._ranges.shared_with_a_border(self._groups),
        )

    def sums(
        self,
        running: Mapping[str, Column] | None = None,
        overall: Mapping[str, Column] | None = None,
        needed: Column | None = None,
    ) -> DataFrame:
        """Add sums of non-null values: `running` up to and including each row, and `overall` across its partition.

        Each use of the result scans the input twice. With `needed`, it is scanned only once: all rows contribute
        to the sums, but only those matching the predicate are materialized and returned.
        """
        measures = {**(running or {}), **(overall or {})}
        segment_keys = [*self._groups, RANGE]

        def sum_over_window(
            name: str, value: Column, partition_by: list[str], order_by: list[str]
        ) -> Column:
            frame_end = (
                Window.currentRow
                if name in (running or {})
                else Window.unboundedFollowing
            )
            window = Window.partitionBy(*partition_by).orderBy(*order_by)
            return F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        local_sums = self._frame.withColumns(
            {
                n: sum_over_window(n, value, segment_keys, self._order)
                for n, value in measures.items()
            }
        )
        at_boundary = self._ranges.shared_with_a_border(self._groups)
        if needed is None:
            segments = self._frame.filter(at_boundary).groupBy(*segment_keys)
            totals = segments.agg(
                *[F.sum(value).alias(name) for name, value in measures.items()]
            )
        else:
            # The last row of each segment holds the segment's totals.
            has_totals = self._in_piece(F.col(RANGE), 1).isNull() & at_boundary
            materialized = materialize(
                local_sums.withColumns(
                    {"_needed": needed, "_totals": has_totals}
                ).filter("_needed OR _totals")
            )
            local_sums = materialized.filter("_needed").drop("_needed", "_totals")
            totals = materialized.filter("_totals")
        if self._ranges.count == 1:
            return local_sums.drop(RANGE)
        offsets = totals.select(
            *segment_keys,
            *[
                (
                    sum_over_window(name, F.col(name), self._groups, [RANGE])
                    - F.col(name)
                ).alias(f"_owed_{name}")
                for name in measures
            ],
        )
        return (
            local_sums.join(F.broadcast(offsets), segment_keys, "left")
            .withColumns(
                {
                    name: F.col(name) + F.coalesce(f"_owed_{name}", F.lit(0))
                    for name in measures
                }
            )
            .drop(RANGE, *[f"_owed_{name}" for name in measures])
        )

    def _in_piece(self, value: Column, offset: int) -> Column:
        """Return `value` at `offset` from the current row, or null if that is outside its partition and range."""
        return F.lead(value, offset).over(
            Window.partitionBy(*self._groups, RANGE).orderBy(*self._order)
        )


def keys_at_positions(
    df: DataFrame, columns: Sequence[str], positions: Sequence[int], rows: int
) -> dict[int, Row]:
    """Return the keys at a few 1-based `positions` in the sort order of `df`, whose row count is `rows`.

    Per-range row counts identify the ranges containing those positions, and only those ranges are shuffled.
    """
    if not positions:
        return {}
    ranges = KeyRanges(df, columns, rows)
    assigned_keys = ranges.assign(df.select(*columns))
    range_sizes = (
        dict(assigned_keys.groupBy(RANGE).count().collect())
        if ranges.count > 1
        else {0: rows}
    )
    offsets = [
        0,
        *accumulate(range_sizes.get(range_id, 0) for range_id in range(ranges.count)),
    ]
    target_ranges = sorted(
        {bisect_left(offsets, position) - 1 for position in positions}
    )
    offset = F.map_from_arrays(
        F.lit(target_ranges), F.lit([offsets[range_id] for range_id in target_ranges])
    )[F.col(RANGE)]
    position = offset.cast("bigint") + F.row_number().over(
        Window.partitionBy(RANGE).orderBy(*columns)
    )
    matches = (
        assigned_keys.filter(F.col(RANGE).isin(target_ranges))
        .select(position.alias("position"), F.struct(*columns))
        .filter(F.col("position").isin(list(positions)))
    )
    return dict(matches.collect())


def is_after(columns: Sequence[str], key: Sequence) -> Column:
    """Return whether a row's numeric `columns` sort after `key`, such as a key from `keys_at_positions`."""
    first_col, value = F.col(columns[0]), key[0]
    if len(columns) == 1:
        return first_col > value
    return F.when(first_col == value, is_after(columns[1:], key[1:])).otherwise(
        first_col > value
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    score: str,
    tiebreaker: str,
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top `k` rows per group by `score`, ranked from 1, breaking ties by ascending `tiebreaker`."""
    if k <= _MAP_SIDE_TOP_K:
        window = Window.partitionBy(*group_by).orderBy(F.desc(score), tiebreaker)
        ranked = df.withColumn(name, F.row_number().over(window))
    else:
        negated = df.withColumn("_negated", -F.col(score))
        ranked = (
            RangePartitionedWindow(negated, ["_negated", tiebreaker], group_by)
            .row_numbers(name)
            .drop("_negated")
        )
    return ranked.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))
