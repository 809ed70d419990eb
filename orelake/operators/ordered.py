"""Skew-resistant window functions for groups of any size.

A standard window processes each group in one task, which fails when a stuck session or a global
ranking has billions of rows. This module range-partitions rows by (group, order) into slices of
roughly equal size. Windows run within one slice of one group, and only a small amount of state
is carried across slice boundaries.

Boundaries are chosen by sampling, which affects load balancing but never the results.
The input is read more than once, so materialize it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orelake.session import task_count

SLICE_COLUMN = "_slice"
MAX_SLICES = 20_000

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_SAMPLE_SEED = 17
_BYTES_PER_SAMPLE = 256
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class SliceBoundaries:
    """Sampled input rows that each start a slice, stored as JSON in ascending order.

    `cut_groups` holds the hashes of the groups that contain a boundary. All other groups are
    smaller than a slice and are not split.
    """

    schema: StructType
    group: Sequence[str]
    rows: Sequence[str]
    cut_groups: Sequence[int]

    def in_cut_group(self) -> Column:
        """Return a predicate for rows whose group may span multiple slices."""
        if not self.group or not self.cut_groups:
            return F.lit(bool(self.rows))
        return F.xxhash64(*self.group).isin(self.cut_groups)

    def as_array(self, start: int = 0, step: int = 1) -> Column:
        """Return every `step`-th boundary from `start` as a constant array of structs."""
        json_array = f"[{','.join(self.rows[start::step])}]"
        return F.from_json(
            F.lit(json_array), ArrayType(self.schema), _LOSSLESS_JSON_OPTIONS
        )

    def number(self, rows: DataFrame, name: str = SLICE_COLUMN) -> DataFrame:
        """Add slice ID `name`: the count of boundaries at or before the row (0 in unsplit groups).

        Uses a binary search that computes one bit of the ID per projection. A loop inside a
        single expression would disable whole-stage code generation for the scan.
        """
        sort_key = F.struct(*self.schema.names)
        rows = rows.withColumn(name, F.when(self.in_cut_group(), 0))
        for bit in reversed(range(len(self.rows).bit_length())):
            midpoint = F.get(self.as_array(2**bit - 1, 2 ** (bit + 1)), name)
            rows = rows.withColumn(
                name, 2 * F.col(name) + F.when(midpoint <= sort_key, 1).otherwise(0)
            )
        return rows.fillna({name: 0})


def find_cuts(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    slices: int | None = None,
    row_count: int | None = None,
) -> SliceBoundaries:
    """Sample boundaries for approximately `slices` slices (default: a few per task).

    Rows with long keys are downsampled in proportion to key length, so the sample and the
    boundaries are limited in bytes as well as in row count.
    """
    slices = min(slices or _SLICES_PER_TASK * task_count(rows.sparkSession), MAX_SLICES)
    columns = [*group, *order]
    keys_df = rows.select(*columns)
    row_count = keys_df.count() if row_count is None else row_count
    sample_size = min(row_count, slices * _SAMPLES_PER_SLICE)
    stride = max(1, -(-sample_size // slices))

    sample_df = keys_df.sample(
        fraction=sample_size / max(row_count, 1), seed=_SAMPLE_SEED
    )
    key_bytes = F.octet_length(F.to_json(F.struct(*columns)))
    sample_df = sample_df.filter(F.rand(_SAMPLE_SEED) * key_bytes < _BYTES_PER_SAMPLE)
    sorted_keys = F.sort_array(F.collect_set(F.struct(*columns)))
    boundaries_df = sample_df.agg(
        F.filter(sorted_keys, lambda _, i: (i + 1) % stride == 0).alias("cuts")
    )
    hashes = F.transform(
        "cuts",
        lambda boundary: F.xxhash64(*[boundary[name] for name in group or order]),
    )
    as_json = F.transform(
        "cuts", lambda boundary: F.to_json(boundary, _LOSSLESS_JSON_OPTIONS)
    )
    boundary_rows, group_hashes = boundaries_df.select(as_json, hashes).first()
    return SliceBoundaries(
        keys_df.schema, group, boundary_rows, sorted(set(group_hashes))
    )


def with_slices(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add SLICE_COLUMN, which increases with `order` and splits large groups into task-sized ranges."""
    return find_cuts(rows, group, order).number(rows)


def with_next_row(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    lead_columns: Sequence[str],
) -> DataFrame:
    """Add a `next` struct with the `lead_columns` of the group's next row, or null if none.

    `order` must be unique within a group. The row after the end of a slice is the next slice's
    boundary, which is already known, so only one shuffle is needed.
    """
    boundaries = find_cuts(
        rows, group, [*order, *[name for name in lead_columns if name not in order]]
    )
    next_in_slice = F.lead(F.struct(*lead_columns)).over(
        Window.partitionBy(*group, SLICE_COLUMN).orderBy(*order)
    )
    next_boundary = F.get(boundaries.as_array(), SLICE_COLUMN)
    is_same_group = next_boundary.isNotNull()
    for name in group:
        is_same_group &= next_boundary[name].eqNullSafe(F.col(name))
    next_slice_start = F.when(
        is_same_group,
        F.struct(*[next_boundary[name].alias(name) for name in lead_columns]),
    )
    return (
        boundaries.number(rows)
        .withColumn("next", F.coalesce(next_in_slice, next_slice_start))
        .drop(SLICE_COLUMN)
    )


def with_running_sums(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum `running_NAME` and group total `total_NAME` for each named non-null value.

    The running sum includes the current row. `order` must be unique within a group, and an empty
    `group` sums over all rows.
    """

    def add_offset(slice_sum: Column, offset: Column) -> Column:
        return slice_sum + F.coalesce(offset, F.lit(0))

    return _with_running_aggregates(
        rows, group, order, values, F.sum, add_offset, F.asc
    )


def with_suffix_min(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    value: Column,
) -> DataFrame:
    """Add `name`: the minimum non-null `value` over the group's current and following rows."""
    running_min_df = _with_running_aggregates(
        rows, group, order, {name: value}, F.min, F.least, F.desc
    )
    return running_min_df.withColumnRenamed(f"running_{name}", name).drop(
        f"total_{name}"
    )


def _with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    direction: Callable[[str], Column],
) -> DataFrame:
    boundaries = find_cuts(rows, group, order)
    slice_key = F.struct(*group, SLICE_COLUMN)

    # Only groups with a boundary span multiple slices, so at most 2 * MAX_SLICES rows are broadcast.
    group_window = Window.partitionBy(*[f"_piece.{name}" for name in group])
    preceding_window = group_window.orderBy(
        direction(f"_piece.{SLICE_COLUMN}")
    ).rowsBetween(Window.unboundedPreceding, -1)
    slice_aggregates_df = (
        boundaries.number(rows.filter(boundaries.in_cut_group()))
        .groupBy(slice_key.alias("_piece"))
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            "_piece",
            *[
                aggregate(name).over(preceding_window).alias(f"_before_{name}")
                for name in values
            ],
            *[
                aggregate(name).over(group_window).alias(f"_total_{name}")
                for name in values
            ],
        )
    )

    slice_window = Window.partitionBy("_piece").orderBy(*map(direction, order))
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_columns = []
    for name, value in values.items():
        running = combine(
            aggregate(value).over(running_window), F.col(f"_before_{name}")
        )
        total = F.coalesce(f"_total_{name}", aggregate(value).over(total_window))
        result_columns += [
            running.alias(f"running_{name}"),
            total.alias(f"total_{name}"),
        ]
    sliced_df = boundaries.number(rows).withColumn("_piece", slice_key)
    return sliced_df.join(F.broadcast(slice_aggregates_df), "_piece", "left").select(
        *rows.columns, *result_columns
    )
