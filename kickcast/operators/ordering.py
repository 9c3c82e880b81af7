"""Ordered per-group computations that stay parallel on skewed data.

A plain window sorts each group in one task. The operators here take a ``split`` flag. When it is set, rows are
range-partitioned so that a large group spans several consecutive partitions. Each partition is processed
independently, and only one summary row per partition is exchanged. Both paths return the same rows, and
:func:`apply_by_group_size` picks the path for each group. Group keys must not be null.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kickcast.functions.numeric import all_of, integer_divide
from kickcast.operators.joins import MAX_BROADCAST_ROWS
from kickcast.session import (
    materialize,
    get_max_group_rows,
    spread,
    get_task_count,
    widened,
)

Names = Sequence[str]
Order = Sequence[Column | str]

# Sorting and aggregating this many match rows takes a few hundred megabytes per task.
TASK_ROWS = 250_000

_MAX_LISTED_KEYS = 500
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing
_HERE = Window.currentRow


def apply_by_group_size(
    rows: DataFrame,
    keys: Names,
    operator: Callable[..., DataFrame],
    sized_by: DataFrame | None = None,
    sizes: DataFrame | None = None,
    row_weight: float = 1.0,
    deal: Callable[..., DataFrame] = spread,
) -> DataFrame:
    """Apply ``operator(rows, split=...)``, splitting only the groups that are too large for one task.

    Small groups are pre-partitioned by ``keys``, so all of the operator's windows and aggregates share one shuffle.
    Detecting large groups costs one pre-aggregated count, and listing them, if there are any, costs a second.
    Pass ``sized_by`` to count a DataFrame that is cheaper than ``rows``, or ``sizes`` to reuse an existing
    per-group ``count``.

    The counts also scale the shuffle to one task per ``TASK_ROWS`` rows, weighted by ``row_weight``, so more data
    means more tasks rather than larger ones. Shuffles of large groups scale the same way but ignore
    ``row_weight``, because rank and total columns are added to their rows.

    ``deal`` repartitions the small groups; see :mod:`kickcast.operators.packing` for variants suited to narrow rows.
    """
    if sizes is None:
        sizes = (rows if sized_by is None else sized_by).groupBy(*keys).count()
    spark = rows.sparkSession
    is_large = F.col("count") > get_max_group_rows(spark)
    totals = sizes.agg(
        F.count_if(is_large),
        *(
            F.sum(F.when(condition, F.col("count")))
            for condition in (is_large, ~is_large)
        ),
    )
    n_large_groups, n_large_rows, n_small_rows = (
        total[0].as_py() or 0 for total in totals.toArrow().columns
    )
    n_tasks = math.ceil(n_small_rows * row_weight / TASK_ROWS)
    if not n_large_groups:
        return operator(deal(rows, *keys, min_tasks=n_tasks), split=False)
    large_keys, can_broadcast = (
        sizes.where(is_large).select(*keys),
        n_large_groups <= MAX_BROADCAST_ROWS,
    )
    large_keys = (
        F.broadcast(spark.createDataFrame(large_keys.toArrow(), large_keys.schema))
        if can_broadcast
        else materialize(large_keys)
    )
    small_rows, large_rows = (
        rows.join(large_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    small_result = operator(deal(small_rows, *keys, min_tasks=n_tasks), split=False)
    with widened(spark, math.ceil(n_large_rows / TASK_ROWS)):
        return small_result.unionByName(operator(large_rows, split=True))


def get_latest_per_group(rows: DataFrame, keys: Names, order: Names) -> DataFrame:
    """Return the last row of each group by ``order``. Map-side aggregation keeps hot keys cheap."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order))
    return (
        rows.groupBy(*keys)
        .agg(latest_row.alias("_row"))
        .select(*keys, "_row.*")
        .select(*rows.columns)
    )


def range_partition(rows: DataFrame, columns: Names) -> DataFrame:
    """Range-partition and sort ``rows`` by ``columns``, or just rebalance them if no columns are given."""
    return (
        rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
        if columns
        else rows.hint("rebalance")
    )


def near(rows: DataFrame, columns: Names) -> Column:
    """Build a pushdown predicate that matches at least all ``rows`` with no nulls in ``columns``.

    Uses IN lists when there are few distinct keys, and min/max ranges otherwise.
    """
    distinct_keys = (
        rows.select(*columns).dropna().distinct().limit(_MAX_LISTED_KEYS + 1).collect()
    )
    if len(distinct_keys) <= _MAX_LISTED_KEYS:
        return all_of(
            F.col(name).isin(sorted({row[name] for row in distinct_keys}))
            for name in columns
        )
    ranges = rows.agg(*(F.array(F.min(name), F.max(name)) for name in columns)).first()
    return all_of(F.col(name).between(*bounds) for name, bounds in zip(columns, ranges))


def with_group_position(rows: DataFrame, keys: Names, order: Order) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the ``group_size``, for groups of any size."""
    return apply_by_group_size(
        rows, keys, partial(with_position, keys=keys, order=order)
    )


def with_position(rows: DataFrame, keys: Names, order: Order, split: bool) -> DataFrame:
    """Add the same columns as :func:`with_group_position`, with the caller deciding whether to split groups."""
    counted = with_running_totals(rows, keys, order, {"_rows": F.lit(1)}, split)
    return counted.withColumnsRenamed(
        {"_rows_before": "position", "_rows_total": "group_size"}
    )


def with_running_totals(
    rows: DataFrame,
    keys: Names,
    order: Order,
    weights: Mapping[str, Column],
    split: bool,
) -> DataFrame:
    """Add each weight's sum over the group's preceding rows (``<name>_before``) and all its rows (``<name>_total``).

    ``order`` must be unique within each group.
    """
    if not split:
        return rows.withColumns(_running_total_columns(keys, order, weights))
    partitioned = _with_range_partition_id(rows, keys, order)
    partition_keys = [*keys, "_slice"]
    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    offsets = subtotals.withColumns(
        _running_total_columns(
            keys, ["_slice"], {name: F.col(name) for name in weights}
        )
    ).drop(*weights)
    local_totals = _running_total_columns(partition_keys, order, weights)
    running_totals = {
        f"{name}_before": F.col(f"{name}_before") + local_totals[f"{name}_before"]
        for name in weights
    }
    return (
        spread(partitioned, *partition_keys)
        .join(offsets, partition_keys)
        .withColumns(running_totals)
        .drop("_slice")
    )


def with_tied_totals(
    rows: DataFrame, keys: Names, value: str, weights: Mapping[str, Column]
) -> DataFrame:
    """Add running totals ordered by a non-unique ``value``, for ranking large groups with ties.

    ``<name>_before`` covers smaller values, ``<name>_tied`` equal values and ``<name>_total`` the whole group.
    """
    tied_totals = rows.groupBy(*keys, value).agg(
        *(F.sum(weight).alias(f"{name}_tied") for name, weight in weights.items())
    )
    tied_weights = {name: F.col(f"{name}_tied") for name in weights}
    return rows.join(
        with_running_totals(
            materialize(tied_totals), keys, [value], tied_weights, split=True
        ),
        [*keys, value],
    )


def with_trailing(
    rows: DataFrame,
    keys: Names,
    order: Order,
    reach: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    split: bool,
) -> DataFrame:
    """Add window ``columns`` that look back at most ``reach`` rows.

    With ``split``, each group is divided into overlapping blocks that each include the preceding ``reach`` rows.
    """
    if not split:
        return rows.withColumns(columns(Window.partitionBy(*keys).orderBy(*order)))
    block_size = get_max_group_rows(rows.sparkSession)
    primary_block, last_overlap_block = (
        integer_divide(F.col("position") + offset, block_size) for offset in (0, reach)
    )
    return (
        with_position(rows, keys, order, split)
        .withColumn("_block", F.explode(F.sequence(primary_block, last_overlap_block)))
        .transform(spread, *keys, "_block")
        .withColumns(columns(Window.partitionBy(*keys, "_block").orderBy("position")))
        .where(F.col("_block") == primary_block)
        .drop("_block", "position", "group_size")
    )


def fill_forward(
    rows: DataFrame, keys: Names, order: Names, column: str, split: bool
) -> DataFrame:
    """Forward-fill nulls in ``column`` with the last preceding non-null value in the group."""

    def last_non_null(
        name: str, partition_by: Names, order_by: Names, frame_end: int
    ) -> Column:
        frame = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(_START, frame_end)
        )
        return F.last(name, ignorenulls=True).over(frame)

    if not split:
        return rows.withColumn(column, last_non_null(column, keys, order, _HERE))
    partitioned = _with_range_partition_id(rows, keys, order)
    partition_keys = [*keys, "_slice"]
    non_null_sort_key = F.when(F.col(column).isNotNull(), F.struct(*order))
    last_values = partitioned.groupBy(*partition_keys).agg(
        F.max_by(column, non_null_sort_key).alias("_carried")
    )
    previous_values = last_values.withColumn(
        "_carried", last_non_null("_carried", keys, ["_slice"], -1)
    )
    filled = F.coalesce(last_non_null(column, partition_keys, order, _HERE), "_carried")
    return (
        spread(partitioned, *partition_keys)
        .join(previous_values, partition_keys)
        .withColumn(column, filled)
        .drop("_slice", "_carried")
    )


def as_of_join(
    left: DataFrame, events: DataFrame, keys: Names, time_col: str, value: str
) -> DataFrame:
    """Add to each ``left`` row the ``value`` of its group's latest event strictly before ``time_col``, or null.

    Events must be unique per group and timestamp. The inputs are unioned and sorted, which avoids a range join.
    """
    timeline = left.withColumn("_is_event", F.lit(False)).unionByName(
        events.select(*keys, time_col, value, F.lit(True).alias("_is_event")),
        allowMissingColumns=True,
    )
    filled = apply_by_group_size(
        timeline,
        keys,
        partial(fill_forward, keys=keys, order=[time_col, "_is_event"], column=value),
    )
    return filled.where(~F.col("_is_event")).select(*left.columns, value)


def mark_best(
    rows: DataFrame, keys: Names, score: str, preference: Order, tolerance: float = 0.0
) -> DataFrame:
    """Add an ``is_best`` flag that is true for exactly one row in each small group of candidates.

    Scores within ``tolerance`` of the minimum count as tied, and ties are broken by ``preference`` order.
    """
    group_window = Window.partitionBy(*keys)
    exceeds_tolerance = F.col(score) - F.min(score).over(group_window) > tolerance
    rank_window = group_window.orderBy(F.col("_behind").asc_nulls_last(), *preference)
    flagged = rows.withColumn("_behind", exceeds_tolerance).withColumn(
        "is_best", F.row_number().over(rank_window) == 1
    )
    return flagged.drop("_behind")


def _running_total_columns(
    keys: Names, order: Order, weights: Mapping[str, Column]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    columns = {}
    for name, weight in weights.items():
        columns[f"{name}_before"] = (
            F.sum(weight).over(window.rowsBetween(_START, _HERE)) - weight
        )
        columns[f"{name}_total"] = F.sum(weight).over(window.rowsBetween(_START, _END))
    return columns


def _with_range_partition_id(rows: DataFrame, keys: Names, order: Order) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give both consumers the same partition IDs.
    partitioned = rows.repartitionByRange(
        get_task_count(rows.sparkSession), *keys, *order
    )
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
