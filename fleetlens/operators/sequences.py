"""Skew-resistant window calculations for sequences that are too large for one task.

A regular window sends all rows of a key to one task, and a factory-default id can account for much
of the lake. These operators split each sequence into slices that are processed in parallel. Only
one or two rows per slice are shuffled together to propagate values across slice boundaries, so the
results match those of a regular window.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.operators.joins import join_skewed

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SequenceSpec:
    """Partitioning, ordering and slicing of a sequence.

    Rows with the same `keys` form a sequence, within which `order` must be unique.
    `slice` assigns slice numbers and must be non-decreasing with respect to `order`.
    """

    keys: list[str]
    order: list[str]
    slice: Column

    @property
    def slice_key(self) -> list[str]:
        return [*self.keys, SLICE_COLUMN]

    @property
    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_key).orderBy(*self.order)

    @property
    def across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the slice number column."""
        return df.withColumn(SLICE_COLUMN, self.slice)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort for `within_slice` before intermediate columns widen the rows."""
        partitioned = self.cut(df).repartition(*self.slice_key)
        return partitioned.sortWithinPartitions(*self.slice_key, *self.order)

    def pack(self, df: DataFrame) -> Column:
        """Return a struct of all non-key columns."""
        return F.struct(*(name for name in df.columns if name not in self.keys))


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def log_scale_slice(value_col: str) -> Column:
    """Bucket distinct non-negative values of unknown range into log-scale slices about 0.1% wide."""
    return F.floor(F.log2(F.greatest(F.col(value_col), F.lit(1e-300))) * 512)


def filter_with_previous(
    df: DataFrame, spec: SequenceSpec, condition: Column
) -> DataFrame:
    """Add the preceding row as `previous` and filter by `condition`, which may reference it."""
    row, window = spec.pack(df), spec.within_slice
    is_boundary = F.isnull("previous") | F.col("_is_last")
    window_cols = {
        "previous": F.lag(row).over(window),
        "_is_last": F.lead(spec.order[0]).over(window).isNull(),
    }
    candidates = (
        spec.arrange(df).withColumns(window_cols).filter(is_boundary | condition)
    )
    return (
        _group_boundary_rows(candidates, is_boundary)
        .withColumn("previous", F.coalesce("previous", F.lag(row).over(window)))
        .filter(condition)
        .select(*df.columns, "previous")
    )


def find_runs(df: DataFrame, spec: SequenceSpec, state_col: str) -> DataFrame:
    """Return the first row of each run of consecutive equal `state_col` values.

    Adds the run's `length`, its `last` row, and the rows immediately `before` and `after` it.
    """
    row, window = spec.pack(df), spec.within_slice
    is_run_start, is_run_end = (
        ~F.col(side)[state_col].eqNullSafe(F.col(state_col))
        for side in ("before", "after")
    )

    def merge_runs(partial_runs: DataFrame) -> DataFrame:
        window_cols = {
            "before": F.coalesce("before", F.lag("last").over(window)),
            "after": F.coalesce("after", F.lead(row).over(window)),
            "_through": F.sum("length").over(cumulative_frame(window)),
        }
        run_end = F.struct("last", "after", "_through")
        run_length = F.col("length") + F.col("_end._through") - F.col("_through")
        return (
            partial_runs.withColumns(window_cols)
            .filter(is_run_start | is_run_end)
            .withColumn(
                "_end",
                F.when(is_run_end, run_end).otherwise(F.lead(run_end).over(window)),
            )
            .filter(is_run_start)
            .withColumn("length", run_length)
            .select(
                *df.columns, SLICE_COLUMN, "length", "_end.last", "before", "_end.after"
            )
        )

    null_row = F.when(F.lit(False), row)
    initial_run_cols = {
        "length": F.lit(1),
        "last": row,
        "before": null_row,
        "after": null_row,
    }
    partial_runs = merge_runs(spec.arrange(df).withColumns(initial_run_cols))
    return merge_runs(
        _group_boundary_rows(partial_runs, F.isnull("before") | F.isnull("after"))
    ).drop(SLICE_COLUMN)


def _group_boundary_rows(sliced: DataFrame, is_boundary: Column) -> DataFrame:
    """Move each sequence's boundary rows to an extra null slice, where they become adjacent."""
    return sliced.withColumn(SLICE_COLUMN, F.when(~is_boundary, F.col(SLICE_COLUMN)))


def with_running_aggregates(
    df: DataFrame,
    spec: SequenceSpec,
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over all preceding rows, excluding the current row.

    Sums start at 0 and maxima start as null. `df` is read twice, so it should be materialized,
    cached, or the direct output of a shuffle.
    """
    aggregates = {name: (F.sum, value, _add) for name, value in (sums or {}).items()}
    aggregates |= {
        name: (F.max, value, F.greatest) for name, value in (maxima or {}).items()
    }
    slice_aggs, prefix_aggs, result_cols = [], [], []
    for name, (agg_fn, value, combine_fn) in aggregates.items():
        slice_aggs.append(agg_fn(value).alias(name))
        prefix_aggs.append(
            agg_fn(name).over(preceding_frame(spec.across_slices)).alias(name)
        )
        local_agg = agg_fn(value).over(preceding_frame(spec.within_slice))
        result_cols.append(combine_fn(F.col(name), local_agg).alias(name))

    sliced = spec.cut(df)
    slice_totals = sliced.groupBy(*spec.slice_key).agg(*slice_aggs)
    prefix_totals = slice_totals.select(*spec.slice_key, *prefix_aggs)
    return sliced.join(prefix_totals, spec.slice_key).select(*df.columns, *result_cols)


def _add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)


def rank_descending(
    df: DataFrame, value_col: str, rank_col: str, spread_by: str
) -> DataFrame:
    """Add `rank_col`, the descending rank by `value_col`, which must be non-negative.

    As with SQL `RANK`, a row's rank is 1 plus the number of rows with a strictly greater value.
    """
    value_counts = (
        df.groupBy(value_col).count().withColumn("_negated", -F.col(value_col))
    )
    descending_spec = SequenceSpec([], ["_negated"], -log_scale_slice(value_col))
    ranks = with_running_aggregates(
        value_counts, descending_spec, sums={"_greater": F.col("count")}
    )
    ranks = ranks.select(value_col, (F.col("_greater") + 1).alias(rank_col))
    return join_skewed(df, ranks, value_col, spread_by).select(*df.columns, rank_col)
