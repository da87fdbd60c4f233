"""Running sums, lags and medians over groups of any size.

A window function sorts an entire group in one task. When groups may be too large for that, rows are
range-partitioned into slices and the window is evaluated within each slice. The few groups that span a slice
boundary are then corrected using a small table of carry-over values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.plans.scratch import store
from linkrank.plans.skew import compute_rows_per_salt


@dataclass(frozen=True)
class GroupOrder:
    """Ordered window operations for groups that are known to fit in a single task.

    The ``group`` columns must be non-null, and the ``order`` columns must be unique within each group.
    """

    group: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for the ``with_*`` methods, which accept the result or a subset of it."""
        return df

    def with_running_sum(
        self,
        sliced_df: DataFrame,
        value: Column,
        output_col: str,
        total: str | None = None,
    ) -> DataFrame:
        """Add the inclusive running sum of an integer ``value``, and optionally the group sum as ``total``."""
        group_window = Window.partitionBy(*self.group)
        running_window = group_window.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        windows = (
            {output_col: running_window, total: group_window}
            if total
            else {output_col: running_window}
        )
        return sliced_df.withColumns(
            {column: F.sum(value).over(window) for column, window in windows.items()}
        )

    def with_previous(
        self, sliced_df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the previous row's ``value``, which must be non-null. The first row of each group gets null."""
        return sliced_df.withColumn(
            output_col,
            F.lag(value).over(Window.partitionBy(*self.group).orderBy(*self.order)),
        )

    def number(
        self, df: DataFrame, output_col: str, total: str | None = None
    ) -> DataFrame:
        """Add a 1-based row number within each group, and optionally the group size as ``total``."""
        return self.with_running_sum(self.slice(df), F.lit(1), output_col, total).drop(
            "slice"
        )


class SlicedOrder(GroupOrder):
    """A range-partitioned ``GroupOrder`` for groups of any size. An empty ``group`` orders all rows globally."""

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the partition ID as ``slice``, which increases with the sort order.

        Range boundaries are sampled, so the result is materialized to give all consumers the same boundaries.
        """
        partitioned_df = df.repartitionByRange(*self.group, *self.order)
        return store(partitioned_df.withColumn("slice", F.spark_partition_id())).df

    def with_running_sum(
        self,
        sliced_df: DataFrame,
        value: Column,
        output_col: str,
        total: str | None = None,
    ) -> DataFrame:
        """Compute the sums within each slice, then add the offsets from the group's other slices."""
        group_window = Window.partitionBy(*self.group)
        preceding_window = group_window.orderBy("slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        carries = (
            sliced_df.groupBy("slice", *self.group)
            .agg(F.sum(value).alias("_here"))
            .select(
                "slice",
                *self.group,
                F.sum("_here").over(preceding_window).alias("_before"),
                (F.sum("_here").over(group_window) - F.col("_here")).alias(
                    "_elsewhere"
                ),
                F.count("*").over(group_window).alias("_slices"),
            )
            .filter("_slices > 1")
        )
        partial_sums = self._in_slices().with_running_sum(
            self._with_carries(sliced_df, carries), value, output_col, total
        )
        carry_cols = (
            {output_col: "_before", total: "_elsewhere"}
            if total
            else {output_col: "_before"}
        )
        adjusted_sums = (
            F.expr(f"{column} + coalesce({carry}, 0) AS {column}")
            for column, carry in carry_cols.items()
        )
        return partial_sums.select(*sliced_df.columns, *adjusted_sums)

    def with_previous(
        self, sliced_df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Compute the lag within each slice, filling a group's first row from its last value in the previous slice."""
        carries = (
            sliced_df.groupBy("slice", *self.group)
            .agg(F.max_by(value, F.struct(*self.order)).alias("_last"))
            .withColumn(
                "_last",
                F.lag("_last").over(Window.partitionBy(*self.group).orderBy("slice")),
            )
            .filter("_last IS NOT NULL")
        )
        lagged_df = self._in_slices().with_previous(
            self._with_carries(sliced_df, carries), value, output_col
        )
        return lagged_df.select(
            *sliced_df.columns, F.coalesce(output_col, "_last").alias(output_col)
        )

    def _in_slices(self) -> GroupOrder:
        return GroupOrder([*self.group, "slice"], self.order)

    def _with_carries(self, sliced_df: DataFrame, carries: DataFrame) -> DataFrame:
        # Safe to broadcast: only a slice's first and last groups can span a boundary, so at most two rows per slice.
        return sliced_df.join(F.broadcast(carries), ["slice", *self.group], "left")


def choose_group_order(
    group_cols: Sequence[str], order_cols: Sequence[str], *, large_groups: bool
) -> GroupOrder:
    """Choose the window strategy for the group size. Plain windows avoid a sampling pass, a write and a join."""
    return (
        SlicedOrder(group_cols, order_cols)
        if large_groups
        else GroupOrder(group_cols, order_cols)
    )


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    total: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute the exact median of a non-null column per group, and optionally the group size as ``total``.

    For an even count, the two middle values are averaged. ``n_rows`` is the row count of ``df``, if known.
    """
    large_groups = n_rows is None or n_rows > compute_rows_per_salt(
        df.sparkSession, n_rows
    )
    ordering = choose_group_order(group_cols, [value_col], large_groups=large_groups)
    sliced_df = ordering.slice(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_ties"))
    )
    cumulative_counts = ordering.with_running_sum(
        sliced_df, F.col("_ties"), "_upto", total="_total"
    )
    middle_values = cumulative_counts.filter(
        "2 * _upto >= _total AND 2 * (_upto - _ties) <= _total"
    )
    size_aggs = [F.max("_total").alias(total)] if total else []
    return middle_values.groupBy(*group_cols).agg(
        *size_aggs, F.avg(value_col).alias(output_col)
    )
