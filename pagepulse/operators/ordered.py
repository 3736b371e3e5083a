"""Row numbers, running aggregates and lags over groups that may be too large for one task.

A standard window sends a whole group to one task. Here each group is split into contiguous slices at
hash-sampled boundary rows, so its slice count is proportional to its size for any value distribution.
Windows run per slice, and a one-row summary of each slice carries results across boundaries. Results
are exact for any choice of boundaries, which affect only load balancing.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagepulse.functions.columns import ColumnOrName, column, evaluate_once
from pagepulse.session import shuffle_partitions
from pagepulse.sources.workspace import materialize

SLICE_COLUMN = "_slice"

# Sample enough boundaries to balance the shuffle partitions, but on average at most one per this many rows.
LEAST_SLICE_ROWS = 256
BOUNDARIES_PER_PARTITION = 8
# Limits the size of both broadcasts: the boundaries, and the summaries of at most two slices per boundary.
MAX_BOUNDARIES = 100_000

_CARRY_COLUMN = "_carried"
# A per-slice partial aggregate, and the function that merges partial aggregates across slices.
_Summary = tuple[Column, Callable[[str], Column]]


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order for the rows of each group. The sort key must be unique within a group.

    Call ``sliced`` first and pass its result to the other methods. Filters, joins and
    deduplication can be applied in between, which keeps them out of the boundary sampling scans.
    Groups with a null in any grouping column are never split.
    """

    group: Sequence[str]
    order: Sequence[ColumnOrName]

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, a slice index that increases with the sort order and is null for unsplit groups."""
        max_boundaries = min(
            MAX_BOUNDARIES,
            BOUNDARIES_PER_PARTITION * shuffle_partitions(rows.sparkSession),
        )
        sort_key = F.struct(
            *[
                column(order_col).alias(f"_{index}")
                for index, order_col in enumerate(self.order)
            ]
        )
        boundaries = self._draw_cuts(
            rows.select(*self.group, sort_key.alias("cut")), max_boundaries
        )
        with_boundaries = rows.join(F.broadcast(boundaries), list(self.group), "left")
        return _assign_slices(
            with_boundaries.withColumn("_position", sort_key), max_boundaries
        )

    def numbered(self, sliced_df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each group, as a long."""
        partial_df = sliced_df.withColumn(
            output_col, F.row_number().over(self._slice_window())
        )
        row_number = F.col(output_col) + F.zeroifnull(_CARRY_COLUMN)
        return (
            self._carry(partial_df, sliced_df, {_CARRY_COLUMN: (F.count("*"), F.sum)})
            .withColumn(output_col, row_number)
            .drop(_CARRY_COLUMN)
        )

    def with_running_sum(
        self, sliced_df: DataFrame, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the running sum of ``value`` within each group, including the current row."""
        return self.with_running(sliced_df, sums={output_col: value}, maxima={})

    def with_running(
        self,
        sliced_df: DataFrame,
        sums: Mapping[str, ColumnOrName],
        maxima: Mapping[str, ColumnOrName],
    ) -> DataFrame:
        """Add several named running sums and maxima within each group in one pass, including the current row."""
        window = self._slice_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
        aggregates = {
            name: agg_funcs[name](value) for name, value in {**sums, **maxima}.items()
        }
        partial_df = sliced_df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        carry_specs = {
            f"{_CARRY_COLUMN}_{name}": (agg, agg_funcs[name])
            for name, agg in aggregates.items()
        }
        results = {
            name: F.zeroifnull(name) + F.zeroifnull(f"{_CARRY_COLUMN}_{name}")
            for name in sums
        }
        results |= {
            name: F.greatest(name, f"{_CARRY_COLUMN}_{name}") for name in maxima
        }
        return (
            self._carry(partial_df, sliced_df, carry_specs)
            .withColumns(results)
            .drop(*carry_specs)
        )

    def with_earlier_max(
        self, sliced_df: DataFrame, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the maximum non-null ``value`` over the group's preceding rows, or null if there is none."""
        partial_df = sliced_df.withColumn(
            output_col, F.max(value).over(_preceding_rows(self._slice_window()))
        )
        preceding_max = F.greatest(output_col, _CARRY_COLUMN)
        return (
            self._carry(partial_df, sliced_df, {_CARRY_COLUMN: (F.max(value), F.max)})
            .withColumn(output_col, preceding_max)
            .drop(_CARRY_COLUMN)
        )

    def with_previous(
        self, sliced_df: DataFrame, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the last non-null ``value`` from the group's preceding rows, or null if there is none."""
        value = column(value)
        partial_df = sliced_df.withColumn(
            output_col,
            F.last(value, ignorenulls=True).over(_preceding_rows(self._slice_window())),
        )
        last_non_null = F.max(
            F.when(value.isNotNull(), F.struct(*self.order, value.alias("_value")))
        )
        previous = F.coalesce(output_col, F.col(_CARRY_COLUMN)["_value"])
        return (
            self._carry(partial_df, sliced_df, {_CARRY_COLUMN: (last_non_null, F.max)})
            .withColumn(output_col, previous)
            .drop(_CARRY_COLUMN)
        )

    def runs(self, sliced_df: DataFrame, value_col: str, at: str) -> DataFrame:
        """Return one row per run of consecutive equal, non-null ``value_col`` values in a group (gaps and islands).

        Each row has the run's 1-based ``number``, its row count as ``rows``, its minimum ``at`` as ``since``,
        and the next run's ``since`` as ``until``. Partial runs are aggregated within each slice first,
        so only those need to be merged across slice boundaries.
        """
        window = self._slice_window()
        with_run_starts = sliced_df.withColumn(
            "_opens",
            (~F.equal_null(value_col, F.lag(value_col).over(window))).cast("long"),
        )
        partial_run_id = F.sum("_opens").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        by_partial_run = with_run_starts.withColumn("_piece", partial_run_id).groupBy(
            *self.group, SLICE_COLUMN, "_piece", value_col
        )
        partial_runs = materialize(
            by_partial_run.agg(F.min(at).alias("since"), F.count("*").alias("rows"))
        )

        run_ordering = Ordering(self.group, [SLICE_COLUMN, "_piece"])
        lagged_runs = run_ordering.with_previous(partial_runs, value_col, "_before")
        numbered_runs = run_ordering.with_running_sum(
            lagged_runs, (~F.equal_null(value_col, "_before")).cast("long"), "_own"
        )
        # Also emit each partial run under the previous run's number to supply that run's end.
        exploded_runs = numbered_runs.withColumn(
            "number", F.explode(F.array("_own", F.col("_own") - 1))
        ).filter("number > 0")
        is_current_run = F.col("number") == F.col("_own")
        return exploded_runs.groupBy(*self.group, "number").agg(
            F.max(F.when(is_current_run, F.col(value_col))).alias(value_col),
            F.min(F.when(is_current_run, F.col("since"))).alias("since"),
            F.min(F.when(~is_current_run, F.col("since"))).alias("until"),
            F.sum(F.when(is_current_run, F.col("rows"))).alias("rows"),
        )

    def _draw_cuts(self, sort_keys: DataFrame, max_boundaries: int) -> DataFrame:
        """Uniformly sample up to ``max_boundaries`` slice boundaries, returned as one sorted array per group.

        Sort keys are hashed into that many buckets and each bucket keeps its minimum hash, so no row count is needed.
        The sample is deterministic, so all branches of the query plan share it and retries reproduce it.
        """
        row_hash = F.xxhash64(*self.group, "cut")
        candidates = sort_keys.withColumn("draw", row_hash).filter(
            F.pmod("draw", F.lit(LEAST_SLICE_ROWS)) == 0
        )
        buckets = candidates.groupBy(F.pmod(F.xxhash64("draw"), F.lit(max_boundaries)))
        boundaries = buckets.agg(
            F.min(F.struct("draw", *self.group, "cut")).alias("winner")
        ).select("winner.*")
        return boundaries.groupBy(*self.group).agg(
            F.sort_array(F.collect_list("cut")).alias("_cuts")
        )

    def _slice_window(self) -> WindowSpec:
        return Window.partitionBy(*self.group, SLICE_COLUMN).orderBy(*self.order)

    def _carry(
        self,
        partial_df: DataFrame,
        sliced_df: DataFrame,
        carry_specs: Mapping[str, _Summary],
    ) -> DataFrame:
        """Join each row to the merged aggregates of the preceding slices in its group."""
        join_keys = [*self.group, SLICE_COLUMN]
        preceding_slices = _preceding_rows(
            Window.partitionBy(*self.group).orderBy(SLICE_COLUMN)
        )
        partial_aggs = [agg.alias(name) for name, (agg, _) in carry_specs.items()]
        slice_summaries = (
            sliced_df.filter(F.col(SLICE_COLUMN).isNotNull())
            .groupBy(*join_keys)
            .agg(*partial_aggs)
        )
        merged_aggs = [
            merge_func(name).over(preceding_slices).alias(name)
            for name, (_, merge_func) in carry_specs.items()
        ]
        return partial_df.join(
            F.broadcast(slice_summaries.select(*join_keys, *merged_aggs)),
            join_keys,
            "left",
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _assign_slices(rows: DataFrame, max_boundaries: int) -> DataFrame:
    """Compute ``SLICE_COLUMN`` by binary search for each row's ``_position`` in its group's sorted ``_cuts``.

    The search is unrolled into projections to keep it in the preceding join's whole-stage codegen,
    where rows reference their group's array. A higher-order function would copy the array for each row.
    """
    slice_index = F.col("_passed")
    rows = rows.withColumn("_passed", F.when(F.col("_cuts").isNotNull(), 0))
    for bit in reversed(range(max_boundaries.bit_length())):
        reaches_boundary = F.get("_cuts", slice_index + (2**bit - 1)) <= F.col(
            "_position"
        )
        rows = rows.withColumn(
            "_passed", slice_index + F.when(reaches_boundary, 2**bit).otherwise(0)
        )
    return rows.withColumn(SLICE_COLUMN, evaluate_once(slice_index)).drop(
        "_cuts", "_position", "_passed"
    )
