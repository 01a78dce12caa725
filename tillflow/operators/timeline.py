"""Exact running aggregates per key, even when a key is too large for a single task.

A regular window sends all rows of a key to one task. A `Timeline` splits each hot key into
consecutive chunks, evaluates the window within each chunk, and then merges in the carry-over from
earlier chunks, which is one row per chunk. Without hot keys, the plan is a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    first,
    get,
    greatest,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from tillflow.functions.columns import ColumnOrName, column, with_pushdown_barrier
from tillflow.operators.skew import (
    SAMPLE_SEED,
    HotKeys,
    PinnedRows,
    null_safe_join,
    compute_sample_rate,
)

_IS_HOT_COLUMN = "_hot"
_CHUNK_COLUMN = "_piece"
_RESETS_COLUMN = "_restarts"
_STARTS_WITH_RESET_COLUMN = "_opens_with_restart"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate whose partial results over consecutive row ranges can be merged.

    `aggregate` must also be able to reduce its own partial results. `combine` merges the result
    for earlier rows, which is null if there are none, with the result for later rows.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = True
    restarts: bool = True

    def before(self) -> RunningAggregate:
        """Return a copy of this aggregate that excludes the current row."""
        return replace(self, includes_row=False)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Build a cumulative sum aggregate."""
    return RunningAggregate(
        column(value), F.sum, lambda acc, x: coalesce(acc + x, acc, x)
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Build a cumulative maximum aggregate."""
    return RunningAggregate(column(value), F.max, greatest)


def first_non_null(value: ColumnOrName) -> RunningAggregate:
    """Track the first non-null value."""
    return RunningAggregate(column(value), partial(first, ignorenulls=True), coalesce)


def last_non_null(value: ColumnOrName) -> RunningAggregate:
    """Forward-fill the last non-null value. Wrap the value in a struct to preserve its nulls."""
    last = partial(F.last, ignorenulls=True)
    return RunningAggregate(column(value), last, lambda acc, x: coalesce(x, acc))


class Timeline:
    """A window over each key's rows in ascending `order`, with hot keys split into chunks.

    Chunk boundaries are computed once from `sample`, so they are stable across task retries. They
    can be applied to any DataFrame that has the key and order columns.
    """

    def __init__(self, sample: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self._cuts: DataFrame | None = None
        self._most_cuts = 0
        hot_keys = HotKeys(sample, keys)
        if hot_keys.found:
            self._choose_cuts(hot_keys)

    @property
    def piece_keys(self) -> list[str]:
        """The columns of `scan`'s result that identify a chunk, which always fits in one task."""
        return (
            self.keys
            if self._cuts is None
            else [*self.keys, _IS_HOT_COLUMN, _CHUNK_COLUMN]
        )

    def scan(
        self,
        df: DataFrame,
        reset_when: Column | None = None,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add one column per running aggregate.

        If `reset_when` is set, each key's rows are split into runs that start at its first row and
        wherever the condition is true. Aggregates reset in each run; `run_no` numbers runs from 1.
        """
        has_runs = reset_when is not None
        chunked = self._split(df)
        if has_runs:
            reset_flag = coalesce(reset_when, lit(False)).cast("int")
            counters = {
                _RESETS_COLUMN: replace(running_sum(reset_flag), restarts=False),
                _STARTS_WITH_RESET_COLUMN: replace(
                    first_non_null(reset_flag), restarts=False
                ),
            }
            chunked = chunked.withColumns(self._within_piece(counters, has_runs))
        else:
            counters = {}
        scanned = chunked.withColumns(self._within_piece(aggregates, has_runs))
        if self._cuts is not None:
            carry = self._carry(chunked, counters, aggregates, has_runs)
            scanned = self._fold_in(scanned, carry, counters | aggregates, has_runs)
        if has_runs:
            run_no = col(_RESETS_COLUMN) + 1 - col(_STARTS_WITH_RESET_COLUMN)
            scanned = scanned.withColumn("run_no", run_no).drop(*counters)
        return scanned

    def _choose_cuts(self, hot_keys: HotKeys) -> None:
        """Pick evenly spaced boundaries from a sample of each hot key, about one per chunk."""
        sample_rate = compute_sample_rate(hot_keys.piece_rows)
        sampled = hot_keys.rows.select(*self.keys, *self.order).sample(
            sample_rate, SAMPLE_SEED
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        boundaries = (
            null_safe_join(sampled, broadcast(hot_keys.pieces), self.keys, "left_semi")
            .withColumn("_number", row_number)
            .filter(col("_number") % round(sample_rate * hot_keys.piece_rows) == 0)
            .groupBy(*self.keys)
            .agg(sort_array(collect_set(struct(*self.order))).alias("_cuts"))
        )
        pinned = PinnedRows(boundaries, self.keys)
        if pinned.records:
            self._cuts = pinned.rows
            self._most_cuts = max(len(record["_cuts"]) for record in pinned.records)

    def _split(self, df: DataFrame) -> DataFrame:
        """Assign each row a chunk index by binary search over its key's boundaries."""
        if self._cuts is None:
            return df
        df = null_safe_join(df, broadcast(self._cuts), self.keys, "left")
        df = df.withColumns(
            {_IS_HOT_COLUMN: col("_cuts").isNotNull(), _CHUNK_COLUMN: lit(0)}
        )
        sort_key = struct(*self.order)
        for bit in reversed(range(self._most_cuts.bit_length())):
            probe = col(_CHUNK_COLUMN) + (1 << bit)
            is_past_boundary = get("_cuts", probe - 1) < sort_key
            # Each step references the previous one three times, so inlining takes exponential time.
            chunk_index = with_pushdown_barrier(
                when(is_past_boundary, probe).otherwise(col(_CHUNK_COLUMN))
            )
            df = df.withColumn(_CHUNK_COLUMN, chunk_index)
        return df.drop("_cuts")

    def _within_piece(
        self, aggregates: dict[str, RunningAggregate], has_runs: bool
    ) -> dict[str, Column]:
        columns = {}
        for name, agg in aggregates.items():
            run_keys = [_RESETS_COLUMN] if has_runs and agg.restarts else []
            window = _cumulative_window(
                [*self.piece_keys, *run_keys], self.order, agg.includes_row
            )
            columns[name] = agg.aggregate(agg.value).over(window)
        return columns

    def _carry(
        self,
        chunked: DataFrame,
        counters: dict[str, RunningAggregate],
        aggregates: dict[str, RunningAggregate],
        has_runs: bool,
    ) -> DataFrame:
        """Return the running aggregates at the end of the previous chunk, for each hot key chunk."""
        inclusive_aggregates = {
            name: replace(agg, includes_row=True) for name, agg in aggregates.items()
        }
        chunk_window = Window.partitionBy(*self.piece_keys).orderBy(*self.order)
        chunk_ends = (
            chunked.filter(_IS_HOT_COLUMN)
            .withColumn("_last", lead(_IS_HOT_COLUMN).over(chunk_window).isNull())
            .withColumns(self._within_piece(inclusive_aggregates, has_runs))
            .filter("_last")
        )
        if has_runs:
            chunk_ends = chunk_ends.withColumn(
                "_run",
                F.sum(_RESETS_COLUMN).over(
                    _cumulative_window(self.keys, [_CHUNK_COLUMN])
                ),
            )
        cumulative_columns = []
        for name, agg in (counters | aggregates).items():
            run_keys = ["_run"] if has_runs and agg.restarts else []
            window = _cumulative_window([*self.keys, *run_keys], [_CHUNK_COLUMN])
            cumulative_columns.append(agg.aggregate(col(name)).over(window).alias(name))
        previous_state = lag("_through").over(
            Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN)
        )
        chunk_ends = chunk_ends.withColumn("_through", struct(*cumulative_columns))
        return chunk_ends.select(*self.piece_keys, previous_state.alias("_carry"))

    def _fold_in(
        self,
        scanned: DataFrame,
        carry: DataFrame,
        aggregates: dict[str, RunningAggregate],
        has_runs: bool,
    ) -> DataFrame:
        combined = {}
        for name, agg in aggregates.items():
            carry_value = col(f"_carry.{name}")
            if has_runs and agg.restarts:
                carry_value = when(col(_RESETS_COLUMN) == 0, carry_value)
            combined[name] = agg.combine(carry_value, col(name))
        joined = null_safe_join(scanned, broadcast(carry), self.piece_keys, "left")
        return joined.withColumns(combined).drop("_carry")


def _cumulative_window(
    keys: Sequence[str], order: Sequence[str], include_current: bool = True
) -> WindowSpec:
    end = Window.currentRow if include_current else -1
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, end)
    )
