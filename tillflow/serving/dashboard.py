"""Single-date dashboard queries over tables that jobs are writing to concurrently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, bitwise_not, col, lit

from tillflow.functions.labels import AGE_BANDS
from tillflow.functions.text import matches
from tillflow.operators.timeline import Timeline, running_sum
from tillflow.serving import answers
from tillflow.sources.tables import KeyedTable

BREAKDOWNS = ("gender", "age")
LARGEST_PAGE = 1_000

# Pages that end beyond this many rows are selected by row number, because offset/limit would pull
# all preceding rows into a single task.
SHALLOW_LINES = 10_000


class SearchPage(NamedTuple):
    """A page of search results and the total match count across all pages."""

    total: int
    rows: DataFrame


class Dashboard:
    """Serves dashboard queries, scanning only the relevant dates and shuffling only updated rows.

    A date without data is not an error. If the order table has a `spend_amount` column, as the
    current orders table does, spend is computed from it.
    """

    def __init__(self, daily_active: KeyedTable, order_wide: KeyedTable):
        self.daily_active = daily_active
        self.order_wide = order_wide
        self.spark = daily_active.spark

    def active_devices(self, day: date) -> DataFrame:
        """Return the day's active device total, plus hourly counts for it and the previous day."""
        visits = self.daily_active.read_in_place([day - timedelta(days=1), day])
        hourly_counts = answers.compute_hourly_activity(visits, self._only(day, "td"))
        return hourly_counts.filter(col("td") == day).orderBy("hr")

    def spend(self, day: date, item_name: str, breakdown: str) -> DataFrame:
        """Return the day's spend on items matching `item_name`, by 'gender' or by 'age' band."""
        if breakdown not in BREAKDOWNS:
            raise ValueError(
                f"the breakdown must be one of {BREAKDOWNS}, not {breakdown!r}"
            )
        lines = self.order_wide.read_in_place([day])
        if "spend_amount" in lines.columns:
            lines = lines.withColumn("split_total_amount", col("spend_amount"))
        if breakdown == "gender":
            return answers.compute_spend_by_gender(lines, item_name).orderBy("name")
        spend_by_age = answers.compute_spend_by_age(
            lines, item_name, self._only(day, "create_date")
        )
        return spend_by_age.orderBy(array_position(lit(list(AGE_BANDS)), col("name")))

    def order_lines(
        self,
        day: date,
        item_name: str,
        page_no: int = 1,
        page_size: int = 20,
        columns: Sequence[str] = answers.LISTING_COLUMNS,
    ) -> SearchPage:
        """Return one page of the day's order lines matching `item_name`, newest first."""
        if page_no < 1 or not 1 <= page_size <= LARGEST_PAGE:
            raise ValueError(
                f"page and size must be at least 1, and the size {LARGEST_PAGE} at most"
            )
        matching_lines = self.order_wide.read_in_place([day]).filter(
            matches("sku_name", item_name)
        )
        total = matching_lines.count()
        offset = (page_no - 1) * page_size
        if offset >= total:
            page = matching_lines.limit(0)
        elif offset + page_size <= SHALLOW_LINES:
            page = (
                matching_lines.orderBy(answers.listing_sort_order())
                .offset(offset)
                .limit(page_size)
            )
        else:
            page = _slice_from_end(
                matching_lines, total - offset - page_size + 1, total - offset
            )
        return SearchPage(total, page.select("detail_id", *columns))

    def _only(self, day: date, name: str) -> DataFrame:
        return self.spark.range(1, numPartitions=1).select(lit(day).alias(name))


def _slice_from_end(lines: DataFrame, first: int, last: int) -> DataFrame:
    """Return rows `first` through `last` (1-based, counted from the end) in listing order."""
    keyed_lines = lines.withColumns(
        {"_all": lit(0), "_reverse_id": bitwise_not("detail_id")}
    )
    timeline = Timeline(keyed_lines, ["_all"], ["create_time", "_reverse_id"])
    numbered_lines = timeline.scan(keyed_lines, _place=running_sum(lit(1)))
    return numbered_lines.filter(col("_place").between(first, last)).orderBy(
        answers.listing_sort_order()
    )
