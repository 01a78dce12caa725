"""Reporting periods for the dashboard."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, explode, lit, sequence

from tillflow.functions.times import DAY_MS, event_date, midnight_millis


@dataclass(frozen=True)
class Periods:
    """Trailing UTC date ranges ending on `last_day`. Reports key each by its length, `days`."""

    last_day: date
    lengths: tuple[int, ...] = (1, 7, 30)

    @property
    def first_day(self) -> date:
        """The first date of the longest period."""
        return self.last_day - timedelta(days=max(self.lengths) - 1)

    @property
    def start_millis(self) -> int:
        """The start of the longest period, in epoch milliseconds."""
        return midnight_millis(self.first_day)

    def clip(self, views: DataFrame) -> DataFrame:
        """Filter page views to the longest period and add `dt`. Supports predicate pushdown."""
        start = self.start_millis
        end = midnight_millis(self.last_day) + DAY_MS
        return views.filter(f"ts >= {start} AND ts < {end}").withColumn(
            "dt", event_date("ts")
        )

    def holds(self, date_col: str) -> Column:
        """Check whether `date_col` falls within the row's period."""
        age_days = datediff(lit(self.last_day), date_col)
        return (age_days >= 0) & (age_days < col("days"))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per period, adding the `days` column."""
        return df.select(explode(lit(list(self.lengths))).alias("days"), "*")

    def assign(self, df: DataFrame, date_col: str = "dt") -> DataFrame:
        """Replicate each row once per period that contains its date."""
        return self.repeat(df).filter(self.holds(date_col))

    def blanks(self, spark: SparkSession, **labels: list) -> DataFrame:
        """Build a placeholder row per period and label combination, so each appears in a report."""
        df = self.repeat(spark.range(1, numPartitions=1)).drop("id")
        for column, values in labels.items():
            df = df.withColumn(column, explode(lit(values)))
        return df

    def dates(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per date `dt` in the longest period."""
        dates = sequence(lit(self.first_day), lit(self.last_day))
        return spark.range(1, numPartitions=1).select(explode(dates).alias("dt"))


def pad_empty_groups(df: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Append placeholder rows to preserve empty groups. Aggregates ignore their null values."""
    return df.unionByName(placeholders, allowMissingColumns=True)
