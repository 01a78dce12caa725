"""Monetary aggregation. Doubles are summed as decimals so that totals don't depend on row order.

Amounts of 10^22 or more overflow the decimal type and are summed separately as doubles. A partial
sum is therefore a struct of both components. Null and non-finite amounts count as 0.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from tillflow.functions.columns import ColumnOrName, column

_DECIMAL_TYPE = "decimal(28,6)"


def decimal_part(amount: ColumnOrName) -> Column:
    """Cast an amount to decimal, returning 0 if it is null or not representable."""
    return coalesce(column(amount).try_cast(_DECIMAL_TYPE), lit(0))


def excess(amount: ColumnOrName) -> Column:
    """Return the amount if it is finite and overflows the decimal type, otherwise 0."""
    amount = column(amount)
    return when(F.abs(amount).between(1e22, sys.float_info.max), amount).otherwise(0.0)


def subtotal(amount: ColumnOrName) -> Column:
    """Aggregate amounts into a subtotal struct that can be aggregated further."""
    return _sum_parts(decimal_part(amount), excess(amount))


def sum_subtotals(subtotals: ColumnOrName) -> Column:
    """Aggregate subtotal structs into a single subtotal."""
    return _sum_parts(column(subtotals)["exact"], column(subtotals)["excess"])


def value(subtotal_col: ColumnOrName, places: int = 6) -> Column:
    """Convert a subtotal to a double rounded to `places` decimal places, or 0 if it is empty."""
    subtotal_col = column(subtotal_col)
    total_amount = (
        F.round(subtotal_col["exact"], places).cast("double") + subtotal_col["excess"]
    )
    return coalesce(total_amount, lit(0.0))


def total(amount: ColumnOrName) -> Column:
    """Sum amounts and return a double, or 0 for empty input."""
    return value(subtotal(amount))


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount's `decimal_part` to whole cents, rounding half away from zero."""
    return F.round(decimal_part(amount) * 100)


def _sum_parts(decimal_amount: Column, overflow_amount: Column) -> Column:
    return struct(
        F.sum(decimal_amount).alias("exact"), F.sum(overflow_amount).alias("excess")
    )
