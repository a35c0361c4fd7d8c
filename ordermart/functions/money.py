"""Exact money arithmetic.

Amounts arrive as integer cents.  They are converted to ``DECIMAL(18,2)`` and
summed as decimals, so totals never depend on the order in which partitions are
added, and tier bounds such as 40.00 compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_AMOUNT = "decimal(18,2)"
TOTAL_AMOUNT = "decimal(28,2)"


def cents_to_units(cents: Column) -> Column:
    """Integer cents as an exact ``DECIMAL(18,2)`` currency amount (1234 -> 12.34)."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(UNIT_AMOUNT)


def total(amount: Column) -> Column:
    """Exact sum of decimal amounts as ``DECIMAL(28,2)``; NULL when all inputs are NULL."""
    return F.sum(amount).cast(TOTAL_AMOUNT)


def exact_mean(numerator: Column, rows: Column) -> Column:
    """Mean as a double: the exact sum converted once, then divided by the row count."""
    return numerator.cast("double") / rows.cast("double")
