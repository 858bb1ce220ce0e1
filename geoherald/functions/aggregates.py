"""Helpers for aggregating columns that contain nulls and non-finite numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def collect_sorted_list(column: str) -> Column:
    """Collect all values, including duplicates, in ascending order with nulls first."""
    nulls = f"array_repeat(first(if(false, {column}, NULL)), int(count_if({column} IS NULL)))"
    return expr(f"concat({nulls}, sort_array(collect_list({column})))")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return expr(f"if(abs({column}) < double('inf'), {column}, NULL)")
