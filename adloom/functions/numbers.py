"""Numeric parsing and aggregation helpers. Malformed strings parse as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.binding import let

AMOUNT_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(38,6)"


def read_amount(text: Column) -> Column:
    """Parse an optional minus, up to 12 digits and up to 6 decimals, ignoring surrounding spaces."""
    return F.when(
        text.rlike(r"^ *-?\d{1,12}(?:\.\d{1,6})? *\z"), text.try_cast(AMOUNT_TYPE)
    )


def read_count(text: Column) -> Column:
    """Parse an unsigned integer of up to 12 digits, ignoring surrounding spaces."""
    return F.when(text.rlike(r"^ *\d{1,12} *\z"), text.try_cast("bigint"))


def parse_measure(name: str) -> Column:
    """Parse the string column `spend` as an amount and any other measure as a count."""
    return (read_amount if name == "spend" else read_count)(F.col(name))


def safe_divide(dividend: Column, divisor: Column, scale: int = 1) -> Column:
    """Return `scale * dividend / divisor` as a double, or null if the divisor is zero."""
    return F.try_divide(dividend.cast("double") * scale, divisor.cast("double"))


def positive_or_null(value: Column) -> Column:
    """Return `value` if it is positive, otherwise null."""
    return F.when(value > 0, value)


def array_median(numbers: Column) -> Column:
    """Return the median of an array. Unlike Spark's `median`, this is exact for decimals."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        low = F.get(sorted_values, F.shiftright(size - 1, 1))
        high = F.get(sorted_values, F.shiftright(size, 1))
        return (low + high) * F.expr("0.5")

    return let(F.sort_array(numbers), compute_median)


def sum_amounts(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning zero if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def sum_counts(count: Column | str) -> Column:
    """Sum the counts in a group, returning zero if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def sum_measures() -> list[Column]:
    """Return sum aggregations for the numeric columns `spend`, `impressions` and `clicks`."""
    return [
        sum_amounts("spend").alias("spend"),
        sum_counts("impressions").alias("impressions"),
        sum_counts("clicks").alias("clicks"),
    ]
