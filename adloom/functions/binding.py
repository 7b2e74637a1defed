"""Helpers that avoid re-evaluating an expensive expression each time it is referenced."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `body` with its argument bound to `value`."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so that downstream filters reuse the selected result instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse a JSON string once per predicate. It does not push filters through a generator.
    """
    return F.explode(F.array(value))
