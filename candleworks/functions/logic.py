"""Small combinators for conditions and expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat_ws, explode, get, transform, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def filled(*names: str) -> Column:
    """Check whether all the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, in the given order; empty if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once, however often `func` references it."""
    return get(transform(array(value), func), 0)


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters do not recompute an expensive expression.

    Catalyst pushes a filter through a projection by inlining the projected expression. It cannot push a filter
    through a generator, and exploding a single-element array acts as a no-op generator.
    """
    return explode(array(value))
