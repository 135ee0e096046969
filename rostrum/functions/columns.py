"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Sequence
from operator import and_, or_

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import array, col, from_json, lit, transform, xxhash64

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    Spark otherwise re-evaluates an expression referenced inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal of any nested type, preserving the type even for empty collections."""
    return from_json(lit(json.dumps(value)), data_type)


def same(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys``.

    Spark sorts on an 8-byte prefix of the first key and falls back to full row comparison on ties. The prefix
    fits only four Greek letters, so leading with a hash of the keys makes the sort much cheaper.
    """
    return Window.partitionBy(xxhash64(*keys), *keys) if keys else Window.partitionBy()


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return _tree_reduce(or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return _tree_reduce(and_, list(conditions) or [lit(True)])


def _tree_reduce(
    combine: Callable[[Column, Column], Column], conditions: Sequence[Column]
) -> Column:
    """Reduce conditions as a balanced tree. Chaining a thousand of them would overflow the planner's stack."""
    middle = len(conditions) // 2
    if not middle:
        return conditions[0]
    return combine(
        _tree_reduce(combine, conditions[:middle]),
        _tree_reduce(combine, conditions[middle:]),
    )
