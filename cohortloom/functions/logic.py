"""Boolean conditions and 0/1 flags that treat null as a non-match."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def holds(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false, so that it is safe to negate."""
    return coalesce(condition, lit(False))


def flag(*conditions: Column) -> Column:
    """Return 1 if any condition is true, else 0; never null. For example ``flag(bmi >= 30, pounds >= 260)``."""
    return holds(any_of(conditions)).cast("int")


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Return the value paired with the first true condition, else ``default``."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)
