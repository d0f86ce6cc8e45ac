"""Tail probabilities as native column expressions, since Spark has no built-in for them."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, sequence, sqrt, try_divide, when

from cohortloom.functions.logic import ColumnOrName, as_column

# Within _TERMS terms, the power series converges below _SERIES_LIMIT and the continued fraction at or above it.
_SERIES_LIMIT, _TERMS = 9.0, 80


def chi_square_p_value(statistic: ColumnOrName) -> Column:
    """Compute the upper-tail p-value of a chi-square statistic with one degree of freedom, to about 12 digits.

    This equals twice the normal tail probability at its square root (Abramowitz and Stegun, 26.2.11 and 26.2.14).
    """
    chi_square = as_column(statistic)
    z = sqrt(chi_square)
    indices = sequence(lit(_TERMS), lit(1))
    twice_density = exp(-chi_square / 2) * math.sqrt(2 / math.pi)
    series = aggregate(
        indices, lit(1.0), lambda acc, k: 1 + acc * chi_square / (2 * k + 1)
    )
    fraction = aggregate(indices, z, lambda acc, k: z + try_divide(k, acc))
    return when(chi_square < _SERIES_LIMIT, 1 - twice_density * z * series).otherwise(
        twice_density / fraction
    )
