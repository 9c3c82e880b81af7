"""Numeric functions that Spark lacks, and guards against Spark ordering NaN as the largest double."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rational approximations of the normal quantile as (numerator, denominator), highest power first, from
# Wichura (1988), Algorithm AS 241. They cover the centre, the tails and the far tails.
_CENTRAL_COEFFS = (
    (
        2.5090809287301226727e3,
        3.3430575583588128105e4,
        6.7265770927008700853e4,
        4.5921953931549871457e4,
        1.3731693765509461125e4,
        1.9715909503065514427e3,
        1.3314166789178437745e2,
        3.3871328727963666080,
    ),
    (
        5.2264952788528545610e3,
        2.8729085735721942674e4,
        3.9307895800092710610e4,
        2.1213794301586595867e4,
        5.3941960214247511077e3,
        6.8718700749205790830e2,
        4.2313330701600911252e1,
        1.0,
    ),
)
_TAIL_COEFFS = (
    (
        7.7454501427834140764e-4,
        2.2723844989269184583e-2,
        2.4178072517745061177e-1,
        1.2704582524523683826,
        3.6478483247632046050,
        5.7694972214606914055,
        4.6303378461565452959,
        1.4234371107496835773,
    ),
    (
        1.0507500716444168432e-9,
        5.4759380849953449460e-4,
        1.5198666563616457197e-2,
        1.4810397642748007459e-1,
        6.8976733498510000455e-1,
        1.6763848301838038494,
        2.0531916266377588219,
        1.0,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        2.0103343992922881327e-7,
        2.7115555687434875782e-5,
        1.2426609473880784386e-3,
        2.6532189526576123093e-2,
        2.9656057182850489123e-1,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.0442631033899397856e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.8686913114561325910e-4,
        1.4875361290850614853e-2,
        1.3692988092273580531e-1,
        5.9983220655588793769e-1,
        1.0,
    ),
)

# The largest number whose factorial fits in a 64-bit integer.
_LARGEST_EXACT_FACTORIAL = 20


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``terms``, or 0 if there are none."""
    terms = list(terms)
    return reduce(operator.add, terms) if terms else F.lit(0.0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, conditions)


def null_to_false(condition: Column | str) -> Column:
    """Replace nulls in ``condition`` with false."""
    return F.coalesce(condition, F.lit(False))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaNs in ``value`` with null."""
    return F.when(~F.isnan(value), as_column(value))


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero; ``/`` would cast to double."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def log_factorial(count: Column | str) -> Column:
    """Compute ``ln(count!)`` for a non-negative count, using Stirling's series where the factorial would overflow."""
    count = as_column(count)
    n = count.cast("double")
    stirling = (
        n * F.log(n)
        - n
        + F.log(2 * math.pi * n) / 2
        + n**-1 / 12
        - n**-3 / 360
        + n**-5 / 1260
    )
    return F.when(
        count <= _LARGEST_EXACT_FACTORIAL, F.log(F.factorial(count))
    ).otherwise(stirling)


def normal_quantile(probability: Column | str) -> Column:
    """Compute the standard normal quantile of a probability strictly between 0 and 1, accurate to about 16 digits."""
    probability = as_column(probability)
    offset = probability - 0.5
    r = F.sqrt(-F.log(F.least(probability, 1 - probability)))
    return (
        F.when(
            F.abs(offset) <= 0.425,
            offset * _evaluate_rational(_CENTRAL_COEFFS, 0.180625 - offset * offset),
        )
        .when(r <= 5, F.signum(offset) * _evaluate_rational(_TAIL_COEFFS, r - 1.6))
        .otherwise(F.signum(offset) * _evaluate_rational(_FAR_TAIL_COEFFS, r - 5))
    )


def normal_quantiles(probabilities: np.ndarray) -> np.ndarray:
    """Compute :func:`normal_quantile` for a NumPy array, for use on executors."""
    offset = probabilities - 0.5
    r = np.sqrt(-np.log(np.minimum(probabilities, 1 - probabilities)))
    tail_quantiles = np.sign(offset) * np.where(
        r <= 5,
        _evaluate_rational(_TAIL_COEFFS, r - 1.6),
        _evaluate_rational(_FAR_TAIL_COEFFS, r - 5),
    )
    return np.where(
        np.abs(offset) <= 0.425,
        offset * _evaluate_rational(_CENTRAL_COEFFS, 0.180625 - offset * offset),
        tail_quantiles,
    )


def _evaluate_rational(
    polynomials: Sequence[Sequence[float]], x: Column | np.ndarray
) -> Column | np.ndarray:
    numerator, denominator = (
        reduce(lambda acc, coeff: acc * x + coeff, coeffs) for coeffs in polynomials
    )
    return numerator / denominator
