"""Aggregate expressions with exact decimal arithmetic.

Means are computed as ``sum / count`` over decimals. Spark keeps twenty
fractional digits for that quotient, so rounding it to two places with halves
away from zero is exact for any realistic row count, unlike rounding a double
mean or the four-digit-wider decimal ``avg``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as a decimal quotient; NULL when there are none."""
    c = _col(c)
    return F.try_divide(F.sum(c), F.count(c))


def rounded_mean(c: Column | str, scale: int = 2) -> Column:
    """Exact mean rounded to ``scale`` places with halves away from zero, as a double."""
    return F.round(exact_mean(c), scale).cast("double")


def mean_double(c: Column | str) -> Column:
    """Unrounded exact mean as a double."""
    return exact_mean(c).cast("double")


QUARTILES = (0.25, 0.5, 0.75)


def describe_aggs(c: Column | str, exact: bool = True, accuracy: int = 10000) -> list[Column]:
    """count, mean, std, min, p25, p50, p75, max of the non-NULL values of a column.

    ``std`` is the sample deviation (NULL for fewer than two values). With
    ``exact`` the quartiles interpolate linearly at position 1 + q(n - 1) of
    the sorted values; ``percentile`` keeps one counter per distinct value,
    which stays small for measures stored with one decimal place. Otherwise
    ``percentile_approx`` returns input values whose rank error is at most
    ``count / accuracy``.
    """
    v = _col(c).cast("double")
    if exact:
        q = F.percentile(v, F.array(*[F.lit(x) for x in QUARTILES]))
    else:
        q = F.percentile_approx(v, F.array(*[F.lit(x) for x in QUARTILES]), accuracy)
    return [
        F.count(v).alias("count"),
        exact_mean(_col(c)).cast("double").alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q[0].cast("double").alias("p25"),
        q[1].cast("double").alias("p50"),
        q[2].cast("double").alias("p75"),
        F.max(v).alias("max"),
    ]
