"""Mean, standard deviation and outlier threshold expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, sqrt, try_divide

from txnwatch.schema import MONEY, MONEY_TOTAL

_THRESHOLD_PLACES = 6


def outlier_threshold(mean: Column, stddev: Column, sigmas: float) -> Column:
    """Return the mean plus `sigmas` standard deviations.

    Rounding prevents floating-point error from misclassifying a value exactly on the threshold.
    """
    return F.round(mean + sigmas * stddev, _THRESHOLD_PLACES)


def mean_and_stddev(
    count: Column, total: Column, sum_squares: Column
) -> tuple[Column, Column]:
    """Compute the mean and population stddev from an exact decimal sum and sum of squares.

    The sum of squares is centred on the mean (rounded to the cent) in decimal arithmetic, which
    avoids catastrophic cancellation for large values with a small variance.
    """
    total = total.cast(MONEY_TOTAL)
    rounded_mean = try_divide(total, count).cast(MONEY)
    residual = (total - rounded_mean * count).cast(MONEY_TOTAL)
    centred_sum_squares = sum_squares - rounded_mean * (total + residual)
    offset = try_divide(residual.cast("double"), count)
    variance = try_divide(centred_sum_squares.cast("double"), count) - F.pow(offset, 2)
    return rounded_mean.cast("double") + offset, sqrt(greatest(variance, lit(0.0)))


def is_outlier_candidate(
    value: Column, count: Column, total: Column, sum_squares: Column, sigmas: float
) -> Column:
    """Return a cheap floating-point prefilter that keeps every value above the exact threshold.

    It lets most rows skip the exact arithmetic. The tolerances far exceed any rounding error.
    """
    mean = total.cast("double") / count
    max_deviation = value - mean + F.abs(value) * 1e-9 + 1e-3
    min_variance = sum_squares.cast("double") / count * (1 - 1e-9) - F.pow(mean, 2)
    return (value * count > total) & (
        F.pow(max_deviation, 2) >= sigmas**2 * min_variance
    )
