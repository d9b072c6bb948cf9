"""Aggregate expressions whose results are independent of partitioning."""

from __future__ import annotations

# Differences below this tolerance are treated as floating-point error.
EPSILON = 1e-9


def exact_mean(column: str) -> str:
    """Return the mean of a scale-2 decimal column as a double, or null if it has no values.

    ``avg`` limits a decimal mean to six places, and summing doubles depends on row order. Dividing
    an exact sum once ensures that equal means compare equal in rankings and window functions.
    """
    return mean_of_total(f"sum({column})", f"count({column})")


def mean_of_total(total: str, count: str) -> str:
    """Compute ``exact_mean`` from a pre-aggregated scale-2 decimal total and a count."""
    return f"try_divide(double({total} * 100), {count} * 100)"


def share_of(condition: str) -> str:
    """Return the fraction of a group's rows matching ``condition``, or null if it has no rows."""
    return f"try_divide(count_if({condition}), count(*))"


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def population_stddev(value: str) -> str:
    """Return the population standard deviation, which is exactly 0 for a constant group."""
    return f"if(min({value}) = max({value}), 0D, stddev_pop({value}))"


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation of two non-null columns, or null if either is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    return f"try_divide(covar_pop({x}, {y}), {population_stddev(x)} * {population_stddev(y)})"


def snap_to_zero(value: str) -> str:
    """Replace values within ``EPSILON`` of zero with 0."""
    return f"if(abs({value}) <= {EPSILON}, 0D, {value})"


def snap_to_whole(value: str) -> str:
    """Round values within ``EPSILON`` of an integer, so threshold comparisons are stable."""
    return f"if(abs({value} - rint({value})) <= {EPSILON}, rint({value}) + 0D, {value})"
