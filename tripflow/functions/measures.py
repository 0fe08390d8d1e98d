"""Exact money measures.

Sums and means are computed exactly: each value is taken to four decimals as a
``DECIMAL(28,4)`` (NaN, infinity and values of 10^24 or more become NULL), summed
as a decimal, and only the final result is rounded half away from zero. A mean is
rounded from the exact quotient with integer arithmetic, so it never suffers the
double rounding of ``round(avg(x), 2)`` and does not depend on partitioning or row
order.

Use in two steps: aggregate with :func:`dec_sum` / ``count`` into named columns,
then finish with :func:`rounded_total` / :func:`rounded_mean` in a ``select``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,4)"


def as_money(col: Column | str) -> Column:
    """The value taken to four decimals; NULL when it cannot be."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY)


def dec_sum(col: Column | str) -> Column:
    """Exact sum of the values taken to four decimals (NULLs skipped)."""
    return F.sum(as_money(col))


def dec_count(col: Column | str) -> Column:
    """Number of values that enter :func:`dec_sum`."""
    return F.count(as_money(col))


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def rounded_total(sum_col: str, places: int = 2) -> Column:
    """A decimal sum rounded half away from zero, as a double."""
    return F.round(F.col(sum_col), places).cast("double")


def rounded_ratio(num_col: str, den_col: str, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Exact: ``sign * ((2*|num|*10^p + |den|) div (2*|den|)) / 10^p``. NULL when the
    denominator is NULL or zero.
    """
    n, d = _ref(num_col), _ref(den_col)
    scale = 10**places
    expr = (
        f"CAST(sign({n}) * sign({d}) * "
        f"((abs({n}) * {2 * scale} + abs({d})) div nullif(abs({d}) * 2, 0)) AS DOUBLE) / {scale}"
    )
    return F.expr(expr)


def rounded_mean(sum_col: str, count_col: str, places: int = 2) -> Column:
    """Mean of the summed values, NULL when no value was counted."""
    return rounded_ratio(sum_col, count_col, places)
