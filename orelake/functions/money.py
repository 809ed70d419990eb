"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orelake.schemas import MONEY


def money_sum(amount: Column | str) -> Column:
    return F.sum(amount).cast(MONEY)


def money_mean(amount: Column | str) -> Column:
    """Return the mean, rounded half up only once; `avg` would first round to six decimal places."""
    return F.round(F.try_divide(money_sum(amount), F.count(amount)), 2).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return `dividend / divisor` as a double, or null if `divisor` is zero."""
    dividend, divisor = (
        F.col(col) if isinstance(col, str) else col for col in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
