"""Money and ratio rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailkit.settings import MONEY_SUM_TYPE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_non_negative(c: Column | str) -> Column:
    """A negative or NULL value becomes 0 (``greatest`` skips NULL)."""
    return F.greatest(_col(c), F.lit(0))


def exact_sum(c: Column | str) -> Column:
    """Sum of doubles that does not depend on row order: added as decimals, returned as double.

    An empty sum is NULL, as SQL's SUM.
    """
    return F.sum(_col(c).cast(MONEY_SUM_TYPE)).cast("double")


def exact_avg(c: Column | str) -> Column:
    """Mean of doubles from an order-independent sum; NULL over no values."""
    c = _col(c)
    return F.sum(c.cast(MONEY_SUM_TYPE)).cast("double") / F.count(c)


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def convert_currency(amount: Column, currency: Column, amount_present: Column,
                     rates: dict[str, float]) -> Column:
    """Incremental amount rule, tested in this order.

    1. A currency listed in ``rates`` (exact match) multiplies the amount; NULL stays NULL.
    2. A negative amount, or a missing one, becomes 0.
    3. Otherwise the amount is kept, so a JSON null amount stays NULL.
    """
    out = None
    for code, rate in rates.items():
        branch = currency == F.lit(code)
        value = amount * F.lit(float(rate))
        out = F.when(branch, value) if out is None else out.when(branch, value)
    fallback_cond = (amount < 0) | ~amount_present
    if out is None:
        return F.when(fallback_cond, F.lit(0.0)).otherwise(amount)
    return out.when(fallback_cond, F.lit(0.0)).otherwise(amount)
