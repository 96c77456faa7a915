"""Money arithmetic: extended prices, exact averages rounded half to even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.schemas import MONEY, SUM_MONEY


# The largest amount a decimal(12,2) column holds.
MONEY_LIMIT = 9999999999.99


def extended_price(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price stored as decimal(12,2).

    An amount that does not fit fails the job instead of being stored as null
    or truncated, whatever the session's ANSI setting.
    """
    full = quantity.cast("decimal(20,0)") * unit_price
    fits = F.abs(full) <= F.lit(MONEY_LIMIT).cast("decimal(12,2)")
    return F.when(full.isNull() | fits, full.cast(MONEY)).otherwise(
        F.raise_error(F.concat(F.lit("extended price does not fit decimal(12,2): "), full.cast("string")))
    ).cast(MONEY)


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price at full precision, null when a factor is null."""
    return quantity.cast("decimal(20,0)") * unit_price


def money_sum(c: Column) -> Column:
    return F.sum(c).cast(SUM_MONEY)


def half_even_cents(cents_sum: Column, n: Column) -> Column:
    """The mean cents_sum / n rounded to a whole cent, ties to even, in exact integer arithmetic."""
    q = F.floor(cents_sum / n)
    r = cents_sum - q * n
    twice = r * 2
    up = (twice > n) | ((twice == n) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(up, q + 1).otherwise(q)


def mean_half_even(amount: Column, count: Column) -> Column:
    """Exact mean of money values rounded to cents half to even, as decimal(12,2).

    ``amount`` is the sum of the values, ``count`` how many there were.
    """
    cents = (amount * 100).cast("decimal(38,0)")
    q = half_even_cents(cents, count.cast("decimal(38,0)"))
    return (q.cast("decimal(38,0)") / 100).cast(MONEY)
