"""Exact decimal money arithmetic.

Amounts in the union currency are DECIMAL(38,6) and rates DECIMAL(12,4). Dividing them
with Spark's decimal division would round at scale 6 before any rounding to cents, so
a payment is computed in scaled integers instead: with U = amount * 10^6 and
R = rate * 10^4, amount / rate in cents is exactly U / R, and rounding half away
from zero is ``floor((2|U| + |R|) / (2|R|))`` with the sign of U / R.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit import schemas

_INT = "decimal(38,0)"


def line_amount(number: Column, price: Column, rate: Column) -> Column:
    """number x price x rate, exact (DECIMAL(38,6)); a null price counts as 0."""
    p = F.coalesce(price, F.lit(0).cast(schemas.PRICE))
    return (number.cast("decimal(10,0)") * p * rate.cast(schemas.RATE)).cast(schemas.AMOUNT)


def _floor_div(q: Column, d: Column) -> Column:
    """Exact floor(q / d) for non-negative integers q and positive integers d.

    Spark's decimal division keeps only 6 fractional digits, so its floor can be off by
    one near an integer; exact products correct it."""
    m = F.floor(q / d).cast(_INT)
    return (
        F.when(m * d > q, m - 1)
        .when((m + 1) * d <= q, m + 1)
        .otherwise(m)
        .cast(_INT)
    )


def cents(amount: Column, rate: Column) -> Column:
    """amount / rate in whole cents, rounded once, halves away from zero; null when the
    rate is 0 or null."""
    u = (amount.cast(schemas.AMOUNT) * F.lit(1_000_000)).cast(_INT)
    r = F.nullif((rate.cast(schemas.RATE) * F.lit(10_000)).cast(_INT), F.lit(0).cast(_INT))
    magnitude = _floor_div(F.abs(u) * F.lit(2) + F.abs(r), F.abs(r) * F.lit(2))
    negative = (u < 0) != (r < 0)
    return F.when(negative, -magnitude).otherwise(magnitude).cast(_INT)


def convert(amount: Column, rate: Column) -> Column:
    """Payment in the buyer's currency: amount / rate rounded to cents, DECIMAL(20,2);
    null when the rate is 0 or null."""
    return (cents(amount, rate) / F.lit(100)).cast(schemas.PAID)


def opening_amount(text: Column) -> Column:
    """A stored total (plain or E-notation decimal text) rounded half away from zero to
    cents; null or unreadable text reads as 0."""
    return F.coalesce(text.try_cast(schemas.TOTAL), F.lit(0).cast(schemas.TOTAL))
