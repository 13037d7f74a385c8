"""Exact decimal money arithmetic.

Money stays in decimals end to end; only a final presentation may cast to
double. Spark's ``round`` on decimals rounds half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

NET_TYPE = "decimal(38,6)"
CENTS_TYPE = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_revenue(quantity="quantity", unit_price="unit_price") -> Column:
    """quantity x unit_price, exact: decimal(23,2)."""
    return _col(quantity).cast("decimal(10,0)") * _col(unit_price)


def net_revenue(quantity="quantity", unit_price="unit_price", discount="discount") -> Column:
    """quantity x unit_price x (1 - discount), a null discount counting as 0; exact."""
    keep = F.lit(1).cast("decimal(1,0)") - F.coalesce(_col(discount), F.lit(0).cast("decimal(5,4)"))
    return (gross_revenue(quantity, unit_price) * keep).cast(NET_TYPE)


def to_cents(value) -> Column:
    """Round once, half away from zero, to cents."""
    return F.round(_col(value), 2).cast(CENTS_TYPE)


def booked(value, scale_type: str = "decimal(14,2)") -> Column:
    """Round to cents as a booking system stores the figure."""
    return F.round(_col(value), 2).cast(scale_type)


def cents_quotient(numerator, denominator, when_zero=None) -> Column:
    """numerator / denominator rounded once, half away from zero, to cents.

    Spark's decimal division keeps only six fraction digits, which would round
    twice. Instead the numerator (at most six fraction digits) is scaled to an
    integer count of millionths ``u`` and, with ``d = denominator x 10^4``, the
    rounded cents are ``floor((2|u| + d) / 2d)`` with the sign of ``u``. The
    floor is taken exactly as ``(a - a % b) / b``.
    """
    num = _col(numerator).cast(NET_TYPE)
    den = _col(denominator).cast("long")
    u = (num * F.lit(10 ** 6).cast("decimal(7,0)")).cast("decimal(38,0)")
    d = (den * F.lit(10 ** 4)).cast("decimal(38,0)")
    a = (F.abs(u) * F.lit(2) + d).cast("decimal(38,0)")
    b = (d * F.lit(2)).cast("decimal(38,0)")
    magnitude = ((a - a % b) / b).cast("decimal(38,0)")
    cents = F.when(u < 0, -magnitude).otherwise(magnitude)
    result = (cents * F.lit(Decimal("0.01"))).cast(CENTS_TYPE)
    empty = F.lit(None).cast(CENTS_TYPE) if when_zero is None else F.lit(when_zero).cast(CENTS_TYPE)
    return (F.when(den.isNull() | (den == 0), empty)
            .when(num.isNull(), F.lit(None).cast(CENTS_TYPE))
            .otherwise(result))
