"""Ship dates from order date, ship mode lead time and handling days."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Lead days per ship mode, matched exactly (case and blanks matter).
SHIP_LEAD_DAYS = {"Standard Class": 5, "Second Class": 3, "First Class": 2, "Same Day": 0}


def ship_date(order_date="date", ship_mode="ship_mode", handling_days="handling_days") -> Column:
    """order date + lead days of the mode + handling days; null if one is null or the mode unknown."""
    lead = F.create_map(*[x for k, v in SHIP_LEAD_DAYS.items() for x in (F.lit(k), F.lit(v))])
    col = lambda c: F.col(c) if isinstance(c, str) else c
    days = F.try_element_at(lead, col(ship_mode)) + col(handling_days)
    return F.date_add(col(order_date), days)
