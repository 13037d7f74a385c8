"""Persons behind accounts, demand, books that stay closed, and revenue after refunds."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lakemart import jobs
from lakemart.operators import books, returns, stock
from lakemart.operators.persons import customer_persons, daily_buyers
from lakemart.plans.placeholders import with_placeholders
from tests.conftest import data_dir

DAY = dt.date(2024, 1, 5)


def plain_persons(rows) -> dict[str, str]:
    """Persons by joining groups one detail at a time."""
    holders = defaultdict(set)
    for customer, email, phone in rows:
        if customer is not None:
            holders["mail", (email or "").lower().strip(" ")].add(customer)
            holders["phone", re.sub("[^0-9]", "", phone or "")].add(customer)
    group = {customer: {customer} for customer, *_ in rows if customer is not None}
    for (_, value), who in holders.items():
        if value and len(who) <= 20:
            merged = set().union(*(group[c] for c in who))
            for customer in merged:
                group[customer] = merged
    return {customer: (min(members), len(members)) for customer, members in group.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_accounts_are_joined_as_by_hand(spark, scale):
    contacts = spark.read.parquet(f"{data_dir(scale)}/customer_contacts.parquet")
    expected = plain_persons([tuple(r) for r in contacts.select("customer_id", "email", "phone").collect()])
    found = {r.customer_id: (r.person_id, r.accounts) for r in customer_persons(contacts).collect()}
    assert found == expected and max(n for _, n in found.values()) > 2


def test_chains_placeholders_and_daily_buyers(spark):
    # made-up contacts: a chain A-B-C, a filler phone held by 21 customers, and missing details
    rows = [("A", " Ann@x.example", None), ("B", "ann@X.example ", "+1 (2)"), ("C", "", "12"), ("D", None, "--"), (None, None, "12"), ("C", "", "12")]
    rows += [(f"F{k:02}", None, "000") for k in range(21)]
    persons = customer_persons(spark.createDataFrame(rows, "customer_id string, email string, phone string"))
    found = {r.customer_id: (r.person_id, r.accounts) for r in persons.collect()}
    assert found == {c: ("A", 3) for c in "ABC"} | {"D": ("D", 1)} | {f"F{k:02}": (f"F{k:02}", 1) for k in range(21)}
    fact = spark.createDataFrame([(DAY, c) for c in ("A", "B", "B", "D", "unknown", None)], "date_key date, customer_id string")
    assert [tuple(r) for r in daily_buyers(fact, persons).collect()] == [(DAY, 3)]


def test_forecast_learns_from_the_past_alone_and_beats_repeating_the_last_quarter(spark):
    fact = jobs._fact(spark, data_dir("sf0.01")).select("date_key", "product_id", "quantity").cache()
    found = {(r.product_id, r.month): r for r in stock.demand_forecast(fact, jobs.FORECAST_FROM).collect()}
    past = {(r.product_id, r.month): r.predicted_units for r in stock.demand_forecast(fact.where("date_key < '2024-10-01'"), jobs.FORECAST_FROM).collect()}
    assert past == {key: pytest.approx(r.predicted_units) for key, r in found.items()} and min(past.values()) >= 0
    sold, quarter = Counter(), Counter()
    for r in fact.where("date_key >= '2024-07-01' AND product_id IS NOT NULL").collect():
        quarter[r.product_id] += (r.quantity or 0) * (r.date_key < jobs.FORECAST_FROM)
        sold[r.product_id, r.date_key.replace(day=1)] += r.quantity or 0
    assert all(r.actual_units == sold[key] for key, r in found.items())
    errors = sum(abs(r.predicted_units - r.actual_units) for r in found.values())
    assert errors <= 0.9 * sum(abs(quarter[product] / 3 - r.actual_units) for (product, _), r in found.items())


def test_forecast_from_a_short_past(spark):
    fact = spark.createDataFrame([(dt.date(2024, 9, 3), "P", 6), (dt.date(2024, 8, 3), "P", 4), (dt.date(2024, 8, 3), "R", -1), (None, "Q", 1)],
                                 "date_key date, product_id string, quantity int")
    found = {(r.product_id, r.month.month): r.predicted_units for r in stock.demand_forecast(fact, dt.date(2024, 10, 1)).collect()}
    assert found == {("P", m): 5.0 for m in (10, 11, 12)} | {("R", m): 0.0 for m in (10, 11, 12)}


def test_closed_books_are_never_changed(spark, scratch):
    schema = "booked_month date, sale_month date, booked_revenue decimal(38,2)"
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    first = [(jan, jan, Decimal("5.00")), (jan, None, Decimal("1.00"))]
    books.close_books(spark, spark.createDataFrame(first, schema), f"{scratch}/books")
    later = [(jan, jan, Decimal("7.00")), (feb, jan, Decimal("-2.00"))]
    stored = books.close_books(spark, spark.createDataFrame(later, schema), f"{scratch}/books")
    assert Counter(map(tuple, stored.collect())) == Counter(first + later[1:])


def test_refunds_lower_the_revenue_of_the_day_they_are_made(spark):
    fact = spark.createDataFrame([("t1", DAY, 3, Decimal("2.00"), None, Decimal("6.00"))], "transaction_id string, date_key date, quantity int, "
                                 "unit_price decimal(12,2), discount decimal(5,4), net_revenue decimal(38,6)")
    later = DAY + dt.timedelta(9)
    claims = [("r1", "t1", 2, later), ("r2", "t1", 2, None), ("r3", "unknown", 1, later), ("r4", None, 1, later), ("r5", "t1", 0, DAY)]
    settled = returns.settle_returns(spark.createDataFrame(claims, "return_id string, transaction_id string, quantity int, returned_on date"), fact)
    assert {r.return_id: (r.accepted_quantity, r.refund) for r in settled.collect()} == {"r1": (2, 4), "r2": (1, 2), "r3": (0, 0), "r4": (0, 0), "r5": (0, 0)}
    assert {r.return_id for r in returns.refused_returns(settled).collect()} == {"r2", "r3", "r4"}
    days = {r.day: tuple(r)[1:] for r in returns.revenue_after_refunds(fact, settled).collect()}
    assert days == {DAY: (6, 0, 6), later: (0, 4, -4), None: (0, 2, -2)}


def test_placeholders_wait_for_their_record(spark):
    sales = lambda *ids: spark.createDataFrame([(i,) for i in ids], "customer_id string")
    known = lambda *ids: spark.createDataFrame([(i, "name") for i in ids], "customer_id string, customer_name string")
    first = with_placeholders(known("a"), sales("a", "b", "c", None, "b"), "customer_id")
    assert sorted(map(tuple, first.collect())) == [("a", "name", "delivered"), ("b", None, "placeholder"), ("c", None, "placeholder")]
    second = with_placeholders(known("a", "b", "d"), sales("a", "b", "e"), "customer_id", first)
    third = with_placeholders(known("a", "b", "d"), sales("a", "b", "e"), "customer_id", second)
    status = {"a": "delivered", "b": "completed", "d": "delivered", "e": "placeholder"}
    assert {r.customer_id: r.status for r in second.collect()} == {r.customer_id: r.status for r in third.collect()} == status
