"""People behind customer accounts, and the buyers among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakemart.operators.components import connected_components

MOST_HOLDERS = 20  # a contact detail that more customers have is a placeholder


def customer_persons(contacts: DataFrame) -> DataFrame:
    """The person behind each account: customers who share an e-mail or phone, also through others, are one.

    ``contacts`` holds every known ``email`` and ``phone`` of each ``customer_id``. E-mails are
    compared in lower case without blanks around them, phones by their digits. ``person_id`` is the
    smallest id of the person's ``accounts``. Missing details link nobody.
    """
    known = contacts.where("customer_id IS NOT NULL")
    detail = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    details = F.explode(F.array(detail("email", F.trim(F.lower("email"))), detail("phone", F.regexp_replace("phone", "[^0-9]", ""))))
    held = known.select("customer_id", details.alias("detail")).where("detail.value <> ''").distinct()
    shared = held.groupBy("detail").agg(F.count("*").alias("holders"), F.min("customer_id").alias("a")).where(F.col("holders").between(2, MOST_HOLDERS))
    links = held.join(shared, "detail").select("a", F.col("customer_id").alias("b"))
    found = connected_components(links).withColumnRenamed("id", "customer_id")
    persons = known.select("customer_id").distinct().join(found, "customer_id", "left") \
        .select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    return persons.join(persons.groupBy("person_id").agg(F.count("*").alias("accounts")), "person_id").select("customer_id", "person_id", "accounts")


def daily_buyers(fact: DataFrame, persons: DataFrame) -> DataFrame:
    """Different buyers per day, each person counted once whatever account was used."""
    bought = fact.where("customer_id IS NOT NULL").select("date_key", "customer_id").distinct()
    buyer = F.coalesce("person_id", "customer_id")
    return bought.join(persons, "customer_id", "left").groupBy("date_key").agg(F.count_distinct(buyer).alias("unique_buyers"))
