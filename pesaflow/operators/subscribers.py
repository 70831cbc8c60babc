"""Profiles of phone numbers over all providers' transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def phone_number(party: str) -> Column:
    """A party's phone number as 255 and nine digits, however it is written; NULL for tills, billers and the like."""
    digits = F.regexp_extract(F.regexp_replace(party, " ", ""), r"^\+?(?:255|0)([0-9]{9})\z", 1)
    return F.when(digits != "", F.concat(F.lit("255"), digits))


def subscriber_profiles(txns: DataFrame) -> DataFrame:
    """What each phone number sent and received, with how many others, and when it was active.

    ``txns`` are canonical transactions with a valid time; repeats count. A transaction from a
    number to itself counts as sent and as received, but not as a counterparty. The distinct
    counts are grouped by their values first, so a very busy number spreads over many tasks.
    """
    parties = txns.select(phone_number("sender").alias("s"), phone_number("recipient").alias("r"), "amount", "ts", "day")
    sides = F.array(
        F.struct(F.col("s").alias("phone_number"), F.col("r").alias("other"), F.lit(True).alias("sent")),
        F.struct(F.col("r").alias("phone_number"), F.col("s").alias("other"), F.lit(False).alias("sent")),
    )
    rows = parties.select(F.explode(sides).alias("side"), "amount", "ts", "day").select("side.*", "amount", "ts", "day")

    def total(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0)).cast("decimal(30,2)")

    sent, received = F.col("sent"), ~F.col("sent")
    return rows.where("phone_number IS NOT NULL").groupBy("phone_number").agg(
        F.count_if(sent).alias("sent_transactions"),
        total(sent).alias("sent_amount"),
        F.count_if(received).alias("received_transactions"),
        total(received).alias("received_amount"),
        F.count_distinct(F.when(F.col("other") != F.col("phone_number"), F.col("other"))).alias("counterparties"),
        F.count_distinct("day").alias("active_days"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
